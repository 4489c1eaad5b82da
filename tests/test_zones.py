from __future__ import annotations

import logging
import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.plans import sql, stages
from orderlake.session import scoped_settings
from orderlake.sources.keyed_zone import Buckets
from orderlake.sources.workspace import materialize, materialize_scope, shared_folder
from orderlake.sources.zone import IncompleteZoneError
from tests.builders import to_multiset, list_data_files, make_df, line
from tests.stops import stopped_while_swapping

NULL_MONTH_PARTITION = (
    "year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__"
)


def make_dated_orders_df(spark, *days: str):
    return make_df(
        spark, [line(n, order_date=day, delivery_days=9) for n, day in enumerate(days)]
    )


def test_curated_zone_is_snappy_parquet_partitioned_by_month(spark, lake, caplog):
    with caplog.at_level(logging.INFO, "orderlake"):
        assert (
            stages.curate(
                lake, make_dated_orders_df(spark, "3/1/2022", "3/2/2022", "soon")
            )
            == 3
        )
    files = list_data_files(lake.curated.path)
    partition_dirs = sorted(
        str(file.parent.relative_to(lake.curated.path)) for file in files
    )
    assert partition_dirs == ["year=2022/month=3", NULL_MONTH_PARTITION]
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    }
    assert codecs == {"SNAPPY"}
    assert "Curated 3 rows" in caplog.text and "date(2022, 3, 2)" in caplog.text
    assert "order_date=None" in caplog.text


def test_curate_preserves_extra_columns_regardless_of_name(spark, lake):
    extra_columns = {name: F.lit(name) for name in ("note", *schema.LINEAGE_COLUMNS)}
    stages.curate(
        lake, make_dated_orders_df(spark, "3/1/2022").withColumns(extra_columns)
    )
    assert to_multiset(lake.curated.read_as_stored(), *extra_columns) == {
        tuple(extra_columns): 1
    }


def test_replace_removes_old_partitions_despite_dynamic_overwrite_mode(spark, lake):
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        stages.curate(lake, make_dated_orders_df(spark, "3/1/2022"))
        stages.curate(lake, make_dated_orders_df(spark, "4/1/2022"))
    assert to_multiset(lake.curated.read(), "month") == {4: 1}
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode", None) is None


@pytest.mark.parametrize("days", [(), ("soon",)], ids=["empty", "undated"])
def test_schema_is_preserved_without_valid_dates(spark, lake, days):
    stages.curate(lake, make_dated_orders_df(spark, *days))
    stages.register_curated(lake)
    for df in (lake.curated.read_as_stored(), lake.sql("SELECT * FROM curated_orders")):
        assert (df.schema, df.count()) == (schema.CURATED, len(days))


def test_reregistering_table_refreshes_partitions_after_overwrite(spark, lake):
    for days, expected_months in [
        (("3/1/2022", "soon"), {3: 1, None: 1}),
        (("4/1/2022",), {4: 1}),
    ]:
        stages.curate(lake, make_dated_orders_df(spark, *days))
        stages.register_curated(lake)
        stages.register_curated(lake)
        assert (
            to_multiset(sql.get_curated_partition_stats(lake), "month")
            == expected_months
        )
    assert spark.catalog.currentDatabase() == "default"


def test_registration_does_not_drop_managed_table(spark, lake):
    stages.curate(lake, make_dated_orders_df(spark, "3/1/2022"))
    spark.sql(f"CREATE DATABASE {lake.database}")
    spark.range(3).write.saveAsTable(f"{lake.database}.curated_orders")
    with pytest.raises(ValueError, match="not an external table"):
        stages.register_curated(lake)
    assert lake.sql("SELECT * FROM curated_orders").count() == 3


def test_quarter_query_prunes_other_month_partitions(spark, lake):
    stages.curate(
        lake,
        make_dated_orders_df(
            spark, "9/30/2022", "10/1/2022", "12/31/2022", "10/1/2021", "soon"
        ),
    )
    stages.register_curated(lake)
    for file in list_data_files(lake.curated.path):
        if "year=2022/month=1" not in str(file):
            file.write_text("damaged on purpose, so that reading it would fail")
    assert to_multiset(sql.slow_orders(lake, 2022, 4), "order_id") == {1: 1, 2: 1}


def test_materialize_query_writes_result_and_rejects_invalid_name(spark, lake):
    stages.curate(lake, make_dated_orders_df(spark, "3/1/2022", "4/1/2022"))
    stages.write_summary(lake, lake.curated.read())
    stages.register_tables(lake)
    query = "SELECT order_id, total_gst FROM curated_orders JOIN sales_summary USING (month)"
    sql.materialize_query(lake, "april", f"{query} WHERE month = :month", {"month": 4})
    assert to_multiset(spark.read.parquet(lake.path("results", "april"))) == {
        (1, 3.24): 1
    }
    with pytest.raises(ValueError, match="name"):
        sql.materialize_query(lake, "../curated", query)


def test_reading_incomplete_zone_raises(spark, lake):
    with pytest.raises(IncompleteZoneError):
        lake.processed.read()
    lake.processed.replace(make_dated_orders_df(spark, "3/1/2022"))
    Path(lake.processed.path, "_SUCCESS").unlink()
    with pytest.raises(IncompleteZoneError):
        lake.processed.read_as_stored()


def test_append_does_not_commit_orphan_files_from_killed_job(spark, lake):
    lake.processed.replace(make_df(spark, [line(1)]))
    orphan_task_dir = Path(
        lake.processed.path, "_temporary", "0", "task_202501010000_0001_m_000000"
    )
    orphan_task_dir.mkdir(parents=True)
    shutil.copy(
        min(list_data_files(lake.processed.path)),
        orphan_task_dir / "part-killed.parquet",
    )
    lake.processed.append(make_df(spark, [line(2)]))
    assert to_multiset(lake.processed.read(), "order_id") == {1: 1, 2: 1}


@pytest.fixture
def orders(spark, lake):
    zone = lake.keyed_zone(
        "orders", schema.SALES, ["order_id"], Buckets(count=4, span=3)
    )
    zone.replace(
        make_df(
            spark, [line(n, quantity=q) for n in (*range(20), None) for q in (1, 2)]
        )
    )
    return zone


def test_upsert_replaces_all_rows_per_key_and_rewrites_only_affected_buckets(
    spark, orders
):
    files_before = list_data_files(orders.path)
    counts_before = to_multiset(orders.read(), "order_id")
    orders.upsert(make_df(spark, []))
    assert list_data_files(orders.path) == files_before
    for _ in range(2):
        orders.upsert(
            make_df(spark, [line(key, quantity=9) for key in (None, 0, 1, 2)])
        )
        assert to_multiset(orders.read(), "order_id") == {
            **counts_before,
            None: 1,
            0: 1,
            1: 1,
            2: 1,
        }
    orders.compact()
    assert to_multiset(spark.read.parquet(orders.path), "order_id") == to_multiset(
        orders.read(), "order_id"
    )
    assert (
        len(files_before - list_data_files(orders.path))
        == len(list_data_files(orders.path) - files_before)
        == 1
    )
    assert not list_data_files(f"{orders.path}.staging")


def test_upsert_recovers_from_interrupted_bucket_swap_without_data_loss(
    spark, orders, monkeypatch
):
    counts_before = to_multiset(orders.read(), "order_id")
    with stopped_while_swapping(orders):
        orders.upsert(make_df(spark, [line(3)]))
        orders.compact()
    with pytest.raises(IncompleteZoneError):
        orders.read()
    orders.upsert(make_df(spark, [line(99)]))
    assert to_multiset(orders.read(), "order_id") == {**counts_before, 3: 1, 99: 1}


@pytest.fixture
def large(spark, lake):
    """Return a keyed zone of one million rows with IDs spread evenly from zero to one billion."""
    df = spark.range(0, 10**9, 1000).withColumn("value", F.xxhash64("id"))
    zone = lake.keyed_zone(
        "large", schema.struct(df.schema), ["id"], Buckets(16, 2**26)
    )
    zone.replace(df)
    return zone


def test_sparse_upsert_has_low_write_amplification(spark, large):
    def get_total_bytes(files):
        return sum(file.stat().st_size for file in files)

    files_before = list_data_files(large.path)
    large.upsert(spark.range(0, 9 * 10**8, 3 * 10**6).withColumn("value", F.col("id")))
    assert files_before < list_data_files(large.path)
    assert get_total_bytes(
        list_data_files(large.path) - files_before
    ) < 0.01 * get_total_bytes(files_before)
    assert large.read().selectExpr("count(*)", "count_if(id = value)").first() == (
        10**6,
        300,
    )


def test_changes_apply_in_order_and_uncommitted_changes_are_ignored(spark, large):
    def make_zone_df(*rows):
        return spark.createDataFrame(list(rows), large.schema)

    for step in range(7):
        large.upsert(make_zone_df((1, step), (2 + step % 2, step)))
    assert large.append(make_zone_df((1, 7), (1000, 7))) == 2
    large.upsert(make_zone_df((4, 8)), removed=make_zone_df((0, 0), (2, 0)))
    large.upsert(make_zone_df((1, 99)))
    max(Path(large.path).glob("_changes/*/_SUCCESS")).unlink()
    large.upsert(make_zone_df((5, 9)))

    expected = dict.fromkeys([(1, 6), (1, 7), (3, 5), (4, 8), (5, 9)], 1)
    assert to_multiset(large.lookup(spark.range(10))) == expected
    assert large.lookup(make_zone_df((1000, 0))).count() == 2
    large.compact()
    assert to_multiset(large.read().filter("id < 10")) == expected


def test_upsert_rejects_mismatched_bucket_count(spark, orders):
    with pytest.raises(ValueError, match="count=8"):
        replace(orders, buckets=Buckets(count=8, span=3)).upsert(
            make_df(spark, [line(3)])
        )


def test_materialize_scope_deletes_only_tables_created_inside_it(spark):
    unscoped_df = materialize(spark.range(3))
    with materialize_scope(spark):
        (scoped_file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert shared_folder(spark).removeprefix("file:") in scoped_file
    assert not Path(scoped_file.removeprefix("file://")).exists()
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
