"""Test that corrections avoid unnecessary shuffles and rewrites."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.operators.enrichment import enrich
from orderlake.operators.joins import join_lookup, split_by_keys
from orderlake.plans import incremental
from orderlake.plans.rebuild import rebuild
from orderlake.sources.files import Location
from orderlake.sources.zone import IncompleteZoneError
from tests.builders import to_multiset, make_df, line, moment
from tests.stops import stop
from tests.writes import recorded_writes


def numbers(spark, *range_args: int):
    return spark.range(*range_args).select(F.nullif("id", F.lit(0)).alias("id"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_plain_join_and_shuffles_few_rows(spark, many_keys, how):
    df = numbers(spark, 2000)
    lookup_df = numbers(spark, 0, 3000, 50).withColumn("value", F.lit(1))
    expected_df = df.join(
        lookup_df.toDF("other", "value"), F.expr("id <=> other"), how
    ).drop("other")
    result_df = join_lookup(
        df,
        lookup_df,
        ["id"],
        how,
        sparse=True,
        arrange=lambda subset_df: subset_df.withColumn("moved", F.lit(1)),
    )
    assert to_multiset(result_df.drop("moved")) == to_multiset(expected_df)
    assert result_df.filter("moved = 1").count() < 200


@pytest.mark.parametrize("start", [10, 90])
def test_splits_by_keys_regardless_of_which_side_is_smaller(spark, many_keys, start):
    matched_df, unmatched_df = split_by_keys(
        numbers(spark, 100), numbers(spark, start, 200), ["id"]
    )
    assert to_multiset(matched_df, "id") == dict.fromkeys(range(start, 100), 1)
    assert to_multiset(unmatched_df, "id") == dict.fromkeys([None, *range(1, start)], 1)


def test_writes_large_partitions_once_and_recovers_interrupted_move(
    spark, lake, monkeypatch
):
    def make_values_df(count: int):
        partition_col = F.when(F.col("id") > 0, F.col("id") % 2)
        return spark.range(count).select(
            F.xxhash64("id").alias("value"), partition_col.alias("part")
        )

    def move_one_file(source, target, original_move=Location.move_to):
        original_move(source, target)
        patch.setattr(Location, "move_to", stop)

    df = make_values_df(400_000)
    zone = lake.zone("values", schema.struct(df.schema), ["part"])
    zone.replace(make_values_df(9))
    with recorded_writes() as writes:
        zone.replace_partitions(df.dropna())
    assert sum("value" in write.columns for write in writes) == 1

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_one_file)
        zone.replace_partitions(df, arranged=True)
    with pytest.raises(IncompleteZoneError):
        zone.read()
    zone.recover()
    assert zone.read().count() == 400_000 and zone.read().exceptAll(df).isEmpty()


def test_bulk_corrections_propagate_to_curated_zone(
    spark, incremental_lake, many_keys, large_files
):
    lake = incremental_lake
    newer_row = line(3, quantity=8, loaded_at=moment(5))
    rebuild(lake, make_df(spark, [line(1), line(1, quantity=3), line(3), line(5)]))
    incremental.merge_corrected_orders(
        lake, make_df(spark, [newer_row], schema.RAW_ORDERS), "monday"
    )
    latest_rows = [
        line(1, order_date="soon"),
        line(4, quantity=7, loaded_at=moment(1)),
        line(6),
    ]
    raw_df = make_df(
        spark,
        [*latest_rows, *latest_rows, line(3, quantity=6), line(4)],
        schema.RAW_ORDERS,
    )
    incremental.propagate_corrections(lake, raw_df, "tuesday")
    expected_df = enrich(make_df(spark, [*latest_rows, newer_row, line(5)]))
    assert to_multiset(lake.sql("SELECT * FROM curated_orders")) == to_multiset(
        expected_df
    )
