"""Compare skew-aware operators with their plain equivalents."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.audits.raw_files import find_overlapping_files
from orderlake.cli import QUERIES
from orderlake.operators import joins
from orderlake.operators.components import connected_components
from orderlake.operators.quantiles import exact_percentiles
from orderlake.operators.running import with_running
from orderlake.session import scoped_settings
from tests.builders import to_multiset, make_df, line
from tests.compare import assert_matches_sql, get_reference_sql

pytestmark = pytest.mark.usefixtures("many_partitions")

VALUES_SCHEMA = schema.struct(key=schema.STRING, step=schema.INT, value=schema.LONG)


def make_skewed_rows(count: int) -> list[dict]:
    rng = random.Random(4)
    keys = rng.choices(["hot", None, "a", "b", "z"], [12, 3, 1, 1, 1], k=count)
    values = rng.choices([None, *range(40)], [1000, *[1] * 40], k=count)
    return [{"key": key, "step": n, "value": values[n]} for n, key in enumerate(keys)]


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_running_totals_match_window_functions(spark, keys):
    df = make_df(spark, make_skewed_rows(300), VALUES_SCHEMA)
    window = Window.partitionBy(*keys).orderBy(F.desc("step"))
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    result_df = with_running(
        df,
        keys,
        [F.desc("step")],
        sums={"number": F.lit(1), "total": F.col("value")},
        previous={"before": F.col("value")},
    )
    assert to_multiset(result_df) == to_multiset(expected_df)


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins and sample enough rows to detect hot keys in small inputs."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 0.5)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, no_broadcasts, how):
    df = make_df(spark, make_skewed_rows(300), VALUES_SCHEMA).repartition(7, "step")
    counts_df = df.filter("key IS DISTINCT FROM 'b'").groupBy("key").count()
    expected_df = df.join(
        counts_df.toDF("other", "count"), F.expr("key <=> other"), how
    ).drop("other")
    salted_df = joins.join_lookup(df, counts_df, ["key"], how)
    assert salted_df.columns == expected_df.columns
    assert to_multiset(salted_df) == to_multiset(expected_df)


@pytest.mark.parametrize("input_partitions", [1, 7])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, no_broadcasts, input_partitions
):
    df = make_df(spark, make_skewed_rows(300), VALUES_SCHEMA).repartition(
        input_partitions, "step"
    )
    joined_df = joins.join_lookup(df, df.groupBy("key").count(), ["key"])
    partitions_per_key = Counter(
        key for key, _ in to_multiset(joined_df.select("key", F.spark_partition_id()))
    )
    assert partitions_per_key["hot"] > 2 and partitions_per_key["a"] == 1


def test_percentiles_are_exact(spark):
    rows = make_skewed_rows(5000)
    percentiles = {"least": 0, "third": 33, "median": 50, "most": 100}
    expected = []
    for key in ("hot", "a", "b", "z"):
        values = sorted(
            r["value"] for r in rows if r["key"] == key and r["value"] is not None
        )
        ranks = (
            max(math.ceil(len(values) * percent / 100), 1)
            for percent in percentiles.values()
        )
        expected.append((key, *(values[rank - 1] for rank in ranks)))
    result_df = exact_percentiles(
        make_df(spark, rows, VALUES_SCHEMA), "key", "value", percentiles
    )
    assert to_multiset(result_df) == Counter(expected)


def test_connected_components_span_multiple_chunks(spark):
    nodes = random.Random(5).sample(range(10_000), 1500)
    chain = nodes[:1000]
    star = nodes[1000:1400]
    ring = nodes[1400:1498]
    pair = nodes[1498:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise([*ring, ring[0]]),
        *(pair, pair[::-1], (-1, -1)),
    ]
    edge_schema = schema.struct(a=schema.LONG, b=schema.LONG)
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        edges_df = make_df(spark, [{"a": a, "b": b} for a, b in edges], edge_schema)
        components_df = connected_components(edges_df, batches_per_chunk=2)
    members = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(group for _, group in members) == sorted(
        map(sorted, (chain, star, ring, pair))
    )


def test_file_overlap_counts_are_complete_across_tiles(spark):
    rng = random.Random(6)
    orders_by_file = {
        f"raw/{n}": {0, 1, *rng.sample(range(2, 30), 4)} for n in range(25)
    }
    rows = [
        line(order_id, source_file=file)
        for file, order_ids in orders_by_file.items()
        for order_id in order_ids
    ]
    overlaps_df = find_overlapping_files(
        make_df(spark, rows, schema.RAW_ORDERS), tile_files=4
    )
    assert to_multiset(overlaps_df, "file_a", "file_b", "shared_rows") == {
        (a, b, len(orders_by_file[a] & orders_by_file[b])): 1
        for a, b in combinations(sorted(orders_by_file), 2)
    }


@pytest.mark.parametrize(
    "name",
    [
        "conflicting_order_ids",
        "customer_order_timeline",
        "customer_rfm",
        "resent_uploads",
        "revenue_concentration",
        "unhandled_uploads",
        "upsert_corrected_orders",
    ],
)
def test_queries_match_reference_sql_without_broadcasts(
    spark, no_broadcasts, data_root, name
):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )
