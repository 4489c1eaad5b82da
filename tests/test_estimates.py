"""Check that sketch estimates stay within their error bounds relative to exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from orderlake import schema
from orderlake.queries import build_curated_orders
from orderlake.queries.estimates import approx_distinct_rollup
from orderlake.reports import estimates
from orderlake.sources.feed import PROCESSED_ORDERS, RAW_ORDERS
from tests import odd_rows
from tests.builders import make_df, read_table_rows


def test_distinct_counts_are_within_five_percent_at_every_level(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    approx_rows = approx_distinct_rollup(spark, data_dir).collect()
    agg_exprs = (
        F.count("*"),
        F.count_distinct("order_id"),
        F.count_distinct("customer_id"),
    )
    for level, keys in estimates.ROLLUP_LEVELS.items():
        exact_rows = (
            build_curated_orders(spark, data_dir)
            .groupBy(*keys)
            .agg(*agg_exprs)
            .collect()
        )
        exact_counts = {row[:-3]: row[-3:] for row in exact_rows}
        for row in (row for row in approx_rows if row.level == level):
            row_count, order_count, customer_count = exact_counts.pop(
                tuple(row[key] for key in keys)
            )
            assert row.row_count == row_count
            assert abs(row.approx_orders - order_count) <= max(2, 0.05 * order_count)
            assert abs(row.approx_customers - customer_count) <= max(
                2, 0.05 * customer_count
            )
        assert not exact_counts


def test_quantiles_are_input_values_within_rank_error_bound(spark, data_root):
    rows = read_table_rows(data_root / "sf0.1", PROCESSED_ORDERS) + odd_rows.PROCESSED
    revenues_by_category = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["revenue"]):
        revenues_by_category[row["product_category"]].append(row["revenue"])

    quantiles = estimates.revenue_quantiles(
        make_df(spark, rows).repartition(9)
    ).collect()
    assert len(quantiles) == 5 * len(revenues_by_category)
    for category, percentile, count, value in quantiles:
        values = revenues_by_category[category]
        lower_rank = bisect_left(values, value)
        upper_rank = bisect_right(values, value)
        assert count == len(values) and lower_rank < upper_rank
        assert lower_rank - 1 <= (percentile / 100 + 0.001) * count
        assert upper_rank + 1 >= (percentile / 100 - 0.001) * count


def assert_frequent_item_estimates(
    approx_counts: dict[str, int], exact_counts: Counter, total_rows: int
) -> None:
    assert {
        value for value, count in exact_counts.items() if count > 0.001 * total_rows
    } <= set(approx_counts)
    for value, estimate in approx_counts.items():
        assert exact_counts[value] >= 0.0005 * total_rows
        assert abs(estimate - exact_counts[value]) <= 0.0005 * total_rows


def test_frequent_values_are_within_error_bounds_for_multiple_columns(spark, data_root):
    rows = read_table_rows(data_root / "sf0.01", RAW_ORDERS) + odd_rows.RAW
    columns = ["customer_id", "order_date", "region"]
    frequent_items = estimates.frequent_values(
        make_df(spark, rows, schema.RAW_ORDERS), columns
    ).collect()
    for column in columns:
        exact_counts = Counter(
            str(row[column]) for row in rows if row[column] is not None
        )
        assert_frequent_item_estimates(
            {value: n for name, value, n in frequent_items if name == column},
            exact_counts,
            len(rows),
        )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    total_rows = 400_000
    ids_df = spark.range(total_rows, numPartitions=5).select(
        F.when(F.col("id") % 997 == 0, -1)
        .when(F.col("id") % 2011 == 0, -2)
        .otherwise(F.col("id"))
    )
    ids_df = ids_df.toDF("id")
    exact_counts = Counter(
        {str(value): count for value, count in ids_df.groupBy("id").count().collect()}
    )
    approx_counts = {
        value: count
        for _, value, count in estimates.frequent_values(ids_df, ["id"]).collect()
    }
    assert set(approx_counts) == {"-1"}
    assert_frequent_item_estimates(approx_counts, exact_counts, total_rows)
