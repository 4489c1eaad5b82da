"""A cube of the main sales measures over region, category and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import Total
from orderlake.operators.combine import combine_by_key
from orderlake.schema import MONTH_COLUMNS, SUMMARY_KEYS
from orderlake.session import shuffle_partitions

# Maps each dimension's grouping flag to its columns, which are null when the flag is false.
DIMENSIONS = {
    "by_region": ("region",),
    "by_category": ("product_category",),
    "by_month": MONTH_COLUMNS,
}
_GROUP = (*DIMENSIONS, *SUMMARY_KEYS)

# Sort orders, as dimension indices. Every grouping set is a prefix of one of them.
_SORT_ORDERS = ((0, 1, 2), (1, 2), (2, 0))


def sales_subtotals(curated: DataFrame) -> DataFrame:
    """Return one row per group in every grouping set, including the grand total.

    Distinct counts and rounded averages are non-additive, so every level is computed from order
    lines rather than the summary. The flags distinguish an all-months subtotal from the undated
    group.
    """
    grand_total = curated.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(False).alias(flag) for flag in DIMENSIONS)
    )
    subtotals = combine_by_key(
        _GROUP, _order_counts(curated), _line_measures(curated), grand_total
    )
    return subtotals.fillna(0, ["total_orders", "total_quantity_sold", "total_revenue"])


def _order_counts(curated: DataFrame) -> DataFrame:
    """Count distinct orders per group by summing first-occurrence flags, which are additive.

    Sorting identifies first occurrences, so no task has to hold every order once per grouping set.
    """
    order_groups = (
        curated.select(*SUMMARY_KEYS, "order_id").dropna(subset="order_id").distinct()
    )
    df = order_groups.repartition(shuffle_partitions(curated.sparkSession), "order_id")
    dim_cols = list(DIMENSIONS.values())
    flag_names = {}
    for sort_order in _SORT_ORDERS:
        window = Window.partitionBy("order_id").orderBy(
            *(n for i in sort_order for n in dim_cols[i])
        )
        first_flags = {}
        for prefix_len in range(len(sort_order) + 1):
            mask = sum(2**i for i in sort_order[:prefix_len])
            if mask not in flag_names:
                is_duplicate = F.lag("order_id").over(window).isNotNull()
                for name in (n for i in sort_order[:prefix_len] for n in dim_cols[i]):
                    is_duplicate &= F.lag(name).over(window).eqNullSafe(F.col(name))
                flag_names[mask] = f"_first_{mask}"
                first_flags[flag_names[mask]] = ~is_duplicate
        df = df.withColumns(first_flags)
    counts = F.array(*(F.count_if(flag_names[mask]) for mask in sorted(flag_names)))
    grouping_mask = sum(
        F.col(flag).cast("int") * 2**i for i, flag in enumerate(DIMENSIONS)
    )
    return (
        _expand_grouping_sets(df.groupBy(*SUMMARY_KEYS).agg(counts.alias("firsts")))
        .groupBy(*_GROUP)
        .agg(F.sum(F.get("firsts", grouping_mask)).alias("total_orders"))
    )


def _line_measures(curated: DataFrame) -> DataFrame:
    """Roll up line measures from the finest grain, since unrounded totals are additive."""
    sum_cols = ("revenue", "customer_rating", "delivery_days")
    base_totals = curated.groupBy(*SUMMARY_KEYS).agg(
        F.count("*").alias("rows"),
        F.sum("quantity").alias("quantity"),
        *(Total.of(name).pack().alias(name) for name in sum_cols),
    )
    row_count = F.sum("rows")
    return (
        _expand_grouping_sets(base_totals)
        .groupBy(*_GROUP)
        .agg(
            F.sum("quantity").alias("total_quantity_sold"),
            Total.merge("revenue").rounded().alias("total_revenue"),
            Total.merge("customer_rating")
            .mean(row_count)
            .alias("average_customer_rating"),
            Total.merge("delivery_days").mean(row_count).alias("average_delivery_days"),
        )
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    grouping_masks = F.explode(F.lit(list(range(2 ** len(DIMENSIONS)))))
    flags = {
        flag: F.bit_get("_subset", F.lit(bit)) == 1
        for bit, flag in enumerate(DIMENSIONS)
    }
    keys = {
        name: F.when(flags[flag], F.col(name))
        for flag, columns in DIMENSIONS.items()
        for name in columns
    }
    return (
        df.withColumn("_subset", grouping_masks)
        .withColumns(flags | keys)
        .drop("_subset")
    )
