"""Aggregate sales summary measures at the default or a custom grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import money_sum, rounded_mean
from orderlake.operators.combine import combine_by_key
from orderlake.schema import SUMMARY_KEYS, SUMMARY_ORDER


def _integer_sum(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


# Maps each measure to its aggregate function and curated source column.
MEASURES = {
    "row_count": (F.count, "*"),
    "total_orders": (F.count_distinct, "order_id"),
    "total_quantity_sold": (_integer_sum, "quantity"),
    "total_revenue": (money_sum, "revenue"),
    "average_customer_rating": (rounded_mean, "customer_rating"),
    "average_delivery_days": (rounded_mean, "delivery_days"),
    "gross_sales": (money_sum, "gross_amount"),
    "total_discount": (money_sum, "discount_amount"),
    "net_sales": (money_sum, "net_amount"),
    "total_gst": (money_sum, "gst"),
    "final_sales": (money_sum, "final_amount"),
    "average_profit_margin": (rounded_mean, "profit_margin"),
}

KPI_MEASURES = (
    "total_quantity_sold",
    "total_revenue",
    "average_customer_rating",
    "average_delivery_days",
)
INVOICE_MEASURES = (
    "gross_sales",
    "total_discount",
    "net_sales",
    "total_gst",
    "final_sales",
)
LINE_MEASURES = (*KPI_MEASURES, *INVOICE_MEASURES, "average_profit_margin")


def build_measures(*names: str) -> list[Column]:
    """Return aggregate expressions for the named measures."""
    return [MEASURES[name][0](MEASURES[name][1]).alias(name) for name in names]


def summarize(
    curated: DataFrame,
    keys: Sequence[str] = SUMMARY_KEYS,
    line_measures: Sequence[str] = LINE_MEASURES,
) -> DataFrame:
    """Compute ``total_orders`` and ``line_measures`` per group, including groups with null keys.

    In a single aggregation, Spark would carry the partial sums of every measure through the
    shuffle that finds distinct orders. Aggregating separately limits that shuffle to keys and
    order IDs, and lets the sums be reduced map-side to one row per group.
    """
    grouped = curated.groupBy(*keys)
    order_counts = grouped.agg(*build_measures("total_orders"))
    return combine_by_key(
        keys, order_counts, grouped.agg(*build_measures(*line_measures))
    )


def sort_summary(summary: DataFrame) -> DataFrame:
    """Sort the summary by month, region and category, with null dates first."""
    return summary.orderBy(*SUMMARY_ORDER)


def preview(summary: DataFrame, n_rows: int = 20) -> DataFrame:
    """Return the first ``n_rows`` groups in stored order with ``position``, without a full sort."""
    entry = F.struct(*SUMMARY_ORDER, F.struct(*summary.columns).alias("group"))
    top_rows = (
        sort_summary(summary)
        .limit(n_rows)
        .agg(F.sort_array(F.collect_list(entry)).alias("top"))
    )
    numbered = top_rows.select(F.posexplode("top").alias("index", "entry"))
    return numbered.select((F.col("index") + 1).alias("position"), "entry.group.*")
