"""Audits for suspect values that pass every cleaning rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import lookup
from orderlake.functions.dates import EXPECTED_FORMAT, parse_date
from orderlake.functions.money import round_to_cents
from orderlake.operators.combine import combine_by_key
from orderlake.operators.enrichment import with_amounts
from orderlake.operators.joins import join_lookup
from orderlake.operators.quantiles import exact_percentiles
from orderlake.operators.summary import build_measures
from orderlake.sources.workspace import materialize


def revenue_mismatches(processed_df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return order lines whose reported revenue differs from the computed net amount.

    The default tolerance allows for a one-cent difference caused by rounding at each step.
    """
    return (
        with_amounts(processed_df)
        .select(*processed_df.columns, "net_amount")
        .withColumn(
            "difference", round_to_cents(F.col("revenue") - F.col("net_amount"))
        )
        .filter((F.abs("difference") > tolerance) & ~F.isnan("difference"))
    )


def summarize_suspect_values(processed_df: DataFrame) -> DataFrame:
    """Aggregate rows, orders and revenue per suspect-value check. A row may match several."""
    checks = {
        "undated": parse_date("order_date").isNull(),
        "discount_out_of_range": ~F.col("discount").between(0, 1),
        "negative_delivery_days": F.col("delivery_days") < 0,
        "zero_gross": F.col("quantity") * F.col("unit_price") < 0.005,
    }
    check_totals_df = (
        processed_df.withColumns(checks)
        .unpivot(["order_id", "revenue"], list(checks), "check_name", "applies")
        .filter("applies")
        .groupBy("check_name")
        .agg(
            F.count("*").alias("row_count"),
            *build_measures("total_orders", "total_revenue"),
        )
    )
    check_names_df = processed_df.sparkSession.tvf.explode(F.lit(list(checks))).toDF(
        "check_name"
    )
    total_rows = processed_df.agg(F.count("*")).scalar()
    return (
        combine_by_key(["check_name"], check_totals_df, check_names_df)
        .fillna(0)
        .withColumn("row_share", F.try_divide("row_count", total_rows))
    )


def price_outliers(processed_df: DataFrame, factor: float = 20.0) -> DataFrame:
    """Return lines priced over ``factor`` times above or below their category's exact median."""
    medians_df = exact_percentiles(
        processed_df, "product_category", "unit_price", {"median_price": 50}
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        join_lookup(processed_df, medians_df, ["product_category"])
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )


def date_parse_examples(
    processed_df: DataFrame,
    formats: Sequence[str] = (EXPECTED_FORMAT,),
    max_examples: int = 10,
) -> DataFrame:
    """Return the most frequent parsed and unparseable date strings, with row totals per outcome."""
    parsed_date = parse_date("date_text", formats)
    date_counts_df = materialize(
        processed_df.groupBy(F.col("order_date").alias("date_text"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("parsed_date", parsed_date)
        .withColumn(
            "outcome", F.when(F.isnull("parsed_date"), "failed").otherwise("parsed")
        )
    )
    totals = dict(date_counts_df.groupBy("outcome").sum("row_count").collect())
    outcome_rows = lookup(totals, F.col("outcome")).cast("long")
    frequency_window = Window.partitionBy("outcome").orderBy(
        F.desc("row_count"), "date_text"
    )
    return (
        date_counts_df.withColumn("position", F.row_number().over(frequency_window))
        .filter(F.col("position") <= max_examples)
        .select("outcome", "position", "date_text", "parsed_date", "row_count")
        .withColumn("outcome_rows", outcome_rows)
        .withColumn(
            "outcome_share", F.try_divide(outcome_rows, F.lit(sum(totals.values())))
        )
    )
