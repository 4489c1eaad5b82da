"""Data profiling for the raw zone. Duplicate and invalid rows are included unless noted."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField

from orderlake.functions import quoted
from orderlake.functions.dates import (
    KNOWN_FORMATS,
    matching_format,
    parse_date,
    utc_date,
)
from orderlake.functions.labels import normalize_label
from orderlake.operators import cleaning
from orderlake.operators.cleaning import RULES, Rule
from orderlake.operators.combine import combine_by_key, union_tables
from orderlake.operators.joins import join_lookup
from orderlake.operators.quantiles import day_histogram, percentile
from orderlake.schema import DOUBLE, LABEL_COLUMNS, SALES, SALES_COLUMNS
from orderlake.sources.workspace import materialize


def quality_per_load(raw_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return a quality report for each load, as if it were cleaned in isolation."""
    load_keys = ["source_file", "loaded_at"]
    report_df = cleaning.quality_report(
        raw_df.select(*load_keys, *SALES_COLUMNS), load_keys, rules
    )
    return report_df.withColumn(
        "rejected_share", F.expr("(rows_read - rows_written) / rows_read")
    )


def rule_overlap(raw_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count rows per combination of failed checks. A missing value sets only ``has_null``."""
    nan_to_null = {
        field.name: F.nanvl(field.name, F.lit(None))
        for field in SALES
        if field.dataType == DOUBLE
    }
    flags = [
        F.expr(f"({rule.condition}) IS FALSE").alias(f"bad_{rule.name}")
        for rule in rules
    ]
    return (
        raw_df.groupBy(*SALES_COLUMNS)
        .count()
        .withColumns(nan_to_null)
        .groupBy(cleaning.is_incomplete(SALES).alias("has_null"), *flags)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the null, NaN and distinct counts and the value range of each column.

    ``only_missing_count`` counts rows where no other column is missing. The range covers finite
    values, or lengths for strings. All metrics derive from value counts that are computed for
    every column in one scan and one shuffle.
    """
    missing_count = reduce(
        add, (cleaning.is_missing(field).cast("int") for field in df.schema)
    )
    value_counts_df = (
        df.select(
            (missing_count == 1).alias("_one_missing"), *map(_as_variant, df.schema)
        )
        .unpivot("_one_missing", None, "column_name", "value")
        .groupBy("column_name", "value.whole", "value.real", "value.text")
        .agg(
            F.count("*").alias("rows"),
            F.count_if("_one_missing").alias("rows_missing_one"),
        )
    )
    column_names_df = df.sparkSession.tvf.explode(F.lit(df.columns)).toDF("column_name")
    numeric_value = F.coalesce(
        F.col("whole").cast("double"), "real", F.length("text").cast("double")
    )
    is_present = numeric_value.isNotNull() & ~F.isnan(numeric_value)
    finite_value = F.when(F.abs(numeric_value) < float("inf"), numeric_value)

    def sum_where(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    return (
        union_tables(value_counts_df, column_names_df)
        .groupBy("column_name")
        .agg(
            sum_where("rows", numeric_value.isNull()).alias("null_count"),
            sum_where("rows", F.isnan(numeric_value)).alias("nan_count"),
            sum_where("rows_missing_one", ~is_present).alias("only_missing_count"),
            F.count_if(is_present).alias("distinct_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )


def _as_variant(field: StructField) -> Column:
    """Wrap a column in a common struct type, so ids don't lose precision in a cast to double."""
    slot_types = {"whole": "long", "real": "double", "text": "string"}
    target_slot = "text"
    if isinstance(field.dataType, IntegralType):
        target_slot = "whole"
    elif isinstance(field.dataType, FractionalType):
        target_slot = "real"
    struct_fields = (
        (F.col(quoted(field.name)) if slot == target_slot else F.lit(None))
        .cast(dtype)
        .alias(slot)
        for slot, dtype in slot_types.items()
    )
    return F.struct(*struct_fields).alias(field.name)


def conflicting_order_ids(raw_df: DataFrame) -> DataFrame:
    """Return order ids whose rows conflict on customer, date, region or payment method.

    Conflicts are rare, so they are detected first by comparing min and max values. Only those
    orders go through the five distinct counts, which expand the input rows.
    """
    attributes = {
        "customers": "customer_id",
        "dates": "day",
        "regions": "region",
        "payment_methods": "payment_method",
    }
    lines_df = raw_df.filter(F.isnotnull("order_id")).withColumn(
        "day", parse_date("order_date")
    )
    has_conflict = reduce(
        or_, (F.min(name) != F.max(name) for name in attributes.values())
    )
    conflicts_df = (
        lines_df.groupBy("order_id")
        .agg(has_conflict.alias("disagrees"))
        .filter("disagrees")
    )
    return (
        join_lookup(lines_df, conflicts_df, ["order_id"], "left_semi")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("files"),
            *(
                F.count_distinct(column).alias(name)
                for name, column in attributes.items()
            ),
        )
    )


def profile_date_formats(
    raw_df: DataFrame, formats: Sequence[str] = KNOWN_FORMATS
) -> DataFrame:
    """Return the first matching format, parsed date and row count for each distinct date string."""
    return (
        raw_df.filter(F.isnotnull("order_date"))
        .groupBy(F.col("order_date").alias("date_text"))
        .agg(F.count("*").alias("row_count"))
        .select(
            "date_text",
            matching_format("date_text", formats).alias("matched_format"),
            parse_date("date_text", formats).alias("parsed_date"),
            "row_count",
        )
    )


def find_label_variants(
    raw_df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Return labels that differ from a more common one only in case, spacing or Unicode form."""
    group_keys = ["column_name", "normal_form"]
    label_counts_df = materialize(
        raw_df.unpivot([], list(columns), "column_name", "label")
        .dropna()
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("row_count"))
        .withColumn("normal_form", normalize_label("label"))
    )
    canonical_df = label_counts_df.groupBy(*group_keys).agg(
        F.min_by("label", F.struct(-F.col("row_count"), "label")).alias(
            "canonical_label"
        ),
        F.max("row_count").alias("canonical_rows"),
    )
    label_mapping_df = join_lookup(label_counts_df, canonical_df, group_keys)
    return label_mapping_df.filter("label != canonical_label").drop("normal_form")


def arrival_lag(raw_df: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize the lag in days from order date to load date, per UTC load month."""
    lag = F.col("lag")
    lag_counts_df = materialize(
        raw_df.groupBy(utc_date("loaded_at").alias("load_date"), "order_date")
        .agg(F.count("*").alias("rows"))
        .withColumn("order_date", parse_date("order_date"))
        .select(
            F.trunc("load_date", "month").alias("load_month"),
            F.trunc("order_date", "month").alias("order_month"),
            F.datediff("load_date", "order_date").alias("lag"),
            "rows",
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    monthly_counts_df = lag_counts_df.groupBy("load_month").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(lag.isNull()).alias("undated_rows"),
        count_rows_where(lag > late_after_days).alias("late_rows"),
        count_rows_where(lag < 0).alias("future_rows"),
        F.count_distinct("order_month").alias("order_months"),
    )
    percentiles_df = (
        day_histogram(
            lag_counts_df.dropna(), ["load_month"], "lag", weight=F.col("rows")
        )
        .groupBy("load_month")
        .agg(
            percentile("lag", 50).alias("median_lag_days"),
            percentile("lag", 99).alias("p99_lag_days"),
        )
    )
    return combine_by_key(["load_month"], monthly_counts_df, percentiles_df)
