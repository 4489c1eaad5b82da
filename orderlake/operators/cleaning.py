"""Remove duplicate, incomplete and invalid rows, and count the rows each rule removes.

Rows are compared on all input columns, with exact string matching. To deduplicate within each
file or day, keep a column that identifies it; to deduplicate across them, drop that column first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from orderlake.functions import quoted
from orderlake.schema import OPTIONAL_METADATA

DUPLICATE = "duplicate"
NULL_VALUE = "null_value"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that a complete row must satisfy to be valid."""

    name: str
    condition: str

    @property
    def reason(self) -> str:
        return f"invalid_{self.name}"

    def is_broken(self) -> Column:
        return F.expr(f"({self.condition}) IS NOT TRUE")


# The business rules, in the order in which the quality report applies them.
RULES = (
    Rule("quantity", "quantity > 0"),
    Rule("revenue", "revenue >= 0"),
    Rule("unit_price", "unit_price > 0"),
    Rule("rating", "customer_rating >= 0 AND customer_rating <= 5"),
)


def is_missing(field: StructField) -> Column:
    """Check for null, NaN or an array containing a null. Blank strings don't count as missing."""
    name = quoted(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return F.isnull(name) | F.isnan(name)
    if isinstance(field.dataType, ArrayType):
        return F.isnull(name) | F.exists(name, F.isnull)
    return F.isnull(name)


def is_incomplete(schema: StructType) -> Column:
    """Check whether any column of ``schema`` has a missing value."""
    return reduce(or_, map(is_missing, schema))


def first_failure_reason(schema: StructType, rules: Sequence[Rule] = RULES) -> Column:
    """Return the reason for the first check that a row fails, or null for a valid row."""
    reason = F.when(is_incomplete(schema), NULL_VALUE)
    for rule in rules:
        reason = reason.when(rule.is_broken(), rule.reason)
    return reason


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Drop exact duplicates. Rows that share an order id but differ elsewhere are all kept."""
    return df.distinct()


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any column."""
    return df.filter(~is_incomplete(df.schema))


def drop_invalid(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Drop rows that are incomplete or violate a rule, without deduplicating."""
    return reduce(
        lambda acc, rule: acc.filter(rule.condition), rules, drop_incomplete(df)
    )


def clean(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the distinct, complete rows that satisfy every rule."""
    return drop_duplicates(drop_invalid(df, rules))


def validate_rows(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each distinct row with its count (``_copies``) and rejection ``_reason``, if any.

    The valid rows and every quality report counter derive from this single shuffle. Duplicates
    are aggregated map-side, so a heavily duplicated row doesn't become a hot key.
    """
    deduplicated = df.groupBy(*map(quoted, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    return deduplicated.withColumn("_reason", first_failure_reason(df.schema, rules))


def select_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return rows that passed validation, with empty ``OPTIONAL_METADATA`` columns set to null."""
    optional_cols = [
        field.name
        for field in validated_df.schema
        if field.metadata == OPTIONAL_METADATA
    ]
    valid_df = validated_df.filter(F.isnull("_reason")).drop("_copies", "_reason")
    return valid_df.withColumns(
        {name: F.nullif(quoted(name), F.lit("")) for name in optional_cols}
    )


def counter_reasons(rules: Sequence[Rule] = RULES) -> dict[str, str | None]:
    """Map each distinct-row counter to the rejection reason it counts (``None`` for valid rows)."""
    rule_counters = {f"{rule.reason}_removed": rule.reason for rule in rules}
    return {"null_rows_removed": NULL_VALUE, **rule_counters, "rows_written": None}


def counter_names(rules: Sequence[Rule] = RULES) -> list[str]:
    """Return the quality report's column names. The first counter is the sum of the rest."""
    return ["rows_read", "duplicate_rows_removed", *counter_reasons(rules)]


def counter_aggregates(rules: Sequence[Rule] = RULES) -> list[Column]:
    """Build the quality report's aggregate expressions over the output of ``validate_rows``."""
    rows_read = F.coalesce(F.sum("_copies"), F.lit(0))
    reason_col = F.col("_reason")
    return [
        rows_read.alias("rows_read"),
        (rows_read - F.count("*")).alias("duplicate_rows_removed"),
        *(
            F.count(F.when(reason_col.eqNullSafe(reason), 1)).alias(name)
            for name, reason in counter_reasons(rules).items()
        ),
    ]


def quality_report(
    df: DataFrame, group_cols: Sequence[str] = (), rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count rows read, rows removed (by first failed check) and rows written."""
    return validate_rows(df, rules).groupBy(*group_cols).agg(*counter_aggregates(rules))
