"""Reports on delivery times and their effect on customer ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.enrichment import DEFAULT_TERMS, Terms
from orderlake.operators.quantiles import day_histogram, percentile
from orderlake.operators.summary import summarize
from orderlake.schema import MONTH_COLUMNS

# Regression results within this tolerance of zero are treated as floating-point noise.
_EPSILON = 1e-9


def performance(curated: DataFrame) -> DataFrame:
    """Compute line and order counts, mean delivery days and mean rating per delivery category."""
    avg_cols = ["average_delivery_days", "average_customer_rating"]
    summary = summarize(curated, ["delivery_category"], ["row_count", *avg_cols])
    return summary.select("delivery_category", "row_count", "total_orders", *avg_cols)


def percentiles(curated: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Compute exact delivery time percentiles and the share of slow lines per region and month."""
    keys = ["region", *MONTH_COLUMNS]
    days_col = "delivery_days"
    slow_count = F.sum(
        F.when(F.col(days_col) > terms.medium_days, F.col("rows")).otherwise(0)
    )
    return (
        day_histogram(curated, keys, days_col)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("row_count"),
            *(
                percentile(days_col, percent).alias(f"p{percent}_days")
                for percent in (50, 90, 99)
            ),
            F.max(days_col).alias("max_days"),
            (slow_count / F.sum("rows")).alias("slow_share"),
        )
    )


def fit_rating_regression(curated: DataFrame) -> DataFrame:
    """Compute the least-squares fit and correlation of rating against delivery days per category.

    Negative delivery times are excluded. All three statistics are null if delivery time is
    constant, and the correlation is also null if the rating is constant.
    """
    x_col, y_col = "delivery_days", "customer_rating"
    days_vary = F.min(x_col) < F.max(x_col)
    ratings_vary = F.min(y_col) < F.max(y_col)
    # Spark's built-in corr() fails on a constant column in ANSI mode.
    correlation = F.try_divide(
        F.covar_pop(x_col, y_col), F.stddev_pop(x_col) * F.stddev_pop(y_col)
    )

    def sanitize_stat(value: Column, constant_rating_fallback: Column) -> Column:
        value = F.when(ratings_vary, value).otherwise(constant_rating_fallback)
        return F.when(days_vary, F.when(F.abs(value) <= _EPSILON, 0.0).otherwise(value))

    return (
        curated.filter(F.col(x_col) >= 0)
        .groupBy("product_category")
        .agg(
            F.count("*").alias("row_count"),
            sanitize_stat(F.regr_slope(y_col, x_col), F.lit(0.0)).alias("slope"),
            sanitize_stat(F.regr_intercept(y_col, x_col), F.min(y_col)).alias(
                "intercept"
            ),
            sanitize_stat(correlation, F.lit(None)).alias("correlation"),
        )
    )
