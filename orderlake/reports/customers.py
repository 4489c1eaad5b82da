"""Customer segmentation and retention reports.

The data is heavily skewed by one guest-checkout account, so these reports avoid sending all of a
customer's order lines, or all customers, to a single task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import Total, money_sum
from orderlake.operators.quantiles import exact_percentiles
from orderlake.operators.running import with_running
from orderlake.operators.summary import build_measures
from orderlake.sources.workspace import materialize

# A customer gets the first tier whose threshold exceeds the cumulative revenue percentage of all
# higher-ranked customers.
TIER_THRESHOLDS = {"A": 80, "B": 95}
LAST_TIER = "C"

# Larger or infinite revenues are capped at this value when computing revenue shares.
_MAX_REVENUE = 1e25


def top_by_region(curated: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's ``top_n`` customers by revenue, breaking ties by lowest customer ID.

    Spark applies the limit within each task before the window's shuffle.
    """
    rank_window = Window.partitionBy("region").orderBy(
        F.desc("total_revenue"), "customer_id"
    )
    return (
        curated.groupBy("region", "customer_id")
        .agg(*build_measures("total_orders", "total_revenue"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select("region", "position", "customer_id", "total_orders", "total_revenue")
    )


def rfm_scores(curated: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary scores (1 to 5) from rows dated before ``as_of``.

    A score increases by one for each 20% of customers who rank strictly lower. This is equivalent
    to exceeding the exact quintile boundary, so four cut points per score replace a global
    ranking.
    """
    customers = materialize(
        curated.filter(F.col("order_date") < as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            *build_measures("total_orders", "total_revenue"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days").cast("double"),
        "frequency_score": F.col("total_orders").cast("double"),
        "monetary_score": F.col("total_revenue"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintiles = {f"p{percent}": percent for percent in (20, 40, 60, 80)}
    quintile_rows = exact_percentiles(unpivoted, "score", "merit", quintiles).collect()
    cut_points = {score: points for score, *points in quintile_rows}
    return customers.withColumns(
        {
            score: sum(
                ((metric > cut).cast("int") for cut in cut_points.get(score, ())),
                F.lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def cohort_retention(curated: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Undated rows are excluded. In both windows, a partition has at most one row per calendar month.
    """
    first_month = F.min("active_month").over(Window.partitionBy("customer_id"))
    months_since = F.months_between("active_month", "cohort_month").cast("int")
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        curated.dropna(subset="order_date")
        .groupBy("customer_id", F.trunc("order_date", "month").alias("active_month"))
        .agg(Total.of("revenue").pack().alias("revenue"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            Total.merge("revenue").rounded().alias("total_revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "total_revenue",
        )
    )


def order_timeline(curated: DataFrame) -> DataFrame:
    """Number each customer's orders and add days since the previous order and running revenue.

    An order's date is the earliest date among its lines. Undated rows are excluded.
    """
    orders = (
        curated.dropna(subset="order_date")
        .groupBy("customer_id", "order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            money_sum("revenue").alias("order_revenue"),
        )
    )
    timeline = with_running(
        orders,
        ["customer_id"],
        ["order_date", "order_id"],
        sums={"order_number": F.lit(1), **Total.single("order_revenue")._asdict()},
        previous={"previous_date": F.col("order_date")},
    )
    return timeline.select(
        "customer_id",
        "order_id",
        "order_date",
        "order_number",
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
        "order_revenue",
        Total(*map(F.col, Total._fields)).rounded().alias("running_revenue"),
    )


def revenue_concentration(curated: DataFrame) -> DataFrame:
    """Rank customers by descending revenue, with their cumulative revenue share and ABC tier."""
    customers = materialize(
        curated.groupBy("customer_id").agg(*build_measures("total_revenue"))
    )
    capped_revenue = F.least("total_revenue", F.lit(_MAX_REVENUE)).cast("decimal(28,2)")
    ranked = with_running(
        customers,
        [],
        [F.desc("total_revenue"), "customer_id"],
        sums={"position": F.lit(1), "so_far": capped_revenue},
    ).withColumn("grand_total", customers.agg(F.try_sum(capped_revenue)).scalar())
    cum_sum = F.col("so_far")
    grand_total = F.col("grand_total")
    tier_cases = (
        F.when((cum_sum - capped_revenue) * 100 < grand_total * percent, tier)
        for tier, percent in TIER_THRESHOLDS.items()
    )
    return ranked.select(
        "customer_id",
        "total_revenue",
        "position",
        F.try_divide(cum_sum.cast("double"), grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        F.coalesce(*tier_cases, F.lit(LAST_TIER)).alias("tier"),
    )
