"""Recommend categories based on customers with the same preferred category.

Customers are grouped into cohorts by their most purchased category (``taste``). A category's score
is its number of buyers in the cohort plus a global popularity prior, which dominates in small
cohorts. The cost is linear in the number of purchases: categories are never paired within a
customer, and no customer is scored against the whole catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import join_lookup
from orderlake.operators.running import with_running
from orderlake.sources.workspace import materialize

# Weight of the global popularity prior, as an equivalent number of cohort customers.
_PRIOR_CUSTOMERS = 100


def recommend_categories(curated: DataFrame, cutoff: date, top_k: int = 3) -> DataFrame:
    """Return the ``top_k`` unpurchased categories for each customer seen before ``cutoff``."""
    purchase_keys = ["customer_id", "product_category"]
    purchases = materialize(
        curated.filter(F.col("order_date") < cutoff).groupBy(*purchase_keys).count()
    )
    popularity = purchases.groupBy("product_category").agg(F.count("*").alias("buyers"))

    # Break ties in favour of the less popular category, which says more about the customer.
    preference = F.struct(-F.col("count"), "buyers", "product_category")
    customers = materialize(
        join_lookup(purchases, popularity, ["product_category"])
        .groupBy("customer_id")
        .agg(
            F.min_by("product_category", preference).alias("taste"),
            F.count("*").alias("owned"),
        )
    )

    # Look up enough ranks to leave top_k candidates after excluding purchased categories.
    ranks = F.sequence(F.lit(1), F.col("owned") + top_k)
    ranking_keys = F.array(F.array("taste"), F.array())
    customer_ranks = customers.withColumn("rank", F.explode(ranks)).withColumn(
        "chart", F.explode(ranking_keys)
    )
    candidates = (
        join_lookup(
            customer_ranks,
            _rank_categories(purchases, popularity, customers),
            ["chart", "rank"],
        )
        .groupBy(*purchase_keys)
        .agg(F.max("score").alias("score"))
        .join(purchases, purchase_keys, "left_anti")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_category"
    )
    return candidates.select(
        "customer_id",
        F.row_number().over(rank_window).alias("position"),
        "product_category",
    ).filter(F.col("position") <= top_k)


def _rank_categories(
    purchases: DataFrame, popularity: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each category's ``score`` and ``rank`` per ranking, keyed by ``chart``.

    The ``[taste]`` ranking holds the categories purchased by that cohort. The global ``[]`` ranking
    scores all categories by prior alone, as the fallback for those missing from a cohort's ranking.
    """
    buyer_share = F.col("buyers") / customers.agg(F.count("*")).scalar()
    priors = popularity.select(
        "product_category", (buyer_share * _PRIOR_CUSTOMERS).alias("prior")
    )
    cohort_scores = (
        purchases.join(customers, "customer_id")
        .groupBy("taste", "product_category")
        .agg(F.count("*").alias("peers"))
        .join(priors, "product_category")
        .select(
            F.array("taste").alias("chart"),
            "product_category",
            (F.col("peers") + F.col("prior")).alias("score"),
        )
    )
    scores = cohort_scores.union(priors.select(F.array(), "product_category", "prior"))
    order_by = [F.desc("score"), "product_category"]
    return with_running(scores, ["chart"], order_by, sums={"rank": F.lit(1)})
