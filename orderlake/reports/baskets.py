"""Market basket analysis of product categories."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import join_lookup
from orderlake.sources.workspace import materialize


def frequent_category_sets(
    curated: DataFrame, min_orders: int = 5, min_support: float = 0.001
) -> DataFrame:
    """Find itemsets of two or more categories that meet both ``min_orders`` and ``min_support``.

    ``lift`` is the ratio of an itemset's observed support to the support expected if its categories
    were bought independently. FP-growth mines the itemsets without enumerating basket subsets.
    """
    order_items = materialize(curated.select("order_id", "product_category").distinct())
    order_count = max(order_items.select("order_id").distinct().count(), 1)
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * order_count))
    frequent_items = materialize(
        order_items.groupBy("product_category").count().filter(f"count >= {min_count}")
    )
    # Only frequent categories can be in a frequent itemset. Few qualify, so baskets stay small.
    baskets = materialize(
        join_lookup(order_items, frequent_items, ["product_category"], "left_semi")
        .groupBy("order_id")
        .agg(F.collect_list("product_category").alias("items"))
        .filter(F.size("items") > 1)
    )
    exploded = _mine_frequent_itemsets(baskets, min_count).withColumn(
        "product_category", F.explode("items")
    )
    support = F.col("total_orders") / order_count
    return (
        exploded.join(frequent_items, "product_category")
        .groupBy(
            F.sort_array("items").alias("categories"),
            F.col("freq").alias("total_orders"),
        )
        .agg(F.product(F.col("count") / order_count).alias("by_chance"))
        .withColumns({"support": support, "lift": support / F.col("by_chance")})
        .drop("by_chance")
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    # FP-growth converts minSupport back to a count; subtract 0.5 to avoid a rounding error.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(baskets.count(), min_count))
    return fp_growth.fit(baskets).freqItemsets.filter(
        f"size(items) > 1 AND freq >= {min_count}"
    )
