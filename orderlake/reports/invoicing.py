"""Invoice, tax and discount reports, aggregated from rounded order line amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.amounts import delivery_category
from orderlake.functions.money import Total
from orderlake.operators.enrichment import DEFAULT_TERMS, Terms
from orderlake.operators.summary import INVOICE_MEASURES, build_measures

# Inclusive upper bound of each valid discount band.
DISCOUNT_BANDS = {"none": 0.0, "low": 0.1, "medium": 0.25, "high": 1.0}


def order_totals(curated: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Build one invoice per order with its amounts, categories and slowest line's delivery time."""
    speed = delivery_category(
        F.col("delivery_days"), terms.fast_days, terms.medium_days
    )
    return (
        curated.groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sort_array(F.collect_set("product_category")).alias("categories"),
            *build_measures(*INVOICE_MEASURES),
            F.max("delivery_days").alias("delivery_days"),
        )
        .withColumn("delivery_category", speed)
    )


def tax_statement(curated: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Compute taxable sales and tax per quarter and region.

    ``total_gst`` is the sum of line-level tax, ``gst_on_total`` is the tax on the quarter's total
    net sales, and ``rounding_difference`` is ``total_gst - gst_on_total``.
    """
    net_sales = Total.of("net_amount")
    tax_charged = Total.of("gst")
    exact_tax_due = F.round(net_sales.exact() * Decimal(str(terms.tax_rate)), 2)
    tax_due = Total.from_decimal(exact_tax_due, net_sales.rough * terms.tax_rate)
    difference = Total.from_decimal(
        tax_charged.exact() - exact_tax_due, tax_charged.rough - tax_due.rough
    )
    return curated.groupBy(
        "year", F.quarter("order_date").alias("quarter"), "region"
    ).agg(
        net_sales.rounded().alias("net_sales"),
        tax_charged.rounded().alias("total_gst"),
        *build_measures("final_sales"),
        tax_due.rounded().alias("gst_on_total"),
        difference.rounded().alias("rounding_difference"),
    )


def discount_bands(curated: DataFrame) -> DataFrame:
    """Compute discount cost and average line quantity per category and discount band."""
    discount = F.col("discount")
    band = F.when(discount < 0, "invalid")
    for name, upper_bound in DISCOUNT_BANDS.items():
        band = band.when(discount <= upper_bound, name)
    return (
        curated.groupBy("product_category", band.otherwise("invalid").alias("band"))
        .agg(
            F.count("*").alias("row_count"),
            (F.sum("quantity") / F.count("*")).alias("average_quantity"),
            *build_measures("gross_sales", "total_discount", "net_sales"),
        )
        .withColumn("effective_discount", F.try_divide("total_discount", "gross_sales"))
    )
