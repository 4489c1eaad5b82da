"""Transform processed rows into curated rows. Every row is kept, and extra columns pass through."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import amounts
from orderlake.functions.dates import EXPECTED_FORMAT, KNOWN_FORMATS, parse_date


@dataclass(frozen=True)
class Terms:
    """Date formats, tax rate and delivery thresholds used to curate orders."""

    date_formats: tuple[str, ...] = (EXPECTED_FORMAT,)
    tax_rate: float = amounts.GST_RATE
    fast_days: int = amounts.FAST_DAYS
    medium_days: int = amounts.MEDIUM_DAYS


DEFAULT_TERMS = Terms()
FALLBACK_TERMS = Terms(date_formats=KNOWN_FORMATS)


def with_amounts(orders: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Add the invoice amounts, profit margin and delivery category."""
    gross = F.col("gross_amount")
    net = F.col("net_amount")
    days = F.col("delivery_days")
    derived_cols = {
        "gross_amount": amounts.gross_amount(F.col("quantity"), F.col("unit_price")),
        "discount_amount": amounts.discount_amount(gross, F.col("discount")),
        "net_amount": amounts.net_amount(gross, F.col("discount_amount")),
        "gst": amounts.gst(net, terms.tax_rate),
        "final_amount": amounts.final_amount(net, F.col("gst")),
        "profit_margin": amounts.profit_margin(F.col("revenue"), gross),
        "delivery_category": amounts.delivery_category(
            days, terms.fast_days, terms.medium_days
        ),
    }
    for name, value in derived_cols.items():
        orders = orders.withColumn(name, value)
    return orders


def with_date_columns(orders: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Parse ``order_date`` in place and add ``year`` and ``month``.

    Rows with an unparseable date are kept, with null in all three columns.
    """
    parsed = orders.withColumn(
        "order_date", parse_date("order_date", terms.date_formats)
    )
    return parsed.withColumns(
        {"year": F.year("order_date"), "month": F.month("order_date")}
    )


def enrich(orders: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Add the curated amount and date columns. Spark prunes any that a query doesn't use."""
    return with_date_columns(with_amounts(orders, terms), terms)
