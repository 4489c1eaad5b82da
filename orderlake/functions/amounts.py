"""Column expressions for order line amounts, margin and delivery category.

As on an invoice, each amount is rounded to cents before it is used in the next calculation.
Do not merge or reorder the formulas: doing so changes some results by a cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.money import round_to_cents

# Goods and services tax rate, and the maximum delivery days for the Fast and Medium categories.
GST_RATE = 0.18
FAST_DAYS = 2
MEDIUM_DAYS = 5


def gross_amount(quantity: Column, unit_price: Column) -> Column:
    """Return the line amount before discount and tax."""
    return round_to_cents(quantity * unit_price)


def discount_amount(gross: Column, discount_rate: Column) -> Column:
    """Return the discount amount for a fractional rate. Rates outside 0 to 1 are not clamped."""
    return round_to_cents(gross * discount_rate)


def net_amount(gross: Column, discount_total: Column) -> Column:
    """Return the taxable amount: after discount, before tax."""
    return round_to_cents(gross - discount_total)


def gst(net: Column, rate: float = GST_RATE) -> Column:
    """Return the tax due on the net amount."""
    return round_to_cents(net * rate)


def final_amount(net: Column, tax: Column) -> Column:
    """Return the amount payable, including tax."""
    return round_to_cents(net + tax)


def profit_margin(revenue: Column, gross: Column) -> Column:
    """Return reported revenue as a percentage of the gross amount, or 0 if gross is zero or null.

    Despite the name, this does not account for cost, because the feed has no cost data.
    """
    return F.when(gross != 0, round_to_cents(revenue / gross * 100)).otherwise(0.0)


def delivery_category(
    days: Column, fast_days: int = FAST_DAYS, medium_days: int = MEDIUM_DAYS
) -> Column:
    """Classify ``days`` as ``Fast``, ``Medium`` or ``Slow``. Negatives are fast, nulls are slow."""
    return (
        F.when(days <= fast_days, "Fast")
        .when(days <= medium_days, "Medium")
        .otherwise("Slow")
    )
