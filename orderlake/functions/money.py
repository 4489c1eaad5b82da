"""Rounding, sums and means that are accurate to the cent regardless of partitioning.

Amounts are stored as doubles and interpreted as their shortest decimal representation.
Floating-point addition is order-dependent, which can shift a rounded total by a cent between
runs, so totals are computed over the decimal values instead.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from orderlake.functions import as_column

# Preserves every digit of a double from 0.001 up to 10^18.
_DECIMAL = "decimal(37,19)"

# For amounts below this, a 64-bit sum of cents can take nine trillion rows without overflow.
_SMALL_AMOUNT = 1e4

# Doubles keep cent precision up to the first limit; the second is just below the decimal maximum.
_LARGEST_PLAIN_TOTAL = 1e13
_LARGEST_EXACT_TOTAL = 9.99e17


def round_to_cents(amount: Column) -> Column:
    """Round a double's shortest decimal representation to two places, half away from zero."""
    return F.round(amount, 2)


def as_decimal(amount: Column | str) -> Column:
    """Cast a double to decimal, returning null if it is non-finite or beyond 10^18."""
    return as_column(amount).try_cast(_DECIMAL)


class Total(NamedTuple):
    """An unrounded sum, stored as three independently additive components.

    Nearly all amounts are small and in whole cents. They accumulate in ``cents``, an integer, which
    sums three times as fast as a decimal. Only the others are cast to decimal and go into ``rest``.

    ``rough`` is the full sum as a double. It is a fallback for values a decimal can't represent, so
    an infinite or out-of-range amount shows in the total instead of being lost or failing the job.
    """

    cents: Column
    rest: Column
    rough: Column

    @classmethod
    def single(cls, amount: Column | str) -> Total:
        """Build a total from a single row's ``amount``."""
        amount = as_column(amount).cast("double")
        cents = F.rint(amount * 100)
        fits_cents = (F.abs(amount) < _SMALL_AMOUNT) & (cents / 100 == amount)
        int_cents = F.when(fits_cents, cents.cast("long")).otherwise(0)
        return cls(int_cents, F.when(~fits_cents, as_decimal(amount)), amount)

    @classmethod
    def of(cls, amount: Column | str) -> Total:
        """Aggregate function: sum ``amount`` over a group."""
        return cls.single(amount)._summed()

    @classmethod
    def merge(cls, packed_col: str, window: WindowSpec | None = None) -> Total:
        """Aggregate function: sum a column of packed totals over a group or over ``window``."""
        sums = cls(*(F.col(f"{packed_col}.{part}") for part in cls._fields))._summed()
        return cls(*(part.over(window) for part in sums)) if window else sums

    @classmethod
    def from_decimal(cls, exact: Column, approx: Column) -> Total:
        """Wrap a value derived from other totals, computed as both a decimal and a double."""
        return cls(F.lit(0), exact, approx)

    def pack(self) -> Column:
        """Pack the total into a struct column that can be merged later without rounding twice."""
        return F.struct(*(part.alias(name) for name, part in self._asdict().items()))

    def exact(self) -> Column:
        """Return the total as a decimal, excluding amounts that a decimal can't represent."""
        cents_total = (self.cents * Decimal("0.01")).cast("decimal(19,2)")
        return cents_total + F.coalesce(as_decimal(self.rest), F.lit(0))

    def rounded(self) -> Column:
        """Return the total as a double rounded to cents, half away from zero; null if no rows."""
        magnitude = F.abs(self.rough)
        return (
            F.when(
                F.isnull(self.rest) & (magnitude < _LARGEST_PLAIN_TOTAL),
                self.cents / 100,
            )
            .when(
                magnitude < _LARGEST_EXACT_TOTAL,
                F.round(self.exact(), 2).cast("double"),
            )
            .otherwise(self.rough)
        )

    def unrounded(self) -> Column:
        """Return the double nearest to the total."""
        return self._either(self.exact(), self.rough)

    def mean(self, count: Column, places: int = 2) -> Column:
        """Divide the total by ``count`` and round half away from zero; null if no rows."""
        exact, approx = (
            F.try_divide(total, count) for total in (self.exact(), self.rough)
        )
        return self._either(F.round(exact, places), F.round(approx, places))

    def _summed(self) -> Total:
        return Total(F.sum(self.cents), F.try_sum(self.rest), F.sum(self.rough))

    def _either(self, exact: Column, approx: Column) -> Column:
        in_range = F.abs(self.rough) < _LARGEST_EXACT_TOTAL
        return F.when(in_range, exact.cast("double")).otherwise(approx)


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum rounded to cents; 0 if no rows."""
    return F.coalesce(Total.of(amount).rounded(), F.lit(0.0))


def rounded_mean(value: Column | str) -> Column:
    """Aggregate function: return the exact mean rounded to two places; null if no rows."""
    return Total.of(value).mean(F.count(value))
