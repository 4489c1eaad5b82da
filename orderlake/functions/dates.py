"""Strict date parsing and calendar arithmetic independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions import as_column

# The format expected from upstream sources, plus the others that can be parsed unambiguously.
EXPECTED_FORMAT = "M/d/yyyy"
ISO_FORMAT = "yyyy-MM-dd"
KNOWN_FORMATS = (EXPECTED_FORMAT, "MM-dd-yyyy", ISO_FORMAT)

# Regex for each supported date format field.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}

_SECONDS_PER_DAY = 86_400


def _format_to_regex(date_format: str) -> str:
    """Build an anchored regex that matches strings in ``date_format``."""
    parts = re.findall("[A-Za-z]+|[^A-Za-z]", date_format)
    if unknown := [
        part for part in parts if part.isalpha() and part not in _FIELD_PATTERNS
    ]:
        raise ValueError(
            f"Unsupported field {unknown[0]!r} in date format {date_format!r}"
        )
    return (
        r"\A"
        + "".join(_FIELD_PATTERNS.get(part) or re.escape(part) for part in parts)
        + r"\z"
    )


def parse_date_strict(text: Column | str, date_format: str) -> Column:
    """Parse ``text`` in exactly this format, returning null for a mismatch or an invalid date.

    A regex check runs first because Spark's parser accepts signs and extra digits, and incurs
    the cost of an exception for every value it rejects.
    """
    text = as_column(text)
    return F.when(
        text.rlike(_format_to_regex(date_format)), F.try_to_date(text, date_format)
    )


def parse_date(
    text: Column | str, formats: Sequence[str] = (EXPECTED_FORMAT,)
) -> Column:
    """Parse ``text`` with the first of ``formats`` that matches, or return null."""
    return F.coalesce(
        *(parse_date_strict(text, date_format) for date_format in formats)
    )


def matching_format(text: Column | str, formats: Sequence[str]) -> Column:
    """Return the first of ``formats`` that parses ``text``, or null if none does."""
    return F.coalesce(
        *(F.when(parse_date_strict(text, fmt).isNotNull(), fmt) for fmt in formats)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def in_utc_month(timestamp: Column | str, month_start: date) -> Column:
    """Build a pushdown-friendly range predicate for the UTC month beginning at ``month_start``."""
    start = datetime(month_start.year, month_start.month, 1, tzinfo=UTC)
    end = (start + timedelta(days=31)).replace(day=1)
    return (as_column(timestamp) >= start) & (as_column(timestamp) < end)


def month_number(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return as_column(year) * 12 + as_column(month) - 1


def year_and_month(month_index: int) -> tuple[int, int]:
    """Convert a ``month_number`` value back to ``(year, month)``."""
    return month_index // 12, month_index % 12 + 1
