from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from orderlake import schema
from orderlake.functions.dates import (
    KNOWN_FORMATS,
    matching_format,
    parse_date,
    utc_date,
)
from tests.builders import evaluate_expression


def test_default_format_accepts_one_or_two_digit_month_and_day(spark):
    date_strings = ["1/2/2022", "01/02/2022", "2/29/2020", "1/1/0001"]
    expected = [date(2022, 1, 2), date(2022, 1, 2), date(2020, 2, 29), date(1, 1, 1)]
    assert evaluate_expression(spark, parse_date("value"), date_strings) == expected


def test_untrimmed_or_invalid_dates_parse_to_null(spark):
    date_strings = [" 1/2/2022", "1/2/2022\n", "001/2/2022", "1/2/22"]
    date_strings += ["13/1/2022", "2/30/2022", "1/1/0000"]
    assert set(
        evaluate_expression(
            spark, parse_date("value", KNOWN_FORMATS), [*date_strings, "", None]
        )
    ) == {None}


def test_fallback_formats_are_opt_in(spark):
    date_strings = ["1/2/2022", "01-02-2022", "2022-01-02"]
    assert evaluate_expression(spark, parse_date("value"), date_strings) == [
        date(2022, 1, 2),
        None,
        None,
    ]
    assert set(
        evaluate_expression(spark, parse_date("value", KNOWN_FORMATS), date_strings)
    ) == {date(2022, 1, 2)}
    assert evaluate_expression(
        spark, matching_format("value", KNOWN_FORMATS), date_strings
    ) == list(KNOWN_FORMATS)


def test_uses_first_matching_format(spark):
    date_expr = parse_date("value", ["M.d.yyyy", "d.M.yyyy"])
    parsed = evaluate_expression(spark, date_expr, ["1.2.2022", "13.2.2022"])
    assert parsed == [date(2022, 1, 2), date(2022, 2, 13)]


def test_rejects_unsupported_format(spark):
    with pytest.raises(ValueError, match="MMM"):
        parse_date("value", ["d MMM yyyy"])


def test_utc_dates_ignore_the_session_time_zone(spark):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 2, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    dates = evaluate_expression(spark, utc_date("value"), timestamps, schema.TIMESTAMP)
    assert dates == [timestamp.date() for timestamp in timestamps]
