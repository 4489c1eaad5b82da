"""Run every registered query on sample data mixed with edge cases, and on extreme inputs."""

from __future__ import annotations

from pathlib import Path

import pytest

from orderlake.cli import QUERIES
from orderlake.queries import customers, estimates, sales
from orderlake.sources.feed import (
    LANDING_FILES,
    PROCESSED_ORDERS,
    RAW_ORDERS,
    UPLOAD_EVENTS,
)
from tests import odd_rows, random_rows
from tests.builders import append_parquet_file, read_table_rows
from tests.compare import assert_matches_sql, get_reference_sql

EDGE_CASE_ROWS = {
    PROCESSED_ORDERS: odd_rows.PROCESSED,
    RAW_ORDERS: odd_rows.RAW,
    LANDING_FILES: odd_rows.UPLOADS,
    UPLOAD_EVENTS: odd_rows.EVENTS,
}
RANDOM_ROWS = {
    PROCESSED_ORDERS: random_rows.PROCESSED,
    RAW_ORDERS: random_rows.RAW,
    LANDING_FILES: random_rows.UPLOADS,
    UPLOAD_EVENTS: random_rows.EVENTS,
}

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# Together, these queries cover every calculation on monetary amounts.
ARITHMETIC_QUERIES = [
    *(
        name
        for module in (sales, customers, estimates)
        for name in QUERIES
        if hasattr(module, name)
    ),
    *("revenue_mismatches", "price_outliers"),
    *("adhoc_sql", "monthly_growth", "stream_sales_summary"),
]


@pytest.fixture(scope="module")
def mixed_feed(tmp_path_factory: pytest.TempPathFactory, data_root: Path) -> str:
    feed_dir = tmp_path_factory.mktemp("mixed")
    for table, rows in EDGE_CASE_ROWS.items():
        append_parquet_file(
            feed_dir, table, read_table_rows(data_root / "sf0.001", table)
        )
        append_parquet_file(feed_dir, table, rows + RANDOM_ROWS[table])
    return str(feed_dir)


@pytest.fixture(scope="module")
def empty_feed(tmp_path_factory: pytest.TempPathFactory) -> str:
    feed_dir = tmp_path_factory.mktemp("empty")
    for table in EDGE_CASE_ROWS:
        append_parquet_file(feed_dir, table, [])
    return str(feed_dir)


@pytest.fixture(scope="module")
def wild_feed(tmp_path_factory: pytest.TempPathFactory) -> str:
    feed_dir = tmp_path_factory.mktemp("wild")
    for table, rows in EDGE_CASE_ROWS.items():
        append_parquet_file(
            feed_dir,
            table,
            odd_rows.EXTREME_VALUE_ROWS if "orders" in table.name else rows,
        )
    return str(feed_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, mixed_feed, name):
    assert_matches_sql(
        QUERIES[name](spark, mixed_feed), get_reference_sql(name), mixed_feed
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_feed, name):
    result_df = QUERIES[name](spark, empty_feed)
    if get_reference_sql(name):
        assert_matches_sql(result_df, get_reference_sql(name), empty_feed)
    else:
        assert len(result_df.collect()) == (name == "approx_distinct_rollup")


@pytest.mark.parametrize("name", ARITHMETIC_QUERIES)
def test_query_handles_infinite_and_extreme_amounts(spark, wild_feed, name):
    QUERIES[name](spark, wild_feed).collect()
