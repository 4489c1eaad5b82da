"""Compare a DataFrame with the result of a DuckDB SQL query over the same tables."""

from __future__ import annotations

import math
from datetime import datetime
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.cli import QUERIES

TABLES = ("raw_orders", "processed_orders", "landing_files", "upload_events")

# Ratios and regression statistics allow floating-point error. All other numbers must match exactly.
_APPROX_COLUMN_SUFFIXES = (
    "share",
    "growth",
    "slope",
    "intercept",
    "correlation",
    "lift",
)


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for the query ``name``, or None if it has none."""
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the feed tables loaded."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE TABLE {table} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the query's columns, types and rows, ignoring row order."""
    with connect(data_dir) as connection:
        assert_tables_equal(result.toArrow(), connection.sql(sql).to_arrow_table())


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    exact = [
        name
        for name in actual.column_names
        if not name.endswith(_APPROX_COLUMN_SUFFIXES)
    ]
    approx = [name for name in actual.column_names if name not in exact]
    for left, right in zip(
        _sorted_rows(actual, exact), _sorted_rows(expected, exact), strict=True
    ):
        assert [left[name] for name in exact] == [right[name] for name in exact], (
            left,
            right,
        )
        assert all(_close(left[name], right[name]) for name in approx), (left, right)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table, sort_by: list[str]) -> list[dict]:
    rows = [
        {name: _strip_timezone(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]
    return sorted(rows, key=lambda row: repr([row[name] for name in sort_by]))


def _strip_timezone(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
