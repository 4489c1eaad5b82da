"""Read and write data quality reports as JSON with human-readable keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schema import LONG, struct
from orderlake.sources.zone import WRITE_SUCCESS_MARKER


def label(column: str) -> str:
    """Convert a column name to its display label, e.g. ``rows_read`` to ``Rows Read``."""
    return column.replace("_", " ").title()


def to_report_json(columns: Sequence[str]) -> Column:
    """Serialize ``columns``, in order, as a JSON object keyed by display label."""
    return F.to_json(F.struct(*(F.col(name).alias(label(name)) for name in columns)))


def write_reports(reports: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines files, one line per report."""
    json_lines = reports.select(to_report_json(reports.columns))
    json_lines.write.options(**WRITE_SUCCESS_MARKER).mode("overwrite").text(path)


def write_report(report: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a single file containing a one-row report."""
    write_reports(report.coalesce(1), path)


def read_reports(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read one row per stored report, mapping display labels back to column names."""
    json_schema = struct(**{label(name): LONG for name in columns})
    return spark.read.schema(json_schema).json(path, mode="FAILFAST").toDF(*columns)
