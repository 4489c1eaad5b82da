"""Entry points for running each job and report on a directory of feed tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that write data use a
new scratch lake in the cluster's shared directory; call ``orderlake.plans`` or
``orderlake.streaming`` to write to your own lake.

Each module has a matching ``*_sql`` module with equivalent DuckDB queries for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.enrichment import enrich
from orderlake.schema import SALES_COLUMNS
from orderlake.sources.feed import PROCESSED_ORDERS, RAW_ORDERS


def build_curated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the processed orders with date and amount columns, computed on the fly."""
    return enrich(PROCESSED_ORDERS.read(spark, data_dir))


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw orders without their lineage columns."""
    return RAW_ORDERS.read(spark, data_dir).select(*SALES_COLUMNS)
