"""Register zones as catalog tables and query them with Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions import quoted
from orderlake.sources.files import Location
from orderlake.sources.zone import Zone


def create_database(spark: SparkSession, database: str, path: str) -> None:
    """Create the database at ``path`` if it does not already exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {_location_clause(spark, path)}"
    )


def register_table(zone: Zone, database: str, table: str) -> None:
    """Register a zone as an external table with its current schema and partitions.

    An existing external table is replaced. A managed table of the same name raises
    ``ValueError``, because dropping it would delete its data.
    """
    spark = zone.spark
    name = table_name(database, table)
    schema_ddl = zone.stored_schema().toDDL()
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    partitioning = (
        f"PARTITIONED BY ({', '.join(zone.partition_by)})" if zone.partition_by else ""
    )
    location = _location_clause(spark, zone.path)
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING parquet {partitioning} {location}"
    )
    if zone.partition_by:
        spark.catalog.recoverPartitions(name)


def table_name(database: str, table: str) -> str:
    """Return the database-qualified table name, quoted for SQL."""
    return f"{quoted(database)}.{quoted(table)}"


def run_sql_in_database(
    spark: SparkSession,
    database: str,
    query: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run ``query`` with ``database`` as the current database, binding ``:name`` parameters."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(quoted(database))
    try:
        return spark.sql(query, args=dict(parameters or {}))
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped = (
        Location(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped}'"
