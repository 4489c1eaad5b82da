"""Data lake layout: the zones that jobs write under a common root."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake import schema
from orderlake.sources import catalog
from orderlake.sources.files import join
from orderlake.sources.keyed_zone import DEFAULT_BUCKETS, ONE_BUCKET, Buckets, KeyedZone
from orderlake.sources.workspace import new_temp_path
from orderlake.sources.zone import Zone

CURATED_TABLE = "curated_orders"
SUMMARY_TABLE = "sales_summary"


@dataclass(frozen=True)
class Lake:
    """A data lake rooted on any file system that Spark can write to, and its catalog database.

    Data moves from ``raw`` (accepted files) through ``processed`` (cleaned rows) and ``curated``
    (rows enriched with dates and amounts) to ``aggregated`` (the sales summary).
    """

    spark: SparkSession
    root: str
    database: str = "orderlake"

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Self:
        """Return a scratch lake in the cluster's shared directory, with its own database."""
        return cls(
            spark, new_temp_path(spark, purpose), f"orderlake_{uuid.uuid4().hex}"
        )

    @property
    def raw(self) -> KeyedZone:
        zone_schema = schema.struct(schema.UPLOADS, raw_key=schema.STRING)
        return self.keyed_zone("raw", zone_schema, ["raw_key"])

    @property
    def processed(self) -> Zone:
        return self.zone("processed", schema.SALES)

    @property
    def curated(self) -> Zone:
        return self.zone("curated", schema.CURATED, schema.MONTH_COLUMNS)

    @property
    def aggregated(self) -> Zone:
        return replace(
            self.zone("aggregated", schema.SUMMARY), order_by=schema.SUMMARY_ORDER
        )

    @property
    def report_path(self) -> str:
        return self.path("reports", "quality")

    def without_lineage(self, processed: DataFrame) -> DataFrame:
        """Drop the lineage columns added by the processed zone."""
        return processed.drop(*self.processed.schema.names[len(schema.SALES) :])

    def path(self, *parts: str) -> str:
        return join(self.root, *parts)

    def zone(
        self, name: str, zone_schema: StructType, partition_by: Sequence[str] = ()
    ) -> Zone:
        return Zone(self.spark, self.path(name), zone_schema, tuple(partition_by))

    def keyed_zone(
        self,
        name: str,
        zone_schema: StructType,
        key: Sequence[str],
        buckets: Buckets = ONE_BUCKET,
    ) -> KeyedZone:
        return KeyedZone(
            self.spark, self.path(name), zone_schema, key=tuple(key), buckets=buckets
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the zone ``name`` with ``df`` and read it back."""
        zone = self.zone(name, df.schema)
        zone.replace(df)
        return zone.read()

    def register(self, zone: Zone, table: str) -> None:
        """Register ``zone`` as an external table in this lake's database."""
        catalog.create_database(self.spark, self.database, self.path("tables"))
        catalog.register_table(zone, self.database, table)

    def is_registered(self, table: str) -> bool:
        return self.spark.catalog.tableExists(catalog.table_name(self.database, table))

    def sql(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run SQL against the registered tables, ``curated_orders`` and ``sales_summary``."""
        return catalog.run_sql_in_database(self.spark, self.database, query, parameters)


@dataclass(frozen=True)
class IncrementalLake(Lake):
    """A lake whose layout is optimized for incremental loads.

    The processed zone is bucketed by order ID and records the load that wrote each row, and the
    summary is partitioned by month.
    """

    order_buckets: Buckets = DEFAULT_BUCKETS

    @property
    def processed(self) -> KeyedZone:
        zone_schema = schema.struct(
            schema.RAW_ORDERS, load_id=schema.STRING, load_action=schema.STRING
        )
        return self.keyed_zone(
            "processed", zone_schema, ["order_id"], self.order_buckets
        )

    @property
    def aggregated(self) -> Zone:
        return replace(super().aggregated, partition_by=schema.MONTH_COLUMNS)


def open_lake(spark: SparkSession, root: str, database: str = Lake.database) -> Lake:
    """Open the lake at ``root``, detecting its layout. A new lake is not incremental."""
    lake = Lake(spark, root, database)
    buckets = Buckets.stored_in(lake.processed)
    return IncrementalLake(spark, root, database, buckets) if buckets else lake
