"""The four tables of the order feed, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from orderlake import schema
from orderlake.schema import require_columns
from orderlake.sources.files import join

# Approximate input limit per micro-batch, which keeps retries cheap when processing a backlog.
DEFAULT_BATCH_BYTES = 16 * 1024**3


@dataclass(frozen=True)
class FeedTable:
    """A feed table and its declared schema."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the declared columns, raising on a missing column rather than filling in nulls."""
        df = self.read_as_stored(spark, data_dir)
        require_columns(df, self.schema.names)
        return df.select(*self.schema.names)

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all columns present in the Parquet files."""
        return spark.read.parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = DEFAULT_BATCH_BYTES
    ) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        # The file source needs a directory or glob; a glob lets it match a single file too.
        pattern = join(data_dir, f"{{{self.name}.parquet}}")
        return file_stream(spark, self.schema, batch_bytes).parquet(pattern)


def file_stream(
    spark: SparkSession, file_schema: StructType, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark skips those a week behind."""
    return spark.readStream.schema(file_schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


LANDING_FILES = FeedTable("landing_files", schema.UPLOADS)
UPLOAD_EVENTS = FeedTable("upload_events", schema.UPLOAD_EVENTS)
RAW_ORDERS = FeedTable("raw_orders", schema.RAW_ORDERS)
PROCESSED_ORDERS = FeedTable("processed_orders", schema.SALES)
