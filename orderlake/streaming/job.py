"""Shared streaming utilities for query startup, state store configuration and batch writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake.functions import fingerprint
from orderlake.session import scoped_settings
from orderlake.sources.lake import Lake
from orderlake.sources.workspace import materialize_scope

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Applied unless overridden in the session. Spark's default provider keeps all state on the heap.
STATE_STORE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job that resumes from its checkpoint in the lake on restart."""

    lake: Lake
    name: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger of ``interval``."""
        return self._launch(self.writer.trigger(processingTime=interval))

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query and return the stored result."""
        query = self._launch(self.writer.trigger(availableNow=True))
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        spark = self.lake.spark
        settings = {
            name: spark.conf.get(name, value)
            for name, value in STATE_STORE_CONFIG.items()
        }
        with scoped_settings(spark, settings):
            return writer.start(
                checkpointLocation=self.lake.path("checkpoints", self.name)
            )


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each micro-batch of new or updated rows to ``handler``, which must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Streaming disables adaptive query execution, but batch logic needs it to handle key skew.
        spark = batch_df.sparkSession
        with scoped_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
            with materialize_scope(spark):
                handler(batch_df, batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting the first occurrence of each row.

    The state store holds a 32-byte fingerprint per row instead of its values. Unlike batch
    deduplication, streaming deduplication shuffles every duplicate, so each task first drops
    duplicates locally. Otherwise, a heavily repeated row would overload one state partition.
    """

    @F.pandas_udf("boolean")
    def is_first_in_chunk(digests: pd.Series) -> pd.Series:
        return ~digests.duplicated()

    return (
        stream.withColumn("_digest", fingerprint(stream.schema))
        .filter(is_first_in_chunk.asNondeterministic()("_digest"))
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
