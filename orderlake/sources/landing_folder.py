"""Read a landing directory into DataFrames: a file listing and chunked file contents."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.operators.combine import union_tables
from orderlake.schema import BINARY, struct
from orderlake.session import shuffle_partitions
from orderlake.sources import object_store
from orderlake.sources.files import Location
from orderlake.sources.workspace import materialize

# Opening a file costs about as much as reading this many bytes.
_OPEN_COST = 256 * 1024
_TASK_BYTES = 128 * 1024**2


@dataclass(frozen=True)
class LandingFolder:
    """A landing directory: a single bucket, or one subdirectory per bucket if ``of_buckets``.

    All files are included, regardless of name or size. Listing and reading run on the executors.
    """

    spark: SparkSession
    path: str
    of_buckets: bool = False
    piece_bytes: int = 16 * 1024**2
    folders_per_task: int = 1_000

    def listing(self) -> DataFrame:
        """List files recursively as upload records with ``length`` and ``path`` but no content.

        The ``upload_id`` is a hash of the path, length and modification time, so it changes when
        the file is overwritten.
        """
        levels = []
        pending_dirs = self.spark.range(1).select(F.lit("").alias("path"))
        list_folders = partial(
            object_store.list_folders, self._uri, self.folders_per_task
        )
        while count := pending_dirs.count():
            num_tasks = (
                min(count, shuffle_partitions(self.spark))
                + count // self.folders_per_task
            )
            entries = pending_dirs.repartition(num_tasks).mapInArrow(
                list_folders, from_arrow_schema(object_store.ENTRIES)
            )
            levels.append(materialize(entries))
            pending_dirs = levels[-1].filter("is_folder")

        parts = F.split("path", "/", 2)
        in_bucket = F.lit(self.of_buckets) & (F.size(parts) == 2)
        digest = F.sha2(F.concat_ws(" ", "length", "modified_ns", "path"), 256)
        files = union_tables(*levels).filter("NOT is_folder")
        return files.select(
            F.conv(digest.substr(1, 16), 16, -10).cast("long").alias("upload_id"),
            F.when(in_bucket, parts[0]).otherwise(self.path).alias("bucket"),
            F.when(in_bucket, F.get(parts, 1))
            .otherwise(F.col("path"))
            .alias("object_key"),
            F.timestamp_micros(F.expr("modified_ns DIV 1000")).alias("uploaded_at"),
            "length",
            "path",
        )

    def pieces(self, files: DataFrame) -> DataFrame:
        """Read ``files`` into one row per chunk, with its index (``piece``) and ``content``.

        Each chunk starts with its file's header. The content is null if the read failed.
        """
        last_index = F.greatest(
            F.ceil(F.col("length") / self.piece_bytes) - 1, F.lit(0)
        )
        chunks = files.withColumn("piece", F.explode(F.sequence(F.lit(0), last_index)))
        cost_bytes = files.agg(F.sum(F.col("length") + _OPEN_COST)).first()[0] or 1
        return chunks.repartition(math.ceil(cost_bytes / _TASK_BYTES)).mapInArrow(
            partial(object_store.read_pieces, self._uri, self.piece_bytes),
            struct(chunks.schema, content=BINARY),
        )

    @property
    def _uri(self) -> str:
        return Location(self.spark, self.path).qualified()
