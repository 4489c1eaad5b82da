"""A zone is a directory of Snappy-compressed Parquet files with a declared schema and layout."""

from __future__ import annotations

import dataclasses
import json
import logging
import secrets
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions import quoted
from orderlake.schema import LONG, struct
from orderlake.session import scoped_settings
from orderlake.sources.files import Location, TemporaryFolder, join

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
WRITE_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Marker file for an in-progress partition swap. Records the staging directory with the new data.
_PENDING_MARKER = "_PENDING"

# Lock file that records which job is running a multi-step update on the zone.
_HELD_MARKER = "_HELD"

# Marker file in a staging directory: the old data is deleted and staged files can be moved in.
_MOVING_MARKER = "_MOVING"

# Moving a staged partition costs one Spark job, so smaller partitions are copied in a single job.
MOVE_BYTES = 1024**2

# Read one file per task so that a copy preserves the source's file layout.
_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}

# Write tasks sort their rows, which takes about ten times their Parquet size in memory.
_SORTABLE_BYTES = 32 * 1024**2

# The partition column values that identify one partition.
Partition = Sequence[int | None]


class IncompleteZoneError(RuntimeError):
    """Raised when a zone is missing or a write to it did not complete."""


@dataclass(frozen=True)
class Zone:
    """Reads and writes one zone. Every write returns the number of rows written."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    holder: str = ""

    def completed_at(self) -> int | None:
        """Return the time the zone was last marked complete, or None if it is incomplete."""
        if self._file(_PENDING_MARKER).read_text() or self._other_holder():
            return None
        return self._file(SUCCESS_MARKER).modified_at()

    def create(self) -> None:
        """Create an empty zone if its directory does not exist."""
        if not Location(self.spark, self.path).exists():
            self._file(SUCCESS_MARKER).write_text("")

    def read(self) -> DataFrame:
        """Read with the declared schema, even if the zone is empty or has only null partitions."""
        return self._scan(self.schema).select(*map(quoted, self.schema.names))

    def read_as_stored(self) -> DataFrame:
        """Read the declared columns followed by any extra ones, using the types in the files."""
        schema = self.stored_schema()
        return self._scan(schema).select(*map(quoted, schema.names))

    def stored_schema(self) -> StructType:
        """Return the declared schema merged with the file schema, whose types take precedence."""
        self._require_complete()
        if self._folder_columns and not Location(self.spark, self.path).last_child(
            "*=*"
        ):
            return self.schema
        try:
            inferred = self.spark.read.parquet(self.path).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.schema
        data_fields = (
            field for field in inferred if field.name not in self._folder_columns
        )
        return struct(
            self.schema, **{field.name: field.dataType for field in data_fields}
        )

    def replace(self, rows: DataFrame, *, arranged: bool = False) -> int:
        """Overwrite the entire zone."""
        return self._write(rows, arranged)

    def append(self, rows: DataFrame, *, arranged: bool = False) -> int:
        """Append ``rows`` without modifying existing files."""
        return self._write(rows, arranged, mode="append")

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[Partition] = (),
        *,
        arranged: bool = False,
    ) -> int:
        """Overwrite the partitions present in ``rows`` and truncate any others in ``partitions``.

        Plain Parquet can't swap directories atomically, so the rows, which may be read from the
        zone itself, are first written to a staging directory. If the job fails, the zone is either
        unchanged or unreadable until ``recover`` completes the swap.
        """
        if not self._folder_columns:
            raise ValueError(f"{self.path} is not partitioned")
        self._require_complete()
        rows = rows if arranged else self.arrange(rows)
        staging = TemporaryFolder(self.spark, f"{self.path.rstrip('/')}.staging")
        try:
            with self._sortable_scans():
                row_count = write_parquet(rows, staging.path, self._folder_columns)
        except Exception:
            staging.remove()
            raise
        partitions_to_truncate = [
            partition
            for partition in partitions
            if not Location(
                self.spark, join(staging.path, self._folder(partition))
            ).exists()
        ]
        swap = {
            "staging": staging.path if row_count else None,
            "emptied": partitions_to_truncate,
        }
        self._file(_PENDING_MARKER).write_text(json.dumps(swap))
        self._swap_in(**swap)
        self._file(_PENDING_MARKER).write_text("")
        staging.remove()
        return row_count

    def recover(self) -> None:
        """Complete a partition swap that was interrupted after its data was staged.

        The staging directory is logged but not deleted, as a run only deletes what it created.
        """
        if pending := self._file(_PENDING_MARKER).read_text():
            swap = json.loads(pending)
            self._swap_in(**swap)
            self._file(_PENDING_MARKER).write_text("")
            log.warning(
                "Recovered %s; the copy in %s can go", self.path, swap["staging"]
            )

    @contextmanager
    def held_for(self, job: str) -> Iterator[Self]:
        """Yield the zone locked for ``job``. On failure, it stays locked until the job is rerun."""
        locked_zone = dataclasses.replace(self, holder=job)
        locked_zone.recover()
        locked_zone._require_complete()
        self._file(_HELD_MARKER).write_text(job)
        yield locked_zone
        self._file(_HELD_MARKER).write_text("")

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Sort or rebalance ``rows`` for the zone. Writes do this unless ``arranged`` is set.

        Rows are colocated by partition; otherwise every task would write a file to every partition.
        Unlike ``repartition``, rebalancing splits a skewed partition across multiple tasks.
        """
        if self.order_by:
            return rows.orderBy(*self.order_by)
        return (
            rows.hint("rebalance", *self._folder_columns)
            if self._folder_columns
            else rows
        )

    @property
    def _folder_columns(self) -> tuple[str, ...]:
        return self.partition_by

    def _write(
        self,
        rows: DataFrame,
        arranged: bool,
        mode: str = "overwrite",
        dynamic: bool = False,
    ) -> int:
        rows = rows if arranged else self.arrange(rows)
        return write_parquet(
            rows, self.path, self._folder_columns, mode=mode, dynamic=dynamic
        )

    def _sortable_scans(self) -> AbstractContextManager[None]:
        """Cap the input split size so tasks that scan and write can sort without spilling."""
        max_bytes = (
            self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        settings = {
            "spark.sql.files.maxPartitionBytes": str(min(max_bytes, _SORTABLE_BYTES))
        }
        return scoped_settings(self.spark, settings)

    def _scan(self, schema: StructType) -> DataFrame:
        self._require_complete()
        return self.spark.read.schema(schema).parquet(self.path)

    def _swap_in(self, staging: str | None, emptied: Sequence[Partition]) -> None:
        if staging:
            self._take_staged(staging)
        for partition in emptied:
            partition_path = join(self.path, self._folder(partition))
            if Location(self.spark, partition_path).exists():
                write_empty_table(self.spark, partition_path)

    def _take_staged(self, staging: str) -> None:
        """Commit staged partitions. Old data is deleted before any move, so retries are safe."""
        staged = self._staged_files(staging)
        moving_marker = Location(self.spark, join(staging, _MOVING_MARKER))
        if not moving_marker.read_text().endswith("]"):
            to_move = [
                name
                for name, files in staged.items()
                if sum(files.values()) >= MOVE_BYTES
            ]
            if to_copy := [join(staging, name) for name in staged.keys() - to_move]:
                self._copy_in(staging, to_copy if to_move else [staging])
            for name in to_move:
                write_empty_table(self.spark, join(self.path, name))
            moving_marker.write_text(json.dumps(to_move))
        for name in json.loads(moving_marker.read_text()):
            for file in staged[name]:
                target = self._file(join(name, file))
                if not target.exists():
                    Location(self.spark, join(staging, name, file)).move_to(target)
        self._file(SUCCESS_MARKER).write_text("")
        self.spark.catalog.refreshByPath(self.path)

    def _staged_files(self, staging: str) -> dict[str, dict[str, int]]:
        """Return the names and sizes of the staged files, grouped by partition directory."""
        depth = len(self._folder_columns)
        files_by_partition = defaultdict(dict)
        partition_glob = Location(self.spark, join(staging, *["*=*"] * depth))
        for path, size in partition_glob.files_named("*.parquet").items():
            *partition_segments, name = path.split("/")[-depth - 1 :]
            files_by_partition["/".join(partition_segments)][name] = size
        return files_by_partition

    def _copy_in(self, staging: str, paths: Sequence[str]) -> None:
        partition_types = dict.fromkeys(self._folder_columns, LONG)
        schema = struct(self.spark.read.parquet(paths[0]).schema, **partition_types)
        with scoped_settings(self.spark, _FILE_PER_TASK):
            staged_df = (
                self.spark.read.schema(schema)
                .option("basePath", staging)
                .parquet(*paths)
            )
            write_parquet(staged_df, self.path, self._folder_columns, dynamic=True)

    def _folder(self, partition: Partition) -> str:
        values = (_NULL_PARTITION if value is None else value for value in partition)
        return "/".join(map("{}={}".format, self._folder_columns, values))

    def _other_holder(self) -> str:
        job = self._file(_HELD_MARKER).read_text()
        return "" if job == self.holder else job

    def _require_complete(self) -> None:
        if self.completed_at() is None:
            hint = f"; run {job} again" if (job := self._other_holder()) else ""
            raise IncompleteZoneError(
                f"{self.path} is missing or not written to the end{hint}"
            )

    def _file(self, name: str) -> Location:
        return Location(self.spark, join(self.path, name))


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> int:
    """Write Snappy-compressed Parquet regardless of session defaults and return the row count."""
    options = {
        **WRITE_SUCCESS_MARKER,
        "partitionOverwriteMode": "dynamic" if dynamic else "static",
        # Jobs with the same attempt ID share a temporary directory. Use a random ID to avoid
        # committing files left there by a killed job.
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
    }
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("rows")).write.options(
        **options
    )
    writer.parquet(
        path, mode=mode, partitionBy=list(partition_by), compression="snappy"
    )
    return observation.get.get("rows", 0)


def write_empty_table(spark: SparkSession, path: str) -> None:
    """Overwrite a table with an empty one, leaving no data files to infer a wrong schema from."""
    write_parquet(spark.range(0).withColumn("part", F.lit(0)), path, ["part"])
