"""Working storage in the cluster's shared folder, ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.files import Location, TemporaryFolder, join

_scoped_temp_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "intermediates", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Local mode falls back to a temporary directory. A cluster must configure one explicitly,
    because node-local storage is lost when the node fails.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    return spark.sparkContext.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return join(shared_folder(spark), "orderlake", f"{purpose}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back.

    The files last until the application or the enclosing ``materialize_scope`` ends. This
    truncates the lineage and tolerates executor loss. Unlike a checkpoint, it supports column
    pruning and gives Spark accurate size statistics for join planning.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(_write_intermediate(rows))


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize ``rows`` and return the DataFrame, its row count and its bytes on disk."""
    spark = rows.sparkSession
    path = _write_intermediate(rows)
    materialized = spark.read.schema(rows.schema).parquet(path)
    return materialized, materialized.count(), Location(spark, path).size()


@contextmanager
def materialize_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running streams don't leak storage."""
    folder = TemporaryFolder(spark, _intermediates_path(spark))
    token = _scoped_temp_folder.set(folder)
    try:
        yield
    finally:
        _scoped_temp_folder.reset(token)
        folder.remove()


def _write_intermediate(rows: DataFrame) -> str:
    spark = rows.sparkSession
    folder = _scoped_temp_folder.get() or _get_application_folder(
        spark, _intermediates_path(spark)
    )
    path = join(folder.path, uuid.uuid4().hex)
    rows.write.parquet(path)
    return path


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, parent)
    folder.remove_at_exit()
    return folder


def _intermediates_path(spark: SparkSession) -> str:
    return join(shared_folder(spark), "orderlake", "intermediates")
