"""A merge-on-read zone with keyed upserts whose cost scales with the size of the change."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions import quoted
from orderlake.operators.combine import union_tables
from orderlake.operators.joins import Arrange, join_lookup, split_by_keys
from orderlake.schema import BOOLEAN, LONG, struct
from orderlake.sources.files import Location, join
from orderlake.sources.workspace import materialize_scope, materialize_with_size
from orderlake.sources.zone import (
    SUCCESS_MARKER,
    Partition,
    Zone,
    write_empty_table,
    write_parquet,
)

_BUCKET_PREFIX = "bucket_"

# The change log directory. The leading underscore makes Spark skip it when scanning the zone.
_CHANGES = "_changes"

# Tiered log merging: every 8th change is merged with the previous 7, every 64th with the previous
# 63, and so on, so reads open few directories regardless of the number of changes.
_MERGE_EVERY = 8

# Compact once the change log exceeds this fraction of the zone's total size.
_COMPACT_AT = 1 / 3

# A change of at least this many bytes bypasses the log if it would trigger compaction anyway.
FOLD_BYTES = 8 * 1024**2

# Minimum rows per bucket for an input file to produce reasonably sized files without a shuffle.
CLUSTERED_ROWS = 20_000

# Lookups of up to this many keys use predicate pushdown, so Parquet skips most of a bucket.
_PUSHED_KEYS = 1_000


@dataclass(frozen=True)
class Buckets:
    """A layout that assigns ranges of ``span`` consecutive IDs round-robin to ``count`` buckets.

    Sequential IDs keep recent keys together, so a load touches few buckets; random IDs are just
    distributed evenly. With the defaults, each range within four billion IDs has its own bucket.
    """

    count: int = 4_096
    span: int = 2**20

    @classmethod
    def stored_in(cls, zone: Zone) -> Buckets | None:
        """Return the bucket layout that ``zone`` was written with, or None if it has no buckets."""
        dir_name = Location(zone.spark, zone.path).last_child(f"{_BUCKET_PREFIX}*")
        if dir_name is None:
            return None
        count, span, _ = map(int, re.findall(r"\d+", dir_name))
        return cls(count, span)

    @property
    def column(self) -> str:
        """The partition column name, which encodes the layout in every directory name."""
        return f"{_BUCKET_PREFIX}{self.count}x{self.span}"

    def of(self, key: str) -> Column:
        """Return the bucket ID for an integer column (any type is allowed with a single bucket)."""
        if self.count == 1:
            return F.lit(0)
        return F.expr(f"pmod(coalesce({quoted(key)}, 0) DIV {self.span}, {self.count})")


ONE_BUCKET = Buckets(count=1, span=1)
DEFAULT_BUCKETS = Buckets()


@dataclass(frozen=True, kw_only=True)
class KeyedZone(Zone):
    """A zone bucketed by the first column of ``key``. Keys do not have to be unique.

    An upsert leaves the base files untouched and appends a numbered change to the log. A change
    holds tombstones for the affected keys plus their new rows, and is visible only once committed.
    Reads merge the log on the fly; other Parquet readers see the changes only after ``compact``.
    """

    key: tuple[str, ...]
    buckets: Buckets

    def upsert(self, changes: DataFrame, removed: DataFrame | None = None) -> None:
        """Delete the rows for every key in ``changes`` or ``removed``, then insert ``changes``.

        This operation is idempotent.
        """
        self.recover()
        with materialize_scope(self.spark):
            if not self._has_buckets():
                self._write(changes, arranged=False, dynamic=True)
                return
            changes, _, size_bytes = materialize_with_size(changes)
            keys = (
                changes
                if removed is None
                else union_tables(changes, removed.select(*self.key))
            )
            if size_bytes >= FOLD_BYTES and self._is_due(size_bytes):
                self._fold_in(changes, keys)
            elif not keys.isEmpty():
                tombstones = (
                    keys.select(*self.key).distinct().withColumn("_clears", F.lit(True))
                )
                self._add_change(union_tables(changes, tombstones))

    def append(self, rows: DataFrame, *, arranged: bool = False) -> int:
        if self._last_change():
            return self._add_change(
                rows.withColumn("_clears", F.lit(None).cast(BOOLEAN))
            )
        return super().append(rows, arranged=arranged)

    def replace_from(self, table: DataFrame) -> int:
        """Like ``replace``, but with less shuffling. ``table`` must be read directly from files."""
        with self._sortable_scans():
            return self.replace(self._in_order(self._placed(table)), arranged=True)

    def append_from(self, table: DataFrame) -> int:
        """Like ``append``, but with less shuffling. ``table`` must be read directly from files."""
        if self._last_change():
            return self.append(table)
        with self._sortable_scans():
            return self.append(self._in_order(self._placed(table)), arranged=True)

    def lookup(self, keys: DataFrame, where: Column | None = None) -> DataFrame:
        """Return the rows that match ``keys`` and ``where``, scanning only those keys' buckets."""
        where = F.lit(True) if where is None else where
        if not self._has_buckets():
            return self.read_as_stored().filter(where)
        key_col = F.col(self.key[0])
        bucket = self.buckets.of(self.key[0])
        buckets, approx_count = keys.agg(
            F.collect_set(bucket), F.approx_count_distinct(key_col)
        ).first()
        predicate = F.col(self.buckets.column).isin(buckets)
        if approx_count <= 2 * _PUSHED_KEYS:
            values = [
                value
                for (value,) in keys.select(key_col).distinct().take(_PUSHED_KEYS + 1)
            ]
            if len(values) <= _PUSHED_KEYS:
                predicate &= key_col.isin(values) | key_col.isNull()
        matched, _ = split_by_keys(
            self._current(predicate).filter(where), keys, self.key
        )
        return matched

    def compact(self) -> None:
        """Merge the change log into the affected buckets, leaving the zone as plain Parquet."""
        self.recover()
        if last_id := self._last_change():
            with materialize_scope(self.spark):
                affected_buckets = self._buckets_of(
                    self._changes(_live_change_ids(last_id))
                )
                self.replace_partitions(
                    self._current(self._in(affected_buckets)), affected_buckets
                )

    def read(self) -> DataFrame:
        return self._current(F.lit(True), self.schema)

    def read_as_stored(self) -> DataFrame:
        return self._current(F.lit(True))

    def arrange(self, rows: DataFrame) -> DataFrame:
        if self.buckets == ONE_BUCKET:
            return self._with_bucket(rows)
        return self._in_order(self._by_bucket(rows))

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.buckets.column, self.buckets.of(self.key[0]))

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        return super().arrange(self._with_bucket(rows))

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(self.buckets.column, self.key[0])

    def _placed(self, table: DataFrame) -> DataFrame:
        """Assign buckets, shuffling only the input files that have too few rows per bucket."""
        file_path = table.metadataColumn("_metadata")["file_path"]
        rows_per_bucket = F.count("*") / F.count_distinct(self.buckets.of(self.key[0]))
        file_stats = table.groupBy(file_path).agg(rows_per_bucket).collect()
        clustered_paths = [
            path for path, avg_rows in file_stats if avg_rows >= CLUSTERED_ROWS
        ]
        if not clustered_paths:
            return self._by_bucket(table)
        is_clustered = file_path.isin(clustered_paths)
        shuffled = self._by_bucket(table.filter(~is_clustered))
        return union_tables(self._with_bucket(table.filter(is_clustered)), shuffled)

    def _current(
        self,
        predicate: Column,
        schema: StructType | None = None,
        arrange: Arrange | None = None,
    ) -> DataFrame:
        """Read rows matching ``predicate`` with the change log applied (all columns by default)."""
        schema = schema or self.stored_schema()
        rows = self._scan(schema).filter(predicate)
        if last_id := self._last_change():
            changes = self._changes(_live_change_ids(last_id)).filter(predicate)
            tombstones_by_key = changes.filter("_clears").groupBy(*self.key)
            rows = union_tables(rows, changes.filter(F.isnull("_clears")))
            latest_tombstones = tombstones_by_key.agg(F.max("_change").alias("_at"))
            rows = join_lookup(
                rows, latest_tombstones, self.key, "left", sparse=True, arrange=arrange
            )
            rows = rows.filter("_at IS NULL OR _change >= _at")
        return rows.select(*map(quoted, schema.names))

    def _add_change(self, rows: DataFrame) -> int:
        change_id = self._last_change() + 1
        rows = rows.withColumn("_change", F.lit(change_id).cast(LONG))
        merged_count = 0
        if ids_to_merge := set(_live_change_ids(change_id - 1)) - set(
            _live_change_ids(change_id)
        ):
            merged = self._changes(sorted(ids_to_merge))
            rows = union_tables(rows, merged)
            merged_count = merged.count()
        written_count = write_parquet(
            self.arrange(rows), self._folder_of(change_id), self._folder_columns
        )
        if self._is_due():
            self.compact()
        return written_count - merged_count

    def _is_due(self, new_bytes: int = 0) -> bool:
        """Return whether compaction is due once the change log grows by ``new_bytes``."""
        log_bytes = self._file(_CHANGES).size() if self._file(_CHANGES).exists() else 0
        return log_bytes + new_bytes > _COMPACT_AT * (
            Location(self.spark, self.path).size() + new_bytes
        )

    def _fold_in(self, changes: DataFrame, keys: DataFrame) -> None:
        """Upsert by rewriting the affected buckets. Unchanged rows are already bucketed."""
        log_entries = (
            [self._changes(_live_change_ids(last_id))]
            if (last_id := self._last_change())
            else []
        )
        affected_buckets = self._buckets_of(
            union_tables(keys.select(*self.key), *log_entries)
        )
        existing = self._with_bucket(
            self._current(self._in(affected_buckets), arrange=self._by_bucket)
        )
        _, unchanged = split_by_keys(existing, keys, self.key, self._by_bucket)
        rows = union_tables(unchanged, self._placed(changes)).to(
            struct(existing.schema)
        )
        self.replace_partitions(self._in_order(rows), affected_buckets, arranged=True)

    def _changes(self, numbers: Sequence[int]) -> DataFrame:
        log_columns = {"_change": LONG, "_clears": BOOLEAN, self.buckets.column: LONG}
        reader = self.spark.read.schema(struct(self.stored_schema(), **log_columns))
        return union_tables(
            *(reader.parquet(self._folder_of(change_id)) for change_id in numbers)
        )

    def _last_change(self) -> int:
        """Return the ID of the last committed change, or 0 if there is none."""
        name = self._file(_CHANGES).last_child("[0-9]*")
        if name is None:
            return 0
        return int(name) - (
            not self._file(join(_CHANGES, name, SUCCESS_MARKER)).exists()
        )

    def _folder_of(self, change_id: int) -> str:
        return join(self.path, _CHANGES, f"{change_id:012}")

    def _swap_in(self, staging: str | None, emptied: Sequence[Partition]) -> None:
        """Swap in the staged buckets and truncate the log, as they already include all changes."""
        super()._swap_in(staging, emptied)
        write_empty_table(self.spark, join(self.path, _CHANGES))

    def _buckets_of(self, keys: DataFrame) -> list[Partition]:
        return keys.select(self.buckets.of(self.key[0])).distinct().collect()

    def _in(self, buckets: Sequence[Partition]) -> Column:
        return F.col(self.buckets.column).isin([bucket for (bucket,) in buckets])

    def _has_buckets(self) -> bool:
        """Return whether buckets exist: False if the zone is empty, an error for another layout."""
        self._require_complete()
        if Buckets.stored_in(self) == self.buckets:
            return True
        if self.read().isEmpty():
            return False
        raise ValueError(f"{self.path} was not written with {self.buckets}")

    @property
    def _folder_columns(self) -> tuple[str, ...]:
        return (self.buckets.column,)


def _live_change_ids(last_id: int) -> list[int]:
    """Return the IDs of the log entries that cover every change up to ``last_id`` exactly once."""
    change_ids, span = [], 1
    while last_id:
        while last_id % (span * _MERGE_EVERY) == 0:
            span *= _MERGE_EVERY
        change_ids.append(last_id)
        last_id -= span
    return change_ids
