"""Test that keyed zones load large tables without unnecessary shuffles or copies."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake import schema
from orderlake.sources.keyed_zone import Buckets
from tests.builders import to_multiset, list_data_files
from tests.writes import recorded_writes


def test_only_fragmented_files_are_shuffled_into_buckets(spark, lake):
    source_path = lake.path("source")
    spark.range(0, 60_000, 1, 2).write.parquet(source_path)
    spark.range(100_000, 100_030, 1, 3).write.parquet(source_path, mode="append")
    source_df = spark.read.parquet(source_path)
    zone = lake.keyed_zone("ids", source_df.schema, ["id"], Buckets(2, 100_000))
    assert zone.replace_from(source_df) == 60_030
    assert zone.read().exceptAll(source_df).isEmpty()
    assert [
        len(list_data_files(f"{zone.path}/{zone.buckets.column}={n}")) for n in (0, 1)
    ] == [2, 1]


def test_large_upsert_bypasses_change_log_and_merges_pending_changes(spark, lake):
    def make_versioned_df(start: int, end: int, version: int):
        columns = {"value": F.xxhash64("id"), "version": F.lit(version)}
        return spark.range(start, end).withColumns(columns)

    existing_df = make_versioned_df(0, 100_000, 0)
    zone = lake.keyed_zone(
        "values", schema.struct(existing_df.schema), ["id"], Buckets(64, 50_000)
    )
    zone.replace(existing_df)
    zone.upsert(make_versioned_df(0, 5, 1))
    with recorded_writes() as writes:
        zone.upsert(
            make_versioned_df(90_000, 1_000_000, 2),
            removed=make_versioned_df(80_000, 90_000, 0),
        )
    assert not any("_clears" in write.columns for write in writes)
    for df in (zone.read(), spark.read.parquet(zone.path)):
        assert set(to_multiset(df.groupBy("version").count())) == {
            (0, 79_995),
            (1, 5),
            (2, 910_000),
        }
