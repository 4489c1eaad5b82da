"""Tests for curated zone compaction and load rollback."""

from __future__ import annotations

import math

import pytest

from orderlake import schema
from orderlake.operators.enrichment import enrich
from orderlake.operators.summary import summarize
from orderlake.plans import incremental, stages
from orderlake.plans.compaction import compact_curated
from orderlake.plans.rebuild import rebuild
from orderlake.plans.withdrawal import find_bad_loads, roll_back_loads
from orderlake.sources.zone import IncompleteZoneError
from tests.builders import to_multiset, list_data_files, make_df, line
from tests.stops import stop, stopped_while_swapping

SALES_WITH_NOTE_SCHEMA = schema.struct(schema.SALES, note=schema.STRING)


@pytest.fixture
def fragmented(spark, lake):
    stages.curate(
        lake,
        make_df(
            spark, [line(1, order_date="5/5/2021"), line(2)], SALES_WITH_NOTE_SCHEMA
        ),
    )
    rows = [
        line(n, order_date=day, note="x")
        for n in range(6)
        for day in ("3/14/2022", "soon")
    ]
    for _ in range(2):
        lake.curated.append(
            enrich(make_df(spark, rows, SALES_WITH_NOTE_SCHEMA)).repartition(3),
            arranged=True,
        )
    return lake


def test_interrupted_compaction_preserves_rows_and_skips_compact_partitions(fragmented):
    zone = fragmented.curated
    rows_before = to_multiset(zone.read_as_stored())
    untouched_files = list_data_files(f"{zone.path}/year=2021")
    with stopped_while_swapping(zone):
        compact_curated(fragmented)
    with pytest.raises(IncompleteZoneError):
        zone.read()
    compact_curated(fragmented)
    assert to_multiset(zone.read_as_stored()) == rows_before
    assert len(list_data_files(zone.path)) == 3 and untouched_files < list_data_files(
        zone.path
    )


def test_compaction_uses_target_file_size_and_leaves_no_orphan_files(fragmented):
    partition_stats = compact_curated(fragmented, target_bytes=15_000).collect()
    for stats in partition_stats:
        assert stats.rows_before == stats.rows_after
        assert stats.files_after == min(
            math.ceil(stats.bytes_before / 15_000), stats.files_before
        )
    assert (
        3
        < sum(stats.files_after for stats in partition_stats)
        == len(list_data_files(fragmented.root))
    )


def test_rollback_resumes_and_deletes_rows_only_when_no_source_load_remains(
    spark, incremental_lake, monkeypatch
):
    lake = incremental_lake
    shared_row = line(1)
    exclusive_row = line(2, order_date="5/5/2021")
    loads = {
        "raw/bad": [
            shared_row,
            exclusive_row,
            line(3, quantity=9),
            line(4, quantity=0),
            line(4, quantity=0),
        ],
        "raw/on the limit": [shared_row, shared_row, shared_row, line(5, quantity=0)],
        "raw/good": [line(3)],
    }
    rows = [
        row | {"source_file": name}
        for name, load_rows in loads.items()
        for row in load_rows
    ]
    raw_df = make_df(spark, rows, schema.RAW_ORDERS)
    rebuild(lake, raw_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "with_amounts", stop)
        roll_back_loads(lake, raw_df, find_bad_loads(raw_df))
    monthly_report_df = roll_back_loads(lake, raw_df, find_bad_loads(raw_df))
    assert sorted(monthly_report_df.collect()) == [
        (2021, 5, 1, 0, 0, 18.0, 0.0, 0),
        (2022, 3, 3, 2, 1, 54.0, 36.0, 1),
    ]

    roll_back_loads(lake, raw_df, raw_df.filter("source_file = 'raw/on the limit'"))
    expected_df = make_df(spark, [line(3)])
    assert to_multiset(lake.processed.read(), *schema.SALES_COLUMNS) == to_multiset(
        expected_df
    )
    assert to_multiset(lake.sql("SELECT * FROM curated_orders")) == to_multiset(
        enrich(expected_df)
    )
    assert to_multiset(lake.aggregated.read()) == to_multiset(
        summarize(enrich(expected_df))
    )
