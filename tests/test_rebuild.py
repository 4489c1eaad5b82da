from __future__ import annotations

from pathlib import Path

import pytest

from orderlake import schema
from orderlake.plans import stages
from orderlake.plans.rebuild import rebuild, rebuild_from_uploads, reconcile
from orderlake.plans.run_log import RunLog
from tests.builders import (
    to_multiset,
    csv_bytes,
    list_data_files,
    make_df,
    line,
    upload,
)

LINES = [
    line(1),
    line(1),
    line(2, order_date="soon"),
    line(3, revenue=2.0),
    line(4, quantity=0),
]
EXPECTED_TOTALS = {
    ("processed", 3, 38.0): 1,
    ("curated", 3, 38.0): 1,
    ("aggregated", 2, 38.0): 1,
}


@pytest.fixture
def raw(spark):
    return make_df(spark, LINES, schema.RAW_ORDERS)


def get_final_stage_statuses(lake, run_id: str) -> list[tuple[str, str]]:
    events = RunLog(lake, run_id).events
    return [
        (event["stage"], event["status"])
        for event in events
        if event["status"] != "started"
    ]


def test_rebuild_overwrites_existing_zone_data(spark, lake, raw):
    rebuild(lake, make_df(spark, [line(9, order_date="1/1/2020")]))
    summary_df = rebuild(lake, raw)
    assert to_multiset(reconcile(lake)) == EXPECTED_TOTALS
    assert to_multiset(lake.sql("SELECT * FROM sales_summary")) == to_multiset(
        summary_df
    )
    assert to_multiset(lake.sql("SELECT order_id FROM curated_orders")) == {
        1: 1,
        2: 1,
        3: 1,
    }
    assert stages.read_quality_report(lake).first().rows_read == len(LINES)


def test_run_stops_on_failure_and_resumes_from_failed_stage(lake, raw, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stages, "curate", raise_disk_full)
        rebuild(lake, raw, run_id="monday")
    assert get_final_stage_statuses(lake, "monday") == [
        ("clean", "succeeded"),
        ("enrich", "failed"),
    ]
    assert not Path(lake.aggregated.path).exists()

    processed_files = list_data_files(lake.processed.path)
    rebuild(lake, raw, run_id="monday")
    assert list_data_files(lake.processed.path) == processed_files
    assert to_multiset(reconcile(lake)) == EXPECTED_TOTALS

    statuses_before_rerun = get_final_stage_statuses(lake, "monday")
    rebuild(lake, raw, run_id="monday")
    assert get_final_stage_statuses(lake, "monday") == statuses_before_rerun


def test_modified_zone_reruns_its_stage_and_downstream_stages(spark, lake, raw):
    rebuild(lake, raw, run_id="monday")
    completed_count = len(get_final_stage_statuses(lake, "monday"))
    stages.curate(lake, make_df(spark, [line(9)]))
    rebuild(lake, raw, run_id="monday")
    rerun_stages = [
        stage for stage, _ in get_final_stage_statuses(lake, "monday")[completed_count:]
    ]
    assert rerun_stages == ["enrich", "register", "summarize", "publish"]
    assert to_multiset(reconcile(lake)) == EXPECTED_TOTALS


def test_rejected_and_duplicate_uploads_do_not_affect_totals(spark, lake):
    alternate_columns = ["note", *sorted(schema.SALES_COLUMNS)]
    uploads = [
        upload(1, csv_bytes(*LINES[:3]), "landing/a.csv"),
        upload(2, csv_bytes(*LINES[:3])),
        upload(3, csv_bytes(*LINES[3:], columns=alternate_columns), "landing/a.csv"),
        upload(4, csv_bytes(line(9)), "landing/a.txt"),
    ]
    rebuild_from_uploads(lake, make_df(spark, uploads, schema.UPLOADS))
    assert to_multiset(reconcile(lake)) == EXPECTED_TOTALS
    assert spark.read.parquet(lake.path("verdicts")).count() == len(uploads)
