"""Test each stream on randomly ordered batches, with restarts and a replayed batch."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from orderlake import schema
from orderlake.plans import stages
from orderlake.plans.compaction import compact_curated
from orderlake.queries import streams_sql
from orderlake.sources.feed import LANDING_FILES, RAW_ORDERS, UPLOAD_EVENTS, FeedTable
from orderlake.streaming import orders
from orderlake.streaming.ingest import ingest_uploads
from orderlake.streaming.job import STATE_STORE_CONFIG, StreamJob
from orderlake.streaming.notices import upload_notices
from tests import odd_rows
from tests.builders import (
    append_parquet_file,
    to_multiset,
    csv_bytes,
    list_data_files,
    line,
    make_upload_event,
    upload,
)
from tests.compare import assert_matches_sql


def delete_last_commit(job: StreamJob) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = Path(job.lake.path("checkpoints", job.name, "commits"))
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_and_verify_batches(
    make_job: Callable[[], StreamJob],
    table: FeedTable,
    batches: list[list[dict]],
    sql: str,
    feed_dir: Path,
    ignored_columns: Sequence[str] = (),
) -> DataFrame:
    """Restart the job for each batch and compare its output with ``sql`` over all input so far."""
    for batch_index, rows in enumerate(batches):
        append_parquet_file(feed_dir, table, rows)
        if batch_index == 2:
            delete_last_commit(make_job())
        result_df = make_job().catch_up()
        assert_matches_sql(result_df.drop(*ignored_columns), sql, str(feed_dir))
    return result_df


def split_into_random_batches(rows: list[dict]) -> list[list[dict]]:
    shuffled = random.Random(3).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            orders.curated_orders, streams_sql.STREAM_CURATED_ORDERS, id="curated"
        ),
        pytest.param(
            orders.sales_summary, streams_sql.STREAM_SALES_SUMMARY, id="summary"
        ),
        pytest.param(
            orders.daily_quality, streams_sql.STREAM_DAILY_QUALITY, id="quality"
        ),
        pytest.param(
            orders.trailing_revenue, streams_sql.STREAM_TRAILING_REVENUE, id="trailing"
        ),
        pytest.param(
            orders.latest_orders, streams_sql.STREAM_LATEST_ORDERS, id="latest"
        ),
    ],
)
def test_order_streams_match_reference_sql(spark, lake, tmp_path, job, sql):
    def make_job() -> StreamJob:
        return job(lake, RAW_ORDERS.stream(spark, str(tmp_path)))

    run_and_verify_batches(
        make_job, RAW_ORDERS, split_into_random_batches(odd_rows.RAW * 2), sql, tmp_path
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONFIG)


def make_upload_events_job(lake, feed_dir: Path) -> StreamJob:
    streams = (
        table.stream(lake.spark, str(feed_dir))
        for table in (UPLOAD_EVENTS, LANDING_FILES)
    )
    return upload_notices(lake, *streams)


def test_running_event_stream_picks_up_new_uploads(lake, tmp_path):
    job = make_upload_events_job(lake, tmp_path)
    query = None
    try:
        for upload_id in (1, 2):
            upload_row = upload(upload_id, odd_rows.VALID_CSV)
            append_parquet_file(tmp_path, LANDING_FILES, [upload_row])
            append_parquet_file(
                tmp_path, UPLOAD_EVENTS, [make_upload_event(upload_id, 5, upload_row)]
            )
            query = query or job.start("100 milliseconds")
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(job.result(), "upload_id", "reason") == {
        (1, "accepted"): 1,
        (2, "accepted"): 1,
    }


def test_late_event_with_earlier_timestamp_overrides_outcome(spark, lake, tmp_path):
    valid_upload = upload(1, odd_rows.VALID_CSV)
    empty_upload = upload(2, b"", "landing/file1.csv", at=50)
    append_parquet_file(
        tmp_path, LANDING_FILES, [*odd_rows.UPLOADS, valid_upload, empty_upload]
    )
    batches = split_into_random_batches(odd_rows.EVENTS)
    for batch, received_at in zip(batches, (60, 5, 70), strict=True):
        batch.append(make_upload_event(1, received_at, valid_upload))

    def make_job() -> StreamJob:
        return make_upload_events_job(lake, tmp_path)

    sql = streams_sql.STREAM_UPLOAD_NOTICES
    detail_columns = ["bucket", "object_key", "alert"]
    outcomes_df = run_and_verify_batches(
        make_job, UPLOAD_EVENTS, batches, sql, tmp_path, detail_columns
    )
    updated_outcome = to_multiset(
        outcomes_df.filter("event_id = 1"), "reason", *detail_columns
    )
    assert updated_outcome == {("accepted", "intake", "landing/file1.csv", None): 1}
    assert all(
        (row.alert is not None) == (row.status_code >= 400)
        for row in outcomes_df.collect()
    )


def test_zones_reflect_latest_accepted_upload(spark, lake, tmp_path):
    columns_with_note = ["note", *schema.SALES_COLUMNS]
    latest_csv = csv_bytes(
        line(7, note="gift"), line(7, note="gift"), line(8), columns=columns_with_note
    )
    batches = [
        [upload(1, b"", at=1)],
        [upload(2, csv_bytes(line(5)), at=20), upload(3, latest_csv, at=20)],
        [upload(4, csv_bytes(line(6)), at=10), upload(5, b"\xff", at=30)],
    ]

    def make_job() -> StreamJob:
        return ingest_uploads(lake, LANDING_FILES.stream(spark, str(tmp_path)))

    run_and_verify_batches(
        make_job, LANDING_FILES, batches, streams_sql.INGEST_ON_ARRIVAL, tmp_path
    )
    assert to_multiset(lake.raw.read(), "upload_id") == {2: 1, 3: 1, 4: 1}
    assert to_multiset(spark.read.parquet(lake.path("alerts")), "upload_id") == {
        1: 1,
        5: 1,
    }
    assert to_multiset(lake.processed.read(), "order_id") == {7: 1}
    assert lake.sql("SELECT note FROM curated_orders").first().note == "gift"
    assert to_multiset(lake.aggregated.read(), "total_revenue") == {18.0: 1}
    assert tuple(stages.read_quality_report(lake).first()) == (3, 1, 1, 0, 0, 0, 0, 1)


def test_micro_batch_respects_files_per_month_limit(
    spark, lake, tmp_path, many_partitions
):
    append_parquet_file(tmp_path, RAW_ORDERS, map(line, range(200)))
    raw_stream = RAW_ORDERS.stream(spark, str(tmp_path))
    assert (
        orders.curated_orders(lake, raw_stream, files_per_month=2).catch_up().count()
        == 200
    )
    assert len(list_data_files(lake.curated.path)) <= 2


def test_stream_resumes_after_zone_compaction(spark, lake, tmp_path):
    job = orders.curated_orders(lake, RAW_ORDERS.stream(spark, str(tmp_path)))
    append_parquet_file(tmp_path, RAW_ORDERS, map(line, range(20)))
    job.catch_up()
    assert to_multiset(compact_curated(lake), "files_before", "files_after") == {
        (3, 1): 1
    }
    delete_last_commit(job)
    append_parquet_file(tmp_path, RAW_ORDERS, map(line, range(10, 30)))
    assert to_multiset(job.catch_up(), "order_id") == dict.fromkeys(range(30), 1)


def test_running_stream_picks_up_new_files(spark, lake, tmp_path):
    append_parquet_file(tmp_path, RAW_ORDERS, [line(1)])
    job = orders.daily_quality(lake, RAW_ORDERS.stream(spark, str(tmp_path)))
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        append_parquet_file(tmp_path, RAW_ORDERS, [line(1), line(2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(job.result(), "rows_read", "rows_written") == {(3, 2): 1}
