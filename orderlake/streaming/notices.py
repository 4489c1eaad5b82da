"""Process object upload notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake import schema
from orderlake.operators.joins import join_lookup
from orderlake.operators.notices import (
    OBJECT_LOCATION_COLUMNS,
    deduplicate_notifications,
    notice_outcomes,
)
from orderlake.operators.validation import DEFAULT_POLICY, LandingPolicy, validate
from orderlake.sources.keyed_zone import DEFAULT_BUCKETS, Buckets
from orderlake.sources.lake import Lake
from orderlake.sources.workspace import materialize
from orderlake.streaming.job import StreamJob, for_each_batch

OUTCOMES = schema.struct(
    event_id=schema.LONG,
    received_at=schema.TIMESTAMP,
    bucket=schema.STRING,
    object_key=schema.STRING,
    upload_id=schema.LONG,
    status_code=schema.INT,
    reason=schema.STRING,
    alert=schema.STRING,
)


def upload_notices(
    lake: Lake,
    events: DataFrame,
    uploads: DataFrame,
    policy: LandingPolicy = DEFAULT_POLICY,
    buckets: Buckets = DEFAULT_BUCKETS,
) -> StreamJob:
    """Upsert one outcome per notification into ``notice_outcomes``, using its earliest delivery.

    Both inputs are streams. New uploads are validated incrementally before each batch of
    notifications, so a notification can match any upload received so far and no content is read
    twice. Alerts are stored in the outcome row, so if an earlier delivery arrives late and
    succeeds, the upsert also clears the alert.
    """
    outcomes = lake.keyed_zone("notice_outcomes", OUTCOMES, ["event_id"], buckets)
    outcomes.create()
    validation_job = _build_validation_log_job(lake, uploads, policy)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        notifications = materialize(batch_df)
        validation_results = validation_job.catch_up()
        matched = join_lookup(
            validation_results,
            notifications.select(*OBJECT_LOCATION_COLUMNS).distinct(),
            OBJECT_LOCATION_COLUMNS,
            "left_semi",
        )
        outcomes.upsert(notice_outcomes(notifications, matched, policy))

    updates = deduplicate_notifications(events).drop("records")
    return StreamJob(
        lake, "upload_notices", for_each_batch(updates, write_batch), outcomes.read
    )


def _build_validation_log_job(
    lake: Lake, uploads: DataFrame, policy: LandingPolicy
) -> StreamJob:
    validation_results = validate(uploads, policy)
    zone = lake.zone("verdict_log", validation_results.schema)
    zone.create()
    writer = validation_results.writeStream.format("parquet").option("path", zone.path)
    return StreamJob(lake, "verdict_log", writer, zone.read)
