"""Run each incoming upload through the pipeline and publish the latest accepted one's results."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.operators import validation
from orderlake.operators.cleaning import RULES, Rule
from orderlake.operators.enrichment import DEFAULT_TERMS, Terms
from orderlake.operators.validation import DEFAULT_POLICY, LandingPolicy
from orderlake.plans.upload_runs import RUN_METRICS, publish_upload, with_run_metrics
from orderlake.sources.files import Location, join
from orderlake.sources.lake import Lake
from orderlake.sources.workspace import materialize
from orderlake.sources.zone import Zone
from orderlake.streaming.job import StreamJob, for_each_batch

UPLOAD_RUNS = schema.struct(upload_id=schema.LONG, reason=schema.STRING, **RUN_METRICS)


class _UploadVersion(NamedTuple):
    """Sort key that orders uploads by timestamp, then by ID."""

    uploaded_micros: int
    upload_id: int


def ingest_uploads(
    lake: Lake,
    uploads: DataFrame,
    policy: LandingPolicy = DEFAULT_POLICY,
    rules: Sequence[Rule] = RULES,
    terms: Terms = DEFAULT_TERMS,
) -> StreamJob:
    """Build a job that validates, cleans, enriches and summarizes each upload independently.

    The job's result is the run log, with one row per upload. Rejections are also written to
    ``alerts``. Uploads in a micro-batch are processed in parallel. Since each would overwrite the
    previous one's zones, only the latest is published, and only if no newer upload has been seen.
    """
    handler = _IngestBatchHandler(lake, policy, rules, terms)
    lake.raw.create()
    handler.runs.create()
    return StreamJob(
        lake, "ingest", for_each_batch(uploads, handler.handle), handler.run_log
    )


@dataclass(frozen=True)
class _IngestBatchHandler:
    """Writes each batch to its own raw, alerts and run log partition, so replays are idempotent."""

    lake: Lake
    policy: LandingPolicy
    rules: Sequence[Rule]
    terms: Terms

    @property
    def runs(self) -> Zone:
        return self.lake.zone("upload_runs", UPLOAD_RUNS)

    def handle(self, uploads: DataFrame, batch_id: int) -> None:
        def write_partition(name: str, df: DataFrame) -> DataFrame:
            return self.lake.store(join(name, f"batch_id={batch_id}"), df)

        results = materialize(validation.validate(uploads, self.policy))
        accepted = write_partition(
            "raw", validation.admitted(uploads, results, self.policy)
        )
        write_partition("alerts", validation.alerts(results))
        runs = with_run_metrics(results, accepted, self.rules, self.terms)
        write_partition("upload_runs", runs.select(*UPLOAD_RUNS.names))
        self._publish_if_latest(accepted)

    def run_log(self) -> DataFrame:
        current = self._current()
        is_current = (
            F.col("upload_id") == current.upload_id if current else F.lit(False)
        )
        return self.runs.read().withColumn("is_current", is_current)

    def _publish_if_latest(self, accepted: DataFrame) -> None:
        (latest,) = accepted.agg(
            F.max(F.struct(F.unix_micros("uploaded_at"), "upload_id"))
        ).first()
        if latest is None:
            return
        candidate = _UploadVersion(*latest)
        current = self._current()
        if current is None or candidate > current:
            publish_upload(
                self.lake, accepted, candidate.upload_id, self.rules, self.terms
            )
            # Record the version last so a batch that fails mid-publish rebuilds the zones on retry.
            self._current_file.write_text(json.dumps(candidate._asdict()))

    def _current(self) -> _UploadVersion | None:
        text = self._current_file.read_text()
        return _UploadVersion(**json.loads(text)) if text else None

    @property
    def _current_file(self) -> Location:
        return Location(self.lake.spark, self.lake.path("current_upload.json"))
