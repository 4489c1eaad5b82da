"""Trigger a pipeline run for each new or overwritten file in a landing folder.

Spark's file source processes each path only once, so it would miss a corrected file uploaded under
the same name. Instead, each poll compares the folder listing with the run log.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import schema
from orderlake.operators import validation
from orderlake.operators.cleaning import RULES, Rule
from orderlake.operators.enrichment import DEFAULT_TERMS, Terms
from orderlake.operators.joins import join_lookup
from orderlake.operators.notices import OBJECT_LOCATION_COLUMNS
from orderlake.operators.validation import DEFAULT_POLICY, LandingPolicy
from orderlake.plans.intake import check_files
from orderlake.plans.upload_runs import RUN_METRICS, publish_upload, with_run_metrics
from orderlake.sources.files import Location
from orderlake.sources.keyed_zone import KeyedZone
from orderlake.sources.lake import Lake
from orderlake.sources.landing_folder import LandingFolder
from orderlake.sources.workspace import materialize, materialize_scope
from orderlake.streaming.job import StreamJob, for_each_batch

FILE_RUNS = schema.struct(
    upload_id=schema.LONG,
    uploaded_at=schema.TIMESTAMP,
    bucket=schema.STRING,
    object_key=schema.STRING,
    version=schema.INT,
    length=schema.LONG,
    reason=schema.STRING,
    **RUN_METRICS,
)


@dataclass(frozen=True)
class FolderWatch:
    """Ingests files from a landing folder into a lake and logs one run per file version.

    Accepted files are upserted into the raw zone by name, and the latest file's results are
    published to the downstream zones. Each poll stages its files before modifying any zone, so an
    interrupted run can be replayed even if the source files have since changed.
    """

    lake: Lake
    folder: LandingFolder
    policy: LandingPolicy = DEFAULT_POLICY
    rules: Sequence[Rule] = RULES
    terms: Terms = DEFAULT_TERMS

    def catch_up(self) -> DataFrame:
        """Process new or changed files and return the full run log."""
        self._look()
        return self._log.read()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a streaming query that polls the folder every ``interval``."""
        ticks = self.lake.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        writer = for_each_batch(ticks, lambda *_: self._look())
        return StreamJob(self.lake, "folder_watch", writer, self._log.read).start(
            interval
        )

    def _look(self) -> None:
        self._log.create()
        self.lake.raw.create()
        pending_marker = Location(
            self.lake.spark, self.lake.path("arrivals", "_UNFINISHED")
        )
        with materialize_scope(self.lake.spark):
            if pending_marker.read_text():
                self._run_arrivals()
                pending_marker.write_text("")
            if self._store_arrivals():
                pending_marker.write_text("These files have not all been run.")
                self._run_arrivals()
                pending_marker.write_text("")

    def _store_arrivals(self) -> bool:
        """Stage validation results and accepted content. Return False if no files changed."""
        latest_runs = (
            self._log.read()
            .groupBy(*OBJECT_LOCATION_COLUMNS)
            .agg(
                F.max("version").alias("version"),
                F.max_by("upload_id", "version").alias("seen"),
            )
        )
        changed_files = materialize(
            self.folder.listing()
            .join(latest_runs, list(OBJECT_LOCATION_COLUMNS), "left")
            .filter("upload_id IS DISTINCT FROM seen")
            .withColumn("version", F.coalesce("version", F.lit(0)) + 1)
        )
        if changed_files.isEmpty():
            return False
        validation_results, accepted = check_files(
            self.folder, changed_files, self.policy
        )
        versions = changed_files.select("upload_id", "version")
        self.lake.store(
            "arrivals/verdicts", validation_results.join(versions, "upload_id")
        )
        self.lake.store("arrivals/admitted", accepted)
        return True

    def _run_arrivals(self) -> None:
        lake = self.lake
        validation_results = lake.spark.read.parquet(lake.path("arrivals", "verdicts"))
        accepted = lake.spark.read.parquet(lake.path("arrivals", "admitted"))
        latest_id = F.max_by("upload_id", F.struct("uploaded_at", "upload_id")).alias(
            "upload_id"
        )
        latest_per_key = accepted.groupBy("raw_key").agg(latest_id)
        lake.raw.upsert(
            join_lookup(accepted, latest_per_key, latest_per_key.columns, "left_semi")
        )

        rejections = validation.alerts(validation_results)
        alerts = lake.keyed_zone("file_alerts", rejections.schema, ["upload_id"])
        alerts.create()
        alerts.upsert(rejections)

        if (upload_id := accepted.agg(latest_id).first()[0]) is not None:
            publish_upload(lake, accepted, upload_id, self.rules, self.terms)
        runs = with_run_metrics(validation_results, accepted, self.rules, self.terms)
        self._log.upsert(runs.select(*FILE_RUNS.names))

    @property
    def _log(self) -> KeyedZone:
        return self.lake.keyed_zone(
            "file_runs", FILE_RUNS, [*OBJECT_LOCATION_COLUMNS, "version"]
        )
