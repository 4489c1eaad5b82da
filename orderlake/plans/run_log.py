"""Track the completed stages of a run so that it can be resumed after an interruption."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from orderlake.sources.files import Location
from orderlake.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline step. ``version`` returns its stored output's version, or None if unusable."""

    name: str
    run: Callable[[], object]
    version: Callable[[], int | str | None]


class RunLog:
    """A run's event log, stored in the lake as JSON Lines at ``runs/<run_id>.json``."""

    def __init__(self, lake: Lake, run_id: str | None = None) -> None:
        self._file = Location(
            lake.spark, lake.path("runs", f"{run_id or uuid.uuid4().hex}.json")
        )
        # Text after the last newline is a partial write. Ignore it, so its stage runs again.
        self.events = [
            json.loads(line) for line in self._file.read_text().split("\n")[:-1]
        ]

    def run(self, stages: Sequence[Stage]) -> None:
        """Run the incomplete stages in order, stopping at the first failure.

        A stage is complete only if its output and all upstream outputs still have the versions
        recorded when it succeeded. Rerunning a stage therefore reruns all downstream stages.
        """
        upstream_versions: list[int | str | None] = []
        for stage in stages:
            if self._recorded_versions(stage) == [*upstream_versions, stage.version()]:
                log.info("Stage %s is already finished", stage.name)
            else:
                self._attempt(stage, upstream_versions)
            upstream_versions.append(stage.version())

    def _attempt(self, stage: Stage, upstream_versions: list[int | str | None]) -> None:
        self._record(stage, "started")
        try:
            stage.run()
        except Exception as error:
            self._record(stage, "failed", error=f"{type(error).__name__}: {error}")
            raise
        self._record(stage, "succeeded", versions=[*upstream_versions, stage.version()])

    def _recorded_versions(self, stage: Stage) -> list[int | str] | None:
        history = [event for event in self.events if event["stage"] == stage.name]
        return history[-1].get("versions") if history else None

    def _record(self, stage: Stage, status: str, **details: object) -> None:
        now = datetime.now(UTC).isoformat()
        self.events.append(
            {"stage": stage.name, "status": status, "at": now, **details}
        )
        self._file.write_text(
            "".join(json.dumps(event) + "\n" for event in self.events)
        )
        log.info("Stage %s %s", stage.name, status)
