"""Persistent log of refresh runs: their settings, step attempts and outcomes.

Each event is written as its own small JSON file, so a crash at any point leaves the log consistent::

    <runs>/<run id>/settings.json
    <runs>/<run id>/attempt-<attempt>.json
    <runs>/<run id>/step-<log number>-<status>.json
    <runs>/<run id>/outcome-<attempt>.json
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame

from trailhouse.operators.ranking import latest_per_key
from trailhouse.plans.lake import Lake
from trailhouse.reporting import Reporting
from trailhouse.schemas import STEP_RUNS, Schema, to_ddl
from trailhouse.sources.storage import Location
from trailhouse.sources.tables import create_empty_df

STEP_LOG: Schema = {**STEP_RUNS, "attempt": "int", "row_count": "bigint"}
OUTCOME_LOG: Schema = {
    "run_id": "bigint",
    "graph_name": "string",
    "attempt": "int",
    "outcome": "string",
}


@dataclass(frozen=True)
class Run:
    """A single refresh run of a lake, including all its attempts."""

    lake: Lake
    run_id: int
    graph_name: str
    reporting: Reporting

    @classmethod
    def begin(cls, lake: Lake, graph_name: str, reporting: Reporting) -> Run:
        """Create a run with the next run id and persist its settings."""
        run = cls(lake, _last_run_id(lake) + 1, graph_name, reporting)
        run._record("settings.json", **asdict(reporting))
        return run

    @classmethod
    def last(cls, lake: Lake) -> Run:
        """Load the lake's most recent run with its original settings."""
        run_id = _last_run_id(lake)
        if not run_id:
            raise FileNotFoundError(
                f"the lake at {lake.root.path} has no run to resume"
            )
        settings = json.loads((_run_folder(lake, run_id) / "settings.json").read_text())
        dates = (
            date.fromisoformat(settings[name])
            for name in ("as_of", "first_day", "last_day")
        )
        return cls(lake, run_id, settings["graph_name"], Reporting(*dates))

    def begin_attempt(self) -> int:
        """Register the run's next attempt and return its 1-based number."""
        attempt = sum(name.startswith("attempt-") for name in self._folder.names()) + 1
        self._record(f"attempt-{attempt}.json", attempt=attempt)
        return attempt

    def record_step(self, log_no: int, status: str, **entry: object) -> None:
        self._record(
            f"step-{log_no}-{status}.json", log_no=log_no, status=status, **entry
        )

    def record_outcome(self, attempt: int, outcome: str) -> None:
        self._record(f"outcome-{attempt}.json", attempt=attempt, outcome=outcome)

    def steps(self) -> DataFrame:
        """Return this run's step attempts, in the same format as :func:`read_steps`."""
        return _read_attempts(self._folder)

    @property
    def _folder(self) -> Location:
        return _run_folder(self.lake, self.run_id)

    def _record(self, name: str, **entry: object) -> None:
        entry |= {"run_id": self.run_id, "graph_name": self.graph_name}
        (self._folder / name).create_text(
            json.dumps(entry, default=lambda value: value.isoformat())
        )


def read_steps(lake: Lake) -> DataFrame:
    """Return one row per step attempt, in the format expected by :mod:`trailhouse.audits.runs`."""
    return _read_attempts(lake.runs)


def read_outcomes(lake: Lake) -> DataFrame:
    """Return the outcome of each run's latest finished attempt."""
    return latest_per_key(
        _read(lake.runs, "outcome-*.json", OUTCOME_LOG), ["run_id"], ["attempt"]
    )


def _read_attempts(folder: Location) -> DataFrame:
    """Return the latest log entry per step attempt, as each attempt is logged at both start and end."""
    return latest_per_key(
        _read(folder, "step-*.json", STEP_LOG), ["log_no"], ["ended_at"]
    )


def _read(folder: Location, pattern: str, schema: Schema) -> DataFrame:
    if not folder.exists():
        return create_empty_df(folder.spark, schema)
    return folder.spark.read.json(
        folder.path, to_ddl(schema), recursiveFileLookup=True, pathGlobFilter=pattern
    )


def _run_folder(lake: Lake, run_id: int) -> Location:
    return lake.runs / f"{run_id:010d}"


def _last_run_id(lake: Lake) -> int:
    return max(map(int, lake.runs.names()), default=0)
