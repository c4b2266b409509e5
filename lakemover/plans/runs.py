"""Run tracking: the result of each table at each stage, and the persistent run log."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, astuple, dataclass, field, replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from lakemover import storage
from lakemover.errors import TableExists
from lakemover.lake.housekeeping import leftovers
from lakemover.operators.frames import create_local_dataframe
from lakemover.tables import Lake
from lakemover.warehouse.managed import MaterializationResult

LAKE, MANAGED = "lake", "managed"

STEP_COLUMNS = (
    "database_name string, table_name string, stage string, status string, action string,"
    " row_count bigint, quarantined_rows bigint, started_at timestamp, seconds double, error string,"
    " source_bytes bigint, column_count int, lob_columns int"
)
RUN_COLUMNS = (
    "run_id string, job string, started_at timestamp, ended_at timestamp, seconds double, succeeded boolean,"
    f" error string, steps array<struct<{STEP_COLUMNS}>>, leftover_bytes map<string, bigint>"
)

_log = logging.getLogger(__name__)


class TableFeatures(NamedTuple):
    """Table metadata available before migration, used as features for forecasting."""

    source_bytes: int | None = None
    column_count: int | None = None
    lob_columns: int | None = None


@dataclass(frozen=True)
class Step:
    """The result of one stage for one table.

    `status` is ok, failed or skipped; `action` is created, replaced, kept or refused.
    """

    database_name: str
    table_name: str
    stage: str
    status: str
    action: str | None = None
    row_count: int | None = None
    quarantined_rows: int | None = None
    started_at: datetime | None = None
    seconds: float | None = None
    error: str | None = None
    source_bytes: int | None = None
    column_count: int | None = None
    lob_columns: int | None = None

    @property
    def detail(self) -> str:
        """A one-line summary of the step's error or row counts."""
        if self.status != "ok":
            return (self.error or "").partition("\n")[0]
        return f"{self.row_count} rows" + (
            f", {self.quarantined_rows} quarantined" if self.quarantined_rows else ""
        )


@dataclass
class Run:
    """A job run, with its steps in completion order and any run-level `error`.

    `leftover_bytes` holds the size of each orphaned folder that earlier processes left in the run's `databases`.
    """

    job: str
    lake: Lake
    redact: Callable[[str], str] = field(repr=False)
    run_id: str = field(default_factory=storage.unique_token)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    steps: list[Step] = field(default_factory=list)
    error: str | None = None
    databases: set[str] = field(default_factory=set)
    leftover_bytes: dict[str, int] = field(default_factory=dict)
    shapes: dict[tuple[str, str], TableFeatures] = field(
        default_factory=dict, repr=False
    )

    @property
    def succeeded(self) -> bool:
        return self.error is None and not self.failures

    @property
    def failures(self) -> list[Step]:
        return [step for step in self.steps if step.status == "failed"]

    def at_stage(self, stage: str) -> dict[tuple[str, str], Step]:
        """Return the steps for `stage`, keyed by `(database, table)`."""
        return {
            (step.database_name, step.table_name): step
            for step in self.steps
            if step.stage == stage
        }

    def attempt(
        self,
        database: str,
        table: str,
        stage: str,
        step_fn: Callable[[], MaterializationResult],
    ) -> Step:
        """Run and time a step. Failures are recorded rather than raised so that other tables can continue."""
        step = Step(database, table, stage, "ok", started_at=datetime.now(UTC))
        start_time = time.monotonic()
        try:
            step = replace(step, **step_fn()._asdict())
        except Exception as error:
            action = "refused" if isinstance(error, TableExists) else None
            step = replace(
                step, status="failed", action=action, error=self.explain(error)
            )
        features = self.shapes.get((database, table), TableFeatures())
        step = replace(
            step, seconds=time.monotonic() - start_time, **features._asdict()
        )
        _log.info("%s.%s, %s stage: %s", database, table, stage, step.detail)
        self.steps.append(step)
        return step

    def skip(self, database: str, table: str, stage: str) -> None:
        """Record a step as skipped because it could not start."""
        self.steps.append(Step(database, table, stage, "skipped"))

    def fail(self, reason: str) -> None:
        """Record a run-level failure that is not specific to a table."""
        self.error = f"{self.error}\n{reason}" if self.error else reason

    def explain(self, error: BaseException) -> str:
        """Format an error message with stack frames removed and credentials redacted."""
        lines = [
            line
            for line in str(error).splitlines()
            if not line.startswith(("\tat ", "\t\tat ", "\t..."))
        ]
        return self.redact(f"{type(error).__name__}: " + "\n".join(lines))

    def report(self) -> DataFrame:
        """Return one row per step, with a column for each `Step` field."""
        return create_local_dataframe(
            self.lake.spark, map(astuple, self.steps), STEP_COLUMNS
        )


class MigrationFailed(Exception):
    """Raised for a run with failures, after all other tables have finished. `run` holds the per-table results."""

    def __init__(self, run: Run) -> None:
        failed_steps = [
            f"{step.database_name}.{step.table_name} ({step.stage})"
            for step in run.failures
        ]
        super().__init__(
            f"{run.job} failed: {', '.join(filter(None, [*failed_steps, run.error]))}"
        )
        self.run = run


@contextmanager
def logged_run(
    job: str, lake: Lake, redact: Callable[[str], str], raise_on_failure: bool
) -> Iterator[Run]:
    """Yield a run and always append it to the lake's run log on exit.

    If `raise_on_failure` is set and the run recorded failures, raise `MigrationFailed` after logging.
    """
    run = Run(job, lake, redact)
    try:
        yield run
        for database in sorted(run.databases):
            run.leftover_bytes |= leftovers(lake, database)
    except BaseException as error:
        run.fail(run.explain(error))
        raise
    finally:
        _append_to_log(run)
    if raise_on_failure and not run.succeeded:
        raise MigrationFailed(run)


def read_run_log(lake: Lake) -> DataFrame:
    """Return one row per run on this lake, with its start, end, duration, success flag, steps and orphaned folders."""
    storage.make_folder(lake.spark, lake.state_folder("runs"))
    return lake.spark.read.json(lake.state_folder("runs"), RUN_COLUMNS)


def _append_to_log(run: Run) -> None:
    ended_at = datetime.now(UTC)
    entry = {
        "run_id": run.run_id,
        "job": run.job,
        "started_at": run.started_at,
        "ended_at": ended_at,
        "seconds": (ended_at - run.started_at).total_seconds(),
        "succeeded": run.succeeded,
        "error": run.error,
        "steps": [asdict(step) for step in run.steps],
        "leftover_bytes": run.leftover_bytes,
    }
    file_name = f"{run.started_at:%Y%m%dT%H%M%S}-{run.run_id}.json"
    json_line = json.dumps(entry, default=datetime.isoformat) + "\n"
    storage.write_text(
        run.lake.spark, run.lake.state_folder("runs"), file_name, json_line
    )
