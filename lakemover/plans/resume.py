"""Resumable migrations that can be interrupted at any point and restarted without repeating completed work."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakemover import storage
from lakemover.functions.names import lake_name
from lakemover.lake.housekeeping import unused_folders
from lakemover.lake.loading import reset_databases
from lakemover.operators.concurrency import run_concurrently
from lakemover.operators.frames import union_with_label
from lakemover.plans.migration import (
    Options,
    find_work,
    import_table,
    promote_table,
    start_run,
)
from lakemover.plans.runs import LAKE, MANAGED, Run
from lakemover.plans.work_list import WorkItem
from lakemover.reconcile.counts import row_counts
from lakemover.sources.base import BASE_TABLE, Source
from lakemover.tables import Lake, Namespace, StoredFiles
from lakemover.warehouse.external import attach_external_schema, attach_table
from lakemover.warehouse.managed import MaterializationResult, create_managed_schema

_ENTRY_COLUMNS = (
    "table_name string, stage string, finished_by int, row_count bigint, files string"
)


@dataclass(frozen=True)
class MigrationJournal:
    """Persistent journal of a database migration, with one file per run and per completed stage.

    Each entry fully describes the stage's files, so recovery does not depend on the catalog or any other state.
    """

    lake: Lake
    database: str
    migration: str

    def start_run(self) -> int:
        """Record the start of a new run and return its 1-based run number."""
        previous_runs = [
            name
            for name in storage.list_names(self.lake.spark, self._folder("runs"))
            if name.isdigit()
        ]
        storage.write_text(
            self.lake.spark, self._folder("runs"), str(len(previous_runs) + 1), ""
        )
        return len(previous_runs) + 1

    def record(self, table_name: str, stage: str, run_no: int, row_count: int) -> None:
        """Record that a stage has completed for a table."""
        table = self.schema_of(stage).table(table_name)
        files = json.dumps(asdict(table.files())) if table.exists() else None
        entry = dict(
            table_name=table.name,
            stage=stage,
            finished_by=run_no,
            row_count=row_count,
            files=files,
        )
        file_name = f"{stage}-{table.name}-{run_no}.json"
        storage.write_text(
            self.lake.spark, self._folder("finished"), file_name, json.dumps(entry)
        )

    def entries(self) -> DataFrame:
        """Return the latest entry for each completed table and stage."""
        storage.make_folder(self.lake.spark, self._folder("finished"))
        entries_df = self.lake.spark.read.json(
            self._folder("finished"), _ENTRY_COLUMNS, mode="FAILFAST"
        )
        latest = F.max(F.struct("finished_by", "row_count", "files")).alias("latest")
        return (
            entries_df.groupBy("table_name", "stage")
            .agg(latest)
            .select("table_name", "stage", "latest.*")
        )

    def progress(self) -> DataFrame:
        """Return `(table_name, stage, finished_by, row_count)`: the run that wrote each table and its current count."""
        counts_df = union_with_label(
            "stage",
            {stage: row_counts(self.schema_of(stage)) for stage in (LAKE, MANAGED)},
        )
        return (
            self.entries()
            .select("table_name", "stage", "finished_by")
            .join(counts_df, ["table_name", "stage"], "left")
        )

    def schema_of(self, stage: str) -> Namespace:
        return (
            self.lake.database(self.database)
            if stage == LAKE
            else self.lake.managed(self.database)
        )

    def _folder(self, subfolder: str) -> str:
        return self.lake.state_folder(
            "journals", self.schema_of(LAKE).name, lake_name(self.migration), subfolder
        )


def migrate_resumably(
    source: Source,
    database: str,
    lake: Lake,
    migration: str,
    options: Options = Options(),
) -> Run:
    """Migrate a database's base tables, resuming any previous run with the same `migration` name.

    A journaled stage is reported as `kept` if its table's files and row count still match the journal,
    and is rerun otherwise. Files from an incomplete write are orphaned and never read; the stage
    restarts in a new folder.
    """
    journal = MigrationJournal(lake, database.lower(), migration)
    with start_run("migrate_resumably", source, lake, options) as run:
        work_list = find_work(run, source, database, BASE_TABLE)
        if work_list.databases:
            resumed = _ResumedRun(
                run,
                journal.start_run(),
                _recover_completed_stages(journal, options),
                journal,
                source,
                options,
            )
            run_concurrently(
                lake.spark,
                [partial(resumed.migrate, item) for item in work_list.items],
                options.concurrency,
            )
            attach_external_schema(lake, journal.database, options.concurrency)
    return run


@dataclass(frozen=True)
class _ResumedRun:
    """A single run of a journaled migration. `finished` maps each skippable `(table, stage)` to its row count."""

    run: Run
    run_no: int
    finished: Mapping[tuple[str, str], int]
    journal: MigrationJournal
    source: Source
    options: Options

    def migrate(self, item: WorkItem) -> None:
        database = self.journal.database
        table = item.table.lower()
        import_step = self.run.attempt(
            database, table, LAKE, partial(self._once, LAKE, item)
        )
        if import_step.status == "ok":
            self.run.attempt(
                database,
                table,
                MANAGED,
                partial(self._once, MANAGED, item, import_step.row_count),
            )
        else:
            self.run.skip(database, table, MANAGED)

    def _once(
        self, stage: str, item: WorkItem, lake_row_count: int | None = None
    ) -> MaterializationResult:
        lake = self.run.lake
        database = self.journal.database
        table = lake_name(item.table.lower())
        if (table, stage) in self.finished and not item.conflict:
            return MaterializationResult("kept", self.finished[table, stage])
        if stage == LAKE:
            result = import_table(
                self.run, self.source, item, "overwrite", self.options
            )
        else:
            attach_table(lake, database, table)
            result = promote_table(lake, database, table, self.options, lake_row_count)
        self.journal.record(table, stage, self.run_no, result.row_count)
        return result


def _recover_completed_stages(
    journal: MigrationJournal, options: Options
) -> dict[tuple[str, str], int]:
    """Recover state from the journal and return the row count of each `(table, stage)` that still matches it."""
    lake = journal.lake
    entries = journal.entries().collect()
    if not entries:
        reset_databases(lake, [journal.database])
    lake.database(journal.database).create()
    create_managed_schema(lake, journal.database, options.warehouse)
    restore_tasks = [
        partial(_try_restore_table, journal, entry, options) for entry in entries
    ]
    valid_entries = list(
        compress(
            entries, run_concurrently(lake.spark, restore_tasks, options.concurrency)
        )
    )
    for orphaned_folder in unused_folders(lake, journal.database):
        storage.delete_owned_folder(lake.spark, orphaned_folder)
    # A managed table is valid only if it was built from the current version of the lake table.
    import_run_by_table = {
        entry.table_name: entry.finished_by
        for entry in valid_entries
        if entry.stage == LAKE
    }
    return {
        (entry.table_name, entry.stage): entry.row_count
        for entry in valid_entries
        if entry.finished_by >= import_run_by_table.get(entry.table_name, math.inf)
    }


def _try_restore_table(journal: MigrationJournal, entry: Row, options: Options) -> bool:
    """Return whether a table's files and row count match `entry`, re-registering it if intact but not in the catalog."""
    table = journal.schema_of(entry.stage).table(entry.table_name)
    if not entry.files:
        return (
            options.warehouse.has_table(table)
            and options.warehouse.count(table) == entry.row_count
        )
    files = StoredFiles(**json.loads(entry.files))
    if files.count(table.spark) != entry.row_count:
        return False
    if not table.exists():
        table.point_at(files)
    return table.folders() == {files.location, *(files.partitions or {}).values()}
