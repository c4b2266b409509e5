"""Import a consistent point-in-time snapshot of related tables from a source with concurrent writes.

If the source supports snapshots, all parallel readers share one and a single full load is enough. Otherwise,
the full load runs while writes continue. The source is then frozen in a single transaction, just long enough
to diff each row's key and timestamp against the copy and refetch the days with new or changed rows. Only
files containing stale rows are rewritten. These steps are the same regardless of the source's write volume.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemover import storage
from lakemover.errors import validate_count
from lakemover.functions.predicates import is_in
from lakemover.functions.sql_text import named
from lakemover.operators.concurrency import run_concurrently
from lakemover.operators.frames import StagedFrame, create_local_dataframe, stage
from lakemover.sources.base import Source
from lakemover.tables import Lake, Table
from lakemover.warehouse.releases import prepare_staging_schema, switch_staged_tables

_DAY = "_changed_on"
_VERSION = "_version"
_FILE = "_file"


@dataclass(frozen=True)
class TrackedTable:
    """A source table and its last-modified timestamp column, which is updated on every write.

    Set `key` if the table has one. Without a key, rows with the same timestamp are indistinguishable, so
    the day on which an updated or deleted row was previously written is also refetched.
    """

    name: str
    changed_at: str
    key: Sequence[str] = ()


def import_snapshot(
    source: Source,
    database: str,
    tables: Sequence[TrackedTable],
    lake: Lake,
    concurrency: int = 4,
) -> DataFrame:
    """Load a consistent snapshot of the tables into the lake, replacing them together.

    Returns `(table_name, row_count, last_change, snapshot_at, refetched_rows)`, where `snapshot_at` is the
    latest change timestamp across all tables.
    """
    snapshot_context = source.at_one_moment(database, [table.name for table in tables])
    staging = prepare_staging_schema(lake, database)
    token = storage.unique_token()
    staged_tables = [
        _StagedTable(database, table, staging.table(f"snapshot_{token}_{table.name}"))
        for table in tables
    ]

    def run_per_table(step_fn: Callable, *args) -> list:
        return run_concurrently(
            lake.spark,
            [partial(step_fn, staged, *args) for staged in staged_tables],
            concurrency,
        )

    try:
        if not source.has_snapshots:
            run_per_table(_StagedTable.copy_all, source)
        with snapshot_context as snapshot:
            run_per_table(
                (
                    _StagedTable.copy_all
                    if source.has_snapshots
                    else _StagedTable.fetch_differences
                ),
                snapshot,
            )
        results = run_per_table(_StagedTable.finish)
    except Exception:
        for staging_table in filter(
            Table.exists, (staged.draft for staged in staged_tables)
        ):
            staging_table.drop()
        raise
    target = lake.database(database).create()
    switch_staged_tables(
        staging,
        {staged.draft: target.table(staged.table.name) for staged in staged_tables},
    )

    snapshot_at = max(
        filter(None, (last_change for _, _, last_change, _ in results)), default=None
    )
    result_schema = "table_name string, row_count long, last_change string, snapshot_at string, refetched_rows long"
    casts = {
        name: F.col(name).cast("timestamp_ntz")
        for name in ("last_change", "snapshot_at")
    }
    return create_local_dataframe(
        lake.spark, [(*row[:3], snapshot_at, row[3]) for row in results], result_schema
    ).withColumns(casts)


class _StagedTable:
    """A table's copy in the staging schema (`draft`) and the pending changes to apply to it."""

    def __init__(self, database: str, table: TrackedTable, staging_table: Table):
        self.database = database
        self.table = table
        self.draft = staging_table
        self._rows, self._days = 0, []
        self._differences: StagedFrame | None = None
        self._fetched: StagedFrame | None = None

    def copy_all(self, source: Source) -> None:
        self._rows = self.draft.save(source.read(self.database, self.table.name))

    def fetch_differences(self, source: Source) -> None:
        source_df = source.read(self.database, self.table.name)
        source_versions_df, staged_versions_df = (
            df.select(self._version().alias(_VERSION), F.lit(sign).alias("lacking"))
            for df, sign in ((source_df, 1), (self.draft.read(), -1))
        )
        diff_df = (
            source_versions_df.union(staged_versions_df)
            .groupBy(_VERSION)
            .agg(F.sum("lacking").alias("lacking"))
        )
        self._differences = stage(
            diff_df.filter("lacking != 0"), lacking=F.sum("lacking")
        )
        if self._differences.measures["lacking"] is None:
            return
        self._rows += self._differences.measures["lacking"]
        refetch_df = (
            self._differences.rows.filter("lacking > 0")
            if self.table.key
            else self._differences.rows
        )
        days_df = refetch_df.select(
            F.col(_VERSION)[self.table.changed_at].cast("date").cast("string")
        ).distinct()
        self._days = [day for (day,) in days_df.collect()]
        # Add a lower bound that can be pushed down to the source database.
        changed_at = named(self.table.changed_at)
        min_day = min(filter(None, self._days), default=None)
        is_recent = changed_at.isNull() | (
            changed_at
            >= F.lit(min_day).cast(source_df.schema[self.table.changed_at].dataType)
        )
        dated_df, is_refetched = self._dated(source_df.filter(is_recent))
        self._fetched = stage(
            dated_df.filter(is_refetched).drop(_DAY), size=F.count(F.lit(1))
        )

    def finish(self) -> tuple[str, int, str | None, int]:
        """Apply the fetched changes and return `(table_name, row_count, last_change, refetched_rows)`."""
        if self._fetched:
            self._rewrite_outdated_files()
        for staged in filter(None, (self._differences, self._fetched)):
            staged.discard()
        last_change_expr = F.max(named(self.table.changed_at)).cast("string")
        row_count, last_change = (
            self.draft.read().agg(F.count(F.lit(1)), last_change_expr).first()
        )
        validate_count(f"The snapshot of {self.table.name}", row_count, self._rows)
        return (
            self.table.name,
            row_count,
            last_change,
            self._fetched.measures["size"] if self._fetched else 0,
        )

    def _rewrite_outdated_files(self) -> None:
        folder = self.draft.files().location
        columns = [named(name) for name in self.draft.read().columns]
        df = self.draft.read().withColumns(
            {_FILE: F.col("_metadata.file_name"), _VERSION: self._version()}
        )
        df, is_refetched = self._dated(df)
        removed_df = self._differences.rows.filter("lacking < 0").select(_VERSION)
        stale_df = (
            df.filter(is_refetched)
            .select(_FILE)
            .union(df.join(removed_df, _VERSION, "left_semi").select(_FILE))
        )
        stale_files = stage(stale_df.distinct())
        valid_df = (
            df.join(stale_files.rows, _FILE, "left_semi")
            .filter(~is_refetched)
            .join(removed_df, _VERSION, "left_anti")
        )
        valid_df.select(columns).unionByName(self._fetched.rows).write.parquet(
            folder, mode="append"
        )
        storage.delete_owned_files(
            self.draft.spark,
            folder,
            (name for (name,) in stale_files.rows.toLocalIterator()),
        )
        stale_files.discard()
        self.draft.refresh()

    def _version(self) -> Column:
        return F.struct(
            *map(named, dict.fromkeys([*self.table.key, self.table.changed_at]))
        )

    def _dated(self, df: DataFrame) -> tuple[DataFrame, Column]:
        """Return `df` with a last-modified date column, and a predicate matching the days to refetch."""
        dated_df = df.withColumn(_DAY, named(self.table.changed_at).cast("date"))
        return dated_df, is_in(dated_df.schema[_DAY], self._days).eqNullSafe(True)
