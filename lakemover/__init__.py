"""Migrate entire relational databases to a data lake and then a warehouse, and reconcile the results."""

from lakemover.plans.resume import migrate_resumably
from lakemover.plans.runs import MigrationFailed, Run, read_run_log
from lakemover.reconcile.counts import row_counts
from lakemover.session import build_session
from lakemover.sources.folder import Extract, FolderSource
from lakemover.tables import DelimitedText, Lake, Parquet, QuotedText
from lakemover.warehouse.managed import reconcile_database
from lakemover.warehouse.pulling import warehouse_at

__all__ = [
    "DelimitedText",
    "Extract",
    "FolderSource",
    "Lake",
    "MigrationFailed",
    "Parquet",
    "QuotedText",
    "Run",
    "build_session",
    "migrate_resumably",
    "read_run_log",
    "reconcile_database",
    "row_counts",
    "warehouse_at",
]
