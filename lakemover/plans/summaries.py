"""Run summaries with one row per table, combining step results with the current state of each table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lakemover.functions.names import lake_name
from lakemover.operators.frames import create_local_dataframe
from lakemover.plans.runs import LAKE, MANAGED, Run
from lakemover.reconcile.counts import row_counts
from lakemover.tables import Namespace, Table

_OUTCOME_COLUMNS = "database_name string, table_name string, status string, column_names string, lake_rows long, managed_rows long"


def summarize_migration(run: Run) -> DataFrame:
    """Summarize an end-to-end run by table: status (`ok` or `failed`), managed columns and row count at each stage."""
    promotion_steps = run.at_stage(MANAGED)
    summary_rows = []
    for (database, table), import_step in sorted(run.at_stage(LAKE).items()):
        promotion_step = promotion_steps[database, table]
        succeeded = import_step.status == promotion_step.status == "ok"
        column_names = (
            _format_column_names(run.lake.managed(database).table(table))
            if succeeded
            else None
        )
        status = "ok" if succeeded else "failed"
        summary_rows.append(
            (
                database,
                table,
                status,
                column_names,
                import_step.row_count,
                promotion_step.row_count,
            )
        )
    return create_local_dataframe(run.lake.spark, summary_rows, _OUTCOME_COLUMNS)


def summarize_create_import(run: Run) -> DataFrame:
    """Summarize a create-mode import by table: status (`created`, `exists` or `failed`) and lake row count, if any."""
    summary_rows = []
    for (database, name), step in sorted(run.at_stage(LAKE).items()):
        table = run.lake.database(database).table(name)
        row_count = step.row_count
        if row_count is None and table.exists():
            row_count = table.read().count()
        summary_rows.append(
            (
                name,
                {"created": "created", "refused": "exists"}.get(step.action, "failed"),
                row_count,
            )
        )
    return create_local_dataframe(
        run.lake.spark, summary_rows, "table_name string, status string, lake_rows long"
    )


def summarize_overwrite_import(
    run: Run, database: str, counts_before: Mapping[str, int]
) -> DataFrame:
    """Summarize an overwrite-mode import for each table currently in the lake database.

    Reports the action (`replaced`, `created` or `untouched`), row counts before and after, and column names.
    """
    schema = run.lake.database(database)
    actions = _get_actions_by_table(run, database, LAKE)
    counts_after = _collect_row_counts(schema)
    summary_rows = [
        (
            name,
            actions.get(name, "untouched"),
            counts_before.get(name),
            count,
            _format_column_names(schema.table(name)),
        )
        for name, count in sorted(counts_after.items())
    ]
    result_schema = "table_name string, action string, rows_before long, rows_after long, column_names string"
    return create_local_dataframe(run.lake.spark, summary_rows, result_schema)


def summarize_promotion(run: Run, database: str) -> DataFrame:
    """Summarize a promotion for each table currently in the managed schema.

    Reports the action (`left` if there was none), lake and warehouse row counts, and column names.
    """
    schema = run.lake.managed(database)
    actions = _get_actions_by_table(run, database, MANAGED)
    external_counts = _collect_row_counts(run.lake.external(database))
    summary_rows = [
        (
            name,
            actions.get(name, "left"),
            external_counts.get(name),
            count,
            _format_column_names(schema.table(name)),
        )
        for name, count in sorted(_collect_row_counts(schema).items())
    ]
    result_schema = "table_name string, action string, external_rows long, managed_rows long, column_names string"
    return create_local_dataframe(run.lake.spark, summary_rows, result_schema)


def _get_actions_by_table(run: Run, database: str, stage: str) -> dict[str, str]:
    steps = [
        step
        for step in run.at_stage(stage).values()
        if step.database_name == database.lower()
    ]
    return {lake_name(step.table_name): step.action for step in steps if step.action}


def _collect_row_counts(schema: Namespace) -> dict[str, int]:
    return dict(row_counts(schema).collect())


def _format_column_names(table: Table) -> str:
    return ",".join(table.read().columns)
