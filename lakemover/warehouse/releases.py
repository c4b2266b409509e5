"""All-or-nothing publishing of a set of tables (write-audit-publish)."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from lakemover.functions.sql_text import quote_text
from lakemover.operators.concurrency import run_concurrently
from lakemover.reconcile.bags import compare_by_fingerprint
from lakemover.tables import Lake, Namespace, Table

_PENDING_SWITCH = "switching"


class VerificationResult(NamedTuple):
    """A staged table's row count and verdict: `pass`, or the first failed check (`schema`, `count`, `content`)."""

    staged_rows: int
    verdict: str


class Release(NamedTuple):
    """Whether a release was published, with the verification result for each table."""

    published: bool
    checks: dict[str, VerificationResult]


def publish_release(
    lake: Lake,
    database: str,
    release_name: str,
    candidates: Mapping[str, DataFrame],
    sources: Mapping[str, DataFrame],
    concurrency: int = 4,
) -> Release:
    """Stage the candidates, verify each against its source, and publish them to `<db>_mng` only if all pass.

    A rejected release stays in `<db>__staging` for inspection, and the managed schema is left unchanged.
    """

    def stage_and_verify(name: str) -> VerificationResult:
        row_count = staged_tables[name].save(candidates[name], "overwrite")
        return VerificationResult(
            row_count, verify_copy(staged_tables[name].read(), sources[name])
        )

    staging = prepare_staging_schema(lake, database)
    staged_tables = {
        name: staging.table(f"{release_name}_{name}") for name in candidates
    }
    checks = run_concurrently(
        lake.spark,
        [partial(stage_and_verify, name) for name in staged_tables],
        concurrency,
    )
    all_passed = all(check.verdict == "pass" for check in checks)
    if all_passed:
        managed = lake.managed(database).create()
        switch_staged_tables(
            staging,
            {table: managed.table(name) for name, table in staged_tables.items()},
        )
    return Release(all_passed, dict(zip(staged_tables, checks)))


def verify_copy(target_df: DataFrame, source_df: DataFrame) -> str:
    """Return `pass` or the first failed check. Count and content share one scan per side, with no row shuffle."""
    if target_df.dtypes != source_df.dtypes:
        return "schema"
    comparison = compare_by_fingerprint(source_df, target_df, []).first()
    if comparison.source_rows != comparison.target_rows:
        return "count"
    return "pass" if comparison.status == "match" else "content"


def prepare_staging_schema(lake: Lake, database: str) -> Namespace:
    """Return `<db>__staging`, creating it if needed and completing any switch left pending by a crashed process."""
    staging = lake.staging(database).create()
    if staging.table(_PENDING_SWITCH).exists():
        _apply_pending_switch(staging)
    return staging


def switch_staged_tables(staging: Namespace, targets: Mapping[Table, Table]) -> None:
    """Point each target table at the files of its staged table.

    The updates are metadata-only and run in quick succession. If one fails, the earlier ones are rolled back.
    The full plan is first recorded in one catalog entry, so `prepare_staging_schema` can finish it after a crash.
    """
    plan_json = json.dumps(
        {
            staged.name: (target.database, target.name)
            for staged, target in targets.items()
        }
    )
    staging.table(_PENDING_SWITCH).define_view(
        f"SELECT {quote_text(plan_json)} AS moves"
    )
    _apply_pending_switch(staging)


def _apply_pending_switch(staging: Namespace) -> None:
    plan_view = staging.table(_PENDING_SWITCH)
    undo_log = []
    plan = json.loads(plan_view.read().first().moves)
    try:
        for staged_name, target_identifier in plan.items():
            target = Table(staging.spark, *target_identifier)
            undo_log.append(
                (target, target.point_at(staging.table(staged_name).files()))
            )
    except Exception:
        for target, previous_files in reversed(undo_log):
            if previous_files:
                target.point_at(previous_files)
            else:
                target.unregister()
        plan_view.unregister()
        raise
    plan_view.unregister()
    for staged_name in plan:
        staging.table(staged_name).unregister()
