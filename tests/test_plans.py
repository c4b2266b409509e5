"""Tests for physical plan structure, which determines how the queries scale to large tables."""

from __future__ import annotations

import pytest

from lakemover.cli import discover_queries
from tests.support import physical_plan, session_settings

EXPECTED_SHUFFLES = {
    "convert_legacy_types": 0,
    "external_text_scan": 0,
    "lake_ragged_lines": 1,
    "lake_table_definitions": 1,
    "legacy_import_readiness": 1,
    "reconcile_control_totals": 1,
    "reconcile_row_bags": 1,
    "reconcile_stage_counts": 1,
    "reconcile_keyed_rows": 2,
}


@pytest.fixture
def plan_of(spark, test_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: physical_plan(
            discover_queries()[name](spark, str(test_data / "sf0.001"))
        )


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLES.items())
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("- Exchange ") == shuffles
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop", "Window")
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("external_text_scan", "EqualTo(folder,lake/cards/card_swipes)"),
        ("reconcile_stage_counts", "EqualTo(status,ok)"),
        (
            "reconcile_control_totals",
            "ReadSchema: struct<booked_on:date,amount:decimal(18,2),currency:string>",
        ),
        ("reconcile_row_counts", "ReadSchema: struct<>"),
        ("managed_orphan_rows", "ReadSchema: struct<account_id:bigint,booked_on:date>"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, name, expected):
    assert expected in plan_of(name)
