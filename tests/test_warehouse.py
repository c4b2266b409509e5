"""Tests for refreshing and publishing managed tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lakemover import Parquet, row_counts
from lakemover.errors import ProtectedData
from lakemover.lake.loading import load_by_month, month_of, with_month
from lakemover.tables import Table
from lakemover.tables.partitions import replace_rows
from lakemover.warehouse import large_values, refresh
from lakemover.warehouse.releases import (
    prepare_staging_schema,
    publish_release,
    verify_copy,
)
from tests.support import assert_same_rows, bag, local_files

ENTRIES_SCHEMA = "note string, at timestamp_ntz, day date"


def entry(note, day):
    return note, day and datetime(2024, 1, day), day and date(2024, 1, day)


@pytest.fixture
def table(lake):
    return lake.managed("db").create().table("t")


@pytest.fixture(params=[None, "day"], ids=["whole", "partitioned"])
def layout(request):
    return Parquet(request.param)


def test_catch_up_reloads_only_from_watermark_and_is_idempotent(frame, table, layout):
    retained_rows = [entry("stale but early", 2), entry("undated", None)]
    recent_rows = [
        entry("at the mark", 3),
        entry("late", 9),
        entry("late", 9),
        entry("new", 20),
    ]
    table.save(
        frame(
            ENTRIES_SCHEMA,
            *retained_rows,
            entry("withdrawn", 3),
            entry("withdrawn", 10),
        ),
        file_format=layout,
    )
    source_df = frame(ENTRIES_SCHEMA, entry("early", 2), *recent_rows)

    watermark = refresh.catch_up(table, source_df, "at")
    assert watermark == "2024-01-03 00:00:00"
    assert_same_rows(table.read(), frame(ENTRIES_SCHEMA, *retained_rows, *recent_rows))
    refresh.reload_from_watermark(table, source_df, "at", watermark)
    assert refresh.catch_up(table, source_df, "at") == "2024-01-13 00:00:00"
    assert_same_rows(table.read(), frame(ENTRIES_SCHEMA, *retained_rows, *recent_rows))


def test_catch_up_interrupted_after_latest_partition_recovers_without_data_loss(
    frame, table, monkeypatch
):
    def crash_after_partial_write(target, stale_condition, new_df):
        replace_rows(target, F.lit(False), new_df.filter("note = 'newest'"))
        raise SystemExit

    table.save(frame(ENTRIES_SCHEMA, entry("old", 1)), file_format=Parquet("day"))
    source_df = frame(
        ENTRIES_SCHEMA, entry("old", 1), entry("between", 5), entry("newest", 30)
    )
    with monkeypatch.context() as patched, pytest.raises(SystemExit):
        patched.setattr(refresh, "replace_rows", crash_after_partial_write)
        refresh.catch_up(table, source_df, "at", timedelta(days=1))
    refresh.catch_up(table, source_df, "at", timedelta(days=1))
    assert_same_rows(table.read(), source_df)


def test_catch_up_prunes_earlier_month_partitions(frame, table):
    def make_notes_df(*rows):
        return frame(
            "note string, at timestamp_ntz",
            *[
                (note, month_day and datetime(2024, *month_day))
                for note, month_day in rows
            ],
        )

    retained_rows = [("early", (1, 5)), ("before", (9, 20)), ("undated", None)]
    recent_rows = [("late", (9, 28)), ("new", (11, 1))]
    load_by_month(
        make_notes_df(*retained_rows, ("withdrawn", (9, 29)), ("withdrawn", (10, 2))),
        table,
        "at",
        "month",
    )
    (january_file,) = [
        path for path in local_files(table) if path.parent.name == "month=2024-01-01"
    ]
    original_bytes = january_file.read_bytes()
    # Deliberately corrupt the file so that any attempt to read it fails.
    january_file.write_bytes(bytes(len(original_bytes)))

    source_df = with_month(
        make_notes_df(("changed", (1, 5)), *recent_rows), "at", "month"
    )
    assert (
        refresh.catch_up(table, source_df, "at", partition_of=month_of)
        == "2024-09-25 00:00:00"
    )
    january_file.write_bytes(original_bytes)
    assert_same_rows(
        table.read().drop("month"), make_notes_df(*retained_rows, *recent_rows)
    )


def test_repair_syncs_table_with_source_and_rerun_is_noop(frame, table, layout):
    source_df = frame(
        ENTRIES_SCHEMA,
        entry("same", 1),
        entry("once", 2),
        entry("absent", 3),
        entry(None, None),
    )
    stale_rows = [
        entry("same", 1),
        entry("once", 2),
        entry("once", 2),
        entry("withdrawn", 4),
        entry("null", None),
    ]
    table.save(frame(ENTRIES_SCHEMA, *stale_rows), file_format=layout)

    report_by_day = {
        row.day and row.day.day: row[1:]
        for row in refresh.repair_days(table, source_df, "day").collect()
    }
    assert report_by_day == {
        1: ("untouched", 1, 1),
        2: ("replaced", 2, 1),
        3: ("added", 0, 1),
        4: ("dropped", 1, 0),
        None: ("replaced", 1, 1),
    }
    assert_same_rows(table.read(), source_df)
    files_before = set(local_files(table))
    assert {
        row.action for row in refresh.repair_days(table, source_df, "day").collect()
    } == {"untouched"}
    assert set(local_files(table)) == files_before


def test_repair_raises_when_table_still_differs_from_source(frame, table, monkeypatch):
    table.save(frame(ENTRIES_SCHEMA))
    monkeypatch.setattr(refresh, "replace_rows", lambda *args: None)
    with pytest.raises(refresh.RepairFailedError):
        refresh.repair_days(table, frame(ENTRIES_SCHEMA, entry("absent", 1)), "day")


def test_repeated_upsert_changes_only_action_and_preserves_quarantine(
    frame, lake, table
):
    quarantine = lake.quarantine("db").create().table("t")
    null_key_row = (None, "keyless", 1, True)
    table.save(
        frame(
            "id int, v string, at int, old boolean",
            (1, "a", 1, True),
            (2, "b", 1, True),
            null_key_row,
            null_key_row,
        )
    )
    source_df = frame(
        "id int, v string, at int, new string", (1, None, 2, "x"), (3, "c", None, "y")
    )

    for update_action, insert_action in [("updated", "inserted"), ("kept", "kept")]:
        refresh.upsert_latest(table, source_df, "id", "at", quarantine)
        expected_rows = [
            (1, None, 2, "x", update_action),
            (2, "b", 1, None, "deleted"),
            (3, "c", None, "y", insert_action),
        ]
        assert bag(table.read()) == dict.fromkeys(expected_rows, 1)
        assert bag(quarantine.read()) == {(*null_key_row, "id is null"): 2}


def test_upsert_preserves_table_partitioning(frame, lake, table, layout):
    table.save(frame(ENTRIES_SCHEMA, entry("old", 1)), file_format=layout)
    quarantine = lake.quarantine("db").create().table("t")
    refresh.upsert_latest(
        table, frame(ENTRIES_SCHEMA, entry("new", 2)), "note", "at", quarantine
    )
    assert (
        table.files().partition_by == layout.partition_by and table.read().count() == 2
    )


@pytest.mark.parametrize(
    ("schema", "rows", "verdict"),
    [
        ("a double, b string", [(-0.0, "x"), (float("nan"), None)], "pass"),
        ("a double, b string", [(0.0, "x"), (float("nan"), "")], "content"),
        ("a double, b string", [(0.0, "x")], "count"),
        ("a float, b string", [(0.0, "x"), (float("nan"), None)], "schema"),
        ("b string, a double", [("x", 0.0), (None, float("nan"))], "schema"),
    ],
)
def test_verify_copy_returns_expected_verdict(frame, schema, rows, verdict):
    assert (
        verify_copy(
            frame(schema, *rows),
            frame("a double, b string", (float("nan"), None), (0.0, "x")),
        )
        == verdict
    )


def test_rejected_release_stays_in_staging_and_leaves_managed_tables_unchanged(
    spark, lake
):
    first_tables, second_tables = (
        {name: spark.range(size) for name in "ab"} for size in (1, 2)
    )
    assert publish_release(lake, "db", "one", first_tables, first_tables).published
    assert not publish_release(
        lake, "db", "two", second_tables | {"b": spark.range(1, 3)}, second_tables
    ).published
    assert dict(row_counts(lake.managed("db")).collect()) == {"a": 1, "b": 1}
    assert dict(row_counts(lake.staging("db")).collect()) == {"two_a": 2, "two_b": 2}
    assert publish_release(lake, "db", "three", second_tables, second_tables).published
    assert dict(row_counts(lake.managed("db")).collect()) == {"a": 2, "b": 2}


def test_release_rolls_back_all_tables_when_one_swap_fails(spark, lake):
    managed_db = lake.managed("db").create()
    managed_db.table("a").save(spark.range(1))
    spark.range(1).write.saveAsTable(managed_db.table("protected").sql_name)
    tables = {name: spark.range(5) for name in ("a", "new", "protected")}
    with pytest.raises(ProtectedData):
        publish_release(lake, "db", "one", tables, tables)
    assert dict(row_counts(managed_db).collect()) == {"a": 1, "protected": 1}


def test_failed_release_restores_partitions_relocated_by_repair(
    spark, frame, lake, table
):
    table.save(
        frame(
            ENTRIES_SCHEMA, entry("same", 1), entry("stale", 2), entry("withdrawn", 3)
        ),
        file_format=Parquet("day"),
    )
    repaired_df = frame(
        ENTRIES_SCHEMA,
        entry("same", 1),
        *[entry("fresh", 2)] * 7,
        entry("new", 4),
        entry("undated", None),
    )
    refresh.repair_days(table, repaired_df, "day")
    spark.range(1).write.saveAsTable(lake.managed("db").table("protected").sql_name)
    tables = {name: spark.range(5) for name in ("t", "protected")}
    with pytest.raises(ProtectedData):
        publish_release(lake, "db", "one", tables, tables)
    assert_same_rows(table.read(), repaired_df)


def test_interrupted_table_swap_is_completed_by_next_job(spark, lake, monkeypatch):
    def crash_on_table_b(table, files, original_point_at=Table.point_at):
        if table == lake.managed("db").table("b"):
            raise SystemExit
        return original_point_at(table, files)

    first_tables, second_tables = (
        {name: spark.range(size) for name in "ab"} for size in (1, 2)
    )
    publish_release(lake, "db", "one", first_tables, first_tables)
    with monkeypatch.context() as patched, pytest.raises(SystemExit):
        patched.setattr(Table, "point_at", crash_on_table_b)
        publish_release(lake, "db", "two", second_tables, second_tables)
    assert prepare_staging_schema(lake, "db").tables() == []
    assert dict(row_counts(lake.managed("db")).collect()) == {"a": 2, "b": 2}


def test_large_values_round_trip_through_overflow_table(frame, lake, table):
    source_df = frame(
        "id int, text string, image binary",
        (1, "éé", b"12345"),
        (2, "ééé", b""),
        (3, None, None),
    )
    overflow_table = lake.database("db").create().table("side")
    columns = ["text", "image"]
    large_values.load_with_overflow(
        source_df, "id", columns, table, overflow_table, limit=4
    )
    assert bag(table.read()) == {
        (1, "éé", None): 1,
        (2, None, b""): 1,
        (3, None, None): 1,
    }
    assert_same_rows(
        large_values.read_with_overflow("id", columns, table, overflow_table), source_df
    )
