"""Tests for streaming queries across stops, restarts and micro-batch replays."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemover.errors import TableExists
from lakemover.lake.text_tables import TextTable
from lakemover.streaming.appending import (
    append_stream,
    await_streams,
    read_landing_stream,
)
from lakemover.streaming.change_log import apply_change_log
from lakemover.streaming.merging import MergedTable
from lakemover.streaming.progress import (
    start_daily_stats_stream,
    create_stateful_session,
)
from lakemover.streaming.promotion import (
    MALFORMED_LINES_TABLE,
    start_promotion_stream,
    compute_promotion_totals,
)
from tests.support import assert_same_rows, bag, local_files


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing")


def delete_last_commits(lake) -> None:
    """Delete each stream's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(lake.root).glob("*/streams/*/progress/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def test_appends_are_exactly_once_across_restarts(spark, frame, lake, landing):
    database = lake.database("db")
    table = lake.database("db").table("t")
    for rows in ([(1,), (1,), (None,)], [(1,), (2,)], [(0,)]):
        frame("n int", *rows).write.parquet(landing, mode="append")
        await_streams(
            [
                append_stream(
                    read_landing_stream(spark, landing, "n int", bytes_per_batch="1"),
                    database,
                    "t",
                )
            ]
        )
        delete_last_commits(lake)

    data_file = local_files(table)[0]
    data_file.with_name("left-by-a-lost-task.parquet").write_bytes(
        data_file.read_bytes()
    )
    table.unregister()
    await_streams(
        [append_stream(read_landing_stream(spark, landing, "n int"), database, "t")]
    )
    assert_same_rows(
        table.read(), frame("n int", (1,), (1,), (None,), (1,), (2,), (0,))
    )
    assert all(path.name.endswith(".snappy.parquet") for path in local_files(table))


def test_stream_stays_active_with_trigger_interval(spark, lake, landing):
    spark.range(2).write.parquet(landing)
    stream = append_stream(
        read_landing_stream(spark, landing, "id long"),
        lake.database("db"),
        "t",
        every="1 second",
    )
    try:
        spark.range(2, 5).write.parquet(landing, mode="append")
        stream.query.processAllAvailable()
        stream.refresh()
        assert stream.query.isActive
        assert_same_rows(lake.database("db").table("t").read(), spark.range(5))
    finally:
        stream.query.stop()


def test_stream_rejects_existing_batch_table(spark, lake, landing):
    spark.range(2).write.parquet(landing)
    lake.database("db").create().table("t").save(spark.range(1))
    with pytest.raises(TableExists):
        append_stream(
            read_landing_stream(spark, landing, "id long"), lake.database("db"), "t"
        )


def test_lines_are_routed_exactly_once_to_tables_or_quarantine(
    spark, frame, lake, landing
):
    schema = "folder string, file_name string, line_no long, line string"
    quarantine = lake.quarantine("db")
    tables = [
        TextTable("x", "db", "x", "x", ",", StructType.fromDDL("n int, v string")),
        TextTable("y", "db", "y", "y", "|", StructType.fromDDL("ok boolean")),
    ]
    # Synthetic test data; some lines are deliberately malformed.
    batches = [
        [("x", "f", 1, "1,a"), ("x", "f", 2, "cut"), ("z", "f", 1, "")],
        [("x", "f", 3, "one,\\N")],
        [],
    ]
    for rows in batches:
        frame(schema, *rows).write.parquet(landing, mode="append")
        (stream,) = start_promotion_stream(
            read_landing_stream(spark, landing, schema), tables, lake, quarantine
        )
        await_streams([stream])
        delete_last_commits(lake)

    assert bag(lake.managed("db").table("x").read()) == {(1, "a"): 1, (None, None): 1}
    assert bag(quarantine.table(MALFORMED_LINES_TABLE).read()) == {
        ("x", "f", 2, "cut", "too few fields"): 1
    }
    assert bag(compute_promotion_totals(tables, lake, quarantine)) == {
        ("x", 2, 1, 2): 1,
        ("y", 0, 0, 0): 1,
    }


def test_daily_stats_count_late_and_duplicate_attempts_once(
    spark, frame, lake, landing
):
    schema = "attempt_id long, database_name string, stage string, status string, started_at timestamp_ntz, row_count long"
    noon = datetime(2024, 5, 1, 12)
    late_event_time = datetime(2019, 1, 1)
    first_attempt = (1, "db", "lake", "ok", noon, 10)
    batches = [
        [first_attempt, first_attempt],
        [(2, "db", "lake", "failed", noon.replace(hour=9), 99), first_attempt],
        [(3, "db", "lake", "ok", late_event_time, None), first_attempt],
    ]
    session = create_stateful_session(spark, 2)
    operations_db = lake.managed("operations")
    totals = []
    for rows in batches:
        frame(schema, *rows).write.parquet(landing, mode="append")
        await_streams(
            [
                start_daily_stats_stream(
                    read_landing_stream(session, landing, schema),
                    operations_db,
                    "tally",
                )
            ]
        )
        delete_last_commits(lake)
        totals.append(
            sum(
                row.attempt_count
                for row in operations_db.table("tally").read().collect()
            )
        )

    assert totals == [1, 2, 3] and len(local_files(operations_db.table("tally"))) == 2
    assert bag(operations_db.table("tally").read().drop("load_month")) == {
        ("db", "lake", date(2024, 5, 1), 2, 1, 1, 10, noon): 1,
        ("db", "lake", date(2019, 1, 1), 1, 1, 0, 0, late_event_time): 1,
    }


def test_merged_table_limits_file_count_and_ignores_replayed_batch(frame, lake):
    batch_df = frame("n long, part int", (1, 1), (1, 2))
    database = lake.managed("db")

    def open_table():
        return MergedTable(
            database,
            "t",
            batch_df.schema,
            lambda combined_df: combined_df.groupBy("part").agg(F.sum("n").alias("n")),
        )

    table = open_table()
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.merge(batch_df, batch_id)
    database.table("t").unregister()
    open_table().merge(batch_df, 4)
    assert bag(database.table("t").read()) == {(5, 1): 1, (5, 2): 1}
    assert (
        len(local_files(database.table("t"))) == 2
        and len(list(Path(lake.root).rglob("*.parquet"))) == 4
    )


def test_change_log_applies_latest_change_and_ignores_stale_events_after_delete(
    spark, frame, lake, landing
):
    schema = "id int, at int, operation string, value string"
    managed_db = lake.managed("db")
    batches = [
        (
            [(1, 1, "insert", "a"), (2, 5, "delete", None), (3, 2, "update", "c")],
            {1: "a", 3: "c"},
        ),
        (
            [(1, 4, "delete", None), (2, 3, "update", "late"), (3, 1, "delete", None)],
            {3: "c"},
        ),
        (
            [(1, 1, "insert", "a"), (2, 6, "insert", "again"), (3, 3, "update", None)],
            {2: "again", 3: None},
        ),
    ]
    for rows, expected in batches:
        frame(schema, *rows, *rows).write.parquet(landing, mode="append")
        await_streams(
            [
                apply_change_log(
                    read_landing_stream(spark, landing, schema),
                    managed_db,
                    "t",
                    ["id"],
                    ["at"],
                    buckets=2,
                )
            ]
        )
        assert bag(managed_db.table("t").read().select("id", "value")) == dict.fromkeys(
            expected.items(), 1
        )
        delete_last_commits(lake)
        managed_db.table("t").unregister()
