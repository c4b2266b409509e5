"""Tests for snapshot imports of tables that receive continuous writes."""

from __future__ import annotations

import itertools
import threading
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from lakemover.plans.snapshot import TrackedTable, import_snapshot
from tests.support import FrameSource, assert_same_rows, bag, local_files

TABLES = [
    TrackedTable("postings", "at"),
    TrackedTable("accounts", "at", key=["account"]),
]
KEYLESS_TABLES = [TrackedTable("postings", "at"), TrackedTable("accounts", "at")]


class MutatingBankSource(FrameSource):
    """A fake source that applies the next three events before each read or snapshot."""

    def __init__(self, frame, events):
        self.frame = frame
        self.events = iter(events)
        self.now = datetime(2024, 1, 1)
        self.accounts = {
            1: (0, self.now),
            2: (0, None),
            3: (0, self.now),
            4: (0, self.now),
        }
        self.postings = []

    def read(self, database, table):
        return self.go_on()[database, table]

    @contextmanager
    def at_one_moment(self, database, tables):
        self.held = self.go_on()
        yield FrameSource(None, self.held)

    def go_on(self):
        for event in itertools.islice(self.events, 3):
            self.now += timedelta(hours=10, microseconds=500)
            event(self)
        rows = {
            "postings": self.postings,
            "accounts": [(key, *row) for key, row in self.accounts.items()],
        }
        return {
            ("db", name): self.frame(
                "account int, amount int, at timestamp_ntz", *rows[name]
            )
            for name in rows
        }

    def pay(self):
        self.postings += [(1, 5, self.now)] * 2
        self.accounts[1] = (self.accounts[1][0] + 10, self.now)

    def late_note(self):
        self.postings += [(2, 0, datetime(2023, 1, 1)), (2, 0, None)]

    def close(self):
        self.accounts.pop(max(self.accounts.keys() - {1}, default=None), None)


def assert_matches_snapshot(lake, source):
    for (database, name), expected_df in source.held.items():
        assert_same_rows(lake.database(database).table(name).read(), expected_df)


@pytest.mark.parametrize("tables", [TABLES, KEYLESS_TABLES])
def test_changing_source_is_imported_as_consistent_snapshot(frame, lake, tables):
    source = MutatingBankSource(
        frame,
        itertools.cycle(
            [
                MutatingBankSource.pay,
                MutatingBankSource.close,
                MutatingBankSource.late_note,
            ]
        ),
    )
    report_df = import_snapshot(source, "db", tables, lake, concurrency=1)
    assert_matches_snapshot(lake, source)
    last_updated_at = source.accounts[1][1]
    expected = {
        ("postings", 12, last_updated_at, last_updated_at): 1,
        ("accounts", 1, last_updated_at, last_updated_at): 1,
    }
    assert bag(report_df.drop("refetched_rows")) == expected


def test_detects_change_with_same_daily_count_and_max_timestamp(frame, lake):
    def seed_accounts(source):
        source.accounts = {
            1: (0, datetime(2024, 1, 1, 8)),
            2: (0, datetime(2024, 1, 1, 20)),
        }

    def replace_account(source):
        source.accounts = {3: (0, datetime(2024, 1, 1, 9)), 2: source.accounts[2]}

    import_snapshot(
        MutatingBankSource(frame, [*[seed_accounts] * 6, replace_account]),
        "db",
        KEYLESS_TABLES,
        lake,
        concurrency=1,
    )
    assert bag(lake.database("db").table("accounts").read().select("account")) == {
        (2,): 1,
        (3,): 1,
    }


def test_refetches_only_changed_rows_and_rewrites_only_affected_files(frame, lake):
    source = MutatingBankSource(
        frame, [*[lambda source: None] * 8, MutatingBankSource.pay]
    )
    report_df = import_snapshot(source, "db", TABLES, lake, concurrency=1)
    assert_matches_snapshot(lake, source)
    assert dict(report_df.select("table_name", "refetched_rows").collect()) == {
        "accounts": 1,
        "postings": 2,
    }
    write_ids = {
        path.name.split("-")[2]
        for path in local_files(lake.database("db").table("accounts"))
    }
    assert len(write_ids) == 2


def test_source_with_snapshots_is_read_once(frame, lake):
    class VersionedSource(MutatingBankSource):
        has_snapshots, read = True, None

    source = VersionedSource(frame, itertools.repeat(MutatingBankSource.pay))
    assert bag(
        import_snapshot(source, "db", TABLES, lake).select("refetched_rows")
    ) == {(0,): 2}
    assert_matches_snapshot(lake, source)


def test_source_without_consistent_reads_is_rejected_before_copying(spark, lake):
    source = FrameSource(spark, {})
    with pytest.raises(NotImplementedError):
        import_snapshot(source, "db", TABLES, lake)
    assert source.reads == []
