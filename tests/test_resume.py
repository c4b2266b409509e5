"""Tests for resuming an interrupted migration."""

from __future__ import annotations

import pytest

from lakemover import MigrationFailed, Parquet, migrate_resumably, row_counts
from lakemover.lake.loading import reset_databases
from lakemover.warehouse.managed import CatalogWarehouse
from tests.support import FrameSource


class InterruptedOnB(Parquet):
    """Simulates a crash after the table with column `b` is written but before its files are registered."""

    def write(self, df, folder):
        files = super().write(df, folder)
        if df.columns == ["b"]:
            raise SystemExit
        return files


@pytest.fixture
def source(spark):
    return FrameSource(
        spark,
        {("db", "a"): spark.range(2).toDF("a"), ("db", "b"): spark.range(3).toDF("b")},
    )


def test_resume_retries_failed_table(spark, lake, source):
    source.frames["db", "b"] = TimeoutError()
    with pytest.raises(MigrationFailed):
        migrate_resumably(source, "db", lake, "spring")
    source.frames["db", "b"] = spark.range(7)
    run = migrate_resumably(source, "db", lake, "spring")
    outcomes = {(step.table_name, step.action, step.row_count) for step in run.steps}
    assert outcomes == {("a", "kept", 2), ("b", "created", 7)}


def test_new_migration_name_triggers_full_reload(spark, lake, source):
    migrate_resumably(source, "db", lake, "spring")
    migrate_resumably(
        FrameSource(spark, {("db", "a"): spark.range(9)}), "db", lake, "autumn"
    )
    assert [table.name for table in lake.external("db").tables()] == ["a"]
    assert lake.managed("db").table("a").read().count() == 9


def reset_lake(spark, lake):
    reset_databases(lake, ["db"])


def replace_lake_table(spark, lake):
    lake.database("db").table("b").save(spark.range(7, 10).toDF("b"), "overwrite")


def add_a_file(spark, lake):
    spark.range(1).toDF("b").write.parquet(
        lake.database("db").table("b").files().location, mode="append"
    )


class TimeoutWarehouse(CatalogWarehouse):
    def copy(self, source, target, expected_rows=None):
        raise TimeoutError
