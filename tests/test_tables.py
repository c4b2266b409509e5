"""Tests for writing, overwriting and dropping tables, and for the safeguards against data loss."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakemover import DelimitedText, Lake, Parquet, QuotedText, storage
from lakemover.errors import CountMismatch, ProtectedData, TableExists
from lakemover.lake.loading import reset_databases
from lakemover.tables.partitions import replace_rows
from lakemover.tables.rehearsal import plain_scratch_lake
from tests.support import assert_same_rows, local_files, local_path, session_settings


@pytest.fixture
def table(lake):
    return lake.database("sales").create().table("Order Items")


def test_create_mode_rejects_existing_table(spark, table):
    assert table.save(spark.range(3)) == 3
    with pytest.raises(TableExists):
        table.save(spark.range(9))
    assert table.name == "order_items" and table.read().count() == 3


def test_overwrite_replaces_data_and_schema_when_reading_from_same_table(spark, table):
    table.save(spark.range(3), "overwrite")
    original_path = local_path(table.files().location)
    table.save(table.read().union(table.read()), "overwrite")
    table.save(table.read().withColumn("a.b `c`", F.lit("x")), "overwrite")
    assert_same_rows(
        table.read(),
        spark.range(3).union(spark.range(3)).withColumn("a.b `c`", F.lit("x")),
    )
    assert not original_path.exists()


def test_table_with_added_column_stays_readable_if_location_swap_is_interrupted(
    spark, frame, table, monkeypatch
):
    def exit_on_location_swap(statement, original_sql=spark.sql):
        if "LOCATION" in statement:
            raise SystemExit
        return original_sql(statement)

    table.save(frame("id int", (1,)))
    evolved_df = frame("id int, `new one` array<string>", (2, ["x"]))
    with monkeypatch.context() as patcher, pytest.raises(SystemExit):
        patcher.setattr(spark, "sql", exit_on_location_swap)
        table.save(evolved_df, "overwrite")
    assert table.read().collect() == [(1, None)]
    table.save(evolved_df, "overwrite")
    assert_same_rows(table.read(), evolved_df)


def test_recount_mismatch_prevents_table_registration(spark, table):
    class ExtraRowParquet(Parquet):
        def write(self, df, folder):
            files = super().write(df, folder)
            spark.range(1).write.parquet(folder, mode="append")
            return files

    with pytest.raises(CountMismatch):
        table.save(spark.range(3), file_format=ExtraRowParquet(), recount=True)
    assert not table.exists()


def test_every_format_is_snappy_compressed(spark, table):
    table.save(spark.range(50))
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in local_files(table)
    } == {"SNAPPY"}
    for text_format in (DelimitedText(), QuotedText()):
        table.save(spark.range(50), "overwrite", text_format)
        assert {path.suffix for path in local_files(table)} == {".snappy"}


def test_reset_drops_tables_and_files_but_preserves_managed_copy(spark, lake, table):
    table.save(spark.range(3))
    managed_table = lake.managed("sales").create().table("kept")
    managed_table.save(table.read())
    files = local_files(table)
    reset_databases(lake, ["sales"])
    assert lake.database("sales").exists() and lake.database("sales").tables() == []
    assert not any(path.exists() for path in files)
    assert managed_table.read().count() == 3


def test_reset_aborts_if_any_database_is_outside_lake_root(spark, lake, table):
    table.save(spark.range(3))
    Lake(spark, lake.root + "-elsewhere", prefix=lake.prefix).database("other").create()
    with pytest.raises(ProtectedData, match="outside"):
        reset_databases(lake, ["sales", "other"])
    assert table.read().count() == 3


def test_catalog_managed_table_is_protected_from_reset_and_overwrite(
    spark, lake, table
):
    spark.range(3).write.saveAsTable(table.sql_name)
    with pytest.raises(ProtectedData):
        reset_databases(lake, ["sales"])
    with pytest.raises(ProtectedData):
        table.save(spark.range(1), "overwrite")
    assert table.read().count() == 3


def test_scratch_lakes_reuse_unprefixed_names_after_checkpoint_dir_changes(
    spark, tmp_path
):
    with plain_scratch_lake(spark, "tried") as first_lake:
        first_lake.managed("tried").create().table("t").save(spark.range(1))
    assert spark.table("tried_mng.t").count() == 1
    with (
        session_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}),
        plain_scratch_lake(spark, "tried") as second_lake,
    ):
        assert second_lake.managed("tried").create().tables() == []
        assert second_lake.prefix == "" and local_path(
            second_lake.managed("tried").location()
        ).is_relative_to(tmp_path)


def test_scratch_lake_does_not_modify_real_database(spark, tmp_path):
    Lake(spark, str(tmp_path)).managed("real").create().table("t").save(spark.range(1))
    with plain_scratch_lake(spark, "real") as scratch_lake:
        scratch_lake.managed("real").create().table("t").save(spark.range(5))
    assert spark.table("real_mng.t").count() == 1


def test_unowned_folder_is_not_deleted(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    assert not storage.delete_owned_folder(spark, str(tmp_path / "precious"))
    assert (tmp_path / "precious").exists()


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    storage.write_text(spark, str(tmp_path), "entry", "first")
    with pytest.raises(FileExistsError):
        storage.write_text(spark, str(tmp_path), "entry", "second")
    assert (tmp_path / "entry").read_text() == "first"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("date", [date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3), None]),
        ("string", ["it's", None, "a/b=c: d", "100%"]),
        ("int", [7, -1, None, 0]),
    ],
)
def test_replace_rows_rewrites_only_affected_partitions(frame, table, kind, values):
    untouched, changed, emptied, added = values
    schema = f"n int, part {kind}"
    table.save(
        frame(schema, (1, untouched), (2, changed), (-3, changed), (-4, emptied)),
        file_format=Parquet("part"),
    )
    untouched_file = table.read().filter("n = 1").select("_metadata.file_path").first()

    replace_rows(table, F.col("n") < 0, frame(schema, (5, changed), (6, added)))
    assert_same_rows(
        table.read(),
        frame(schema, (1, untouched), (2, changed), (5, changed), (6, added)),
    )
    assert (
        table.read().filter("n = 1").select("_metadata.file_path").first()
        == untouched_file
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    df = spark.range(200_000, numPartitions=8).withColumn(
        "part", F.greatest(F.col("id") % 10, F.lit(8))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        table.save(df, file_format=Parquet("part"))
    assert sum(path.parent.name == "part=8" for path in local_files(table)) > 2
