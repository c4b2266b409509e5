"""Tests for the CLI, run both in-process and in subprocesses."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import lakemover
from lakemover.cli import main


@pytest.fixture
def folder_source(tmp_path) -> Path:
    """Create a folder source with tables `good` and `bad` (invalid Parquet), and return its config path."""
    (tmp_path / "tables").mkdir()
    pq.write_table(
        pa.table({"id": [1, 2], "note": ["a", "b,c"]}),
        tmp_path / "tables" / "good.parquet",
    )
    (tmp_path / "tables" / "bad.parquet").write_text("made up for the test")
    config_path = tmp_path / "source.json"
    config_path.write_text(
        json.dumps(
            {"kind": "folder", "path": str(tmp_path / "tables"), "database": "db"}
        )
    )
    return config_path


def lake_flags(lake) -> list[str]:
    return ["--lake-root", lake.root, "--prefix", lake.prefix]


def test_failed_table_returns_exit_code_one(lake, folder_source, capsys):
    flags = ["--source", str(folder_source), "--database", "db", *lake_flags(lake)]
    assert (
        main(
            [
                "migrate-base-tables",
                *flags,
                "--format",
                "text",
                "--delimiter",
                ",",
                "--quarantine-unsafe",
            ]
        )
        == 1
    )
    assert "db.good\tlake\tcreated\t1 rows, 1 quarantined\n" in capsys.readouterr().out
    assert main(["import-tables", *flags, "--tables", "good"]) == 0
    assert main(["promote-schema", *flags[2:]]) == 0
    assert lake.managed("db").table("good").read().count() == 2


def test_rejected_command_prints_error_and_returns_exit_code_two(lake, capsys):
    assert main(["unused-folders", "--database", "unknown", *lake_flags(lake)]) == 2
    assert capsys.readouterr().err.startswith("lakemover: This catalog does not know")


def test_builtin_query_writes_full_result(spark, test_data, tmp_path):
    flags = [
        "--data-dir",
        str(test_data / "sf0.001"),
        "--output",
        str(tmp_path / "result"),
    ]
    assert main(["query", "reconcile_row_counts", *flags]) == 0
    assert pq.read_table(tmp_path / "result").num_rows == 5


def run_in_subprocess(
    work_dir: Path, catalog: str, *args: str
) -> subprocess.CompletedProcess:
    """Run a CLI command in a subprocess. The persistent catalog uses an embedded metastore in `work_dir`."""
    env = {
        **os.environ,
        "JAVA_TOOL_OPTIONS": "-XX:TieredStopAtLevel=1",
        "PYTHONPATH": str(Path(lakemover.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": "--master local[4] pyspark-shell",
    }
    command = [sys.executable, "-m", "lakemover", "--catalog", catalog, *args]
    command += ["--database", "db", "--lake-root", str(work_dir / "lake")]
    return subprocess.run(
        command, cwd=work_dir, env=env, capture_output=True, text=True, timeout=300
    )


def test_new_process_resumes_from_storage_alone(tmp_path, folder_source):
    command = [
        "migrate-resumably",
        "--source",
        str(folder_source),
        "--migration",
        "spring",
    ]
    assert run_in_subprocess(tmp_path, "in-memory", *command).returncode == 1
    pq.write_table(pa.table({"id": [1]}), tmp_path / "tables" / "bad.parquet")
    assert run_in_subprocess(tmp_path, "in-memory", *command).stdout.splitlines() == [
        "db.bad\tlake\tcreated\t1 rows",
        "db.bad\tmanaged\tcreated\t1 rows",
        "db.good\tlake\tkept\t2 rows",
        "db.good\tmanaged\tkept\t2 rows",
    ]


def test_rerun_on_persistent_catalog_replaces_tables_and_preserves_old_files(
    tmp_path, folder_source
):
    command = [
        "migrate-base-tables",
        "--source",
        str(folder_source),
        "--format",
        "text",
    ]
    run_in_subprocess(tmp_path, "hive", *command)
    old_files = list((tmp_path / "lake").glob("*/generation-*/good-*/part-*"))
    assert (
        "db.good\tmanaged\treplaced\t2 rows"
        in run_in_subprocess(tmp_path, "hive", *command).stdout
    )
    assert len(old_files) == 2 and all(path.exists() for path in old_files)
    unused_dirs = run_in_subprocess(
        tmp_path, "hive", "unused-folders"
    ).stdout.splitlines()
    assert sorted(unused_dirs) == sorted(f"file:{path.parent}" for path in old_files)
