from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from lakemover import Lake, build_session, storage
from lakemover.operators.frames import create_local_dataframe
from lakemover.operators.joins import HOT_KEY_ROWS
from tests import awkward_bank
from tests.support import session_settings

EXTRACTS = ["sf0.01", "awkward", "awkward-unusual-session", "empty"]

# Settings that must not affect results: a time zone with DST, ANSI mode off and auto-broadcast disabled.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={temp_dir / 'derby.log'}",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.log.level": "OFF",
    }
    # Retry failed tasks, as on a cluster.
    return build_session("local[*,2]", settings)


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def built_extracts(test_data, tmp_path_factory) -> dict[str, str]:
    """Write the edge-case and empty extracts and return their paths by name."""
    tables_by_extract = {"awkward": awkward_bank.TABLES, "empty": {}}
    return {
        name: awkward_bank.write_extract(
            tables, test_data / "sf0.001", tmp_path_factory.mktemp(name)
        )
        for name, tables in tables_by_extract.items()
    }


@contextmanager
def _open_extract(request) -> Iterator[str]:
    spark, test_data, extract_dirs = map(
        request.getfixturevalue, ("spark", "test_data", "built_extracts")
    )
    name, _, session_variant = request.param.partition("-")
    with session_settings(
        spark, NON_DEFAULT_SETTINGS if session_variant else {}
    ), pytest.MonkeyPatch.context() as monkeypatch:
        # Lower the hot-key threshold for this small extract so shuffle joins cover both the skewed and regular paths.
        monkeypatch.setattr(
            "lakemover.operators.joins.HOT_KEY_ROWS",
            3 if session_variant else HOT_KEY_ROWS,
        )
        yield extract_dirs.get(name) or str(test_data / name)


@pytest.fixture(params=EXTRACTS)
def data_dir(request):
    """Yield the directory of each extract used to test the built-in queries."""
    with _open_extract(request) as extract_dir:
        yield extract_dir


@pytest.fixture(scope="module", params=EXTRACTS)
def query_results(request, spark):
    """Return each extract's directory and a future for every `query` parameter of the module's selected tests.

    The queries run concurrently, which saves minutes and verifies that they can share a session.
    """
    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in selected_tests
        if "query" in item.callspec.params
    )
    with _open_extract(request) as extract_dir, ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(lambda query: query(spark, extract_dir).toArrow(), query)
            for query in queries
        }
    return extract_dir, futures


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(
        spark, str(tmp_path / "lake root"), prefix=f"t{storage.unique_token()}_"
    )
