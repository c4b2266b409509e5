"""Check each built-in query that has a companion SQL file against DuckDB's result for that file."""

from __future__ import annotations

import importlib
from pathlib import Path

import pytest

import lakemover
from tests.support import assert_matches_sql


def _queries_with_sql():
    for path in sorted(Path(lakemover.__file__).parent.glob("*/*.sql")):
        query = getattr(
            importlib.import_module(f"lakemover.{path.parent.name}.queries"),
            path.stem,
            None,
        )
        if query:
            yield pytest.param(query, path, id=path.stem)


@pytest.mark.parametrize(("query", "sql_file"), list(_queries_with_sql()))
def test_query_matches_reference_sql(query_results, query, sql_file):
    data_dir, results = query_results
    assert_matches_sql(
        results[query].result(), sql_file.read_text(encoding="utf-8"), data_dir
    )
