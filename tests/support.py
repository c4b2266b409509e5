"""Helpers for comparing Spark results with DuckDB and with each other."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import lakemover
from lakemover.operators.frames import create_local_dataframe
from lakemover.sources.base import Source
from lakemover.tables import Table


def read_library_sql(name: str) -> str:
    """The text of one of the library's SQL files, such as "lake/monthly_totals"."""
    return (Path(lakemover.__file__).parent / f"{name}.sql").read_text(encoding="utf-8")


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def bag(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, treating NaN values as equal."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        zip(*[map(_to_comparable, column.to_pylist()) for column in table.columns])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that the rows are equal as multisets."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]} instead of {schemas[1]}"
    unexpected = bag(actual) - bag(expected)
    missing = bag(expected) - bag(actual)
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:5]}, lacking {list(missing)[:5]}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    assert_same_rows(actual, run_duckdb_query(sql, data_dir))


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def local_files(table: Table) -> list[Path]:
    """Return the local paths of a table's data files."""
    return [Path(unquote(urlparse(url).path)) for url in table.read().inputFiles()]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


class FrameSource(Source):
    """Fake source backed by DataFrames keyed by (database, table). Exception values are raised on read."""

    def __init__(self, spark, tables, views=(), owners=()):
        self.spark = spark
        self.frames = dict(tables)
        self.views = views
        self.owners = owners
        self.reads = []

    def databases(self):
        return create_local_dataframe(
            self.spark, self.owners, "database_name string, owner_name string"
        )

    def tables(self):
        entries = [(*key, "T") for key in self.frames] + [
            (*key, "V") for key in self.views
        ]
        return create_local_dataframe(
            self.spark,
            entries,
            "database_name string, table_name string, table_kind string",
        )

    def read(self, database, table):
        self.reads.append((database, table))
        df_or_error = self.frames[database, table]
        if isinstance(df_or_error, BaseException):
            raise df_or_error
        return df_or_error


def _to_comparable(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dict):
        return tuple(map(_to_comparable, value.items()))
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, (list, tuple)) else value
    )
