"""Helpers for running vectorized code in Spark tasks on size-bounded blocks of rows."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lakemover import storage
from lakemover.llm.arrays import lengths_to_offsets, find_runs

# Target text size per block; a longer text is never split. Intermediate arrays use a small multiple of this.
BLOCK_BYTES = 6 << 20
BLOCK_ROWS = 10_000

Columns = Mapping[str, Any]

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors through the shared folder, once per application."""
    package_dir = Path(storage.__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it came from a --py-files archive that the executors already have.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = storage.reserve_scratch_folder(spark, "library")
        name = f"{package_dir.name}-{storage.unique_token()}.zip"
        storage.write_bytes(spark, folder, name, buffer.getvalue())
        sc.addPyFile(storage.join_path(folder, name))
        _shipped_app_ids.add(sc.applicationId)


def make_block_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct per row, calling `func` on blocks sized by the first argument."""
    spark_schema, arrow_schema = _prepare_arrow_execution(spark, schema)

    def run(*arrays):
        blocks = _split_batch(
            pa.RecordBatch.from_arrays(
                list(arrays), list(map(str, range(len(arrays))))
            ),
            "0",
        )
        results = pa.concat_tables(
            pa.table(func(*block.columns), arrow_schema) for block in blocks
        )
        return results.to_struct_array().combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return F.arrow_udf(run, spark_schema).asNondeterministic()


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each block of `df`, which must have a `text` column, and return the rows it yields."""
    return map_partitions(
        df,
        lambda batches: (
            part
            for batch in batches
            for block in _split_batch(batch)
            for part in func(block)
        ),
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of record batches and return the rows it yields."""
    spark_schema, arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (
            batch
            for part in func(batches)
            for batch in pa.table(part, arrow_schema).to_batches()
        ),
        spark_schema,
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must ensure that group sizes are bounded."""
    spark_schema, arrow_schema = _prepare_arrow_execution(groups.session, schema)
    return groups.applyInArrow(
        lambda group: pa.table(func(group), arrow_schema), spark_schema
    )


def _prepare_arrow_execution(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    ship_library(spark)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _split_batch(
    batch: pa.RecordBatch, size_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    column = batch[size_col]
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    starts, _ = find_runs(offsets // BLOCK_BYTES, np.arange(len(batch)) // BLOCK_ROWS)
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)
