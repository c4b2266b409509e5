"""Create, union and stage intermediate DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lakemover import storage

_intermediate_staging_paths: ContextVar[list[str]] = ContextVar("staged_on_the_way")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it does not require a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, using a balanced tree to keep planning fast for many inputs."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that holds each DataFrame's key in `dfs`."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def aggregate_metric_sets(
    df: DataFrame | GroupedData,
    label_col: str,
    metric_sets: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Compute several sets of identically named metrics in one scan, and return one row per set."""
    metric_structs = [
        F.struct(
            F.lit(key).alias(label_col),
            *[expr.alias(name) for name, expr in metrics.items()],
        )
        for key, metrics in metric_sets.items()
    ]
    return df.agg(F.array(*metric_structs).alias("sets")).select(F.inline("sets"))


@dataclass(frozen=True)
class StagedFrame:
    """A DataFrame materialized to shared storage, with the metrics observed during the write."""

    rows: DataFrame
    measures: Mapping[str, Any]
    folder: str

    def discard(self) -> None:
        """Delete the staged files. Call this only when nothing will read them again."""
        storage.delete_owned_folder(self.rows.sparkSession, self.folder)


def stage(df: DataFrame, **metrics: Column) -> StagedFrame:
    """Truncate a DataFrame's lineage by materializing it to shared storage.

    The staged data survives executor loss. Unlike a checkpoint, it also gives the optimizer accurate size
    statistics; estimates would otherwise grow without bound across repeated self-joins.
    """
    spark = df.sparkSession
    staging_path = storage.reserve_scratch_folder(spark, "stage")
    _intermediate_staging_paths.get([]).append(staging_path)
    observation = Observation()
    agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
    (df.observe(observation, *agg_exprs) if agg_exprs else df).write.parquet(
        staging_path
    )
    return StagedFrame(
        spark.read.schema(df.schema).parquet(staging_path),
        observation.get if agg_exprs else {},
        staging_path,
    )


def stage_with_cleanup(build_fn: Callable[[], DataFrame]) -> StagedFrame:
    """Stage the DataFrame returned by `build_fn`, then delete any intermediate data it staged."""
    staging_paths = []
    context_token = _intermediate_staging_paths.set(staging_paths)
    try:
        df = build_fn()
    finally:
        _intermediate_staging_paths.reset(context_token)
    result = stage(df)
    for staging_path in staging_paths:
        storage.delete_owned_folder(df.sparkSession, staging_path)
    return result


def read_staged_frames(staged_frames: Sequence[StagedFrame]) -> DataFrame:
    """Read one or more staged DataFrames with the same schema in a single scan."""
    first_df = staged_frames[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *[staged.folder for staged in staged_frames]
    )
