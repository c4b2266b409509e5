"""Load large objects (LOBs) into a warehouse that limits the size of a value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemover.functions.sql_text import named
from lakemover.operators.frames import union_with_label
from lakemover.tables import Table

MAX_VALUE_BYTES = 65_535


def load_with_overflow(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    managed: Table,
    overflow: Table,
    limit: int = MAX_VALUE_BYTES,
) -> None:
    """Write every row to `managed`, replacing values in `columns` that exceed `limit` bytes with null.

    Oversized values are stored in full in `overflow` as `(key, column_name, content)`, with text as UTF-8.
    The overflow table is written first, so a value is never nulled out before it has been stored there.
    """
    oversized_conditions = {
        name: F.octet_length(named(name)) > limit for name in columns
    }
    oversized_df = df.filter(
        F.array_contains(F.array(*oversized_conditions.values()), True)
    )
    overflow.save(
        _unpivot_as_bytes(oversized_df, key, columns).filter(
            F.octet_length("content") > limit
        ),
        "overwrite",
    )
    inline_columns = {
        name: F.when(~is_oversized, named(name))
        for name, is_oversized in oversized_conditions.items()
    }
    managed.save(df.withColumns(inline_columns), "overwrite")


def describe_stored_values(
    key: str, columns: Sequence[str], managed: Table, overflow: Table
) -> DataFrame:
    """Return `(key, column_name, stored_in, byte_count, sha256)` for each non-null value read from the two tables."""
    values_df = union_with_label(
        "stored_in",
        {
            "managed": _unpivot_as_bytes(managed.read(), key, columns),
            "side": overflow.read(),
        },
    )
    return values_df.filter(F.col("content").isNotNull()).select(
        named(key),
        "column_name",
        "stored_in",
        F.octet_length("content").cast("long").alias("byte_count"),
        F.sha2("content", 256).alias("sha256"),
    )


def read_with_overflow(
    key: str, columns: Sequence[str], managed: Table, overflow: Table
) -> DataFrame:
    """Reconstruct the input of `load_with_overflow` by joining the oversized values back into their columns."""
    df = managed.read()
    pivot_exprs = [
        F.max(F.when(F.col("column_name") == name, F.col("content"))).alias(name)
        for name in columns
    ]
    overflow_df = (
        overflow.read().groupBy(named(key)).agg(F.struct(pivot_exprs).alias("_apart"))
    )
    restored_columns = {
        name: F.coalesce(
            named(name), F.col("_apart")[name].cast(df.schema[name].dataType)
        )
        for name in columns
    }
    return (
        df.join(overflow_df, key, "left")
        .withColumns(restored_columns)
        .select(*map(named, df.columns))
    )


def _unpivot_as_bytes(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    binary_df = df.select(
        named(key), *[named(name).cast("binary").alias(name) for name in columns]
    )
    return binary_df.unpivot(named(key), None, "column_name", "content")
