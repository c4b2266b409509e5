"""Order-independent fingerprints of row multisets, for comparing tables without shuffling their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemover.functions.json_values import to_json_if_nested
from lakemover.functions.sql_text import named

# Two 64-bit hashes of each row are summed in 16-bit parts, which cannot overflow below 2^47 rows.
_HASH_COLUMNS = ("_hash_1", "_hash_2")
_PART_BITS = 16


def compute_group_fingerprints(
    df: DataFrame,
    keys: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return `(*keys, row_count, fingerprint, *extra_aggs)` per group, hashing `columns` (all by default).

    Equal multisets of rows have equal fingerprints. Hashes are summed, so duplicates affect the result, and
    different multisets match only on a 128-bit collision. Partial aggregation means only a few values per
    group are shuffled. `extra_aggs` lists additional aggregates to compute in the same scan.
    """
    fields = [df.schema[name] for name in columns or df.columns]
    # xxhash64 skips nulls, so prefix each column with a null indicator.
    hash_inputs = [
        expr
        for field in fields
        for expr in (named(field.name).isNull(), to_json_if_nested(field))
    ]
    hashes = [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    ]
    sum_exprs = [
        f"sum(shiftright({name}, {shift}) & {(1 << _PART_BITS) - 1})"
        for name in _HASH_COLUMNS
        for shift in range(0, 64, _PART_BITS)
    ]
    return (
        df.select("*", *hashes)
        .groupBy(*map(named, keys))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.expr(
                f"sha2(concat_ws(':', array(count(1), {', '.join(sum_exprs)})::array<string>), 256) AS fingerprint"
            ),
            *extra_aggs,
        )
    )
