"""Audits across an entire text lake. See `lakemover.lake.text_tables` for the lines and catalog schemas.

Each audit scans the lines once and aggregates map-side, so it is not affected by data skew
across tables or files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemover.functions import text_fields
from lakemover.functions.text_fields import (
    DAY_PATTERN,
    NULL_MARKER,
    NULL_WORD,
    TIME_PATTERN,
    matches_sql,
    parse_sql,
)
from lakemover.lake.text_tables import table_delimiter
from lakemover.operators.fingerprints import compute_group_fingerprints
from lakemover.operators.frames import stage
from lakemover.operators.joins import join_lookup

_COLUMN_KEYS = ["folder", "column_no"]


def compute_table_sizes(lines_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return file, row and byte counts per folder, with status `ok`, `empty` or `unclaimed` (not in the catalog)."""
    sizes_df = lines_df.groupBy("folder").agg(
        F.count_distinct("file_name").alias("file_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.octet_length("line") + 1).alias("text_bytes"),
    )
    status = (
        F.when(F.col("tablename").isNull(), "unclaimed")
        .when(F.col("row_count") == 0, "empty")
        .otherwise("ok")
    )
    tables_df = catalog_df.select("folder", "schemaname", "tablename")
    return (
        tables_df.join(sizes_df, "folder", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def ragged_lines(lines_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Count lines per file with too few or too many fields, which indicate unescaped line breaks or delimiters."""
    tables_df = catalog_df.select(
        "folder",
        table_delimiter().alias("delimiter"),
        F.size("lake_columns").alias("expected"),
    )
    field_count_diff = text_fields.count_fields(
        F.col("line"), F.col("delimiter")
    ) - F.col("expected")
    return (
        join_lookup(lines_df, tables_df, ["folder"])
        .withColumn("surplus", field_count_diff)
        .groupBy("folder", "file_name", F.col("expected").alias("expected_fields"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.col("surplus") < 0).alias("short_lines"),
            F.count_if(F.col("surplus") > 0).alias("long_lines"),
            F.min(F.when(F.col("surplus") != 0, F.col("line_no"))).alias(
                "first_bad_line"
            ),
        )
    )


def audit_column_quality(lines_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Count the missing, null and invalid fields per column, which would silently change on promotion."""
    type_checks_sql = " ".join(
        f"WHEN '{name}' THEN {parse_sql('field', data_type)} IS NOT NULL"
        for name, data_type in text_fields.LAKE_TYPES.items()
    )
    field = F.col("field")
    kinds = [
        "missing_count",
        "marker_count",
        "null_word_count",
        "valid_count",
        "invalid_count",
    ]
    kind = (
        F.when(field.isNull(), kinds.index("missing_count"))
        .when(field == NULL_MARKER, kinds.index("marker_count"))
        .when(field == NULL_WORD, kinds.index("null_word_count"))
        .when(
            F.expr(f"CASE lake_type {type_checks_sql} ELSE true END"),
            kinds.index("valid_count"),
        )
        .otherwise(kinds.index("invalid_count"))
    )
    counts_df = _count_by_kind(
        _fields(_split_lines(lines_df, catalog_df)).select(
            *_COLUMN_KEYS, kind.alias("kind")
        ),
        kinds,
    )
    return _columns(catalog_df).join(counts_df, _COLUMN_KEYS, "left").fillna(0, kinds)


def infer_temporal_types(
    lines_df: DataFrame, catalog_df: DataFrame, min_match_percent: int = 95
) -> DataFrame:
    """Suggest `date`, `time` or `timestamp` for string columns where at least `min_match_percent` of values match.

    Lines with the wrong field count are ignored because their fields may be shifted into other columns.
    """
    well_formed_df = _split_lines(lines_df, catalog_df, only_sound=True)
    values_df = _fields(well_formed_df).filter(
        (F.col("lake_type") == "string")
        & ~F.col("field").isin("", NULL_WORD, NULL_MARKER)
    )
    is_valid_date = (
        F.substring("field", 1, len("yyyy-MM-dd")).try_cast("date").isNotNull()
    )
    type_checks = {
        "date": F.expr(matches_sql("field", DAY_PATTERN)) & is_valid_date,
        "time": F.expr(matches_sql("field", TIME_PATTERN)),
        "timestamp": F.expr(
            matches_sql("field", rf"{DAY_PATTERN} {TIME_PATTERN}(\.[0-9]{{1,9}})?")
        )
        & is_valid_date,
    }
    counts_df = values_df.groupBy(_COLUMN_KEYS).agg(
        F.count(F.lit(1)).alias("value_count"),
        *[
            F.count_if(check).alias(f"{name}_count")
            for name, check in type_checks.items()
        ],
    )
    suggested_type = F.when(F.col("value_count") == 0, "unknown")
    for name in type_checks:
        suggested_type = suggested_type.when(
            F.col(f"{name}_count") * 100 >= F.col("value_count") * min_match_percent,
            name,
        )
    string_columns_df = (
        _columns(catalog_df).filter(F.col("lake_type") == "string").drop("lake_type")
    )
    column_stats_df = string_columns_df.join(counts_df, _COLUMN_KEYS, "left").fillna(0)
    return column_stats_df.withColumn(
        "suggested_type", suggested_type.otherwise("string")
    )


def find_duplicate_files(lines_df: DataFrame) -> DataFrame:
    """Find files with the same multiset of lines as a file whose name sorts earlier in the same folder.

    Comparing fingerprints avoids shuffling lines and comparing files pairwise. Nothing is deleted.
    """
    fingerprints_df = stage(
        compute_group_fingerprints(lines_df, ["folder", "file_name"], ["line"])
    ).rows
    canonical_files_df = (
        fingerprints_df.groupBy("folder", "fingerprint")
        .agg(
            F.min("file_name").alias("duplicate_of"), F.count(F.lit(1)).alias("copies")
        )
        .filter(F.col("copies") > 1)
    )
    return (
        join_lookup(fingerprints_df, canonical_files_df, ["folder", "fingerprint"])
        .filter(F.col("file_name") != F.col("duplicate_of"))
        .select(
            "folder",
            "file_name",
            "duplicate_of",
            F.col("row_count").alias("line_count"),
        )
    )


def _columns(catalog_df: DataFrame) -> DataFrame:
    """Return `(folder, column_no, column_name, lake_type)` for every column in the lake."""
    exploded_df = catalog_df.select(
        "folder", F.posexplode("lake_columns").alias("index", "entry")
    )
    return exploded_df.select(
        "folder",
        (F.col("index") + 1).alias("column_no"),
        "entry.column_name",
        "entry.lake_type",
    )


def _split_lines(
    lines_df: DataFrame, catalog_df: DataFrame, only_sound: bool = False
) -> DataFrame:
    """Split each line of a cataloged table into a `field` array and attach the table's `lake_type` array."""
    tables_df = catalog_df.select(
        "folder",
        table_delimiter().alias("delimiter"),
        F.regexp_replace(table_delimiter(), r"\p{Punct}", r"\\$0").alias("pattern"),
        F.col("lake_columns.lake_type").alias("lake_type"),
    )
    joined_df = join_lookup(lines_df.select("folder", "line"), tables_df, ["folder"])
    if only_sound:
        joined_df = joined_df.filter(
            text_fields.count_fields(F.col("line"), F.col("delimiter"))
            == F.size("lake_type")
        )
    return joined_df.select(
        "folder", "lake_type", F.split("line", F.col("pattern")).alias("field")
    )


def _fields(split_df: DataFrame) -> DataFrame:
    """Explode each line into one row per table column; `field` is null where the line has too few fields."""
    cells = F.arrays_zip(
        "lake_type", F.slice("field", 1, F.size("lake_type")).alias("field")
    )
    return split_df.select("folder", F.posexplode(cells).alias("index", "cell")).select(
        "folder",
        (F.col("index") + 1).alias("column_no"),
        "cell.lake_type",
        "cell.field",
    )


def _count_by_kind(fields_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    return fields_df.groupBy(_COLUMN_KEYS).agg(
        *[F.count_if(F.col("kind") == i).alias(name) for i, name in enumerate(kinds)]
    )
