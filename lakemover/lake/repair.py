"""Repair a text lake table by converting its `(file_name, line_no, line)` rows to a Parquet table.

No lines are dropped: rejected input is quarantined with its source location and rejection reason.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakemover.functions import text_fields
from lakemover.functions.sql_text import named, quote_identifier, quote_text
from lakemover.functions.text_fields import (
    NULL_MARKER,
    NULL_WORD,
    null_if_sql,
    parse_sql,
    split_sql,
)
from lakemover.lake.quarantine import REASON_COLUMN, LoadCounts, load_validated_rows
from lakemover.lake.text_tables import LINE_KEYS
from lakemover.operators.frames import union_all
from lakemover.tables import Table

BLOCK_LINES = 2048

_NULL_MARKERS = (NULL_WORD, NULL_MARKER)
_RAW_LINE_COLUMNS = (*LINE_KEYS, "line")


def reassemble_records(
    lines: DataFrame, starts_record: Column, lines_per_block: int = BLOCK_LINES
) -> DataFrame:
    """Join each record's lines with LF, returning `(file_name, first_line_no, line_count, record_text)`.

    A file's first line always starts a record. Files are split into blocks by line number and each block is
    reassembled independently, so a large file is distributed across all tasks. Fragments at block boundaries
    may belong to a record in another block, so they are merged in larger blocks, and any remainder per file.
    """
    fragments = lines.select(
        "file_name",
        F.col("line_no").alias("first_line_no"),
        F.lit(1).alias("line_count"),
        F.col("line").alias("record_text"),
        starts_record.alias("starts_record"),
    )
    record_dfs = []
    for block_size in (lines_per_block, lines_per_block**2):
        reassembled_df = _reassemble_within_blocks(
            fragments, F.expr(f"first_line_no DIV {block_size}")
        )
        record_dfs.append(reassembled_df.filter("is_whole"))
        fragments = reassembled_df.filter("NOT is_whole")
    return union_all(
        [*record_dfs, _reassemble_within_blocks(fragments, F.lit(0))]
    ).drop("starts_record", "is_whole")


def repair_broken_records(
    lines: DataFrame, delimiter: str, field_count: int, table: Table, quarantine: Table
) -> LoadCounts:
    """Reassemble records split by embedded newlines. The table's first field must be an unsigned integer."""
    records = reassemble_records(
        lines, F.col("line").rlike(rf"\A[0-9]+{re.escape(delimiter)}")
    )
    actual_count = text_fields.count_fields(F.col("record_text"), F.lit(delimiter))
    validated_df = records.withColumn(
        REASON_COLUMN,
        F.when(
            actual_count != field_count,
            _field_count_mismatch_reason(actual_count, field_count),
        ),
    )
    return load_validated_rows(
        validated_df, table, records.columns, quarantine, records.columns
    )


def realign_fields(
    lines: DataFrame,
    schema: StructType,
    delimiter: str,
    free_text_column: str,
    table: Table,
    quarantine: Table,
) -> LoadCounts:
    """Recover lines with extra fields by merging those fields, with their delimiters, into `free_text_column`.

    The `realigned` output column flags the repaired rows. Lines with too few fields are quarantined.
    """
    extra_count_sql = f"(size(_fields) - {len(schema)})"
    free_text_index = schema.names.index(free_text_column)

    def build_field_sql(index: int) -> str:
        if index == free_text_index:
            return f"array_join(slice(_fields, {free_text_index + 1}, greatest({extra_count_sql}, 0) + 1), {quote_text(delimiter)})"
        return (
            f"get(_fields, {index})"
            if index < free_text_index
            else f"get(_fields, {index} + {extra_count_sql})"
        )

    typed_columns = [
        F.expr(
            parse_sql(
                null_if_sql(build_field_sql(index), _NULL_MARKERS), column.dataType
            )
        ).alias(column.name)
        for index, column in enumerate(schema)
    ]
    reason = F.when(
        F.expr(extra_count_sql) < 0,
        _field_count_mismatch_reason(F.size("_fields"), len(schema)),
    )
    validated_df = _with_fields(lines, delimiter).select(
        *_RAW_LINE_COLUMNS,
        *typed_columns,
        (F.expr(extra_count_sql) > 0).alias("realigned"),
        reason.alias(REASON_COLUMN),
    )
    return load_validated_rows(
        validated_df,
        table,
        [*LINE_KEYS, *schema.names, "realigned"],
        quarantine,
        _RAW_LINE_COLUMNS,
    )


def convert_to_native(
    lines: DataFrame,
    schema: StructType,
    delimiter: str,
    required_columns: Collection[str],
    table: Table,
    quarantine: Table,
) -> LoadCounts:
    """Parse lines into typed rows with native decimals, dates and nulls.

    A line is quarantined if it has the wrong field count, a field cannot be parsed as its column's
    type, or any of `required_columns` is null. Empty fields become null except in string columns.
    """
    typed_columns = []
    reason = F.when(
        F.size("_fields") != len(schema),
        _field_count_mismatch_reason(F.size("_fields"), len(schema)),
    )
    for index, column in enumerate(schema):
        null_markers = (
            _NULL_MARKERS
            if isinstance(column.dataType, StringType)
            else (*_NULL_MARKERS, "")
        )
        field_sql = null_if_sql(f"get(_fields, {index})", null_markers)
        is_null = named(column.name).isNull()
        typed_columns.append(
            f"{parse_sql(field_sql, column.dataType)} AS {quote_identifier(column.name)}"
        )
        invalid_reason = (
            f"{column.name} is not a valid {column.dataType.simpleString()}"
        )
        reason = reason.when(is_null & F.expr(field_sql).isNotNull(), invalid_reason)
        if column.name in required_columns:
            reason = reason.when(is_null, f"{column.name} is null")

    validated_df = (
        _with_fields(lines, delimiter)
        .selectExpr("*", *typed_columns)
        .withColumn(REASON_COLUMN, reason)
    )
    return load_validated_rows(
        validated_df, table, [*LINE_KEYS, *schema.names], quarantine, _RAW_LINE_COLUMNS
    )


def _with_fields(lines: DataFrame, delimiter: str) -> DataFrame:
    return lines.selectExpr(
        *_RAW_LINE_COLUMNS, f"{split_sql('line', delimiter)} AS _fields"
    )


def _field_count_mismatch_reason(actual: Column, expected: int) -> Column:
    return F.concat(actual.cast("string"), F.lit(f" fields instead of {expected}"))


def _reassemble_within_blocks(fragments: DataFrame, block_id: Column) -> DataFrame:
    """Merge fragments into records per block. `is_whole` means a record's start and the next are both in the block."""
    block_window = Window.partitionBy("file_name", "block")
    record_start = F.max(F.when(F.col("starts_record"), F.col("first_line_no")))
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("first_line_no", "record_text"))
    )
    return (
        fragments.withColumn("block", block_id)
        .withColumns(
            {
                "start": record_start.over(block_window.orderBy("first_line_no")),
                "last_start": record_start.over(block_window),
            }
        )
        .groupBy("file_name", "block", "start", "last_start")
        .agg(
            F.min("first_line_no").alias("first_line_no"),
            F.sum("line_count").alias("line_count"),
            F.array_join(sorted_fragments["record_text"], "\n").alias("record_text"),
            F.col("start").isNotNull().alias("starts_record"),
            (F.col("start") < F.col("last_start")).eqNullSafe(True).alias("is_whole"),
        )
        .drop("block", "start", "last_start")
    )
