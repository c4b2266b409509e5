"""Load a table while routing invalid rows to a quarantine table.

Both tables are written in a single pass, so a live source is read only once. They are registered
only after the written row counts reconcile with the input, unless the caller verifies the counts itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from lakemover import storage
from lakemover.errors import validate_count
from lakemover.functions.json_values import LOSSLESS_JSON_OPTIONS
from lakemover.functions.sql_text import named
from lakemover.functions.type_profiles import TypeProfile, convert_schema
from lakemover.tables import DelimitedText, Parquet, StoredFiles, Table
from lakemover.tables.formats import column_list
from lakemover.tables.table import WriteMode

REASON_COLUMN = "quarantine_reason"

_IS_VALID_COLUMN = "is_kept"


class LoadCounts(NamedTuple):
    """Number of rows written to the target table and to the quarantine table."""

    kept: int
    quarantined: int


class _WriteTarget(NamedTuple):
    table: Table
    describe: Callable[[str], StoredFiles]


def load_text_table(
    df: DataFrame,
    table: Table,
    quarantine: Table,
    text_format: DelimitedText = DelimitedText(),
    type_profile: TypeProfile = "native",
    mode: WriteMode = "create",
    verify_count: bool = True,
) -> LoadCounts:
    """Write a DataFrame as delimited text using the given type profile.

    Rows that the format would corrupt are quarantined with their original values and types, plus the reason.
    Quarantine files are JSON Lines, so the same text writer can produce them. Callers that later copy and
    count the table can disable `verify_count`, which requires an extra pass to decompress all the text.
    """
    table.require_writable(mode)
    validated_df = df.withColumn(REASON_COLUMN, text_format.unsafe_reason(df.schema))
    schema = convert_schema(df, type_profile).schema
    quarantine_json = F.when(
        F.col(REASON_COLUMN).isNotNull(),
        F.to_json(F.struct("*"), LOSSLESS_JSON_OPTIONS),
    )
    converted_df = convert_schema(
        validated_df.select("*", quarantine_json.alias("_set_aside")), type_profile
    )
    return _write_valid_and_quarantined(
        _select_with_valid_flag(
            converted_df,
            F.col(REASON_COLUMN).isNull(),
            F.coalesce("_set_aside", text_format.line(schema)).alias("line"),
        ),
        text_format.writer,
        _WriteTarget(
            table, lambda folder: text_format.describe(folder, schema, is_sound=True)
        ),
        _WriteTarget(
            quarantine,
            lambda folder: StoredFiles(
                folder, column_list(validated_df.schema), "json", LOSSLESS_JSON_OPTIONS
            ),
        ),
        verify_count,
    )


def load_validated_rows(
    validated_df: DataFrame,
    table: Table,
    columns: Sequence[str],
    quarantine: Table,
    quarantine_columns: Sequence[str],
) -> LoadCounts:
    """Overwrite a Parquet table with the rows whose `REASON_COLUMN` is null, and its quarantine with the rest."""

    def build_target(target_table: Table, names: Sequence[str]) -> _WriteTarget:
        return _WriteTarget(
            target_table,
            lambda folder: StoredFiles(
                folder, column_list(validated_df.select(*map(named, names)).schema)
            ),
        )

    is_valid = F.col(REASON_COLUMN).isNull()
    quarantine_output_columns = [*quarantine_columns, REASON_COLUMN]
    # Both tables' files contain all columns. Columns that a table does not expose are left null and take no space.
    values = [
        F.when(
            F.when(is_valid, name in columns).otherwise(
                name in quarantine_output_columns
            ),
            named(name),
        ).alias(name)
        for name in dict.fromkeys([*columns, *quarantine_output_columns])
    ]
    return _write_valid_and_quarantined(
        _select_with_valid_flag(validated_df, is_valid, *values),
        lambda df: df.write.format("parquet").option(
            "compression", Parquet.compression
        ),
        build_target(table, columns),
        build_target(quarantine, quarantine_output_columns),
    )


def _select_with_valid_flag(
    df: DataFrame, is_valid: Column, *columns: Column
) -> DataFrame:
    return df.select(*columns, is_valid.alias(_IS_VALID_COLUMN))


def _write_valid_and_quarantined(
    flagged_df: DataFrame,
    writer_factory: Callable[[DataFrame], DataFrameWriter],
    valid_target: _WriteTarget,
    quarantine_target: _WriteTarget,
    verify_count: bool = True,
) -> LoadCounts:
    spark = flagged_df.sparkSession
    observation = Observation()
    observed_df = flagged_df.observe(
        observation,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_IS_VALID_COLUMN).alias("kept"),
    )
    with valid_target.table.drafting() as folder:
        writer_factory(observed_df).partitionBy(_IS_VALID_COLUMN).save(folder)
        valid_files = valid_target.describe(
            storage.ensure_owned_subfolder(spark, folder, f"{_IS_VALID_COLUMN}=true")
        )
        quarantine_files = quarantine_target.describe(
            storage.ensure_owned_subfolder(spark, folder, f"{_IS_VALID_COLUMN}=false")
        )
        counts = LoadCounts(
            valid_files.count(spark) if verify_count else observation.get["kept"],
            quarantine_files.count(spark),
        )
        validate_count(
            f"{valid_target.table.sql_name} and its quarantine",
            sum(counts),
            observation.get["rows"],
        )
    quarantine_target.table.adopt(quarantine_files)
    valid_target.table.adopt(valid_files)
    return counts
