"""Read an existing text lake as typed tables, using its raw lines and external table catalog.

Text lake jobs take two DataFrames:

    lines    (folder, file_name, line_no, line), with one row per line of each file
    catalog  (folder, schemaname, tablename, field_delimiter, lake_columns), with one row per folder;
             `lake_columns` lists (column_name, lake_type) in field order
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakemover import storage
from lakemover.functions import text_fields
from lakemover.functions.names import EXTERNAL_SUFFIX, deduplicate_names, lake_name
from lakemover.functions.sql_text import named, quote_identifier
from lakemover.operators.frames import create_local_dataframe, stage
from lakemover.operators.joins import join_lookup
from lakemover.tables import DelimitedText, Lake, StoredFiles
from lakemover.tables.formats import LINE_COLUMN
from lakemover.tables.partitions import list_partitions

LINE_KEYS = ("file_name", "line_no")


@dataclass(frozen=True)
class TextTable:
    """A text lake table definition. `name` is its sanitised name in `database`; `listed_as` is its catalog name."""

    folder: str
    database: str
    name: str
    listed_as: str
    delimiter: str
    schema: StructType

    def managed_rows(self, lake: Lake) -> DataFrame:
        """Read the columns listed in `schema` from the table's managed copy."""
        return (
            lake.managed(self.database)
            .table(self.name)
            .read()
            .select([named(name) for name in self.schema.names])
        )


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read all text files under `root`, compressed or not, as a `lines` DataFrame with folders relative to `root`.

    Lines are numbered within each input split, then offset by the line counts of the file's
    preceding splits, so no file has to be sorted or read by a single task.
    """
    raw_df = spark.read.text(root, recursiveFileLookup=True)
    split_keys = ["file_path", "file_block_start"]
    row_id = F.monotonically_increasing_id().alias("id")
    numbered_df = stage(
        raw_df.select(*[f"_metadata.{name}" for name in split_keys], "value", row_id)
    ).rows
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    split_offsets = (
        numbered_df.groupBy(split_keys)
        .agg(F.count(F.lit(1)).alias("lines"), F.max("id").alias("last_id"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - F.col("last_id")).alias("shift"),
        )
    )
    # File paths are URLs. Escape plus signs so that url_decode does not turn them into spaces.
    decoded_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(
        decoded_path,
        F.lit(len(storage.join_path(storage.qualify_path(spark, root), "")) + 1),
    )
    split_metadata = split_offsets.withColumns(
        {
            "folder": F.regexp_replace(relative_path, r"/?[^/]*\z", ""),
            "file_name": F.substring_index(relative_path, "/", -1),
        }
    )
    return join_lookup(numbered_df, split_metadata, split_keys).select(
        "folder",
        "file_name",
        (F.col("id") + F.col("shift")).alias("line_no"),
        F.col("value").alias("line"),
    )


def table_delimiter() -> Column:
    """Return a catalog row's `field_delimiter`, defaulting to U+0001 if it is null or empty."""
    return F.coalesce(
        F.nullif("field_delimiter", F.lit("")), F.lit(text_fields.CONTROL_A)
    )


def filter_catalog_by_database(catalog: DataFrame, database: str) -> DataFrame:
    """Filter the catalog to the external schema of a lake database."""
    return catalog.filter(F.col("schemaname") == database + EXTERNAL_SUFFIX)


def get_text_tables(catalog: DataFrame, database: str) -> list[TextTable]:
    """Collect a lake database's table definitions, since each needs a separate table with its own schema."""
    tables_df = filter_catalog_by_database(catalog, database).select(
        "tablename", "folder", table_delimiter(), "lake_columns"
    )
    entries = sorted(
        tables_df.collect(),
        key=lambda row: (lake_name(row[0]) != row[0], row[0], row[1]),
    )
    names = deduplicate_names(lake_name(entry.tablename) for entry in entries)
    return [
        TextTable(
            folder, database, name, original_name, delimiter, _build_schema(columns)
        )
        for name, (original_name, folder, delimiter, columns) in zip(names, entries)
    ]


def decode_lines(
    lines: DataFrame,
    schema: StructType,
    delimiter: str = text_fields.CONTROL_A,
    null_markers: Collection[str] = (text_fields.NULL_MARKER,),
    keep: Collection[str] = LINE_KEYS,
) -> DataFrame:
    """Parse each line into a typed row as an external table scan would, with the `keep` columns first.

    Extra fields are dropped; missing fields, null markers and invalid values become null. A delimiter
    inside a value shifts the subsequent fields. Malformed lines never fail the scan.
    """
    passthrough_columns = [quote_identifier(name) for name in keep]
    fields_df = lines.selectExpr(
        *passthrough_columns, f"{text_fields.split_sql('line', delimiter)} AS _fields"
    )
    return fields_df.selectExpr(
        *passthrough_columns,
        *text_fields.typed_fields_sql("_fields", schema, null_markers),
    )


def register_text_files(lake: Lake, table: TextTable, root: str) -> None:
    """Register a lake table over the text files in its folder under `root`, without copying them."""
    files = DelimitedText(table.delimiter).describe(
        storage.join_path(root, table.folder), table.schema
    )
    lake.database(table.database).create().table(table.name).point_at(files)


def register_text_lines(
    lake: Lake, tables: Sequence[TextTable], lines: DataFrame
) -> None:
    """Register lake tables from a dump of `lines`, scanning it once regardless of the number of tables."""
    folder = storage.reserve_folder(lake.spark, lake.root, "lines")
    partition_paths = write_lines_by_folder(
        lines.select("folder", "line"), tables, folder
    )
    for table in tables:
        location = partition_paths.get(table.folder) or storage.ensure_owned_subfolder(
            lake.spark, folder, "empty"
        )
        files = StoredFiles(
            location,
            LINE_COLUMN,
            properties=DelimitedText(table.delimiter).properties(table.schema),
        )
        lake.database(table.database).create().table(table.name).point_at(files)


def write_lines_by_folder(
    lines: DataFrame, tables: Sequence[TextTable], output_path: str
) -> dict[str, str]:
    """Write lines as Parquet partitioned by table, in one scan. Return each non-empty `folder`'s partition path."""
    folders = [table.folder for table in tables]
    # Safe to broadcast: one row per table definition, and the caller already holds those in memory.
    table_lookup = F.broadcast(
        create_local_dataframe(
            lines.sparkSession, enumerate(folders), "table_no int, folder string"
        )
    )
    lines.filter(F.col("folder").isin(folders)).join(
        table_lookup, "folder"
    ).write.parquet(output_path, partitionBy="table_no")
    return {
        folders[int(table_no)]: path
        for table_no, path in list_partitions(lines.sparkSession, output_path).items()
    }


def _build_schema(columns: list[Row | None]) -> StructType:
    names = deduplicate_names(column and column.column_name for column in columns)
    types = [
        text_fields.LAKE_TYPES.get(column and column.lake_type, StringType())
        for column in columns
    ]
    return StructType(
        [StructField(name, data_type) for name, data_type in zip(names, types)]
    )
