"""File formats for lake tables. All use Snappy compression by default."""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from lakemover import storage
from lakemover.functions import text_fields
from lakemover.functions.sql_text import named, quote_identifier, settings_sql

# Table property that stores a delimited table's schema, delimiter and null marker.
TEXT_LAYOUT_PROPERTY = "lakemover.text.layout"
LINE_COLUMN = "line STRING"

# Partition name that Spark and Hive use for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# By default, Spark treats backslashes and U+0000 as escape characters and ends a record at any line break.
_CSV_READ_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
}


def column_list(schema: Iterable[StructField]) -> str:
    """Format a schema as a DDL list of nullable columns for CREATE TABLE."""
    return StructType(
        [StructField(column.name, column.dataType) for column in schema]
    ).toDDL()


@dataclass(frozen=True)
class StoredFiles:
    """A storage location and the metadata the catalog needs to read it as a table.

    `partitions` maps each partition value, as a string, to its path, since a replaced partition is stored
    outside `location`. If it is omitted, the partitions are the subfolders of `location`.
    """

    location: str
    columns: str
    provider: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    partitions: Mapping[str, str] | None = None

    def count(self, spark: SparkSession) -> int | None:
        """Count the stored rows without using the catalog. Return None if any folder is missing."""
        paths = (
            [self.location]
            if self.partitions is None
            else list(self.partitions.values())
        )
        if not all(storage.exists(spark, path) for path in paths):
            return None
        return (
            spark.read.load(paths, self.provider, self.columns, **self.options).count()
            if paths
            else 0
        )


class TableFormat(ABC):
    """Base class for table file formats."""

    def require_writable(self) -> None:
        """Reject settings that would produce unreadable files. Existing files may still use such settings."""

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition the DataFrame as needed for `write`. The default leaves it unchanged."""
        return df

    @abstractmethod
    def write(self, df: DataFrame, path: str) -> StoredFiles:
        """Write the DataFrame to an empty folder without a shuffle."""


@dataclass(frozen=True)
class Parquet(TableFormat):
    """Columnar files that preserve all data types, optionally partitioned by one column."""

    partition_by: str | None = None
    compression: str = "snappy"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files and split skewed partitions across tasks."""
        return (
            df.hint("rebalance", named(self.partition_by)) if self.partition_by else df
        )

    def write(self, df: DataFrame, path: str) -> StoredFiles:
        df.write.parquet(
            path, partitionBy=self.partition_by, compression=self.compression
        )
        return StoredFiles(path, column_list(df.schema), partition_by=self.partition_by)

    def append(self, df: DataFrame, path: str) -> None:
        """Append rows with the same schema to the output of `write`, before any table points to it."""
        df.write.parquet(
            path,
            mode="append",
            partitionBy=self.partition_by,
            compression=self.compression,
        )


@dataclass(frozen=True, kw_only=True)
class _TextFormat(TableFormat):
    """Base class for text formats. Compressed text is not splittable, so `rows_per_file` limits file size."""

    rows_per_file: int = 2_000_000
    compression: str = "snappy"

    def writer(self, lines_df: DataFrame) -> DataFrameWriter:
        """Return a text writer for serialized lines."""
        return lines_df.write.format("text").options(
            compression=self.compression, maxRecordsPerFile=self.rows_per_file
        )


@dataclass(frozen=True)
class DelimitedText(_TextFormat):
    """Headerless, unquoted delimited text. Writing fails on any row that would not round-trip."""

    delimiter: str = text_fields.CONTROL_A
    null_marker: str = text_fields.NULL_MARKER

    def require_writable(self) -> None:
        _require_safe_delimiter(self.delimiter, self.null_marker)

    def unsafe_reason(self, schema: StructType) -> Column:
        """Return a column with the reason a row cannot be serialized safely, or null if it can."""
        return text_fields.unsafe_reason(schema, self.delimiter, self.null_marker)

    def line(self, schema: StructType) -> Column:
        """Serialize a row as a delimited line without checking that it round-trips."""
        self.require_writable()
        return text_fields.serialize_row(schema, self.delimiter, self.null_marker)

    def write(self, df: DataFrame, path: str) -> StoredFiles:
        reason = self.unsafe_reason(df.schema)
        error_expr = F.raise_error(
            F.concat(F.lit("Delimited text would corrupt a row: "), reason)
        )
        self.writer(
            df.select(
                F.when(reason.isNull(), self.line(df.schema)).otherwise(error_expr)
            )
        ).save(path)
        return self.describe(path, df.schema, is_sound=True)

    def describe(
        self, path: str, schema: StructType, is_sound: bool = False
    ) -> StoredFiles:
        """Return the metadata needed to register a folder of delimited text as a table in place."""
        return StoredFiles(
            path, LINE_COLUMN, "text", properties=self.properties(schema, is_sound)
        )

    def properties(self, schema: StructType, is_sound: bool = False) -> dict[str, str]:
        """Return table properties that record how to parse the lines and whether all are known to be valid."""
        return {
            TEXT_LAYOUT_PROPERTY: json.dumps(
                {**asdict(self), "columns": schema.jsonValue(), "is_sound": is_sound}
            )
        }


@dataclass(frozen=True)
class QuotedText(_TextFormat):
    """Headerless CSV that preserves any string by quoting values where needed and doubling embedded quotes.

    Null is written as an empty field and the empty string as `""`, so no string can be mistaken for null.
    """

    delimiter: str = ","

    def require_writable(self) -> None:
        _require_safe_delimiter(self.delimiter, '"')

    def write(self, df: DataFrame, path: str) -> StoredFiles:
        self.require_writable()
        # The reader replaces each empty field with this sentinel before checking for nulls. With the
        # default empty sentinel, `""` would also be read as null.
        null_sentinel = f"null-{storage.unique_token()}"
        # A single empty field would produce a blank line, which the reader skips.
        null_field = null_sentinel if len(df.columns) == 1 else ""
        self.writer(
            df.select(
                text_fields.serialize_csv_row(df.schema, self.delimiter, null_field)
            )
        ).save(path)
        options = {
            **_CSV_READ_OPTIONS,
            "sep": self.delimiter,
            "nullValue": null_sentinel,
        }
        return StoredFiles(path, column_list(df.schema), "csv", options)


def build_hive_text_ddl(properties: Mapping[str, str]) -> str | None:
    """Build the column list and row format DDL that lets any Hive-compatible engine read a text table.

    Return None if the table may have malformed lines or has nonstandard column names, since engines handle those
    differently. Calendar and time zone handling also varies, so dates and timestamps are declared as strings.
    """
    layout = json.loads(properties.get(TEXT_LAYOUT_PROPERTY, "{}"))
    schema = StructType.fromJson(layout["columns"]) if layout.get("is_sound") else None
    if not schema or not all(
        re.fullmatch(r"\w+", name, re.ASCII) for name in schema.names
    ):
        return None
    hive_columns = [
        StructField(column.name, StringType()) if _is_temporal(column) else column
        for column in schema
    ]
    serde = {
        "field.delim": layout["delimiter"],
        "serialization.null.format": layout["null_marker"],
    }
    return (
        f"({column_list(hive_columns)}) ROW FORMAT SERDE 'org.apache.hadoop.hive.serde2.lazy.LazySimpleSerDe'"
        f" {settings_sql('WITH SERDEPROPERTIES', serde)} STORED AS TEXTFILE"
    )


def typed_select_sql(
    table_name: str, properties: Mapping[str, str], has_columns: bool = False
) -> str:
    """Build a query for a lake table's typed rows, parsing delimited text unless the catalog `has_columns` for it."""
    if TEXT_LAYOUT_PROPERTY not in properties:
        return f"SELECT * FROM {table_name}"
    layout = json.loads(properties[TEXT_LAYOUT_PROPERTY])
    schema = StructType.fromJson(layout["columns"])
    if has_columns:
        column_types = {
            quote_identifier(column.name): column.dataType.simpleString()
            for column in schema
        }
        casts = [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        ]
        return f"SELECT {', '.join(casts)} FROM {table_name}"
    columns = ", ".join(
        text_fields.typed_fields_sql("fields", schema, [layout["null_marker"]])
    )
    fields = text_fields.split_sql("line", layout["delimiter"])
    return f"SELECT {columns} FROM (SELECT {fields} AS fields FROM {table_name})"


def _is_temporal(column: StructField) -> bool:
    return isinstance(column.dataType, (DateType, *text_fields.TIMESTAMP_TYPES))


def _require_safe_delimiter(delimiter: str, reserved_chars: str) -> None:
    """Require a single-character delimiter that cannot appear in a number or date and is not in `reserved_chars`."""
    if (
        not re.fullmatch(r"[^0-9A-Za-z .:+\-\r\n]", delimiter)
        or delimiter in reserved_chars
    ):
        raise ValueError(
            f"The delimiter {delimiter!r} must be one character that only text can hold"
        )
