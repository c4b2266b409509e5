"""Serialization and parsing rules for delimited text in the lake.

The format has no quoting or escaping. Parsing is strict but never fails: a field that does not
fully match its column's type becomes null. Parsing rules are SQL fragments rather than Column
expressions because they are stored in the view definitions of external schemas.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakemover.functions.sql_text import named, quote_identifier, quote_text

# The default field delimiter, the null marker, and the null literal written by legacy imports.
CONTROL_A = "\x01"
NULL_MARKER = "\\N"
NULL_WORD = "null"

# Non-string column types of a text lake, keyed by their names in the external catalog.
LAKE_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}

DAY_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
FLOATING_TYPES = (FloatType, DoubleType)
_SERIALIZABLE_TYPES = (StringType, NumericType, BooleanType, DateType, *TIMESTAMP_TYPES)

# Readers strip this character from the start of a file.
_BYTE_ORDER_MARK = "\ufeff"

# Above this scale, casting a small decimal to string may produce scientific notation.
_MAX_PLAIN_SCALE = 6


class UnsupportedColumns(ValueError):
    """Raised when a table has columns that cannot be serialized as delimited text."""


def validate_text_schema(schema: StructType) -> None:
    """Raise `UnsupportedColumns` listing any binary, nested or other columns with no text representation."""
    unsupported = [
        field.simpleString()
        for field in schema
        if not isinstance(field.dataType, _SERIALIZABLE_TYPES)
    ]
    if unsupported:
        raise UnsupportedColumns(
            f"No text or legacy type can hold the columns {', '.join(unsupported)}"
        )


def serialize_value(value: Column, data_type: DataType) -> Column:
    """Serialize a value as text, preserving nulls. Timestamps keep at least one fractional digit."""
    text = value.cast("string")
    if isinstance(data_type, TIMESTAMP_TYPES):
        return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))
    if isinstance(data_type, DecimalType) and data_type.scale > _MAX_PLAIN_SCALE:
        return F.translate(F.format_number(value, data_type.scale), ",", "")
    return text


def serialize_row(schema: StructType, delimiter: str, null_marker: str) -> Column:
    """Serialize a row as a single delimited line."""
    validate_text_schema(schema)
    fields = [
        F.coalesce(
            serialize_value(named(field.name), field.dataType), F.lit(null_marker)
        )
        for field in schema
    ]
    return F.concat_ws(delimiter, *fields)


def serialize_csv_row(schema: StructType, delimiter: str, null_marker: str) -> Column:
    """Serialize a row as a CSV record, quoting strings that a reader could otherwise alter."""
    validate_text_schema(schema)
    needs_quotes_pattern = (
        rf'["\r\n]|{re.escape(delimiter)}|\A([\x00- {_BYTE_ORDER_MARK}]|\z)|[\x00- ]\z'
    )

    def serialize_field(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, TimestampType):
            return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")
        if not isinstance(data_type, StringType):
            return serialize_value(value, data_type)
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike(needs_quotes_pattern), quoted).otherwise(value)

    fields = [
        F.coalesce(
            serialize_field(named(field.name), field.dataType), F.lit(null_marker)
        )
        for field in schema
    ]
    return F.concat_ws(delimiter, *fields)


def has_line_break(text: Column) -> Column:
    """Check whether a string contains CR or LF."""
    return text.contains("\n") | text.contains("\r")


def unsafe_reason(schema: StructType, delimiter: str, null_marker: str) -> Column:
    """Return the reason a row would not round-trip through delimited text, or null if it would."""
    reasons = []
    for index, field in enumerate(schema):
        value = named(field.name)
        if isinstance(field.dataType, StringType):
            reasons.append(
                F.when(value.contains(delimiter), f"{field.name} holds the delimiter")
                .when(has_line_break(value), f"{field.name} holds a line break")
                .when(value == null_marker, f"{field.name} is the null marker")
                .when(
                    value.startswith(_BYTE_ORDER_MARK) & (index == 0),
                    f"{field.name} starts with a byte order mark",
                )
            )
        elif isinstance(field.dataType, FLOATING_TYPES):
            reasons.append(
                F.when(
                    F.abs(value) >= float("inf"), f"{field.name} is not a finite number"
                )
            )
        elif isinstance(field.dataType, TimestampType):
            is_ambiguous = value.cast("timestamp_ntz").cast(field.dataType) != value
            reasons.append(
                F.when(
                    is_ambiguous,
                    f"{field.name} lies in an hour that the session's zone repeats",
                )
            )
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def matches_sql(field: str, pattern: str) -> str:
    """Build a SQL predicate that checks whether the entire field matches the pattern."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"{field} RLIKE {quote_text(anchored_pattern)}"


def parse_sql(field: str, data_type: DataType) -> str:
    """Build SQL that parses a field as `data_type`, returning null for invalid values."""
    if isinstance(data_type, StringType):
        return field
    is_valid_sql = matches_sql(field, _pattern_for_type(data_type))
    return f"CASE WHEN {is_valid_sql} THEN try_cast({field} AS {data_type.simpleString()}) END"


def null_if_sql(field: str, null_markers: Collection[str]) -> str:
    """Build SQL that returns the field, or null if it equals one of the null markers."""
    return f"CASE WHEN {field} NOT IN ({', '.join(map(quote_text, null_markers))}) THEN {field} END"


def split_sql(line: str, delimiter: str) -> str:
    """Build SQL that splits a line into an array of fields, including empty ones."""
    return f"split({line}, {quote_text(re.escape(delimiter))})"


def typed_fields_sql(
    fields: str, schema: StructType, null_markers: Collection[str]
) -> list[str]:
    """Build a select list that parses an array of fields into the schema. Missing fields become null."""
    if not schema.fields:
        # File formats require at least one column to store rows.
        return ["true AS has_no_columns"]
    return [
        f"{parse_sql(null_if_sql(f'get({fields}, {index})', null_markers), field.dataType)}"
        f" AS {quote_identifier(field.name)}"
        for index, field in enumerate(schema)
    ]


def count_fields(line: Column, delimiter: Column) -> Column:
    """Count the fields in a line without splitting it."""
    delimiter_bytes = F.octet_length(line) - F.octet_length(F.replace(line, delimiter))
    return (delimiter_bytes / F.octet_length(delimiter)).cast("int") + 1


def _pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "-?[0-9]+"
    if isinstance(data_type, FLOATING_TYPES):
        return r"-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?"
    if isinstance(data_type, BooleanType):
        return "true|false"
    if isinstance(data_type, DecimalType):
        integer_pattern = (
            f"-?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}"
        )
        return integer_pattern + (
            rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
    if isinstance(data_type, DateType):
        return DAY_PATTERN
    if isinstance(data_type, TIMESTAMP_TYPES):
        return rf"{DAY_PATTERN} {TIME_PATTERN}(\.[0-9]{{1,6}})?"
    raise UnsupportedColumns(
        f"Lake text cannot hold the type {data_type.simpleString()}"
    )
