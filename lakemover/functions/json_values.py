"""Lossless JSON serialization of column values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from lakemover.functions.sql_text import named

# By default, Spark omits null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def to_json_if_nested(field: StructField) -> Column:
    """Serialize a column to JSON if nested, preserving the inner nulls and element boundaries that hashing ignores."""
    is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
    return (
        F.to_json(named(field.name), LOSSLESS_JSON_OPTIONS)
        if is_nested
        else named(field.name)
    )
