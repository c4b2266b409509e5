"""Type mapping from source columns to lake types."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    ShortType,
)

from lakemover.functions.sql_text import named
from lakemover.functions.text_fields import (
    TIMESTAMP_TYPES,
    validate_text_schema,
    serialize_value,
)

TypeProfile = Literal["native", "legacy"]

# The maximum precision of a Spark decimal, and the significant digits a double always preserves.
MAX_DECIMAL_DIGITS = 38
DOUBLE_DIGITS = 15


def convert_schema(df: DataFrame, profile: TypeProfile = "native") -> DataFrame:
    """Cast columns according to a type profile, preserving their names and order.

    `native` keeps the source types. `legacy` uses only the five types of a legacy text lake: small
    integers widen to int, floats and decimals become doubles, and dates and timestamps become
    strings. It rejects binary and nested columns.
    """
    if profile == "native":
        return df
    if profile != "legacy":
        raise ValueError(f"Unknown type profile {profile!r}")
    validate_text_schema(df.schema)
    return df.select(
        [
            _cast_to_legacy_type(named(field.name), field.dataType).alias(field.name)
            for field in df.schema
        ]
    )


def _cast_to_legacy_type(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (ByteType, ShortType)):
        return value.cast("int")
    if isinstance(data_type, (FloatType, DecimalType)):
        return value.cast("double")
    if isinstance(data_type, (DateType, *TIMESTAMP_TYPES)):
        return serialize_value(value, data_type)
    return value
