"""Aggregate expressions shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lakemover.functions.type_profiles import MAX_DECIMAL_DIGITS


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def exact_decimal_sum(amount: Column, amount_type: DecimalType) -> Column:
    """Sum a decimal column at maximum precision (38 digits) to avoid overflow on large tables."""
    sum_type = DecimalType(MAX_DECIMAL_DIGITS, amount_type.scale)
    return sum_or_zero(amount.cast(sum_type)).cast(sum_type)
