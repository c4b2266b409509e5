"""Null-safe predicates."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lakemover.functions.sql_text import quote_identifier, quote_text


def is_in(field: StructField, values: Collection[str | None]) -> Column:
    """Build a null-safe IN predicate that supports pushdown, casting the string values to the column's type."""
    quoted_name = quote_identifier(field.name)
    sql_type = field.dataType.simpleString()
    in_list = ", ".join(
        f"CAST({quote_text(value)} AS {sql_type})"
        for value in values
        if value is not None
    )
    conditions = [f"{quoted_name} IN ({in_list})"] if in_list else []
    if None in values:
        conditions.append(f"{quoted_name} IS NULL")
    return F.expr(" OR ".join(conditions) or "false")
