"""Catalog tables on shared storage: layout, file formats, and write and replace operations."""

from lakemover.tables.formats import (
    DelimitedText,
    Parquet,
    QuotedText,
    StoredFiles,
    TableFormat,
)
from lakemover.tables.layout import Lake, Namespace
from lakemover.tables.table import Table

__all__ = [
    "DelimitedText",
    "Lake",
    "Namespace",
    "Parquet",
    "QuotedText",
    "StoredFiles",
    "Table",
    "TableFormat",
]
