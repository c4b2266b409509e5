"""Predefined migrations of the bank extract in `data_dir`, each into a temporary lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemover.lake.text_tables import register_text_lines, get_text_tables
from lakemover.operators.frames import stage
from lakemover.plans.runs import TableFeatures
from lakemover.plans.summaries import summarize_migration
from lakemover.profiling.columns import profile_tables
from lakemover.sources.discovery import list_databases
from lakemover.sources.folder import (
    ApplianceExtract,
    Extract,
    FolderSource,
    read_parquet_table,
)
from lakemover.tables import DelimitedText
from lakemover.tables.rehearsal import plain_scratch_lake, create_scratch_lake

# Tables that the bank's migration user has permission to read.
LEDGER_TABLES = ("accounts", "postings")
READABLE_TABLES = (*LEDGER_TABLES, "case_files", "nation", "region")

TRADE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
)
