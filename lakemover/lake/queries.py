"""Predefined lake jobs over the bank extract in `data_dir`. Jobs that write output use a scratch lake."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemover.functions.text_fields import CONTROL_A
from lakemover.functions.type_profiles import convert_schema
from lakemover.lake import audit, loading, publishing, repair, text_tables
from lakemover.lake.quarantine import REASON_COLUMN, load_text_table
from lakemover.operators.frames import create_local_dataframe
from lakemover.session import persistent_session
from lakemover.sources.folder import (
    FolderSource,
    read_parquet_table,
    read_parquet_tables,
)
from lakemover.tables import QuotedText, Table
from lakemover.tables.rehearsal import create_scratch_lake

_SWIPES_FOLDER = "lake/cards/card_swipes"
_SWIPE_SCHEMA = (
    "swipe_id bigint, card_id bigint, swiped_at string, merchant string, amount double, terminal_no int,"
    " approved boolean"
)

_WIRES_FOLDER = "lake/wires/wire_orders"
_WIRE_SCHEMA = (
    "wire_id bigint, payer_id bigint, value_date date, instructions string, amount decimal(18,2), currency string,"
    " sent_at timestamp_ntz"
)


def convert_legacy_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the accounts table to the types used by a legacy text lake."""
    return convert_schema(read_parquet_table(spark, data_dir, "accounts"), "legacy")


def export_delimited_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postings as compressed text, quarantining unsafe rows, and read the lines back."""
    table, quarantine = _prepare_target_tables(spark, "ledger", "postings")
    load_text_table(read_parquet_table(spark, data_dir, "postings"), table, quarantine)
    return table.read()


def export_quoted_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accounts as quoted CSV and read them back."""
    table = create_scratch_lake(spark).database("ledger").create().table("accounts")
    table.save(
        read_parquet_table(spark, data_dir, "accounts"), file_format=QuotedText()
    )
    return table.read()


def load_partitioned_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the postings partitioned by booking month and summarise each stored partition."""
    table = create_scratch_lake(spark).database("ledger").create().table("postings")
    loading.load_by_month(
        read_parquet_table(spark, data_dir, "postings"),
        table,
        "booked_on",
        "booked_month",
    )
    return loading.summarise_partitions(table, "amount", "recorded_at")


def list_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables to promote from the warehouse's `cards_ext` schema."""
    external_tables = text_tables.filter_catalog_by_database(
        read_parquet_table(spark, data_dir, "external_tables"), "cards"
    )
    return external_tables.select(F.col("tablename").alias("table_name"))


def external_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the card swipes as an external table scan would, including ragged lines."""
    return text_tables.decode_lines(
        _read_folder_lines(spark, data_dir, _SWIPES_FOLDER),
        StructType.fromDDL(_SWIPE_SCHEMA),
        ",",
    )


def publish_text_lake_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accounts and postings as text tables and return their column metadata from the catalog."""
    lake = create_scratch_lake(persistent_session(spark))
    source = FolderSource(persistent_session(spark), data_dir, "ledger")
    publishing.publish_text_tables(
        source, "ledger", {"accounts": CONTROL_A, "postings": ","}, lake
    )
    columns = publishing.describe_published_tables(
        replace(lake, spark=lake.spark.newSession()).database("ledger")
    )
    return create_local_dataframe(spark, columns.collect(), columns.schema.toDDL())


def lake_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, rows and bytes of each table in the text lake."""
    return audit.compute_table_sizes(*_read_text_lake(spark, data_dir))


def lake_ragged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines with too few or too many fields for each file in the text lake."""
    return audit.ragged_lines(*_read_text_lake(spark, data_dir))


def lake_column_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, null and invalid fields for each column in the text lake."""
    return audit.audit_column_quality(*_read_text_lake(spark, data_dir))


def lake_string_type_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which string columns in the lake contain dates, times or timestamps."""
    return audit.infer_temporal_types(*_read_text_lake(spark, data_dir))


def lake_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were imported into the text lake twice."""
    return audit.find_duplicate_files(read_parquet_table(spark, data_dir, "lake_lines"))


def lake_stitch_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multiline wire orders and return both the complete and the quarantined records."""
    table, quarantine = _prepare_target_tables(spark, "wires", "wire_orders")
    field_count = len(StructType.fromDDL(_WIRE_SCHEMA))
    repair.repair_broken_records(
        _read_folder_lines(spark, data_dir, _WIRES_FOLDER),
        CONTROL_A,
        field_count,
        table,
        quarantine,
    )
    incomplete_df = (
        quarantine.read().drop(REASON_COLUMN).withColumn("is_complete", F.lit(False))
    )
    return (
        table.read().withColumn("is_complete", F.lit(True)).unionByName(incomplete_df)
    )


def lake_realign_shifted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign card swipe fields that were shifted by unescaped commas in merchant names."""
    table, quarantine = _prepare_target_tables(spark, "cards", "card_swipes")
    lines = _read_folder_lines(spark, data_dir, _SWIPES_FOLDER)
    repair.realign_fields(
        lines, StructType.fromDDL(_SWIPE_SCHEMA), ",", "merchant", table, quarantine
    )
    return table.read()


def lake_text_to_native_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the wire orders to a Parquet table with native decimals, dates and nulls."""
    table, quarantine = _prepare_target_tables(spark, "wires", "wire_orders")
    lines = _read_folder_lines(spark, data_dir, _WIRES_FOLDER)
    repair.convert_to_native(
        lines,
        StructType.fromDDL(_WIRE_SCHEMA),
        CONTROL_A,
        ["wire_id"],
        table,
        quarantine,
    )
    return table.read()


def _read_text_lake(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(
        read_parquet_tables(spark, data_dir, "lake_lines", "external_tables").values()
    )


def _read_folder_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "lake_lines").filter(
        F.col("folder") == folder
    )


def _prepare_target_tables(
    spark: SparkSession, database: str, table_name: str
) -> tuple[Table, Table]:
    lake = create_scratch_lake(spark)
    return lake.database(database).create().table(table_name), lake.quarantine(
        database
    ).create().table(table_name)
