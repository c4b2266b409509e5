"""Continuously promote incoming lines from a text lake to managed tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemover import storage
from lakemover.functions.text_fields import count_fields
from lakemover.lake.quarantine import REASON_COLUMN
from lakemover.lake.text_tables import (
    LINE_KEYS,
    TextTable,
    decode_lines,
    write_lines_by_folder,
)
from lakemover.operators.concurrency import run_concurrently
from lakemover.operators.frames import create_local_dataframe
from lakemover.profiling.columns import profile_tables
from lakemover.streaming.appending import (
    TableStream,
    register_streaming_table,
    configure_stream_writer,
    get_stream_root,
)
from lakemover.tables import Lake, Namespace

MALFORMED_LINES_TABLE = "ragged_lines"


def start_promotion_stream(
    lines: DataFrame,
    tables: Sequence[TextTable],
    lake: Lake,
    quarantine: Namespace,
    every: str | None = None,
    concurrency: int = 4,
) -> list[TableStream]:
    """Start a stream that routes valid lines to their typed managed tables and quarantines malformed lines.

    One stream serves all tables. Each batch is read once and routed by folder, and only tables with new
    lines are written. Each table's output is staged, then renamed to a per-batch folder once complete, so a
    replayed batch skips output that is already committed. The lake's storage must support atomic renames.
    """
    if not tables:
        return []
    spark = lake.spark
    routed_schema = lines.select("folder", *LINE_KEYS, "line").schema

    def register_sink(namespace: Namespace, table_name: str, df: DataFrame) -> str:
        stream_root = register_streaming_table(
            namespace, table_name, df.schema, options={"recursiveFileLookup": "true"}
        )
        return storage.join_path(stream_root, "rows")

    managed_paths = {
        table.folder: register_sink(
            lake.managed(table.database), table.name, _decode_valid_lines(table, lines)
        )
        for table in tables
    }
    quarantine_path = register_sink(
        quarantine, MALFORMED_LINES_TABLE, _select_malformed_lines(tables, lines)
    )

    def promote_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_batch(
            target_path: str,
            transform: Callable[[DataFrame], DataFrame],
            *source_paths: str,
        ) -> None:
            batch_path = storage.join_path(target_path, f"batch-{batch_id}")
            if source_paths and not storage.exists(spark, batch_path):
                # Readers skip folders whose names start with an underscore.
                staging_path = storage.reserve_folder(spark, target_path, "_draft")
                transform(
                    spark.read.schema(routed_schema).parquet(*source_paths)
                ).write.parquet(staging_path)
                storage.publish_folder(spark, staging_path, batch_path)

        scratch_path = storage.reserve_scratch_folder(spark, "routed")
        routed_paths = write_lines_by_folder(
            batch_df.select(routed_schema.names), tables, scratch_path
        )
        batch_tables = [table for table in tables if table.folder in routed_paths]
        jobs = [
            partial(
                append_batch,
                managed_paths[table.folder],
                partial(_decode_valid_lines, table),
                routed_paths[table.folder],
            )
            for table in batch_tables
        ]
        jobs.append(
            partial(
                append_batch,
                quarantine_path,
                partial(_select_malformed_lines, batch_tables),
                *routed_paths.values(),
            )
        )
        run_concurrently(spark, jobs, concurrency)
        storage.delete_owned_folder(spark, scratch_path)

    writer = configure_stream_writer(
        lines.writeStream.foreachBatch(promote_batch),
        get_stream_root(quarantine, MALFORMED_LINES_TABLE),
        every,
    )
    managed_tables = [
        lake.managed(table.database).table(table.name) for table in tables
    ]
    return [
        TableStream(
            writer.start(), [*managed_tables, quarantine.table(MALFORMED_LINES_TABLE)]
        )
    ]


def compute_promotion_totals(
    tables: Sequence[TextTable], lake: Lake, quarantine: Namespace
) -> DataFrame:
    """Return the current `(folder, managed_rows, quarantined_rows, null_cells)` totals for each table."""
    if not tables:
        return create_local_dataframe(
            lake.spark,
            [],
            "folder string, managed_rows long, quarantined_rows long, null_cells long",
        )
    managed_dfs = {table.folder: table.managed_rows(lake) for table in tables}
    totals_df = profile_tables(lake.spark, managed_dfs).withColumnsRenamed(
        {"table_name": "folder", "row_count": "managed_rows"}
    )
    quarantine_counts_df = (
        quarantine.table(MALFORMED_LINES_TABLE)
        .read()
        .groupBy("folder")
        .agg(F.count(F.lit(1)).alias("quarantined_rows"))
    )
    report_df = totals_df.join(quarantine_counts_df, "folder", "left").fillna(0)
    return report_df.select("folder", "managed_rows", "quarantined_rows", "null_cells")


def _decode_valid_lines(table: TextTable, lines: DataFrame) -> DataFrame:
    has_expected_field_count = count_fields(
        F.col("line"), F.lit(table.delimiter)
    ) == len(table.schema)
    return decode_lines(
        lines.filter(has_expected_field_count), table.schema, table.delimiter, keep=()
    )


def _select_malformed_lines(tables: Sequence[TextTable], lines: DataFrame) -> DataFrame:
    layouts = [(table.folder, table.delimiter, len(table.schema)) for table in tables]
    layouts_df = create_local_dataframe(
        lines.sparkSession, layouts, "folder string, delimiter string, width int"
    )
    field_count_diff = count_fields(F.col("line"), F.col("delimiter")) - F.col("width")
    reason = F.when(field_count_diff > 0, "too many fields").otherwise("too few fields")
    malformed_df = lines.join(F.broadcast(layouts_df), "folder").filter(
        field_count_diff != 0
    )
    return malformed_df.select(
        "folder", *LINE_KEYS, "line", reason.alias(REASON_COLUMN)
    )
