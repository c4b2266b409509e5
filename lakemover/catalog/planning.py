"""Migration planning: table selection, name mapping, load lane assignment and lake coverage.

`objects_df` is a catalog as returned by `Source.tables`, with `size_bytes` where sizes are needed.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemover.functions.names import EXTERNAL_SUFFIX, lake_name_expr
from lakemover.operators.frames import union_with_label, stage
from lakemover.operators.joins import join_lookup
from lakemover.operators.ordering import with_row_index, with_exclusive_prefix_sum
from lakemover.sources.base import BASE_TABLE
from lakemover.sources.discovery import SYSTEM_TABLES, exclude_tables

_TABLE_KEYS = ["database_name", "table_name"]


def plan_migration(
    objects_df: DataFrame,
    databases_df: DataFrame,
    exclude: Collection[str] = SYSTEM_TABLES,
) -> DataFrame:
    """Build a dry-run plan for all owners, with `migrate` or a skip reason for each object and owner."""
    metadata_df = objects_df.groupBy(_TABLE_KEYS).agg(
        F.bool_or(F.col("table_kind").eqNullSafe(BASE_TABLE)).alias("is_base_table"),
        F.max("size_bytes").alias("size_bytes"),
    )
    owners_df = (
        databases_df.filter(F.col("owner_name").isNotNull())
        .select("database_name", "owner_name")
        .distinct()
    )
    decision = (
        F.when(~F.col("is_base_table"), "not_base_table")
        .when(F.col("table_name").isin(list(exclude)), "excluded")
        .when(F.col("owner_name").isNull(), "no_owner")
        .otherwise("migrate")
    )
    joined_df = join_lookup(metadata_df, owners_df, ["database_name"], "left")
    return joined_df.select(
        "owner_name", *_TABLE_KEYS, decision.alias("decision"), "size_bytes"
    )


def map_lake_names(tables_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Map each table to its lake name and flag name collisions.

    `claimants` above 1 means that multiple tables map to the same name. `shared_database` means that
    multiple source databases map to the same lake database, so resetting one would drop the others.
    """
    trimmed_keys = [F.rtrim(name).alias(name) for name in _TABLE_KEYS]
    tables_df = union_with_label(
        "source_name",
        {name: df.select(trimmed_keys) for name, df in tables_by_source.items()},
    )
    lake_names = {
        "lake_database": lake_name_expr("database_name"),
        "lake_table": lake_name_expr("table_name"),
    }
    mapped_df = stage(tables_df.distinct().withColumns(lake_names)).rows
    source_key = F.struct("source_name", "database_name")
    collisions_df = (
        mapped_df.groupBy("lake_database", "lake_table")
        .count()
        .filter(F.col("count") > 1)
    )
    shared_df = (
        mapped_df.groupBy("lake_database")
        .agg((F.min(source_key) != F.max(source_key)).alias("shared"))
        .filter("shared")
    )

    flagged_df = join_lookup(
        mapped_df, collisions_df, ["lake_database", "lake_table"], "left"
    )
    return join_lookup(flagged_df, shared_df, ["lake_database"], "left").select(
        *mapped_df.columns,
        F.coalesce("count", F.lit(1)).alias("claimants"),
        F.col("shared").isNotNull().alias("shared_database"),
    )


def check_lake_coverage(
    objects_df: DataFrame,
    external_df: DataFrame,
    exclude: Collection[str] = SYSTEM_TABLES,
) -> DataFrame:
    """Compare the source's base tables with the external schemas, matching on lowercased names.

    A table is `present`, `extra` (only in the lake), `missing` (absent although its database was
    migrated) or `not_started`.
    """
    source_df = exclude_tables(
        objects_df.filter(F.col("table_kind") == BASE_TABLE), exclude
    ).select(_TABLE_KEYS)
    lake_df = external_df.filter(F.col("schemaname").endswith(EXTERNAL_SUFFIX)).select(
        F.left("schemaname", F.length("schemaname") - len(EXTERNAL_SUFFIX)).alias(
            "database_name"
        ),
        F.col("tablename").alias("table_name"),
    )
    source_df, lake_df = (
        df.select([F.lower(name).alias(name) for name in _TABLE_KEYS])
        for df in (source_df, lake_df)
    )
    tables_df = (
        union_with_label("side", {"source": source_df, "lake": lake_df})
        .groupBy(_TABLE_KEYS)
        .agg(
            *[
                F.bool_or(F.col("side") == side).alias(f"in_{side}")
                for side in ("source", "lake")
            ]
        )
    )
    started_databases_df = (
        lake_df.select("database_name").distinct().withColumn("started", F.lit(True))
    )
    status = (
        F.when(F.col("in_source") & F.col("in_lake"), "present")
        .when(F.col("in_lake"), "extra")
        .when(F.col("started"), "missing")
        .otherwise("not_started")
    )
    return join_lookup(
        tables_df, started_databases_df, ["database_name"], "left"
    ).select(*_TABLE_KEYS, status.alias("status"))


def plan_lanes(objects_df: DataFrame, num_lanes: int = 16) -> DataFrame:
    """Distribute the base tables across parallel load lanes of roughly equal size.

    Tables are sorted by descending size, and their cumulative size is split into equal byte ranges. Each table is
    assigned to the range containing its midpoint, so no lane exceeds its target size by more than the largest table.
    """
    sizes_df = (
        objects_df.filter(F.col("table_kind") == BASE_TABLE)
        .groupBy(_TABLE_KEYS)
        .agg(F.greatest(F.max("size_bytes"), F.lit(0)).alias("size_bytes"))
    )
    ranked_df = with_row_index(sizes_df, [F.desc("size_bytes"), *_TABLE_KEYS])
    size = F.col("size_bytes").cast("decimal(20, 0)")
    table_count, total_bytes = ranked_df.agg(F.count("position"), F.sum(size)).first()
    lane_index = F.expr(
        f"((2 * bytes_before + size_bytes) * {num_lanes}) DIV {2 * (total_bytes or 1)}"
    )
    offsets_df = with_exclusive_prefix_sum(ranked_df, size, "bytes_before", table_count)
    assigned_df = stage(
        offsets_df.withColumn(
            "lane", F.least(lane_index + 1, F.lit(num_lanes)).cast("int")
        )
    ).rows
    lane_stats_df = assigned_df.groupBy("lane").agg(
        F.min("position").alias("first"), F.sum("size_bytes").alias("lane_bytes")
    )
    return assigned_df.join(F.broadcast(lane_stats_df), "lane").select(
        *sizes_df.columns,
        "lane",
        (F.col("position") - F.col("first") + 1).alias("lane_position"),
        "lane_bytes",
    )
