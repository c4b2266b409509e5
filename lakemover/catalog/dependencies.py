"""Determine migration order and scope from ownership, foreign keys and view definitions.

`objects_df` is a catalog as returned by `Source.tables`, plus `depends_on`, a list of (databasename, tablename).
Joins on object names are shuffled: the names use far more memory than Spark estimates from their file sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemover.functions.names import external_schema_expr
from lakemover.operators import graphs
from lakemover.operators.frames import stage
from lakemover.operators.joins import join_lookup
from lakemover.sources.base import BASE_TABLE, VIEW


def resolve_ownership_hierarchy(databases: DataFrame) -> DataFrame:
    """Return `(owner_name, database_name, depth)` for every directly or transitively owned database."""
    edges_df = databases.select(
        F.col("owner_name").alias("src"), F.col("database_name").alias("dst")
    )
    return graphs.shortest_paths(edges_df).toDF("owner_name", "database_name", "depth")


def check_view_readiness(objects_df: DataFrame, external: DataFrame) -> DataFrame:
    """Count each view's base tables, resolving nested views, and check whether all are in the lake."""
    states_df = stage(_object_states(objects_df, external)).rows
    views_df = states_df.filter(F.col("state") == "view").select(
        F.col("node").alias("src")
    )
    view_dependencies_df = _dependency_edges(objects_df).join(
        views_df.hint("merge"), "src", "left_semi"
    )
    targets_df = states_df.withColumnRenamed("node", "dst")
    edges_df = stage(
        join_lookup(
            view_dependencies_df, targets_df, ["dst"], "left", may_broadcast=False
        )
    ).rows

    dst_is_view = F.col("state").eqNullSafe("view")
    leaf_label = F.struct(
        "dst", F.coalesce("state", F.lit("unresolved")).alias("state")
    ).alias("label")
    leaves_df = graphs.propagate_labels(
        edges_df.filter(dst_is_view),
        edges_df.filter(~dst_is_view).select("src", leaf_label),
    )
    counts_df = (
        leaves_df.select("src", "label.state")
        .unionByName(views_df, allowMissingColumns=True)
        .groupBy("src")
        .agg(
            F.count_if(F.col("state") != "unresolved").alias("base_tables"),
            F.count_if(F.col("state") == "absent").alias("absent_tables"),
            F.count_if(F.col("state") == "unresolved").alias("unresolved"),
        )
    )
    is_ready = (
        (F.col("base_tables") > 0)
        & (F.col("absent_tables") == 0)
        & (F.col("unresolved") == 0)
    )
    view_keys = ["src.database_name", F.col("src.table_name").alias("view_name")]
    return counts_df.select(
        *view_keys,
        "base_tables",
        "absent_tables",
        "unresolved",
        is_ready.alias("is_ready"),
    )


def assign_load_waves(objects_df: DataFrame) -> DataFrame:
    """Assign each table and view a load wave after its dependencies, or null if in or downstream of a cycle."""
    nodes_df, edges_df = _build_table_graph(objects_df)
    out_degrees_df = edges_df.groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("direct")
    )
    depths_df = out_degrees_df.join(
        graphs.longest_path_lengths(edges_df).hint("merge"), "node"
    )
    return nodes_df.join(depths_df.hint("merge"), "node", "left").select(
        "node.*",
        F.coalesce("direct", F.lit(0)).alias("direct_dependencies"),
        F.when(F.col("direct").isNull(), 0).otherwise(F.col("chain")).alias("wave"),
    )


def find_cutover_groups(objects_df: DataFrame) -> DataFrame:
    """Group tables and views into connected components by dependency, each named after its lowest node key."""
    nodes_df, edges_df = _build_table_graph(objects_df)
    members_df = nodes_df.join(
        graphs.connected_components(edges_df).hint("merge"), "node", "left"
    )
    members_df = stage(members_df.withColumn("root", F.coalesce("root", "node"))).rows
    groups_df = members_df.groupBy("root").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.count_distinct("node.database_name").alias("group_databases"),
    )
    return join_lookup(members_df, groups_df, ["root"], may_broadcast=False).select(
        "node.*",
        F.col("root.database_name").alias("group_database"),
        F.col("root.table_name").alias("group_table"),
        "group_size",
        "group_databases",
    )


def _node_key() -> Column:
    """Return an object's composite key as a struct that sorts by database, then table."""
    return F.struct("database_name", "table_name")


def _dependency_edges(objects_df: DataFrame) -> DataFrame:
    """Return distinct `(src, dst)` edges, skipping dependencies with a null database or table name."""
    exploded_df = objects_df.select(
        _node_key().alias("src"), F.inline("depends_on")
    ).dropna()
    trimmed_df = exploded_df.withColumns(
        {"database_name": F.rtrim("databasename"), "table_name": F.rtrim("tablename")}
    )
    return trimmed_df.select("src", _node_key().alias("dst")).distinct()


def _build_table_graph(objects_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the table and view nodes and the distinct dependency edges between them, excluding self-loops."""
    loadable_df = objects_df.filter(F.col("table_kind").isin(BASE_TABLE, VIEW))
    nodes_df = loadable_df.select(_node_key().alias("node")).distinct()
    edges_df = _dependency_edges(loadable_df).filter(F.col("src") != F.col("dst"))
    return (
        nodes_df,
        stage(
            join_lookup(
                edges_df,
                nodes_df.withColumnRenamed("node", "dst"),
                ["dst"],
                may_broadcast=False,
            )
        ).rows,
    )


def _object_states(objects_df: DataFrame, external: DataFrame) -> DataFrame:
    """Return `(node, state)`, where state is `view`, `arrived` (table in the lake) or `absent` (table not in it)."""
    kinds_df = (
        objects_df.filter(F.col("table_kind").isin(BASE_TABLE, VIEW))
        .groupBy("database_name", "table_name")
        .agg(F.bool_or(F.col("table_kind") == BASE_TABLE).alias("is_table"))
        .withColumns(
            {
                "schemaname": external_schema_expr("database_name"),
                "tablename": F.lower("table_name"),
            }
        )
    )
    lake_tables_df = (
        external.select("schemaname", "tablename")
        .distinct()
        .withColumn("in_lake", F.lit(True))
    )
    state = (
        F.when(~F.col("is_table"), "view")
        .when(F.col("in_lake"), "arrived")
        .otherwise("absent")
    )
    joined_df = kinds_df.join(
        lake_tables_df.hint("merge"), ["schemaname", "tablename"], "left"
    )
    return joined_df.select(_node_key().alias("node"), state.alias("state"))
