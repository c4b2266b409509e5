"""Assign ids to the connected components of a near-duplicate graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemover.operators.joins import with_group_aggregates


def with_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add each node's `root` from the output of `connected_components`, defaulting to the node itself."""
    return df.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def with_component_ids(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `least_id` in the node's component, to each `(node, least_id)` row."""
    component_id = F.min("least_id").alias("component_id")
    return with_group_aggregates(
        with_roots(nodes_df, roots_df), ["root"], [component_id], spread_by=["node"]
    ).drop("root")
