"""Exact Jaccard self-join on word shingles, as a blocked sparse product of the incidence matrix with itself.

`ShingleMatrix` provides the rows. Bounds on set sizes narrow them down to groups of candidate matches.
Each group is split into tiles. A tile accumulates its overlap counts by multiplying one column panel
at a time, then filters out the pairs below the minimum overlap required for their sizes.

Groups too large for one tile avoid an all-pairs comparison. Random tiles, each including the group's
pivot row, connect most of the group first. Only the residual rows outside its largest component are then
compared with all other rows. This preserves connectivity and handles a near-duplicate cluster in linear time.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemover.llm.arrays import (
    lengths_to_offsets,
    compute_spanning_edges,
    unpack_binary,
)
from lakemover.llm.columns import PassthroughColumns
from lakemover.llm.components import with_component_ids, with_roots
from lakemover.llm.shingle_matrix import ShingleMatrix
from lakemover.llm.tasks import Columns, map_groups
from lakemover.operators.frames import stage
from lakemover.operators.graphs import connected_components
from lakemover.operators.joins import join_lookup, with_group_aggregates

# Approximate limits on the rows and matrix entries per block. A tile consists of two blocks.
BLOCK_ROWS = 128
BLOCK_ENTRIES = 1 << 20
_PANEL_COLUMNS = 4096


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id)` per row, labelling each connected component by its minimum id.

    Two documents are connected if their sets of `width`-word shingles, with A to Z lower-cased, have a Jaccard
    similarity of at least `percent`. The result is exact except for 64-bit hash collisions.

    A text with fewer words is a single shingle. A null text, or one without words, has no shingles or matches.
    Each row is compared on its own text, even if its id is duplicated. A row with a null id matches normally
    but cannot label a component, so its `component_id` is null unless it is connected to a non-null id.
    No other column is read.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    matrix = stage(
        ShingleMatrix(width, percent).run(docs).withColumnRenamed("set_id", "node")
    ).rows
    matrix_row = F.when(
        F.size("leading") > 0, F.struct("n_shingles", "columns", "weights", "leading")
    )
    shingle_sets = stage(
        matrix.filter("linkable")
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("least_id"),
            F.first(matrix_row, ignorenulls=True).alias("row"),
        )
        .select("node", "least_id", "row.*")
    )
    components = with_component_ids(
        shingle_sets.rows.select("node", "least_id"),
        _find_components(shingle_sets.rows, percent),
    )
    labels = stage(components.select("node", "component_id")).rows
    shingle_sets.discard()
    linkable = join_lookup(
        matrix.filter("linkable").select("node", "doc_id", "n_shingles"),
        labels,
        ["node"],
    )
    singletons = matrix.filter("NOT linkable").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    return singletons.unionByName(linkable.drop("node"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the minimum id in each of the `jaccard_components`, with all its columns.

    Rows that share an id are kept or dropped together, and are dropped only if that id labels no component.
    Rows with the same id and text are deduplicated. Rows with a null id are kept, as they cannot be referenced.
    """
    is_min_id = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("is_least")
    duplicate_ids = (
        jaccard_components(docs, width, percent)
        .groupBy("doc_id")
        .agg(is_min_id)
        .filter("NOT is_least")
    )
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    return passthrough.restore(
        passthrough.rows.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _find_components(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return `(node, root)` for the connected components of similar shingle sets."""

    def compute_edges(tiles: DataFrame) -> DataFrame:
        tile_rows = tiles.join(
            shingle_sets.select("node", "n_shingles", "columns", "weights"), "node"
        )
        return map_groups(
            tile_rows.groupBy("pivot", "tile"),
            partial(_multiply_tile, percent),
            "src long, dst long",
        )

    members = stage(_assign_pivot_groups(shingle_sets), blocks=F.max("blocks"))
    block_ids = F.array_distinct(
        F.array(_block(0, F.col("blocks")), _block(1, F.col("blocks")))
    )
    tile = F.explode(
        F.when(F.expr("node = pivot"), F.expr("sequence(0, blocks - 1)")).otherwise(
            block_ids
        )
    )
    side_flags = [F.lit(True).alias("on_left"), F.lit(True).alias("on_right")]
    roots = connected_components(
        compute_edges(
            members.rows.select("pivot", "node", tile.alias("tile"), *side_flags)
        )
    )
    if (members.measures["blocks"] or 0) > 1:
        tiles = stage(
            _build_residual_tiles(with_roots(members.rows.filter("blocks > 1"), roots)),
            size=F.count("node"),
        )
        if tiles.measures["size"]:
            roots = connected_components(compute_edges(tiles.rows).union(roots))
        tiles.discard()
    members.discard()
    return roots


def _assign_pivot_groups(shingle_sets: DataFrame) -> DataFrame:
    """Return `(pivot, node, load, blocks)` such that any two matching sets share a pivot.

    Sets that share a prefix column are grouped under the one with the loosest size bound, which in a
    near-duplicate cluster is the original. Near-duplicates thus form one or a few groups, not one per column.
    """
    load = F.greatest(
        F.lit(1 / BLOCK_ROWS), F.octet_length("weights") / (4 * BLOCK_ENTRIES)
    )
    prefixes = shingle_sets.select(
        "node", "n_shingles", load.alias("load"), "leading"
    ).select("*", F.inline("leading"))
    bounds = [
        F.max(F.struct(F.col("largest_partner") / F.col("n_shingles"), "node"))[
            "node"
        ].alias("pivot"),
        F.count("node").alias("sets"),
        F.min("n_shingles").alias("smallest"),
        F.max("largest_partner").alias("largest_wanted"),
    ]
    members = (
        with_group_aggregates(
            prefixes.drop("leading"),
            ["column"],
            bounds,
            ["node"],
            lambda df: df.filter("sets > 1"),
        )
        .filter("smallest <= largest_partner AND n_shingles <= largest_wanted")
        .select("pivot", "node", "load")
        .distinct()
    )
    return with_group_aggregates(
        members, ["pivot"], [F.ceil(F.sum("load")).alias("blocks")], spread_by=["node"]
    )


def _build_residual_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each block of rows outside a group's largest component with every block of the group."""
    component_loads = members.groupBy("pivot", "root").agg(F.sum("load").alias("load"))
    largest_components = stage(
        component_loads.groupBy("pivot")
        .agg(
            F.max(F.struct("load", "root"))["root"].alias("core"),
            F.ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
        )
        .filter("stray_blocks > 0")
    ).rows
    blocks = F.col("blocks")
    residual_blocks = F.col("stray_blocks")

    def assign_tiles(n_tiles: Column, tile, on_left: bool) -> Column:
        side_flags = [
            F.lit(on_left).alias("on_left"),
            F.lit(not on_left).alias("on_right"),
        ]
        return F.transform(
            F.sequence(F.lit(0), n_tiles - 1),
            lambda i: F.struct(tile(i).alias("tile"), *side_flags),
        )

    left_tiles = assign_tiles(
        blocks, lambda i: _block(2, residual_blocks) * blocks + i, on_left=True
    )
    right_tiles = assign_tiles(
        residual_blocks, lambda i: i * blocks + _block(0, blocks), on_left=False
    )
    assignments = F.when(F.col("root") == F.col("core"), right_tiles).otherwise(
        F.concat(left_tiles, right_tiles)
    )
    return join_lookup(members, largest_components, ["pivot"]).select(
        "pivot", "node", F.inline(assignments)
    )


def _block(seed: int, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "pivot", "node"), blocks)


def _multiply_tile(percent: int, tile: pa.Table) -> Columns:
    """Return spanning edges for the pairs of left and right rows that meet the similarity threshold."""
    on_left, on_right, sizes = (
        tile[name].to_numpy() for name in ("on_left", "on_right", "n_shingles")
    )
    (columns, offsets), (weights, _) = unpack_binary(
        tile["columns"], np.uint64
    ), unpack_binary(tile["weights"], np.uint32)
    rows = np.repeat(np.arange(len(tile)), np.diff(offsets))
    _, columns, column_counts = np.unique(
        columns, return_inverse=True, return_counts=True
    )
    is_shared = column_counts[columns] > 1
    column_offsets = lengths_to_offsets(column_counts > 1)
    rows = rows[is_shared]
    columns = column_offsets[columns[is_shared]]
    weights = weights[is_shared]

    overlap = np.zeros((on_left.sum(), on_right.sum()))
    for start in range(0, column_offsets[-1], _PANEL_COLUMNS):
        in_panel = (columns >= start) & (columns < start + _PANEL_COLUMNS)
        panel = np.zeros((len(tile), min(_PANEL_COLUMNS, column_offsets[-1] - start)))
        panel[rows[in_panel], columns[in_panel] - start] = weights[in_panel]
        overlap += panel[on_left] @ np.sign(panel[on_right]).T

    left, right = np.nonzero(
        (100 + percent) * overlap
        >= percent * np.add.outer(sizes[on_left], sizes[on_right])
    )
    edges = compute_spanning_edges(
        tile["node"].to_numpy(),
        np.flatnonzero(on_left)[left],
        np.flatnonzero(on_right)[right],
    )
    return dict(zip(("src", "dst"), edges))
