"""Find near-duplicate embeddings with random-hyperplane LSH, exact cosine similarity and connected components.

Each hash table buckets vectors by the signs of their random projections. Buckets are split into tiles of
bounded size, which are processed in two phases. The first shuffles only the 32-byte signatures and selects
rows with a candidate pair not covered by an earlier table. The second joins just those rows to their vectors
to compute exact cosine similarity. Each tile returns link counts and a spanning forest instead of all pairs.
Identical vectors are deduplicated before hashing and comparison.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemover.llm.arrays import (
    to_list_array,
    pack_binary,
    compute_spanning_edges,
    unpack_binary,
)
from lakemover.llm.components import with_component_ids
from lakemover.llm.hyperplanes import SIGNATURE_WORDS, Hyperplanes
from lakemover.llm.tasks import Columns, make_block_udf, map_groups
from lakemover.operators.frames import StagedFrame, read_staged_frames, stage
from lakemover.operators.graphs import connected_components
from lakemover.operators.joins import join_lookup

# Tables target about BUCKET_ROWS rows per bucket. Oversized buckets are split into blocks of about BLOCK_ROWS.
BUCKET_ROWS = 1024
BLOCK_ROWS = 1536

# Number of hash tables that share one shuffle.
TABLES_PER_PASS = 24

_TILE_KEYS = ("table", "bucket", "low", "high")


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.999, seed: int = 0
) -> DataFrame:
    """Cluster `(vec_id, embedding)` rows and return `(vec_id, n_links, component_id, kept)` for each.

    Rows are linked if their double-precision cosine similarity is at least `threshold`. `component_id` is the
    minimum id in the connected component, and that row is marked `kept`. There are no false positives. A pair
    at the threshold is found with probability `recall`, and more similar pairs with higher probability.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked. Vectors of
    different dimensions are not linked to each other. Duplicate rows count as separate vectors. A row with a
    null id is linked normally, but never supplies a component id and is not kept. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = F.coalesce(
        is_finite & F.exists("embedding", lambda value: value != 0), F.lit(False)
    )
    input_df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    distinct_vectors = stage(
        input_df.filter(is_valid)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        vectors=F.count("node"),
    )
    planes = Hyperplanes.plan(
        distinct_vectors.measures["vectors"] / BUCKET_ROWS, threshold, recall, seed
    )
    pass_results = [
        _search_tables(
            distinct_vectors.rows, planes, range(tables[0], tables[-1] + 1), threshold
        )
        for tables in batched(range(planes.tables), TABLES_PER_PASS)
    ]
    clusters_df = stage(
        _linked_vectors(distinct_vectors.rows, read_staged_frames(pass_results))
    ).rows
    for staged in (distinct_vectors, *pass_results):
        staged.discard()

    component_id = F.coalesce("component_id", "vec_id")
    return join_lookup(input_df, clusters_df, ["embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _linked_vectors(vectors: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return `(embedding, n_links, component_id)` for distinct vectors that have an exact or near duplicate."""
    roots_df = connected_components(
        matches_df.select(F.col("node").alias("src"), F.col("root").alias("dst"))
    )
    linked_df = (
        vectors.join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .select(
            "node", "least_id", F.expr("copies - 1 + coalesce(links, 0) AS n_links")
        )
        .filter("n_links > 0")
    )
    components_df = with_component_ids(linked_df, roots_df).join(
        vectors.select("node", "embedding"), "node"
    )
    return components_df.select("embedding", "n_links", "component_id")


def _search_tables(
    vectors: DataFrame, planes: Hyperplanes, tables: range, threshold: float
) -> StagedFrame:
    """Search the given hash tables for near duplicates and return staged `(node, root, links)` rows."""
    signature_udf = make_block_udf(
        vectors.sparkSession,
        partial(_compute_lsh_signatures, planes, tables),
        "signature binary, buckets array<long>",
    )
    signatures = stage(
        vectors.select("node", signature_udf("embedding").alias("signs")).select(
            "node", "signs.*"
        )
    )
    bucketed_df = signatures.rows.select(
        "node", "signature", F.posexplode("buckets").alias("table", "bucket")
    )
    block_counts_df = bucketed_df.groupBy("table", "bucket").agg(
        F.ceil(F.count("node") / BLOCK_ROWS).alias("blocks")
    )
    oversized_buckets = stage(block_counts_df.filter("blocks > 1"))
    num_blocks = F.coalesce("blocks", F.lit(1))
    tiled_df = (
        join_lookup(bucketed_df, oversized_buckets.rows, ["table", "bucket"], "left")
        .withColumn("block", F.pmod(F.xxhash64("node"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .withColumn("table", F.col("table") + tables.start)
        .select(*_TILE_KEYS, "block", "node", "signature")
    )
    candidate_schema = tiled_df.drop("signature").schema.toNullable().toDDL()
    candidates = stage(
        map_groups(
            tiled_df.groupBy(*_TILE_KEYS),
            partial(_screen_tile, planes),
            candidate_schema,
        )
    )
    candidate_vectors_df = candidates.rows.join(vectors.drop("least_id"), "node").join(
        signatures.rows.drop("buckets"), "node"
    )
    verify = partial(_verify_tile, planes, threshold)
    matches = stage(
        map_groups(
            candidate_vectors_df.groupBy(*_TILE_KEYS),
            verify,
            "node long, root long, links long",
        )
    )
    for staged in (signatures, oversized_buckets, candidates):
        staged.discard()
    return matches


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so products cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _compute_lsh_signatures(
    planes: Hyperplanes, tables: range, embeddings: pa.ListArray
) -> Columns:
    """Compute each vector's signature and buckets. Vectors of different dimensions never share a bucket."""
    lengths = pc.list_value_length(embeddings).to_numpy().astype(np.int64)
    offsets = np.arange(len(embeddings) + 1)
    signatures = np.empty((len(embeddings), SIGNATURE_WORDS), np.uint64)
    for length in np.unique(lengths):
        signatures[lengths == length] = planes.signatures(
            _to_scaled_matrix(embeddings.filter(lengths == length))
        )
    buckets = planes.buckets(signatures, tables) | lengths[:, None] << planes.bits
    return {
        "signature": pack_binary(signatures.ravel(), offsets * SIGNATURE_WORDS),
        "buckets": to_list_array(buckets.ravel(), offsets * len(tables)),
    }


def _find_candidate_pairs(
    planes: Hyperplanes, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of this tile's candidate pairs. Each pair is assigned to exactly one tile."""
    table, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    signatures = unpack_binary(tile["signature"], np.uint64)[0].reshape(len(tile), -1)
    block = tile["block"].to_numpy()
    left_rows = np.flatnonzero(block == low)
    right_rows = np.flatnonzero(block == high)
    left_idx, right_idx = planes.candidates(
        signatures[left_rows], signatures[right_rows], table
    )
    is_unique_pair = (left_idx < right_idx) | (low != high)
    return left_rows[left_idx[is_unique_pair]], right_rows[right_idx[is_unique_pair]]


def _screen_tile(planes: Hyperplanes, tile: pa.Table) -> Columns:
    is_candidate = np.zeros(len(tile), bool)
    for row_idx in _find_candidate_pairs(planes, tile):
        is_candidate[row_idx] = True
    candidates = tile.drop_columns("signature").filter(is_candidate)
    return dict(zip(candidates.column_names, candidates.columns))


def _verify_tile(planes: Hyperplanes, threshold: float, tile: pa.Table) -> Columns:
    nodes, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    left_mask = block == block.min()
    right_mask = block == block.max()
    similarities = vectors[left_mask] @ vectors[right_mask].T
    similarities /= np.sqrt(
        np.outer(squared_norms[left_mask], squared_norms[right_mask])
    )
    left, right = _find_candidate_pairs(planes, tile)
    is_match = (
        similarities[
            (np.cumsum(left_mask) - 1)[left], (np.cumsum(right_mask) - 1)[right]
        ]
        >= threshold
    )
    left, right = left[is_match], right[is_match]

    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    root_by_node = dict(zip(*compute_spanning_edges(nodes, left, right)))
    linked_nodes = nodes[link_counts > 0]
    return {
        "node": linked_nodes,
        "root": [root_by_node.get(node, node) for node in linked_nodes],
        "links": link_counts[link_counts > 0].astype(np.int64),
    }
