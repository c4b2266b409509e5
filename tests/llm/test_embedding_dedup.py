"""Test embedding near-duplicate detection against the full cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lakemover.llm import embedding_dedup
from lakemover.llm.embedding_dedup import BUCKET_ROWS, cluster_embeddings
from lakemover.llm.hyperplanes import Hyperplanes
from tests.llm.corpus import FORCE_SHUFFLE_SETTINGS, find_component_roots
from tests.support import bag, session_settings

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors: np.ndarray) -> dict:
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    roots = find_component_roots(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return {
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root): 1
        for vec_id, root in roots.items()
    }


def test_edges_and_components_match_brute_force_across_tiles_and_passes(
    spark, frame, monkeypatch
):
    for name, value in {
        "BUCKET_ROWS": 60,
        "BLOCK_ROWS": 50,
        "TABLES_PER_PASS": 9,
    }.items():
        monkeypatch.setattr(embedding_dedup, name, value)
    rng = np.random.default_rng(1)
    cluster = rng.standard_normal(32) + 0.33 * rng.standard_normal((150, 32))
    angles = np.arange(9)[:, None] * 0.35
    arc = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    parts = [
        rng.standard_normal((200, 32)),
        cluster,
        arc,
        3 * arc[:2],
        np.repeat(cluster[:2], 20, axis=0),
    ]
    vectors = rng.permutation(np.concatenate(parts)).astype(np.float32)
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        result_df = cluster_embeddings(
            frame(VECTORS_SCHEMA, *enumerate(vectors.tolist())).repartition(3),
            recall=1 - 1e-7,
        )
        assert bag(result_df) == brute_force(vectors)


@pytest.mark.parametrize("corpus_size", [10**3, 10**5, 10**7, 10**9])
def test_lsh_plan_meets_target_recall_at_threshold(corpus_size):
    planes = Hyperplanes.plan(corpus_size / BUCKET_ROWS, 0.9, 0.99)
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.standard_normal((2000, 64, 2))).Q
    left, right = map(
        planes.signatures, (axes[:, :, 0], axes @ [0.9, math.sqrt(1 - 0.9**2)])
    )
    tables = range(planes.tables)
    shares_bucket = (planes.buckets(left, tables) == planes.buckets(right, tables)).any(
        axis=1
    )
    assert (
        shares_bucket
        & (np.bitwise_count(left ^ right).sum(axis=1) <= planes.max_distance)
    ).mean() > 0.98


def test_candidates_include_near_duplicates_once_and_exclude_unrelated_vectors():
    planes = Hyperplanes.plan(4, 0.9, 0.999)
    rng = np.random.default_rng(3)
    originals = rng.standard_normal((300, 64))
    signatures = planes.signatures(
        np.concatenate(
            [originals, originals[:50] + 0.2 * rng.standard_normal((50, 64))]
        )
    )
    pairs = []
    for table, buckets in enumerate(planes.buckets(signatures, range(planes.tables)).T):
        for rows in (np.flatnonzero(buckets == bucket) for bucket in set(buckets)):
            left, right = planes.candidates(signatures[rows], signatures[rows], table)
            pairs += zip(rows[left[left < right]], rows[right[left < right]])
    assert sorted(pairs) == [(i, 300 + i) for i in range(50)]


def test_edge_case_vectors_ids_and_column_name_collisions(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [-math.inf, 1.0, 1.0],
    ] * 2
    valid_rows = [
        (20, [3, 1, 0]),
        (21, [3, 0, 1]),
        (21, [3, -0.0, 1]),
        (None, [3e300, 1e300, -1e299]),
        (22, [3, 1]),
    ]
    rows = [(*row, 1, None) for row in [*enumerate(invalid_vectors), *valid_rows]]
    vectors_df = frame(
        "vec_id long, embedding array<double>, node int, kept int", *rows
    )
    result_df = cluster_embeddings(vectors_df, recall=0.999999)
    assert bag(result_df) == {(i, 0, i, True): 1 for i in range(12)} | {
        (20, 3, 20, True): 1,
        (21, 2, 20, False): 2,
        (None, 1, 20, False): 1,
        (22, 0, 22, True): 1,
    }


def test_empty_table(frame):
    assert cluster_embeddings(frame(VECTORS_SCHEMA)).collect() == []
