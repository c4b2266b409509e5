"""Tests comparing the skew-safe operators with plain joins, window functions and brute-force implementations."""

from __future__ import annotations

import random
import re
import statistics
from collections import Counter
from datetime import datetime
from functools import cache

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakemover import storage
from lakemover.operators import graphs, joins
from lakemover.operators.concurrency import run_concurrently
from lakemover.operators.fingerprints import compute_group_fingerprints
from lakemover.operators.frames import stage, stage_with_cleanup
from lakemover.operators.ordering import with_row_index, with_lag
from tests.support import assert_same_rows, bag, physical_plan, session_settings

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """30,000 rows, of which a third have key 0 and about a tenth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 7 != 0, F.col("id") % 5000)
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        yield spark.range(30_000, numPartitions=8).withColumn("key", key)


def largest_task_share(df) -> float:
    partition_sizes = bag(df.select(F.spark_partition_id())).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_non_broadcast_lookup_matches_plain_join_without_skew(spark, skewed, how):
    lookup_df = spark.range(4001).select(
        (F.col("id") % 4000).alias("key"), F.col("id").alias("value")
    )
    joined_df = joins.join_lookup(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert (
        largest_task_share(joined_df)
        < 0.15
        < 0.4
        < largest_task_share(skewed.join(lookup_df, "key", how))
    )


def test_hot_key_with_many_lookup_rows_is_salted_in_one_scan(spark, skewed):
    lookup_df = spark.range(20_000).selectExpr("id DIV 1000000 AS key")
    plan = physical_plan(joins.join_lookup(skewed, lookup_df, ["key"]))
    assert re.search(r"SortMergeJoin \[key#\w+, _salt#\w+\]", plan)
    assert plan.count("Range (0, 30000") == 1


def test_wide_values_count_towards_broadcast_threshold(spark, tmp_path):
    values = F.transform(
        F.sequence(F.lit(1), F.lit(200)), lambda i: F.xxhash64(i, "id")
    )
    labels = {f"label_{i}": F.lit("") for i in range(20)}
    spark.range(200).withColumns({"values": values, **labels}).write.parquet(
        str(tmp_path / "wide")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert not joins.fits_broadcast(
            spark.read.parquet(str(tmp_path / "wide")).select("id", "values")
        )


def test_group_aggregates_match_window_without_skew(skewed):
    non_null_df = skewed.dropna()
    totals_df = joins.with_group_aggregates(
        non_null_df, ["key"], [F.sum("id").alias("total")], spread_by=["id"]
    )
    expected_df = non_null_df.select(
        "key", "id", F.sum("id").over(Window.partitionBy("key")).alias("total")
    )
    assert_same_rows(totals_df, expected_df)
    assert largest_task_share(totals_df) < 0.25


def test_small_lookup_is_broadcast_without_a_shuffle(spark):
    plan = physical_plan(joins.join_lookup(spark.range(10**9), spark.range(10), ["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_row_index_is_global_across_partitions(skewed):
    order_by = [F.desc("key"), "id"]
    expected_df = skewed.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by)).cast("long") - 1
    )
    assert_same_rows(with_row_index(skewed, order_by), expected_df)


def test_with_lag_matches_window_lag(skewed):
    non_null_df = skewed.dropna()
    expected_df = non_null_df.withColumn(
        "before", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        with_lag(non_null_df, ["key"], ["id"], "id", "before"), expected_df
    )


def test_staged_data_stays_in_checkpoint_dir_until_discarded(spark, tmp_path):
    staged = stage(spark.range(5), total=F.sum("id"))
    assert staged.measures == {"total": 10} and staged.rows.count() == 5
    assert spark.conf.get("spark.checkpoint.dir") in staged.folder
    staged.discard()
    assert not (tmp_path / staged.folder.removeprefix("file:")).exists()


def test_stage_with_cleanup_deletes_only_intermediate_data(spark):
    stages = [stage(spark.range(3))]
    result = stage_with_cleanup(
        lambda: stages.append(stage(stages[0].rows)) or stages[1].rows
    )
    assert [storage.exists(spark, staged.folder) for staged in (*stages, result)] == [
        True,
        False,
        True,
    ]
    assert result.rows.count() == 3


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "ledger")
    jobs = [lambda i=i: (i, sc.getLocalProperty("team")) for i in range(5)]
    assert run_concurrently(spark, jobs, 3) == [(i, "ledger") for i in range(5)]


def test_fingerprints_distinguish_similar_groups_and_ignore_row_order(frame):
    base_row = ("ab", "c", [[1], [2]], [datetime(2024, 1, 1)])
    other_row = ("x", None, None, None)
    groups = [
        [base_row],
        [base_row] * 3,
        [base_row, other_row],
        [base_row, other_row, other_row, other_row],
        [("a", "bc", *base_row[2:])],
        [("ab", "c", [[1, 2]], base_row[3])],
        [("ab", "c", [[1], None, [2]], base_row[3])],
        [(*base_row[:3], [datetime(2024, 1, 1, microsecond=1)])],
        *[
            [(first, second, None, None)]
            for first, second in [("x", None), (None, "x"), ("x", ""), ("x", "null")]
        ],
        [other_row, base_row],
    ]
    schema = "bag int, a string, b string, nested array<array<int>>, times array<timestamp_ntz>"
    df = frame(
        schema,
        *[(group_id, *row) for group_id, rows in enumerate(groups) for row in rows],
    )
    fingerprints = [
        row.fingerprint
        for row in compute_group_fingerprints(df, ["bag"], df.columns[1:])
        .orderBy("bag")
        .collect()
    ]
    assert len(set(fingerprints[:-1])) == len(groups) - 1
    assert fingerprints[-1] == fingerprints[2]


def make_sample_edges(seed: int) -> list[tuple[int, int]]:
    """Build a sparse random graph, a ladder, a long chain, a star and a long cycle with a tail, with shuffled IDs."""
    rng = random.Random(seed)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(70)]
    edges += [(node, node - step) for node in range(102, 112) for step in (1, 2)]
    edges += [(node, node + 1) for node in range(200, 270)]
    edges += [(node, 300) for node in range(301, 340)]
    edges += [(400 + node, 400 + (node + 1) % 23) for node in range(23)] + [
        (430, 400),
        (431, 430),
        (431, 200),
    ]
    node_ids = rng.sample(range(500), 500)
    return [(node_ids[src], node_ids[dst]) for src, dst in edges]


def depths_from(start: int, edges) -> dict[int, int]:
    depths, frontier = {}, {start}
    for depth in range(1, len(edges) + 1):
        frontier = {dst for src, dst in edges if src in frontier} - depths.keys()
        if not frontier:
            break
        depths |= dict.fromkeys(frontier, depth)
    return depths


@pytest.mark.parametrize("seed", [1, 2])
def test_shortest_paths_match_breadth_first_search(frame, seed):
    edges = make_sample_edges(seed)
    expected = {
        (src, *node_depth)
        for src, _ in edges
        for node_depth in depths_from(src, edges).items()
        if node_depth[0] != src
    }
    assert bag(
        graphs.shortest_paths(frame("src int, dst int", *edges))
    ) == dict.fromkeys(expected, 1)


@pytest.mark.parametrize("seed", [1, 2])
def test_longest_path_lengths_match_recursive_reference(frame, seed):
    edges = make_sample_edges(seed)

    @cache
    def get_longest_path_length(node):
        child_lengths = (
            [None]
            if node in depths_from(node, edges)
            else [get_longest_path_length(dst) for src, dst in edges if src == node]
        )
        return None if None in child_lengths else max(child_lengths, default=-1) + 1

    actual = graphs.longest_path_lengths(frame("src int, dst int", *edges)).collect()
    assert dict(actual) == {src: get_longest_path_length(src) for src, _ in edges}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_breadth_first_search(frame, seed):
    edges = make_sample_edges(seed)
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    roots = {
        (node, min(depths_from(node, undirected_edges))) for node, _ in undirected_edges
    }
    actual_df = graphs.connected_components(frame("src int, dst int", *edges))
    assert bag(actual_df) == {(node, root): 1 for node, root in roots if node != root}


@pytest.mark.parametrize("seed", [1, 2])
def test_propagated_labels_match_breadth_first_search(frame, seed):
    edges = make_sample_edges(seed)
    labels = [(node, node % 40) for node in range(0, 500, 7)]
    reachable = {node: {node, *depths_from(node, edges)} for node in range(500)}
    expected = {
        (node, label): 1
        for node in reachable
        for labeled_node, label in labels
        if labeled_node in reachable[node]
    }
    actual_df = graphs.propagate_labels(
        frame("src int, dst int", *edges), frame("src int, label int", *labels)
    )
    assert bag(actual_df) == expected


@pytest.fixture
def staged_rows(monkeypatch):
    """Capture every row that the graph algorithms stage."""
    rows = []

    def stage_and_record(df, **measures):
        staged = stage(df, **measures)
        rows.extend(staged.rows.toArrow().to_pylist())
        return staged

    monkeypatch.setattr(graphs, "stage", stage_and_record)
    return rows


def test_label_propagation_on_long_chain_stages_each_pair_once(
    spark, frame, staged_rows
):
    chain_df = spark.range(1, 2000).selectExpr("int(id) AS src", "int(id - 1) AS dst")
    assert (
        graphs.propagate_labels(chain_df, frame("src int, label int", (0, 7))).count()
        == 2000
    )
    assert (
        sum("label" in row for row in staged_rows) == 2000
        and len(staged_rows) < 12 * 2000
    )


def test_longest_paths_on_ladder_graph_limit_rewrites_of_resolved_nodes(
    frame, staged_rows
):
    ladder_edges = [(node, node - step) for node in range(2, 16) for step in (1, 2)]
    assert dict(
        graphs.longest_path_lengths(frame("src int, dst int", *ladder_edges)).collect()
    ) == {n: n - 1 for n in range(2, 16)}
    write_counts = Counter(row["src"] for row in staged_rows if row["dst"] is None)
    assert statistics.median(
        write_counts.values()
    ) <= 4 and write_counts.total() <= 5 * len(write_counts)
