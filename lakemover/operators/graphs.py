"""Graph algorithms over a DataFrame of `(src, dst)` edges, with node IDs of any orderable type.

Each algorithm iterates joins and aggregations until convergence, roughly halving path lengths each time,
so there is no depth limit. A node's neighbours are never collected into a single row or window partition.
Each iteration is staged to shared storage and deleted once it is no longer needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemover.operators.frames import StagedFrame, read_staged_frames, stage
from lakemover.operators.joins import join_lookup

# Row limit for broadcast joins. Node names compress so well that file size underestimates broadcast
# size, and an iterative algorithm would collect a new broadcast on every iteration.
MAX_BROADCAST_ROWS = 50_000


def shortest_paths(links: DataFrame) -> DataFrame:
    """Return the shortest path length as `(src, dst, depth)` for every reachable pair of distinct nodes.

    Uses path doubling: each new shortest path is one of exactly the current maximum depth followed by
    a known path, so in a forest every path is built only once.
    """
    is_not_self_loop = F.col("src") != F.col("dst")
    edges_df = (
        links.select("src", "dst", F.lit(1).alias("depth"))
        .filter(is_not_self_loop)
        .distinct()
    )
    paths = _stage_with_count(edges_df, longest=F.max("depth"))
    max_depth = 1
    while paths.measures["longest"] == max_depth:
        prefixes_df = paths.rows.filter(F.col("depth") == max_depth).select(
            "src", F.col("dst").alias("via")
        )
        suffixes_df = paths.rows.select(
            F.col("src").alias("via"),
            "dst",
            (F.col("depth") + max_depth).alias("depth"),
        )
        extended_df = (
            join_lookup(
                prefixes_df, suffixes_df, ["via"], may_broadcast=_can_broadcast(paths)
            )
            .drop("via")
            .filter(is_not_self_loop)
        )
        merged_df = (
            paths.rows.unionByName(extended_df)
            .groupBy("src", "dst")
            .agg(F.min("depth").alias("depth"))
        )
        paths = _stage_next_iteration(paths, merged_df, longest=F.max("depth"))
        max_depth = max_depth * 2
    return paths.rows


def propagate_labels(links: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return distinct `(src, label)` pairs for each node's own labels and those of all nodes it can reach.

    In each iteration, every edge propagates labels from `dst` to `src`, then skips over `dst` if it has exactly
    one outgoing edge. Only new pairs are written, so storage is bounded by the result plus the edges.
    """
    label_batches = [
        _stage_with_count(
            labels_df.select("src", "label").distinct(), size=F.count("src")
        )
    ]
    state = _stage_with_count(
        links.select("src", "dst").distinct(), size=F.count("src")
    )
    while state.measures["size"] and label_batches[-1].measures["size"]:
        known_df = read_staged_frames(label_batches)
        may_broadcast = _can_broadcast(*label_batches)
        propagated_df = join_lookup(
            state.rows,
            known_df.withColumnRenamed("src", "dst"),
            ["dst"],
            may_broadcast=may_broadcast,
        )
        propagated_df = propagated_df.select("src", "label").distinct()
        new_df = propagated_df.join(
            known_df if may_broadcast else known_df.hint("merge"),
            ["src", "label"],
            "left_anti",
        )
        label_batches.append(_stage_with_count(new_df, size=F.count("src")))
        successors_df = state.rows.groupBy("src").agg(
            F.expr("if(count(dst) = 1, max(dst), src) AS next")
        )
        shortcuts_df = join_lookup(
            state.rows,
            successors_df.withColumnRenamed("src", "dst"),
            ["dst"],
            may_broadcast=_can_broadcast(state),
        )
        state = _stage_next_iteration(
            state,
            shortcuts_df.selectExpr("src", "next AS dst").distinct(),
            size=F.count("src"),
        )
    state.discard()
    return read_staged_frames(label_batches)


def longest_path_lengths(links: DataFrame) -> DataFrame:
    """Return `(node, chain)` for each `src`: its longest path length in edges, or null if it can reach a cycle.

    Each state row is a lower bound on a node's longest path: `length` plus the longest path from `dst`, or just
    `length` once resolved (null `dst`). If an iteration resolves no rows, all unresolved rows lead to cycles.
    A resolved node is retired once no unresolved row references it. State size is bounded by the edges plus
    nodes; the trade-off is one iteration per level of nodes with multiple unresolved edges.
    """
    metrics = {"open": F.count("dst"), "retired": F.count_if("retired")}
    edges_df = links.select(
        "src", "dst", F.lit(1).alias("length"), F.lit(False).alias("retired")
    )
    state = _stage_with_count(edges_df, **metrics)
    retained_states = []
    previous_unresolved_count = None
    while state.measures["open"] not in (0, previous_unresolved_count):
        previous_state = state
        previous_unresolved_count = state.measures["open"]
        active_df = previous_state.rows.filter("NOT retired").drop("retired")
        state = _stage_with_count(
            _compress_paths(active_df, _can_broadcast(previous_state)), **metrics
        )
        if previous_state.measures["retired"]:
            retained_states.append(previous_state)
        else:
            previous_state.discard()
    bounds_df = (
        state.rows.unionByName(read_staged_frames(retained_states).filter("retired"))
        if retained_states
        else state.rows
    )
    return bounds_df.groupBy(F.col("src").alias("node")).agg(
        F.when(F.count("dst") == 0, F.max("length")).alias("chain")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return `(node, root)` for every non-root node, where `root` is the smallest node in its component.

    Edges are treated as undirected. Implements the alternating algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), with each edge oriented from the larger node to the smaller.
    """
    oriented_df = links.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root")
    )
    state = _stage_with_count(oriented_df.distinct(), moved=F.count(F.lit(1)))
    while state.measures["moved"]:
        large_star = _stage_next_iteration(
            state,
            _large_star(state.rows, _can_broadcast(state)),
            moved=F.count_if("moved"),
        )
        state = _stage_next_iteration(
            large_star,
            _small_star(large_star.rows, _can_broadcast(large_star)),
            moved=F.count_if("moved"),
        )
    return state.rows.select("node", "root")


def _stage_with_count(df: DataFrame, **metrics: Column) -> StagedFrame:
    return stage(df, row_count=F.count(F.lit(1)), **metrics)


def _can_broadcast(*staged_frames: StagedFrame) -> bool:
    return (
        sum(staged.measures["row_count"] for staged in staged_frames)
        <= MAX_BROADCAST_ROWS
    )


def _stage_next_iteration(
    previous_state: StagedFrame, df: DataFrame, **metrics: Column
) -> StagedFrame:
    next_state = _stage_with_count(df, **metrics)
    previous_state.discard()
    return next_state


def _compress_paths(state_df: DataFrame, may_broadcast: bool) -> DataFrame:
    """Resolve rows whose `dst` is fully resolved, and skip over nodes that have exactly one unresolved row."""
    is_unresolved = F.col("dst").isNotNull()
    targets_df = (
        state_df.groupBy("src")
        .agg(
            F.count("dst").alias("open_rows"),
            F.max(F.when(~is_unresolved, F.col("length"))).alias("settled_length"),
            F.max(F.when(is_unresolved, F.col("length"))).alias("next_length"),
            F.max("dst").alias("next"),
        )
        .withColumnRenamed("src", "dst")
    )

    def build_bound(dst: Column, extra_length: Column) -> Column:
        # Lengths double around a cycle and may overflow to null, which is safe because they are never reported.
        return F.struct(
            dst.alias("dst"), F.try_add("length", extra_length).alias("length")
        )

    resolved_bound = build_bound(
        F.lit(None).cast(state_df.schema["dst"].dataType),
        F.coalesce("settled_length", F.lit(0)),
    )
    bounds = (
        F.when(F.col("open_rows") > 1, F.array(build_bound(F.col("dst"), F.lit(0))))
        .when(
            F.col("open_rows") == 1,
            F.array(resolved_bound, build_bound(F.col("next"), F.col("next_length"))),
        )
        .otherwise(F.array(resolved_bound))
    )
    joined_df = join_lookup(
        state_df.filter(is_unresolved), targets_df, ["dst"], "left", may_broadcast
    )
    compressed_df = joined_df.select("src", F.inline(bounds))
    # Mark both endpoints of each unresolved row, so their resolved rows are not retired yet.
    markers_df = state_df.filter(is_unresolved).select(
        F.explode(F.array("src", "dst")).alias("src"), F.lit(True).alias("is_mark")
    )
    return (
        compressed_df.unionByName(state_df.filter(~is_unresolved))
        .unionByName(markers_df, allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(
            F.max("length").alias("length"),
            F.count("is_mark").alias("marks"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter("marks < rows")
        .select(
            "src",
            "dst",
            "length",
            (~is_unresolved & (F.col("marks") == 0)).alias("retired"),
        )
    )


def _large_star(links: DataFrame, may_broadcast: bool) -> DataFrame:
    """Redirect each edge from its root to that root's smallest neighbour, if the neighbour is smaller."""
    min_neighbours_df = (
        links.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return join_lookup(
        links.select("node", "root"), min_neighbours_df, ["root"], "left", may_broadcast
    ).select(
        "node",
        F.coalesce("least", "root").alias("root"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame, may_broadcast: bool) -> DataFrame:
    """Keep each node's edge to its smallest root, and reparent its other roots to that root."""
    min_roots_df = links.groupBy("node").agg(F.min("root").alias("least"))
    needs_reparenting = F.col("root") != F.col("least")
    reparented_df = join_lookup(
        links, min_roots_df, ["node"], may_broadcast=may_broadcast
    ).select(
        F.when(needs_reparenting, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("least").alias("root"),
        (F.col("moved") | needs_reparenting).alias("moved"),
    )
    return reparented_df.groupBy("node", "root").agg(F.max("moved").alias("moved"))
