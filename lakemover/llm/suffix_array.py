"""A generalized suffix array with longest common prefixes (LCP) over id sequences, using only DataFrame functions.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). A suffix's `name` is an array that acts as
the sort key for the prefix processed so far. It starts as the first few ids, and each iteration appends the
rank of the pair (its own name, the name one prefix length ahead). Sequences no longer than the prefix are
excluded from later iterations, which keeps those iterations small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemover.operators.frames import StagedFrame, stage, union_all
from lakemover.operators.joins import with_group_aggregates
from lakemover.operators.ordering import with_row_index

INITIAL_PREFIX_LENGTH = 8


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Return `(sequence, offset, position, lcp)` for each suffix of the non-empty arrays in `(sequence, ids)`.

    `position` is the suffix's index in sorted order, with ties broken by `sequence`, and `lcp` is the
    length of its longest common prefix with the preceding suffix. `sequences` is read several times.
    """
    ranked, staged_frames = _rank_suffixes(sequences)
    sorted_suffixes = with_row_index(ranked, ["name", "sequence", "offset"])
    for staged in staged_frames:
        staged.discard()
    return _with_lcp(sorted_suffixes, sequences)


def _rank_suffixes(sequences: DataFrame) -> tuple[DataFrame, list[StagedFrame]]:
    def make_suffix(_: Column, offset: Column) -> Column:
        name = F.slice("ids", offset + 1, INITIAL_PREFIX_LENGTH)
        prev_id = F.get("ids", offset - 1)
        return F.struct(
            offset.alias("offset"),
            prev_id.alias("before"),
            name.alias("name"),
            F.size("ids").alias("size"),
        )

    state = sequences.select("sequence", F.inline(F.transform("ids", make_suffix)))
    finished = []
    staged_frames = []
    prefix_len = INITIAL_PREFIX_LENGTH
    while not staged_frames or staged_frames[-1].measures["tied"]:
        finished.append(state.filter(F.col("size") <= prefix_len))
        staged_frames.append(
            stage(
                _double_prefix(state.filter(F.col("size") > prefix_len), prefix_len),
                tied=F.count_if("tied"),
            )
        )
        state = staged_frames[-1].rows.drop("tied")
        prefix_len = 2 * prefix_len
    return union_all([*finished, state]).drop("size"), staged_frames


def _double_prefix(state: DataFrame, prefix_len: int) -> DataFrame:
    """Extend each sort key from `prefix_len` ids to twice as many, and flag the suffixes that are still tied."""
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    paired = state.withColumn(
        "ahead", F.coalesce(F.lead("name", prefix_len).over(sequence_window), F.array())
    )

    def add_rank(pairs: DataFrame) -> DataFrame:
        return pairs.orderBy("name", "ahead").withColumn(
            "rank", F.monotonically_increasing_id()
        )

    group_size = F.count(F.lit(1)).alias("sharers")
    ranked = with_group_aggregates(
        paired, ["name", "ahead"], [group_size], ["sequence", "offset"], add_rank
    )
    return ranked.select(
        *[column for column in state.columns if column != "name"],
        F.when(F.size("ahead") > 0, F.array_append("name", F.col("rank")))
        .otherwise(F.col("name"))
        .alias("name"),
        (
            (F.col("sharers") > 1) & (F.col("size") - F.col("offset") > 2 * prefix_len)
        ).alias("tied"),
    )


def _with_lcp(sorted_suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add `lcp`, comparing ids only for irreducible LCP values (Kärkkäinen, Manzini and Puglisi, 2009).

    If two adjacent suffixes are preceded by the same id, their LCP is one less than that of the suffix at the
    previous offset. Otherwise their sort keys bound the LCP within a factor of two, so the compared slices
    total O(n log n) ids.
    """
    previous = sorted_suffixes.select(
        (F.col("position") + 1).alias("position"),
        *[
            F.col(name).alias(f"other_{name}")
            for name in ("sequence", "offset", "before", "name")
        ],
    )
    sort_key_lcp = F.col("agreed")
    is_reducible = F.coalesce(F.col("before") == F.col("other_before"), F.lit(False))
    upper_bound = F.expr(
        f"shiftleft({INITIAL_PREFIX_LENGTH}, agreed - {INITIAL_PREFIX_LENGTH} + 1)"
    )
    pairs = (
        sorted_suffixes.join(previous, "position", "left")
        .withColumn("agreed", _common_prefix_length(F.col("name"), F.col("other_name")))
        .select(
            *["sequence", "offset", "position", "other_sequence", "other_offset"],
            F.when(sort_key_lcp < INITIAL_PREFIX_LENGTH, sort_key_lcp).alias("known"),
            F.when(
                (sort_key_lcp >= INITIAL_PREFIX_LENGTH) & ~is_reducible, upper_bound
            ).alias("bound"),
        )
    )
    sliced = _with_slice(_with_slice(pairs, sequences, "other_"), sequences, "")
    slice_lcp = F.when(
        F.col("bound").isNotNull(),
        _common_prefix_length(F.col("slice"), F.col("other_slice")),
    )
    running_window = (
        Window.partitionBy("sequence")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    match_end = F.last(
        F.coalesce("known", slice_lcp) + F.col("offset"), ignorenulls=True
    ).over(running_window)
    return sliced.select(
        "sequence", "offset", "position", (match_end - F.col("offset")).alias("lcp")
    )


def _with_slice(pairs: DataFrame, sequences: DataFrame, col_prefix: str) -> DataFrame:
    """Add the first `bound` ids of one side's suffix, grouping by sequence so the join never duplicates `ids`."""
    join_key = f"{col_prefix}sequence"
    grouped = pairs.groupBy(join_key).agg(
        F.collect_list(F.struct(*pairs.drop(join_key).columns)).alias("pairs")
    )

    def add_slice(pair: Column) -> Column:
        return pair.withField(
            f"{col_prefix}slice",
            F.slice("ids", pair[f"{col_prefix}offset"] + 1, pair["bound"]),
        )

    joined = grouped.join(
        sequences.select(F.col("sequence").alias(join_key), "ids"), join_key, "left"
    )
    return joined.select(join_key, F.inline(F.transform("pairs", add_slice)))


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays, or 0 if `right` is null."""
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.coalesce(
        F.array_position(F.array_append(is_equal, False), False) - 1, F.lit(0)
    ).cast("int")
