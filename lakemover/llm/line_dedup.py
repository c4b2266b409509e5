"""Suffix array deduplication of repeated runs of lines, using only DataFrame functions.

Lines are hashed to 64-bit ids. A unique line cannot be part of a repeat, so only the *spans* of recurring
lines between unique lines are indexed, and each distinct span only once. In their suffix array, an
interval whose longest common prefix (LCP) values are all at least `depth` contains every occurrence of one
run of `depth` lines. Its minimum LCP is the length shared by all of those occurrences: a maximal repeat.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemover.llm.columns import PassthroughColumns, let
from lakemover.llm.suffix_array import build_suffix_array
from lakemover.operators.frames import StagedFrame, stage
from lakemover.operators.joins import (
    join_lookup,
    get_shuffle_partitions,
    with_group_aggregates,
)

# `version` is the hash of the text, which distinguishes rows that share an id.
_DOCUMENT_KEYS = ["doc_id", "version"]
_WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 20
) -> DataFrame:
    """Remove from each `text` the runs of lines that also start at an earlier position in the corpus.

    A run qualifies with at least `min_lines` lines or `min_chars` characters, so by default every duplicate
    line is removed, however short. Positions are ordered by `doc_id` and then by line, so duplicates within a
    document are removed too. Lines are split on `\\n` and compared exactly, except for 64-bit hash collisions.
    Blank lines neither count towards a run nor interrupt it, and are removed only from inside one.

    Adds `removed_lines` and `removed_runs`, an array of `(line, end, source_id, source_line)` with zero-based
    line numbers and `end` exclusive. Null and empty texts are unchanged. Rows with a null id are unchanged and
    never used as a source. Rows with the same id and text are treated as one document and get the same result;
    different texts with the same id are ordered by hash. Other columns pass through, and existing columns with
    the output names are overwritten.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    versioned_docs = passthrough.rows.withColumn("version", F.xxhash64("text"))
    joined = versioned_docs.join(
        _find_duplicate_runs(versioned_docs, min_lines, min_chars),
        _DOCUMENT_KEYS,
        "left",
    )
    runs = F.coalesce("runs", F.array())

    def get_previous_run_end(run_index: Column) -> Column:
        return F.coalesce(F.get("runs", run_index - 1)["end"], F.lit(0))

    def drop_duplicate_runs(lines: Column) -> Column:
        def slice_before_run(run_index: Column) -> Column:
            end = F.coalesce(F.get("runs", run_index)["line"], F.size(lines))
            return F.slice(
                lines,
                get_previous_run_end(run_index) + 1,
                F.greatest(end - get_previous_run_end(run_index), F.lit(0)),
            )

        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.size("runs")), slice_before_run)
        )

    deduplicated_text = F.array_join(
        let(F.split("text", "\n"), drop_duplicate_runs), "\n"
    )
    removed_counts = F.transform(
        runs,
        lambda run, i: run["end"] - F.greatest(run["line"], get_previous_run_end(i)),
    )
    return passthrough.restore(
        joined,
        text=F.when(F.col("runs").isNotNull(), deduplicated_text).otherwise(
            F.col("text")
        ),
        removed_lines=F.aggregate(
            removed_counts, F.lit(0).cast("long"), lambda acc, x: acc + x
        ),
        removed_runs=runs,
    )


def _find_duplicate_runs(
    versioned_docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return `(doc_id, version, runs)` for each document with duplicate runs, excluding runs nested in another."""
    spans = _find_recurring_spans(versioned_docs)
    first_occurrence = F.min(F.struct(*_DOCUMENT_KEYS, "lines", "ids", "chars")).alias(
        "first"
    )
    sequences = stage(
        spans.rows.groupBy("sequence")
        .agg(first_occurrence, F.count(F.lit(1)).alias("copies"))
        .select("sequence", "copies", "first.*"),
        suffixes=F.sum(F.size("ids")),
    )
    prefixes = stage(_qualifying_prefixes(sequences.rows, min_lines, min_chars))
    repeats = stage(
        _find_maximal_repeats(prefixes.rows, sequences.measures["suffixes"] or 1)
    )

    def to_line_range(repeat: Column) -> Column:
        first = F.get("lines", repeat["offset"])
        last = F.get("lines", repeat["offset"] + repeat["length"] - 1)
        return F.struct(
            first.alias("line"),
            (last + 1).alias("end"),
            repeat["source"].alias("source"),
        )

    occurrences = join_lookup(
        spans.rows.select("sequence", *_DOCUMENT_KEYS, "lines"),
        repeats.rows,
        ["sequence"],
    )
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy(
        "line", F.desc("end"), "source"
    )
    run = F.struct(
        "line",
        "end",
        F.col("source.doc_id").alias("source_id"),
        F.col("source.line").alias("source_line"),
    )
    result = stage(
        occurrences.select(
            *_DOCUMENT_KEYS, F.inline(F.transform("repeats", to_line_range))
        )
        .filter(F.struct(*_DOCUMENT_KEYS, "line") != F.col("source"))
        .withColumn(
            "covered",
            F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter("covered IS NULL OR `end` > covered")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list(run)).alias("runs"))
    )
    for staged in (spans, sequences, prefixes, repeats):
        staged.discard()
    return result.rows


def _find_recurring_spans(versioned_docs: DataFrame) -> StagedFrame:
    """Return `(doc_id, version, lines, ids, chars, sequence)` for each maximal span of recurring lines."""

    def build_line_info(text: Column, line_number: Column) -> Column:
        line = F.struct(
            line_number.alias("line"),
            F.xxhash64(text).alias("id"),
            F.length(text).alias("chars"),
        )
        return F.when(F.ltrim(text, F.lit(_WHITESPACE_CHARS)) != "", line)

    non_blank = F.array_compact(F.transform(F.split("text", "\n"), build_line_info))
    documents = versioned_docs.filter(F.col("doc_id").isNotNull()).select(
        *_DOCUMENT_KEYS, non_blank.alias("filled")
    )
    lines = stage(
        documents.distinct()
        .select(*_DOCUMENT_KEYS, F.posexplode_outer("filled").alias("place", "filled"))
        .filter("place IS NOT NULL")
        .select(*_DOCUMENT_KEYS, "place", "filled.*")
    )
    recurring_ids = stage(
        lines.rows.groupBy("id").count().filter("count > 1").select("id")
    )
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("place")
    spans = stage(
        join_lookup(lines.rows, recurring_ids.rows, ["id"])
        .withColumn("stretch", F.col("place") - F.row_number().over(doc_window))
        .groupBy(*_DOCUMENT_KEYS, "stretch")
        .agg(
            F.sort_array(F.collect_list(F.struct("line", "id", "chars"))).alias("parts")
        )
        .selectExpr(
            *_DOCUMENT_KEYS,
            "parts.line AS lines",
            "parts.id AS ids",
            "parts.chars AS chars",
        )
        .withColumn("sequence", F.xxhash64("ids"))
    )
    lines.discard()
    recurring_ids.discard()
    return spans


def _qualifying_prefixes(
    sequences: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return a suffix array row for each `depth` at which the suffix's first lines qualify as a run.

    Depths above `min_lines` are unnecessary: every line of a longer run is also in a run of `min_lines` lines.
    """

    def build_suffix_info(line: Column, offset: Column) -> Column:
        line_lengths = F.array_compact(
            F.array(*[F.get("chars", offset + i) for i in range(min_lines)])
        )
        return F.struct(
            offset.alias("offset"),
            (F.size("lines") - offset).alias("remaining"),
            F.struct(*_DOCUMENT_KEYS, line.alias("line")).alias("origin"),
            line_lengths.alias("first_chars"),
        )

    def meets_threshold(depth: Column) -> Column:
        n_chars = F.aggregate(
            F.slice("first_chars", 1, depth),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        return (depth == min_lines) | (n_chars >= min_chars)

    suffix_info = sequences.select(
        "sequence", "copies", F.inline(F.transform("lines", build_suffix_info))
    )
    depths = F.filter(F.sequence(F.lit(1), F.size("first_chars")), meets_threshold)
    suffixes = build_suffix_array(sequences.select("sequence", "ids")).join(
        suffix_info, ["sequence", "offset"]
    )
    return suffixes.withColumn("depth", F.explode(depths)).drop("first_chars")


def _find_maximal_repeats(prefixes: DataFrame, n_suffixes: int) -> DataFrame:
    """Return `(sequence, repeats)`, with the `(offset, length, source)` of each repeat starting in the sequence.

    An LCP interval is identified by its start position. This is computed as a running maximum within blocks
    of the suffix array and then across blocks, so an interval may span any number of tasks.
    """
    block_size = math.ceil(
        n_suffixes / (4 * get_shuffle_partitions(prefixes.sparkSession))
    )
    interval_start = F.when(F.col("lcp") < F.col("depth"), F.col("position"))
    blocked = prefixes.withColumn("block", F.floor(F.col("position") / block_size))
    preceding_blocks = (
        Window.partitionBy("depth")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Small enough to broadcast: one row per depth and block, with four blocks per task.
    previous_starts = (
        blocked.groupBy("depth", "block")
        .agg(F.max(interval_start).alias("opened"))
        .withColumn("opened", F.max("opened").over(preceding_blocks))
    )
    block_window = (
        Window.partitionBy("depth", "block")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    labelled = blocked.join(
        F.broadcast(previous_starts), ["depth", "block"]
    ).withColumn(
        "lcp_interval", F.coalesce(F.max(interval_start).over(block_window), "opened")
    )
    aggregates = [
        F.min("origin").alias("source"),
        F.min(F.when(interval_start.isNull(), F.col("lcp"))).alias("shared"),
        F.sum("copies").alias("places"),
    ]
    repeated_prefixes = with_group_aggregates(
        labelled,
        ["depth", "lcp_interval"],
        aggregates,
        ["position"],
        lambda intervals: intervals.filter("places > 1"),
    )
    repeat = F.struct(
        "offset", F.coalesce("shared", "remaining").alias("length"), "source"
    )
    return repeated_prefixes.groupBy("sequence").agg(
        F.collect_set(repeat).alias("repeats")
    )
