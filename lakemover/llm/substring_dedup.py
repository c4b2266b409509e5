"""Exact and fuzzy substring deduplication using seed-chain-align.

`SeedChains` finds chains of shared seeds. Each chain is joined to the source excerpt it can reach and then
to its document, where it is aligned word by word. Text is never removed based on a hash match alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemover.llm.chain_screen import MIN_PART_WORDS, screen_chains, sketch_words
from lakemover.llm.chaining import Alignment, Anchor, align_chain
from lakemover.llm.columns import PassthroughColumns, text_or_empty, split_words
from lakemover.llm.seed_chains import SeedChains
from lakemover.llm.tasks import Columns, make_block_udf
from lakemover.operators.frames import StagedFrame, stage
from lakemover.operators.joins import join_lookup

_PASSAGES_TYPE = "array<struct<start long, end long, words long, edits long, source_ids array<long>>>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_identity: float = 0.8,
    seed_words: int = 5,
    gap_cost: float = 0.1,
    max_gap: int = 40,
) -> DataFrame:
    """Remove passages from `text` that occur earlier in the same text or in a document with a lower `doc_id`.

    A passage is a contiguous span of at least `min_words` words that aligns with one or more earlier
    documents, each with at least a `min_identity` fraction of the words unchanged. Whitespace is ignored.
    A chain may skip up to `max_gap` words at a penalty of `gap_cost` each. An exact duplicate always has
    seeds; a fuzzy one is aligned with the first occurrence of each unchanged run of `seed_words` words.
    A repeat within one text must span `min_words` words on its own and start at least that many words
    after its source.

    Adds `removed_words` and `passages`, an array of `(start, end, words, edits, source_ids)` with code
    point offsets into the original text. Null and empty texts are unchanged. Rows with a null id are
    unchanged and never used as a source, and rows that share an id are treated as versions of one document.
    Other columns pass through, and existing columns with the same names as the outputs are replaced.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("seed_words must be from 1 to min_words")
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    docs_with_id = passthrough.rows.filter(F.col("doc_id").isNotNull())
    # A short seed's first occurrence may cover only part of a passage; a full-window seed's covers all of it.
    exact = _stage_with_shuffle_cleanup(
        SeedChains(min_words, min_words, gap_cost, max_gap).run(docs_with_id)
    )
    fuzzy = _stage_with_shuffle_cleanup(
        SeedChains(seed_words, min_words, gap_cost, max_gap).run(docs_with_id)
    )
    sketches = stage(sketch_words(docs_with_id))
    chains = screen_chains(
        exact.rows.unionByName(fuzzy.rows), sketches.rows, min_words, min_identity
    )
    chains_by_pair = chains.groupBy("doc_id", "source_id").agg(
        F.min("excerpt_start").alias("excerpt_start"),
        F.max("excerpt_end").alias("excerpt_end"),
        F.collect_set("anchors").alias("anchors"),
    )
    pairs = _stage_with_shuffle_cleanup(chains_by_pair)
    for staged in (exact, fuzzy, sketches):
        staged.discard()

    candidates = _attach_source_excerpts(pairs.rows, docs_with_id)
    dedup_udf = make_block_udf(
        docs.sparkSession,
        partial(_deduplicate_block, min_words, min_identity),
        f"text string, passages {_PASSAGES_TYPE}",
    )
    deduplicated = (
        docs_with_id.join(candidates, "doc_id", "left")
        .withColumn(
            "cut",
            dedup_udf(
                F.when(F.col("chains").isNotNull(), text_or_empty()), "doc_id", "chains"
            ),
        )
        .unionByName(
            passthrough.rows.filter(F.col("doc_id").isNull()), allowMissingColumns=True
        )
    )
    passages = F.coalesce("cut.passages", F.array())
    return passthrough.restore(
        deduplicated,
        text=F.coalesce("cut.text", "text"),
        removed_words=F.aggregate(
            passages, F.lit(0).cast("long"), lambda acc, passage: acc + passage["words"]
        ),
        passages=passages,
    )


def _stage_with_shuffle_cleanup(df: DataFrame) -> StagedFrame:
    """Stage a DataFrame with eager shuffle file cleanup, since the shuffle data is larger than the corpus."""
    conf = df.sparkSession.conf
    previous = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        if previous != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def _attach_source_excerpts(chains: DataFrame, docs: DataFrame) -> DataFrame:
    """Return `(doc_id, chains)`, adding the source words in `[excerpt_start, excerpt_end)` to each chain."""
    # Both joins with the documents use the id as the join key, so they reuse one shuffle of the texts.
    referenced = docs.join(
        chains.select(F.col("source_id").alias("doc_id")).distinct(),
        "doc_id",
        "left_semi",
    )
    sources = referenced.select(
        F.col("doc_id").cast("long").alias("source_id"),
        split_words(text_or_empty()).alias("words"),
    )
    words = F.slice(
        "words",
        F.col("excerpt_start") + 1,
        F.col("excerpt_end") - F.col("excerpt_start"),
    )
    excerpt = F.array_join(words, " ").cast("binary")
    return (
        join_lookup(chains, sources, ["source_id"])
        .select(
            "doc_id",
            F.struct(
                "source_id", "anchors", "excerpt_start", excerpt.alias("excerpt")
            ).alias("chain"),
        )
        .groupBy("doc_id")
        .agg(F.collect_list("chain").alias("chains"))
    )


@dataclass
class _Passage:
    start: int
    end: int
    edits: int
    source_ids: set[int]


def _deduplicate_block(
    min_words: int,
    min_identity: float,
    texts: pa.Array,
    doc_ids: pa.Array,
    chains: pa.Array,
) -> Columns:
    cleaned_texts = [None] * len(texts)
    removed_passages = [None] * len(texts)
    for row in pc.indices_nonzero(texts.is_valid()).to_pylist():
        doc_id, text = int(doc_ids[row].as_py()), texts[row].as_py()
        alignments = _align_chains(
            doc_id, text.encode().split(), chains[row].values, min_words, min_identity
        )
        passages = [
            span
            for span in _merge_alignments(sorted(alignments))
            if span.end - span.start >= min_words
        ]
        if passages:
            starts, ends = _word_bounds(text)
            removed_passages[row] = [
                (
                    starts[span.start],
                    ends[span.end - 1],
                    span.end - span.start,
                    span.edits,
                    sorted(span.source_ids),
                )
                for span in passages
            ]
            bounds = [
                0,
                *[bound for passage in removed_passages[row] for bound in passage[:2]],
                len(text),
            ]
            cleaned_texts[row] = "".join(
                text[start:end] for start, end in batched(bounds, 2)
            )
    return {"text": cleaned_texts, "passages": removed_passages}


def _align_chains(
    doc_id: int,
    words: list[bytes],
    pairs: pa.StructArray,
    min_words: int,
    min_identity: float,
) -> Iterator[tuple[Alignment, int]]:
    """Align chains in descending order of matched words, skipping those already covered by alignments."""
    covered = bytearray(len(words))
    for _, source_id, anchors, source_words in sorted(_chains(pairs), reverse=True):
        if covered.find(0, anchors[0].start, anchors[-1].end) < 0:
            continue
        min_length = (
            min_words if source_id == doc_id else min(MIN_PART_WORDS, min_words)
        )
        for alignment in align_chain(
            words, source_words, anchors, min_identity, min_words
        ):
            if alignment.length >= min_length:
                covered[alignment.start : alignment.end] = b"\x01" * (
                    alignment.end - alignment.start
                )
                yield alignment, source_id


def _chains(
    pairs: pa.StructArray,
) -> Iterator[tuple[int, int, list[Anchor], list[bytes]]]:
    """Yield `(matched word count, source id, anchors, excerpt)` per chain, with excerpt-relative source offsets."""
    for pair in pairs.to_pylist():
        source_words, offset = pair["excerpt"].split(), pair["excerpt_start"]
        for flat in pair["anchors"]:
            anchors = [
                Anchor(start, source_start - offset, length)
                for start, source_start, length in batched(flat, 3)
            ]
            yield sum(flat[2::3]), pair["source_id"], anchors, source_words


def _merge_alignments(alignments: list[tuple[Alignment, int]]) -> list[_Passage]:
    passages = []
    for alignment, source_id in alignments:
        if not passages or alignment.start > passages[-1].end:
            passages.append(_Passage(alignment.start, alignment.end, 0, set()))
        passage = passages[-1]
        passage.end, passage.edits = (
            max(passage.end, alignment.end),
            passage.edits + alignment.edits,
        )
        passage.source_ids.add(source_id)
    return passages


def _word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    is_whitespace = (code_points == ord(" ")) | (
        (code_points >= ord("\t")) & (code_points <= ord("\r"))
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    return boundaries[::2], boundaries[1::2]
