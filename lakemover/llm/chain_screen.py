"""Prefilter chains that cannot be part of a matching passage, before fetching their source text.

Most short seeds match by chance. A *sketch* stores a one-byte hash per word. Equal words have equal hashes,
so the longest common subsequence (LCS) of two sketches is an upper bound on the matches in an alignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemover.llm.arrays import (
    splitmix64_mix,
    lengths_to_offsets,
    run_start_mask,
    pack_binary,
    concat_ranges,
    find_runs,
    unpack_binary,
)
from lakemover.llm.chaining import EDIT_COST, MAX_SCORE_DROP, max_source_span
from lakemover.llm.columns import text_or_empty
from lakemover.llm.exchange import Arrays, HashExchange, take
from lakemover.llm.seed_chains import SeedChains
from lakemover.llm.tasks import Columns, map_blocks
from lakemover.llm.words import EncodedWords

# Shorter alignments are treated as chance matches and must not extend an adjacent passage.
MIN_PART_WORDS = 8

# Number of words compared on each side of an anchor. Chains that might extend further are always kept.
_MARGIN = 48
_PIECE = np.dtype((np.void, _MARGIN))
_SIDES = np.dtype((np.void, 2 * _MARGIN))

# Per-block state: the documents that have chains, and each chain's request number.
_Memo = tuple[pa.RecordBatch, np.ndarray]


def sketch_words(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, sketch)`, with one byte (1 to 255) per word and zero padding at both ends."""
    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketches_df = map_blocks(
        texts_df, _sketch_block_words, "doc_id long, sketch binary"
    )
    padding = F.lit(bytes(_MARGIN))
    return sketches_df.withColumn("sketch", F.concat(padding, "sketch", padding))


def screen_chains(
    chains_df: DataFrame, sketches_df: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Return the chains that may span `min_words` after extension, alone or merged with adjacent chains."""
    chain_struct = F.struct("source_id", "excerpt_start", "excerpt_end", "anchors")
    grouped_df = (
        chains_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(chain_struct).alias("all"))
    )
    joined_df = sketches_df.withColumnRenamed("sketch", "text").join(
        grouped_df.hint("merge"), "doc_id", "left"
    )
    sketch_bytes = sketches_df.agg(F.sum(F.octet_length("sketch"))).first()[0] or 0
    return ChainScreen(min_words, min_identity).run_on(
        joined_df, sketch_bytes + _SIDES.itemsize * chains_df.count()
    )


@dataclass(frozen=True)
class ChainScreen(HashExchange):
    """Hash exchange that filters each document's chains (column `all`) using its sketch (column `text`).

    Each block sends its sketches in chunks to the shards that own their document ids, as requests with `length` 0.
    The other requests look up the windows flanking a source anchor, deduplicated across chains that start with it.
    """

    min_words: int
    min_identity: float

    question = {"hash": "u8", "start": "i4", "length": "i4", "piece": _PIECE.str}
    reply = {"number": "i4", "sides": _SIDES.str}
    result_schema = SeedChains.result_schema

    def ask(self, docs: pa.RecordBatch) -> Iterator[tuple[Arrays, _Memo]]:
        docs_with_chains = docs.filter(docs["all"].is_valid())
        chains = docs_with_chains["all"].flatten()
        _, source_start, length = _first_anchors(chains)
        lookup_keys = {
            "length": length,
            "start": source_start,
            "hash": splitmix64_mix(chains.field("source_id").to_numpy()),
        }
        order = np.lexsort(tuple(lookup_keys.values()))
        is_first = run_start_mask(*take(lookup_keys, order).values())
        lookups = {
            **take(lookup_keys, order[is_first]),
            "piece": np.zeros(is_first.sum(), _PIECE),
        }
        chunks = _split_sketches(docs)
        requests = {
            name: np.concatenate([lookups[name], chunks[name]])
            for name in self.question
        }
        requests = take(requests, np.argsort(requests["hash"], kind="stable"))
        request_numbers = np.empty(len(order), np.int32)
        request_numbers[order] = np.flatnonzero(requests["length"])[
            np.cumsum(is_first) - 1
        ]
        yield requests, (docs_with_chains, request_numbers)

    def answer(self, requests: Arrays) -> Arrays:
        chunks = take(requests, requests["length"] == 0)
        lookups = take(requests, requests["length"] > 0)
        chunks = take(
            chunks, np.lexsort((chunks["number"], chunks["block"], chunks["hash"]))
        )
        first_chunk_idx = np.flatnonzero(chunks["start"] == 0)
        offsets = np.append(first_chunk_idx, len(chunks["start"])) * _MARGIN
        lookup_idx, source_idx = _find_matching_pairs(
            lookups["hash"], chunks["hash"][first_chunk_idx]
        )
        lookups = take(lookups, lookup_idx)
        # A window that overruns a sketch reads the next sketch's leading zero padding.
        windows = sliding_window_view(
            np.append(chunks["piece"].view(np.uint8), np.zeros(_MARGIN, np.uint8)),
            _MARGIN,
        )
        starts = np.column_stack(
            [lookups["start"], lookups["start"] + _MARGIN + lookups["length"]]
        )
        flanks = windows[
            np.minimum(
                offsets[source_idx, None] + starts, offsets[source_idx + 1, None]
            )
        ]
        return {
            "block": lookups["block"],
            "number": lookups["number"],
            "sides": flanks.ravel().view(_SIDES),
        }

    def finish(self, state: _Memo, replies: Arrays) -> Columns:
        docs, request_numbers = state
        if not len(replies["number"]):
            return {field.split()[0]: [] for field in self.result_schema.split(", ")}
        order = np.argsort(replies["number"])
        chain_idx, reply_idx = _find_matching_pairs(
            request_numbers, replies["number"][order]
        )
        source_flanks = (
            replies["sides"][order[reply_idx]].view(np.uint8).reshape(-1, 2, _MARGIN)
        )
        return _screen_block(
            self.min_words, self.min_identity, docs, chain_idx, source_flanks
        )


def _sketch_block_words(docs: pa.RecordBatch) -> Iterator[Columns]:
    words = EncodedWords.split(docs["text"])
    yield {
        "doc_id": docs["doc_id"],
        "sketch": pack_binary(
            (words.hashes() % 255 + 1).astype(np.uint8), words.offsets
        ),
    }


def _split_sketches(docs: pa.RecordBatch) -> Arrays:
    """Split sketches into `_MARGIN`-byte chunks. The remainder is only padding and is dropped."""
    sketch, offsets = unpack_binary(docs["text"], np.uint8)
    counts = np.diff(offsets) // _MARGIN
    doc_idx = np.repeat(np.arange(len(docs)), counts)
    start = concat_ranges(np.zeros_like(counts), counts) * _MARGIN
    chunks = (
        sliding_window_view(sketch, _MARGIN)[offsets[doc_idx] + start]
        .ravel()
        .view(_PIECE)
    )
    hashes = splitmix64_mix(docs["doc_id"].to_numpy())
    return {
        "hash": hashes[doc_idx],
        "start": start,
        "length": np.zeros_like(start),
        "piece": chunks,
    }


def _first_anchors(chains: pa.StructArray) -> list[np.ndarray]:
    """Return the start, source start and length of each chain's first anchor."""
    anchors = chains.field("anchors")
    return [pc.list_element(anchors, i).to_numpy() for i in range(3)]


def _find_matching_pairs(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into both arrays for every pair of equal values. The second array must be sorted."""
    starts = np.searchsorted(sorted_values, values)
    counts = np.searchsorted(sorted_values, values, "right") - starts
    return np.repeat(np.arange(len(values)), counts), concat_ranges(starts, counts)


def _screen_block(
    min_words: int,
    min_identity: float,
    docs: pa.RecordBatch,
    chain_idx: np.ndarray,
    source_flanks: np.ndarray,
) -> Columns:
    """Filter the block's chains at `chain_idx` by comparing their first anchors' flanks with `source_flanks`."""
    sketch, offsets = unpack_binary(docs["text"], np.uint8)
    chains = docs["all"].flatten().take(chain_idx)
    doc_idx = np.repeat(np.arange(len(docs)), docs["all"].value_lengths().to_numpy())[
        chain_idx
    ]
    anchors, (start, source_start, length) = chains.field("anchors"), _first_anchors(
        chains
    )
    windows = sliding_window_view(sketch, _MARGIN)
    # Clamp the indices: with duplicate ids, a row may be too short for the chains of another row.
    left_flank, right_flank = windows[
        np.minimum(
            offsets[doc_idx] + [start, start + _MARGIN + length], len(windows) - 1
        )
    ]
    left_ext, left_matches = _extension_bounds(
        left_flank[:, ::-1], source_flanks[:, 0, ::-1]
    )
    right_ext, right_matches = _extension_bounds(right_flank, source_flanks[:, 1])

    match_threshold = min(
        min_identity * min_words, _MARGIN - math.ceil((1 - min_identity) * min_words)
    )
    min_edits = _MARGIN - np.maximum(left_matches, right_matches)
    is_unbounded = (anchors.value_lengths().to_numpy() > 3) | (
        length + left_matches + right_matches >= match_threshold
    )
    is_unbounded |= _MARGIN - (1 + EDIT_COST) * (min_edits - 1) >= -MAX_SCORE_DROP
    sketch_lengths = np.diff(offsets)[doc_idx]
    left_ext = np.where(is_unbounded, sketch_lengths, left_ext)
    right_ext = np.where(is_unbounded, sketch_lengths, right_ext)

    candidate_idx = np.flatnonzero(
        left_ext + length + right_ext >= min(MIN_PART_WORDS, min_words)
    )
    position = (doc_idx << 34) + start
    candidate_idx = candidate_idx[
        _merged_span_lengths(
            (position - left_ext)[candidate_idx],
            (position + length + right_ext)[candidate_idx],
        )
        >= min_words
    ]
    min_start = source_start - max_source_span(left_ext)
    max_end = source_start + length + max_source_span(right_ext)
    return {
        "doc_id": docs["doc_id"].take(doc_idx[candidate_idx]),
        "source_id": chains.field("source_id").take(candidate_idx),
        "excerpt_start": np.maximum(
            chains.field("excerpt_start").to_numpy(), min_start
        )[candidate_idx],
        "excerpt_end": np.minimum(chains.field("excerpt_end").to_numpy(), max_end)[
            candidate_idx
        ],
        "anchors": anchors.take(candidate_idx),
    }


def _extension_bounds(
    doc_windows: np.ndarray, source_windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-row upper bounds on the extension length and the number of matched words within the margin.

    Uses bit-parallel LCS, where one bit vector per row covers all prefixes (Hyyrö, 2004).
    """
    padded = np.zeros((len(source_windows), 64), np.uint8)
    padded[:, :_MARGIN] = source_windows
    unmatched = np.full(len(doc_windows), np.iinfo(np.uint64).max, np.uint64)
    max_extension = np.zeros(len(doc_windows), np.int64)
    for prefix_len, word in enumerate(np.ascontiguousarray(doc_windows.T), start=1):
        match_mask = np.packbits(padded == word[:, None], bitorder="little").view("<u8")
        matches = np.where(word > 0, unmatched & match_mask, 0)
        unmatched = (unmatched + matches) | (unmatched - matches)
        edits = np.bitwise_count(unmatched & ((1 << prefix_len) - 1)).astype(np.int64)
        max_extension[prefix_len > (1 + EDIT_COST) * edits] = prefix_len + (
            prefix_len - 1
        ) // (1 + EDIT_COST)
    return max_extension, _MARGIN - edits


def _merged_span_lengths(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals and return the merged length for each input interval."""
    order = np.argsort(starts)
    span_lengths = np.empty_like(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    run_starts, run_lengths = find_runs(
        lengths_to_offsets(starts[1:] > max_ends[:-1])[: len(starts)]
    )
    span_lengths[order] = np.repeat(
        max_ends[run_starts + run_lengths - 1] - starts[run_starts], run_lengths
    )
    return span_lengths
