"""Join documents on shared seeds and chain the matches for each document pair.

Every word k-mer in a text is a seed, so any unchanged run of `seed_words` words in a copy contains one.
Each occurrence of a seed is joined only to its first occurrence in the corpus, so the number of matches
grows linearly, rather than quadratically, with the number of documents that share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lakemover.llm.arrays import (
    splitmix64_mix,
    lengths_to_offsets,
    run_start_mask,
    find_runs,
)
from lakemover.llm.chaining import Anchor, chain_anchors, excerpt_bounds
from lakemover.llm.exchange import Arrays, HashExchange, take
from lakemover.llm.tasks import Columns
from lakemover.llm.words import EncodedWords, rolling_hashes

_POSITION_COLUMNS = ("doc_id", "start")
_MATCH_COLUMNS = (*_POSITION_COLUMNS, "source_id", "source_start")

# Per-block state: the repeat occurrences of each seed, and the word count of each document.
_Memo = tuple[Arrays, dict[int, int]]


@dataclass(frozen=True)
class SeedChains(HashExchange):
    """Emits one row per chain that could be part of a duplicate passage of at least `min_words` words.

    Each row contains the anchors as a flat list of triples, and the bounds of the source excerpt that an
    alignment can reach before the document ends.
    """

    seed_words: int
    min_words: int
    gap_cost: float
    max_gap: int

    question = {"hash": "u8", "doc_id": "i8", "start": "i4"}
    reply = {
        "number": "i4",
        "doc_id": "i8",
        "start": "i4",
        "source_id": "i8",
        "source_start": "i4",
    }
    result_schema = "doc_id long, source_id long, excerpt_start int, excerpt_end int, anchors array<int>"
    by_byte = True

    def ask(self, docs: pa.RecordBatch) -> Iterator[tuple[Arrays, _Memo]]:
        """Emit a request for each seed's first occurrence in the block, keeping repeats as local state."""
        words = EncodedWords.split(docs["text"])
        doc_ids = docs["doc_id"].to_numpy()
        seeds = self._seeds(words, doc_ids)
        is_first = run_start_mask(seeds["hash"])
        requests = take(seeds, is_first)
        request_idx = np.cumsum(is_first, dtype=np.int32)[~is_first] - 1
        repeats = {name: seeds[name][~is_first] for name in _POSITION_COLUMNS}
        sources = {
            "source_id": requests["doc_id"][request_idx],
            "source_start": requests["start"][request_idx],
        }
        word_counts = dict(sorted(zip(doc_ids.tolist(), words.counts.tolist())))
        yield requests, ({"number": request_idx, **repeats, **sources}, word_counts)

    def answer(self, requests: Arrays) -> Arrays:
        is_run_start = run_start_mask(requests["hash"])
        shared = take(requests, ~is_run_start | ~np.roll(is_run_start, -1))
        shared = take(
            shared, np.lexsort((shared["start"], shared["doc_id"], shared["hash"]))
        )
        first_idx = np.repeat(*find_runs(shared["hash"]))
        matches = {
            **shared,
            "source_id": shared["doc_id"][first_idx],
            "source_start": shared["start"][first_idx],
        }
        return take(matches, first_idx != np.arange(len(first_idx)))

    def finish(self, state: _Memo, replies: Arrays) -> Columns:
        repeats, word_counts = state
        replies = take(replies, np.argsort(replies["number"]))
        has_earlier = np.isin(repeats["number"], replies["number"])
        reply_idx = np.searchsorted(replies["number"], repeats["number"][has_earlier])
        for name in ("source_id", "source_start"):
            repeats[name][has_earlier] = replies[name][reply_idx]
        matches = {
            name: np.concatenate([repeats[name], replies[name]]).astype(np.int64)
            for name in _MATCH_COLUMNS
        }
        has_min_distance = matches["start"] - matches["source_start"] >= self.min_words
        anchors = self._anchors(
            take(
                matches, (matches["doc_id"] != matches["source_id"]) | has_min_distance
            )
        )
        chains = list(self._chains(self._thinned(anchors), word_counts))
        column_names = [field.split()[0] for field in self.result_schema.split(", ")]
        return {
            name: [chain[i] for chain in chains] for i, name in enumerate(column_names)
        }

    def _seeds(self, words: EncodedWords, doc_ids: np.ndarray) -> Arrays:
        """Return the `hash`, `doc_id` and `start` of each seed, sorted by those columns."""
        kmers = splitmix64_mix(rolling_hashes(words.hashes(), self.seed_words))
        word_rows = np.repeat(np.arange(len(doc_ids)), words.counts)
        remaining_words = words.offsets[1:][word_rows] - np.arange(len(kmers))
        positions = np.flatnonzero(remaining_words >= self.seed_words)
        positions = positions[np.argsort(kmers[positions], kind="stable")]
        seed_rows = word_rows[positions]
        starts = (positions - words.offsets[seed_rows]).astype(np.int32)
        return {"hash": kmers[positions], "doc_id": doc_ids[seed_rows], "start": starts}

    @property
    def _reach(self) -> int:
        return max(1, self.min_words // 2)

    def _anchors(self, matches: Arrays) -> Arrays:
        """Merge overlapping or adjacent matches on the same diagonal into anchors."""
        diagonal = matches["source_start"] - matches["start"]
        order = np.lexsort(
            (matches["start"], diagonal, matches["source_id"], matches["doc_id"])
        )
        matches = take(matches, order)
        is_run_start = run_start_mask(
            matches["doc_id"], matches["source_id"], diagonal[order]
        )
        is_run_start[1:] |= np.diff(matches["start"]) > self.seed_words
        return {
            **take(matches, is_run_start),
            "end": matches["start"][np.roll(is_run_start, -1)] + self.seed_words,
        }

    def _thinned(self, anchors: Arrays) -> Arrays:
        """Prune tandem repeats to the first and last equivalent anchor per window, which span the rest."""
        keys = [anchors[name] for name in ("doc_id", "source_id", "source_start")]
        keys += [anchors["end"] - anchors["start"], anchors["start"] // self._reach]
        order = np.lexsort((anchors["start"], *keys))
        is_run_start = run_start_mask(*[key[order] for key in keys])
        return take(anchors, order[is_run_start | np.roll(is_run_start, -1)])

    def _chains(self, anchors: Arrays, word_counts: dict[int, int]) -> Iterator[tuple]:
        anchors = take(anchors, np.lexsort((anchors["source_id"], anchors["doc_id"])))
        lengths = anchors["end"] - anchors["start"]
        triples = list(
            map(
                Anchor,
                anchors["start"].tolist(),
                anchors["source_start"].tolist(),
                lengths.tolist(),
            )
        )
        starts, sizes = find_runs(anchors["doc_id"], anchors["source_id"])
        pairs = np.column_stack(
            [
                anchors["doc_id"][starts],
                anchors["source_id"][starts],
                starts,
                starts + sizes,
            ]
        )
        for doc_id, source_id, run_start, run_end in pairs.tolist():
            for chain in chain_anchors(
                triples[run_start:run_end], self.gap_cost, self.max_gap
            ):
                excerpt_start, excerpt_end = excerpt_bounds(chain, word_counts[doc_id])
                yield doc_id, source_id, excerpt_start, excerpt_end, [
                    value for anchor in chain for value in anchor
                ]
