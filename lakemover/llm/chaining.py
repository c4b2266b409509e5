"""Collinear chaining and word alignment for one pair of documents."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise, product, starmap
from typing import NamedTuple

# X-drop extension: score +1 per match and -EDIT_COST per edit; stop when more than MAX_SCORE_DROP below the best.
EDIT_COST = 2
MAX_SCORE_DROP = 8

_EMPTY_ENTRY = (float("-inf"), -1)


class Anchor(NamedTuple):
    """An exact match of `length` words, at `start` in a document and `source_start` in an earlier document."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """A word range `[start, end)` that matches a source passage with `edits` single-word edits."""

    start: int
    end: int
    edits: int

    @property
    def length(self) -> int:
        return self.end - self.start

    def has_identity(self, min_identity: float) -> bool:
        return self.length - self.edits >= min_identity * self.length

    def extended(self, left: tuple[int, int], right: tuple[int, int]) -> Alignment:
        """Return this alignment extended by `(words, edits)` on each side."""
        return Alignment(
            self.start - left[0], self.end + right[0], left[1] + self.edits + right[1]
        )


class MaxFenwickTree:
    """A Fenwick tree that returns the maximum `(value, item)` at or below a key in O(log n) time."""

    def __init__(self, keys: Sequence[int]):
        self._keys = sorted(set(keys))
        self._tree = [_EMPTY_ENTRY] * (len(self._keys) + 1)

    def offer(self, key: int, entry: tuple[float, int]) -> None:
        node = bisect_right(self._keys, key)
        while node < len(self._tree):
            self._tree[node] = max(self._tree[node], entry)
            node += node & -node

    def best_up_to(self, key: int) -> tuple[float, int]:
        node = bisect_right(self._keys, key)
        best = _EMPTY_ENTRY
        while node:
            best = max(best, self._tree[node])
            node -= node & -node
        return best


def chain_anchors(
    anchors: Sequence[Anchor], gap_cost: float, max_gap: int
) -> list[list[Anchor]]:
    """Group anchors into collinear chains, with the highest-scoring chain first.

    A chain's score is its matched word count minus `gap_cost` per word skipped in either document. The penalty
    separates into one term per anchor, so a sweep finds each anchor's best predecessor as a prefix maximum.
    Chains are split at gaps longer than `max_gap` words.
    """
    if len(anchors) == 1:
        return [list(anchors)]
    anchors = sorted(anchors)
    tree = MaxFenwickTree([anchor.source_end for anchor in anchors])
    pending = sorted(
        range(len(anchors)), key=lambda idx: anchors[idx].end, reverse=True
    )
    scores, predecessors = [], []
    for anchor in anchors:
        while anchors[pending[-1]].end <= anchor.start:
            candidate = anchors[idx := pending.pop()]
            tree.offer(
                candidate.source_end,
                (scores[idx] + gap_cost * (candidate.end + candidate.source_end), idx),
            )
        prefix_max, idx = tree.best_up_to(anchor.source_start)
        gain = prefix_max - gap_cost * (anchor.start + anchor.source_start)
        scores.append(anchor.length + max(gain, 0))
        predecessors.append(
            idx if gain > 0 and _anchor_gap(anchors[idx], anchor) <= max_gap else None
        )

    chains, unassigned = [], set(range(len(anchors)))
    for idx in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain = []
        while idx in unassigned:
            unassigned.remove(idx)
            chain.append(anchors[idx])
            idx = predecessors[idx]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    words: list,
    source: list,
    chain: Sequence[Anchor],
    min_identity: float,
    min_words: int = 0,
) -> Iterator[Alignment]:
    """Verify the anchors against the words, align the gaps between them and extend both ends.

    An alignment below `min_identity` is split at the gap with the most edits, and each segment is evaluated
    separately. If the best-scoring alignment is shorter than `min_words`, it is extended if `min_identity` allows.
    """
    chain = [
        anchor
        for anchor in chain
        if words[anchor.start : anchor.end]
        == source[anchor.source_start : anchor.source_end]
    ]
    chain = [anchor for anchor in chain if anchor.end <= len(words)]
    gap_edits = [
        edit_distance(
            words[left.end : right.start], source[left.source_end : right.source_start]
        )
        for left, right in pairwise(chain)
    ]
    segments = [(0, len(gap_edits))] if chain else []
    while segments:
        low, high = segments.pop()
        first, last = chain[low], chain[high]
        left_source = source[
            chain[low - 1].source_end if low else 0 : first.source_start
        ][::-1]
        right_source = source[
            last.source_end : (
                chain[high + 1].source_start if high < len(gap_edits) else None
            )
        ]
        left_words = words[max(0, first.start - 2 * len(left_source)) : first.start][
            ::-1
        ]
        right_words = words[last.end : last.end + 2 * len(right_source)]
        core = Alignment(first.start, last.end, sum(gap_edits[low:high]))
        alignment = core.extended(
            _extend_alignment(left_words, left_source),
            _extend_alignment(right_words, right_source),
        )
        if alignment.length < min_words or (
            low == high and not alignment.has_identity(min_identity)
        ):
            edit_budget = max(0, math.ceil((1 - min_identity) * min_words) - core.edits)
            candidates = starmap(
                core.extended,
                product(
                    _iter_alignment_ends(left_words, left_source, edit_budget),
                    _iter_alignment_ends(right_words, right_source, edit_budget),
                ),
            )
            passages = [
                aln
                for aln in candidates
                if aln.length >= min_words and aln.has_identity(min_identity)
            ]
            alignment = max(
                passages,
                key=lambda aln: aln.length - (1 + EDIT_COST) * aln.edits,
                default=alignment,
            )
        if alignment.has_identity(min_identity):
            yield alignment
        elif low == high:
            yield Alignment(first.start, first.end, 0)
        else:
            split_idx = max(
                range(low, high),
                key=lambda idx: (gap_edits[idx], -abs(low + high - 2 * idx)),
            )
            segments += [(low, split_idx), (split_idx + 1, high)]


def excerpt_bounds(chain: Sequence[Anchor], num_words: int) -> tuple[int, int]:
    """Return the source word range that a chain can extend over, given a document of `num_words` words."""
    first, last = chain[0], chain[-1]
    return max(
        0, first.source_start - max_source_span(first.start)
    ), last.source_end + max_source_span(num_words - last.end)


def max_source_span(num_words: int) -> int:
    """Return a strict upper bound on the source words read by an X-drop extension over `num_words` words."""
    return num_words + (num_words + MAX_SCORE_DROP) // (1 + EDIT_COST) + 2


def edit_distance(words: list, source: list) -> int:
    """Return the word-level Levenshtein distance between two lists."""
    final_diagonal = len(source) - len(words)
    return next(
        edits
        for edits, wavefront in enumerate(_iter_wavefronts(words, source))
        if wavefront.get(final_diagonal) == len(words)
    )


def _extend_alignment(words: list, source: list) -> tuple[int, int]:
    """Return the word and edit counts of the best-scoring prefix alignment found by X-drop extension."""
    best_score, best_extension = 0, (0, 0)
    for edits, wavefront in enumerate(_iter_wavefronts(words, source)):
        aligned, length = max(
            (offset + min(diagonal, 0), offset)
            for diagonal, offset in wavefront.items()
        )
        score = aligned - (1 + EDIT_COST) * edits
        if score > best_score:
            best_score = score
            best_extension = (length, edits)
        if score < best_score - MAX_SCORE_DROP or aligned == min(
            len(words), len(source)
        ):
            break
    return best_extension


def _iter_alignment_ends(
    words: list, source: list, max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield `(length, edits)` for increasingly long prefix alignments that are empty or end in a match."""
    max_length = -1
    for edits, wavefront in zip(range(max_edits + 1), _iter_wavefronts(words, source)):
        match_ends = [
            offset
            for diagonal, offset in wavefront.items()
            if offset > max(0, -diagonal)
            and words[offset - 1] == source[offset + diagonal - 1]
        ]
        if (length := max(match_ends, default=0)) > max_length:
            max_length = length
            yield length, edits


def _iter_wavefronts(words: list, source: list) -> Iterator[dict[int, int]]:
    """Yield the furthest offset into `words` on each diagonal for 0, 1, 2... edits (Ukkonen, 1985)."""
    num_words, source_len, wavefront = len(words), len(source), {0: 0}
    while True:
        for diagonal, offset in wavefront.items():
            limit = min(num_words, source_len - diagonal)
            while offset < limit and words[offset] == source[offset + diagonal]:
                offset += 1
            wavefront[diagonal] = min(offset, limit)
        yield wavefront
        wavefront = {
            diagonal: max(
                wavefront.get(diagonal, -1) + 1,
                wavefront.get(diagonal + 1, -1) + 1,
                wavefront.get(diagonal - 1, -1),
            )
            for diagonal in range(
                max(min(wavefront) - 1, -num_words),
                min(max(wavefront) + 1, source_len) + 1,
            )
        }


def _anchor_gap(left: Anchor, right: Anchor) -> int:
    return max(right.start - left.end, right.source_start - left.source_end)
