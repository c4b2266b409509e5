"""A compressed document-by-shingle incidence matrix for computing pairwise overlaps.

The matrix is transposed in blocks. Columns that occur in only one document contribute to no overlap and are
dropped. Identical columns, such as the shingles of a shared passage, are merged into one column weighted
by their count. Both steps preserve the overlap between any two documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakemover.llm.arrays import (
    to_list_array,
    splitmix64_mix,
    lengths_to_offsets,
    run_start_mask,
    pack_binary,
    concat_ranges,
    find_runs,
)
from lakemover.llm.exchange import Arrays, HashExchange, take
from lakemover.llm.tasks import Columns
from lakemover.llm.words import EncodedWords, rolling_hashes

# Bit width of row and pattern ids. A pattern is the set of rows in a block that contain a given shingle.
_PATTERN_BITS = 16


@dataclass(frozen=True)
class _Block:
    """Per-block state: row metadata and the rows that belong to each pattern."""

    doc_ids: list[int | None]
    sizes: np.ndarray
    set_ids: np.ndarray
    member_patterns: np.ndarray
    member_rows: np.ndarray


@dataclass(frozen=True)
class ShingleMatrix(HashExchange):
    """Computes each document's `n_shingles`, its matrix row, and a `set_id` shared by identical shingle sets.

    A document is `linkable` if it shares at least `percent` percent of its shingles with other documents.
    Within a block, only the first linkable document per set carries the packed `columns` and `weights`.

    `leading` is the prefix for prefix filtering. With columns ordered rarest first, it lists those that could
    be the first one shared with a match, each with the maximum size of that match: the remaining weight of
    the row must still reach the minimum overlap required by the two set sizes.
    """

    width: int
    percent: int

    question = {"hash": "u8", "pattern": "u2", "holders": "u2"}
    reply = {"pattern": "u2", "column": "u8", "holders": "f4", "weight": "u4"}
    result_schema = (
        "doc_id long, n_shingles long, set_id long, linkable boolean, columns binary, weights binary, "
        "leading array<struct<column long, largest_partner long>>"
    )

    def ask(self, docs: pa.RecordBatch) -> Iterator[tuple[Arrays, _Block]]:
        hashes, shingle_idx, row_idx = self._incidence(docs["text"])
        starts, doc_freq = find_runs(shingle_idx)
        shared_idx = np.flatnonzero(doc_freq > 1)
        fingerprints = np.add.reduceat(
            splitmix64_mix(np.arange(len(docs)))[row_idx], starts
        )[shared_idx]
        _, first_idx, inverse = np.unique(
            fingerprints, return_index=True, return_inverse=True
        )
        if len(docs) + len(first_idx) > 1 << _PATTERN_BITS:
            yield from self.ask(docs.slice(0, len(docs) // 2))
            yield from self.ask(docs.slice(len(docs) // 2))
            return

        patterns = row_idx[starts]
        first_idx = shared_idx[first_idx]
        singletons = np.arange(len(docs))
        patterns[shared_idx] = len(docs) + inverse
        set_ids = np.zeros(len(docs), np.uint64)
        np.add.at(set_ids, row_idx, hashes[shingle_idx])
        block = _Block(
            docs["doc_id"].to_pylist(),
            np.bincount(row_idx, minlength=len(docs)),
            set_ids.view(np.int64),
            np.concatenate(
                [singletons, np.repeat(patterns[first_idx], doc_freq[first_idx])]
            ).astype(np.uint16),
            np.concatenate(
                [
                    singletons,
                    row_idx[concat_ranges(starts[first_idx], doc_freq[first_idx])],
                ]
            ).astype(np.uint16),
        )
        yield {"hash": hashes, "pattern": patterns, "holders": doc_freq}, block

    def answer(self, requests: Arrays) -> Arrays:
        is_run_start = run_start_mask(requests["hash"])
        requests = take(
            requests,
            ~is_run_start | ~np.roll(is_run_start, -1) | (requests["holders"] > 1),
        )
        starts, lengths = find_runs(requests["hash"])
        fingerprints = splitmix64_mix(
            splitmix64_mix(requests["block"]) + requests["pattern"]
        )
        column_ids = np.repeat(
            splitmix64_mix(np.add.reduceat(fingerprints, starts)), lengths
        )
        doc_freq = np.repeat(
            np.add.reduceat(requests["holders"].astype(np.int64), starts), lengths
        )
        _, first_idx, weights = np.unique(
            column_ids + fingerprints, return_index=True, return_counts=True
        )
        return {
            **take({**requests, "column": column_ids, "holders": doc_freq}, first_idx),
            "weight": weights,
        }

    def finish(self, block: _Block, replies: Arrays) -> Columns:
        n_rows = len(block.sizes)
        replies = take(replies, np.lexsort((replies["column"], replies["pattern"])))
        starts, _ = find_runs(replies["pattern"], replies["column"])
        cells = {
            **take(replies, starts),
            "weight": np.add.reduceat(replies["weight"].astype(np.int64), starts),
        }
        pattern_weights = np.bincount(
            cells["pattern"], cells["weight"], 1 << _PATTERN_BITS
        )
        shared_counts = np.bincount(
            block.member_rows, pattern_weights[block.member_patterns], n_rows
        )
        linkable = (block.sizes > 0) & (
            100 * shared_counts >= self.percent * block.sizes
        )
        is_first = (
            np.bincount(
                np.unique(block.set_ids, return_index=True)[1], minlength=n_rows
            )
            > 0
        )

        selected = (linkable & is_first)[block.member_rows]
        patterns = block.member_patterns[selected]
        widths = np.bincount(cells["pattern"], minlength=1 << _PATTERN_BITS)
        entries = take(
            cells, concat_ranges(lengths_to_offsets(widths)[patterns], widths[patterns])
        )
        entries["row"] = np.repeat(block.member_rows[selected], widths[patterns])
        entries = take(
            entries, np.lexsort((entries["column"], entries["holders"], entries["row"]))
        )

        offsets = lengths_to_offsets(np.bincount(entries["row"], minlength=n_rows))
        cum_weights = lengths_to_offsets(entries["weight"])
        remaining_weight = cum_weights[offsets[1:]][entries["row"]] - cum_weights[:-1]
        size = block.sizes[entries["row"]]
        in_prefix = 100 * remaining_weight >= self.percent * size
        max_match_size = remaining_weight * (100 + self.percent) // self.percent - size
        prefix = pa.StructArray.from_arrays(
            [entries["column"][in_prefix].view(np.int64), max_match_size[in_prefix]],
            ["column", "largest_partner"],
        )
        return {
            "doc_id": block.doc_ids,
            "n_shingles": block.sizes,
            "set_id": block.set_ids,
            "linkable": linkable,
            "columns": pack_binary(entries["column"], offsets),
            "weights": pack_binary(entries["weight"].astype(np.uint32), offsets),
            "leading": to_list_array(prefix, lengths_to_offsets(in_prefix)[offsets]),
        }

    def _incidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's sorted unique shingle hashes and its distinct (shingle index, row index) pairs."""
        words = EncodedWords.split(pc.ascii_lower(texts))
        rows = np.arange(len(texts))
        padding = self.width - 1
        # Zero-pad each text so that one with fewer than `width` words still forms a single, shorter shingle.
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        counts = np.where(words.counts > 0, np.maximum(words.counts - padding, 1), 0)
        hashes = splitmix64_mix(
            rolling_hashes(padded, self.width)[
                concat_ranges(words.offsets[:-1] + rows * padding, counts)
            ]
        )
        order = np.argsort(hashes)
        hashes = hashes[order]
        is_first = run_start_mask(hashes)
        pairs = np.sort(
            (np.cumsum(is_first) - 1) << _PATTERN_BITS
            | np.repeat(rows.astype(np.uint16), counts)[order]
        )
        pairs = pairs[run_start_mask(pairs)]
        return (
            hashes[is_first],
            pairs >> _PATTERN_BITS,
            pairs & (1 << _PATTERN_BITS) - 1,
        )
