"""Test bin completion against exhaustive search, and packed sequences against the tokenizers library."""

from __future__ import annotations

import random
import struct
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, chain, pairwise

import pytest
from tokenizers import Tokenizer

from lakemover.llm.bin_completion import (
    best_fit_decreasing,
    solve_bin_packing,
    bin_count_lower_bound,
)
from lakemover.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from lakemover.llm.queries import get_tokenizer_path
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, TextGenerator
from tests.support import bag


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def search(index: int, loads: tuple[int, ...]) -> int:
        if index == len(lengths):
            return len(loads)
        options = [
            (*loads[:i], load + lengths[index], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            search(index + 1, tuple(sorted(option)))
            for option in options
            if max(option) <= capacity
        )

    return search(0, ())


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that each sequence is contiguous and within `capacity`, and return the number of sequences."""
    sequences = defaultdict(list)
    for row in packed_df.orderBy("offset").collect():
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= capacity
    return len(sequences)


def test_solver_is_optimal_even_when_best_fit_is_not():
    rng, num_improved = random.Random(1), 0
    for _ in range(400):
        lengths = sorted(
            (
                rng.randint(4, rng.choice([12, 12, 20]))
                for _ in range(rng.randint(0, 11))
            ),
            reverse=True,
        )
        bins = solve_bin_packing(lengths, 24, steps=10**6)
        assert sorted(chain(*bins), reverse=True) == lengths and all(
            0 < sum(items) <= 24 for items in bins
        )
        assert (
            bin_count_lower_bound(lengths, 24)
            <= len(bins)
            == optimal_bin_count(lengths, 24)
        )
        num_improved += len(bins) < len(best_fit_decreasing(lengths, 24))
    assert num_improved > 5


@pytest.mark.parametrize("steps", [0, 50, 5000])
def test_solver_packs_all_items_when_step_budget_is_exhausted(steps):
    lengths = random.Random(2).choices(range(200, 500), k=900)
    bins = solve_bin_packing(lengths, 1000, steps)
    assert sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 1000
    assert len(bins) <= len(best_fit_decreasing(lengths, 1000))


def test_sharded_packing_outperforms_global_best_fit(frame):
    lengths = random.Random(3).choices(range(15, 45), k=3000) + [100] * 5
    chunks_df = frame(
        "length long, item string, offset int",
        *[(length, None, 7) for length in lengths],
    )
    packed_df = pack_chunks(chunks_df, capacity=100, shard_sequences=100)
    assert packed_df.columns == ["length", "item", "offset", "sequence_id"]
    assert bag(packed_df.select("length", "item")) == bag(
        chunks_df.select("length", "item")
    )
    assert validate_and_count_sequences(packed_df, 100) < min(
        len(best_fit_decreasing(lengths, 100)),
        1.02 * bin_count_lower_bound(lengths, 100),
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_match_reference_token_chunks(frame, name):
    generator = TextGenerator(4)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = [generator.text(size) for size in (1, 5, 9, 9, 30, 8000)] + [
        "a " * 63,
        "a " * 64,
        "It's <|endoftext|>x ́",
    ]
    texts += [
        " ".join(
            f"{chr(code_point)} A{chr(code_point)} z{chr(code_point)}!,"
            for code_point in range(0x180)
        )
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, texts[1])]
    expected = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for chunk_index, start in enumerate(range(0, len(ids), 64)):
            chunk = ids[start : start + 64]
            expected[
                doc_id,
                chunk_index,
                start,
                len(chunk),
                struct.pack(f"<{len(chunk)}I", *chunk),
            ] += 1

    chunks_df = tokenize_and_chunk(
        frame(f"{DOCS_SCHEMA}, length int", *[(*row, None) for row in rows]),
        get_tokenizer_path(name),
        64,
    )
    packed_df = pack_chunks(chunks_df, 64)
    assert bag(packed_df.select(chunks_df.columns)) == expected
    sequences = assemble_sequences(packed_df).collect()
    unpacked = Counter()
    for row in sequences:
        byte_ranges = pairwise([*[4 * offset for offset in row.offsets], None])
        unpacked.update(
            (doc_id, bytes(row.ids[start:end]))
            for doc_id, (start, end) in zip(row.doc_ids, byte_ranges)
        )
    assert unpacked == bag(packed_df.select("doc_id", "ids")) and len(
        sequences
    ) == validate_and_count_sequences(packed_df, 64)


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_chunk_lengths(frame, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(frame("length long", (length,), (3,)), 64)


def test_empty_table(frame):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                frame(DOCS_SCHEMA), get_tokenizer_path("word_bpe_49k.json")
            )
        ).collect()
        == []
    )
