"""Test the tokenization automaton against naive BPE, and the encoder against the tokenizers library."""

from __future__ import annotations

import random
from itertools import pairwise, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakemover.llm.bpe import ByteLevelBpe, decode_tokens, encode_texts
from lakemover.llm.bpe_automaton import compile_merges
from lakemover.llm.queries import get_tokenizer_path
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import physical_plan

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\xa0",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "'LL",
    "é",
    "a",
    "the",
    "0",
    "=",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def compiled():
    return ByteLevelBpe(get_tokenizer_path("byte_bpe_50k.json"))


def naive_bpe_merge(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_naive_bpe_on_all_short_words(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    automaton = compile_merges(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    for word in (
        "".join(letters) for size in range(10) for letters in product("ab", repeat=size)
    ):
        assert [
            tokens[token_id] for token_id in automaton.encode(word)
        ] == naive_bpe_merge(word, merges)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=20
        ).map("".join),
        max_size=5,
    )
)
def test_encode_matches_reference_and_round_trips(library, compiled, texts):
    ids = compiled.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert compiled.decode(ids) == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300)))
def test_decode_matches_reference(library, compiled, ids):
    assert compiled.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        library.decode(ids, skip_special_tokens=False)
    ]


def test_corpus_round_trips_without_shuffle(frame, test_data, library, compiled):
    corpus_texts = pq.read_table(test_data / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts = [
        *corpus_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        "=-" * 9000,
        " " * 999,
        "\n".join(corpus_texts),
    ]
    encoded_df = encode_texts(
        frame(
            "text string, results int, token_ids int", *[(t, None, 1) for t in texts]
        ),
        compiled,
    )
    decoded_df = decode_tokens(encoded_df, compiled)
    assert decoded_df.columns == [
        "text",
        "results",
        "token_ids",
        "decoded",
    ] and "Exchange" not in physical_plan(decoded_df)
    expected = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert decoded_df.collect() == [
        (text, None, encoding.ids, text or "")
        for text, encoding in zip(texts, expected)
    ]


def test_pretokenization_matches_reference_across_unicode_categories(library, compiled):
    code_points = [
        *range(0x900),
        *range(0x900, 0xD800, 37),
        *range(0xE000, 0x34000, 41),
    ]
    texts = [
        f"a{chr(code_point)}'s  {chr(code_point)} 1{chr(code_point)}"
        for code_point in code_points
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert compiled.encode(pa.array(texts)).to_pylist() == expected


def test_null_ids_and_empty_table(frame, compiled):
    df = frame("token_ids array<int>", (None,), ([None, 64, -1],))
    assert [row.decoded for row in decode_tokens(df, compiled).collect()] == ["", "a"]
    assert encode_texts(frame(DOCS_SCHEMA), compiled, decode_again=True).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteLevelBpe(get_tokenizer_path("word_bpe_49k.json"))
