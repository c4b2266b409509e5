"""Byte-level BPE encoding and decoding of a corpus using a tokenization automaton, without a shuffle."""

from __future__ import annotations

import json
import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from lakemover.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from lakemover.llm.bpe_automaton import compile_merges
from lakemover.llm.columns import PassthroughColumns, text_or_empty
from lakemover.llm.tasks import Columns, make_block_udf
from lakemover.llm.words import TokenCache, EncodedWords

# Byte-level BPE pre-tokenization. Tokenizer files store visible bytes as is and map the rest to U+0100 onward.
_PRE_TOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CODEPOINT_TO_BYTE = dict(
    enumerate(
        (
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ),
        0x100,
    )
)


class ByteLevelBpe:
    """A byte-level BPE tokenizer, compiled once from a `tokenizer.json`. Its size depends only on that file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        sorted_added_tokens = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted_added_tokens)) or '(?!)'})"
        )
        self._cache = TokenCache()

        # The automaton represents each byte as the character with the same code point (Latin-1).
        raw_vocabulary, pairs = config["model"]["vocab"], config["model"]["merges"]
        vocabulary = {
            token.translate(_CODEPOINT_TO_BYTE): token_id
            for token, token_id in raw_vocabulary.items()
            if token not in self._added
        }
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in pairs]
        merges = [
            (left.translate(_CODEPOINT_TO_BYTE), right.translate(_CODEPOINT_TO_BYTE))
            for left, right in pairs
        ]
        self._automaton = compile_merges(vocabulary, merges)
        id_to_bytes = {
            token_id: token.encode("latin-1") for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._labels = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Texts must be non-null."""
        return to_list_array(
            *self._cache.ids(
                _split_into_chunks(texts),
                lambda chunks: map(self._encode_chunk, chunks),
            )
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        empty_token_id = len(self._labels) - 1
        flat_ids = ids.flatten().fill_null(empty_token_id).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids > empty_token_id), empty_token_id, flat_ids
        )
        text_bytes, token_offsets = unpack_binary(self._labels.take(flat_ids), np.uint8)
        row_offsets = token_offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        return [
            raw.decode(errors="replace")
            for raw in pack_binary(text_bytes, row_offsets).to_pylist()
        ]

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(chunk):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word in _pre_tokenize(part):
                    ids += self._automaton.encode(word)
        return ids


def encode_texts(
    docs: DataFrame, tokenizer: ByteLevelBpe, decode_again: bool = False
) -> DataFrame:
    """Encode each full `text` as `token_ids` and, if `decode_again` is set, add `decoded` in the same pass.

    Null and empty texts produce no tokens. Special tokens in the text map to their ids, but none are inserted.
    Duplicate rows are preserved and other columns pass through. Existing output columns are overwritten.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_block(texts: pa.Array) -> Columns:
        ids = broadcast_tokenizer.value.encode(texts)
        return (
            {"token_ids": ids, "decoded": broadcast_tokenizer.value.decode(ids)}
            if decode_again
            else {"token_ids": ids}
        )

    schema = (
        "token_ids array<int>, decoded string"
        if decode_again
        else "token_ids array<int>"
    )
    return _with_results(
        PassthroughColumns(docs, "text"),
        make_block_udf(docs.sparkSession, encode_block, schema)(text_or_empty()),
    )


def decode_tokens(df: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    decode_udf = make_block_udf(
        df.sparkSession,
        lambda ids: {"decoded": broadcast_tokenizer.value.decode(ids)},
        "decoded string",
    )
    return _with_results(PassthroughColumns(df, "token_ids"), decode_udf("token_ids"))


def _with_results(passthrough: PassthroughColumns, results: Column) -> DataFrame:
    df = passthrough.rows.withColumn("results", results)
    return passthrough.restore(
        df,
        **{
            name: F.col("results")[name] for name in df.schema["results"].dataType.names
        },
    )


def _split_into_chunks(texts: pa.Array) -> EncodedWords:
    """Split texts before each space that follows a visible one- or two-byte character; this never splits a word."""
    text_bytes, offsets = unpack_binary(texts, np.uint8)
    space_indices = np.flatnonzero(text_bytes[2:] == ord(" ")) + 2
    last_byte = text_bytes[space_indices - 1]
    lead_byte = text_bytes[space_indices - 2]
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[
        space_indices[
            ((last_byte > 0x20) & (last_byte < 0x7F))
            | ((lead_byte > 0xC2) & (lead_byte < 0xE0))
        ]
    ] = True
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return EncodedWords.of(
        pack_binary(text_bytes, chunk_offsets), np.searchsorted(chunk_offsets, offsets)
    )


def _pre_tokenize(text: str) -> list[str]:
    """Split text into words, each represented with one character per UTF-8 byte.

    Regex engines disagree on whether new Unicode characters are letters, so those use the reference pre-tokenizer.
    """
    if text.isprintable() or "Cn" not in map(unicodedata.category, text):
        return [
            word.encode().decode("latin-1")
            for word in _PRE_TOKENIZE_PATTERN.findall(text)
        ]
    return [
        word.translate(_CODEPOINT_TO_BYTE)
        for word, _ in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    violations = [
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options),
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True),
        config["normalizer"],
        *[
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        ],
    ]
    if any(violations):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, affixes or space-taking tokens"
        )
