"""Dictionary-encode the words in a batch of texts, so each distinct word is processed only once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakemover.llm.arrays import lengths_to_offsets, unpack_binary


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words, where text `i` consists of `vocabulary[codes[offsets[i] : offsets[i + 1]]]`."""

    vocabulary: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        encoded = words.cast(pa.binary()).dictionary_encode()
        return cls(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
            offsets,
        )

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split non-null texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.binary_length(word_lists.values).to_numpy() > 0
        return cls.of(
            word_lists.values.filter(is_nonempty),
            lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in input order."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary),
            np.uint64,
            len(self.vocabulary),
        )[self.codes]


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the `window_size` values starting at each position, zero-padding past the end of the array."""
    padded = np.concatenate([hashes, np.zeros(window_size - 1, np.uint64)])
    window_hashes = hashes.copy()
    for shift in range(1, window_size):
        window_hashes *= np.uint64(0x9E3779B97F4A7C13)
        window_hashes += padded[shift : shift + len(hashes)]
    return window_hashes


class TokenCache:
    """Per-worker cache of token IDs by word, limited to about 100 MB."""

    MAX_WORDS = 750_000
    MAX_WORD_BYTES = 40

    def __init__(self) -> None:
        self._known: dict[bytes, bytes] = {}

    def ids(
        self,
        words: EncodedWords,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
    ) -> tuple[np.ndarray, ...]:
        """Return the flattened token IDs and per-text offsets. Only cache misses are passed to `encode`."""
        packed_ids = list(map(self._known.get, words.vocabulary))
        cache_misses = [
            code for code, token_ids in enumerate(packed_ids) if token_ids is None
        ]
        for code, token_ids in zip(
            cache_misses,
            encode([words.vocabulary[code].decode() for code in cache_misses]),
        ):
            packed_ids[code] = array("i", token_ids).tobytes()
        if len(self._known) + len(cache_misses) > self.MAX_WORDS:
            # Evict the newest entries first, since frequent words tend to be cached early.
            while len(self._known) > self.MAX_WORDS * 3 // 4:
                self._known.popitem()
        for code in cache_misses:
            if len(words.vocabulary[code]) <= self.MAX_WORD_BYTES:
                self._known[words.vocabulary[code]] = packed_ids[code]
        token_ids, offsets = unpack_binary(
            pa.array(packed_ids, pa.large_binary()).take(words.codes), np.int32
        )
        return token_ids, offsets[words.offsets]
