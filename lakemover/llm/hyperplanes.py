"""Signatures and hash tables for random-hyperplane locality-sensitive hashing (LSH).

A random hyperplane separates two vectors with probability equal to their angle divided by pi
(Charikar, 2002). A signature stores one sign bit per hyperplane, and each table buckets vectors by a
subset of those bits. Signatures therefore determine the bucket in every table and estimate the angle
between vectors, with a size independent of both the vector dimension and the number of tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np

SIGNATURE_BITS = 256
SIGNATURE_WORDS = SIGNATURE_BITS // 64

# Fraction of the false-negative budget allocated to the Hamming distance filter. The hash tables get the rest.
_SCREEN_SHARE = 0.1


@dataclass(frozen=True)
class Hyperplanes:
    """Seeded LSH with `tables` tables of `bits` bits each. Candidates are within Hamming distance `max_distance`."""

    tables: int
    bits: int
    max_distance: int
    seed: int = 0

    @classmethod
    def plan(
        cls, num_buckets: float, threshold: float, recall: float, seed: int = 0
    ) -> Hyperplanes:
        """Choose the fewest tables, each with at least `num_buckets` buckets, that achieve `recall` at `threshold`.

        A pair's Hamming distance is binomially distributed. Given that distance, the tables are independent.
        """
        num_bits = math.ceil(math.log2(max(num_buckets, 2)))
        flip_prob = math.acos(threshold) / math.pi
        distances = range(SIGNATURE_BITS + 1)
        distance_pmf = np.array(
            [
                math.comb(SIGNATURE_BITS, d)
                * flip_prob**d
                * (1 - flip_prob) ** (SIGNATURE_BITS - d)
                for d in distances
            ]
        )
        table_miss_prob = np.array(
            [
                1
                - math.comb(SIGNATURE_BITS - d, num_bits)
                / math.comb(SIGNATURE_BITS, num_bits)
                for d in distances
            ]
        )
        max_distance = next(
            d
            for d in distances
            if distance_pmf[d + 1 :].sum() <= _SCREEN_SHARE * (1 - recall)
        )
        table_miss_prob[max_distance + 1 :] = 1
        num_tables = next(
            n for n in count(1) if distance_pmf @ table_miss_prob**n <= 1 - recall
        )
        return cls(num_tables, num_bits, max_distance, seed)

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's signature as a row of `SIGNATURE_WORDS` 64-bit words."""
        return np.packbits(
            vectors @ _generate_normals(self.seed, vectors.shape[1]).T > 0, axis=1
        ).view(np.uint64)

    def buckets(self, signatures: np.ndarray, tables: range) -> np.ndarray:
        """Return each signature's bucket id in each of the given tables."""
        sign_bits = np.unpackbits(signatures.view(np.uint8), axis=1)
        return sign_bits[:, _sample_bit_indices(self)[tables.start : tables.stop]] @ (
            1 << np.arange(self.bits)
        )

    def candidates(
        self, left: np.ndarray, right: np.ndarray, table: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of signature pairs within `max_distance` that do not collide in an earlier table."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for word in range(SIGNATURE_WORDS):
            distances += np.bitwise_count(left[:, word, None] ^ right[:, word])
        left_idx, right_idx = np.nonzero(distances <= self.max_distance)
        for left_buckets, right_buckets in zip(
            self.buckets(left, range(table)).T, self.buckets(right, range(table)).T
        ):
            is_new = left_buckets[left_idx] != right_buckets[right_idx]
            left_idx = left_idx[is_new]
            right_idx = right_idx[is_new]
        return left_idx, right_idx


@lru_cache(maxsize=4)
def _generate_normals(seed: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal(
        (SIGNATURE_BITS, dimensions)
    )


@lru_cache(maxsize=4)
def _sample_bit_indices(planes: Hyperplanes) -> np.ndarray:
    return (
        np.random.default_rng(planes.seed)
        .random((planes.tables, SIGNATURE_BITS))
        .argsort(axis=1)[:, : planes.bits]
    )
