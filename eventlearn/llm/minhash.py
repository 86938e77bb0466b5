"""MinHash signatures of word shingles, and Hamming distance bounds for similar texts."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from eventlearn.llm.ragged import Ragged
from eventlearn.llm.words import GOLDEN_GAMMA, mix64, shingle_sets


@dataclass(frozen=True)
class MinHash:
    """b-bit MinHash with ``permutations`` hash functions.

    Each function contributes one symbol to a text's signature: the low ``bits`` bits of its minimum shingle hash.
    The functions are ``(a * x + b) mod 2^64 div 2^32`` on 32-bit keys, a strongly universal family.
    """

    shingle_words: int = 5
    permutations: int = 128
    bits: int = 32
    seed: int = 1

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.permutations < 8
            or self.permutations % 8
            or not 1 <= self.bits <= 32
        ):
            raise ValueError(
                f"Needs a word per shingle, a multiple of 8 permutations and 1 to 32 bits: {self}"
            )

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.bits - 1).newbyteorder("<")

    @cached_property
    def _coefficients(self) -> np.ndarray:
        counters = np.arange(1, 2 * self.permutations + 1, dtype=np.uint64)
        return mix64(counters * GOLDEN_GAMMA + np.uint64(self.seed)).reshape(-1, 2)

    def sets(self, texts: pa.Array) -> Ragged:
        return shingle_sets(Ragged.of_texts(texts), self.shingle_words)

    def sign(self, shingles: Ragged) -> np.ndarray:
        """Compute one signature row per shingle set. An empty set's signature has all bits set."""
        keys = shingles.values >> 32
        starts = shingles.firsts
        permuted = np.empty_like(keys)
        min_hashes = np.empty((self.permutations, len(starts)), np.uint64)
        for (a, b), min_hash_row in zip(self._coefficients, min_hashes):
            np.multiply(keys, a, out=permuted)
            permuted += b
            np.minimum.reduceat(permuted, starts, out=min_hash_row)
        signatures = np.full(
            (len(shingles), self.permutations), 2**self.bits - 1, self.symbol_type
        )
        signatures[shingles.sizes > 0] &= (min_hashes.T >> 32).astype(self.symbol_type)
        return signatures

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        return (
            Ragged.of_texts(signatures)
            .values.view(self.symbol_type)
            .reshape(-1, self.permutations)
        )

    def radius(self, similarity: float, miss_rate: float) -> int:
        """Return the smallest Hamming radius with a false negative rate <= ``miss_rate`` at this Jaccard similarity."""
        if not 0 < similarity <= 1:
            raise ValueError(
                f"The similarity must be above 0 and at most 1, not {similarity}"
            )
        n = self.permutations
        mismatch_prob = (1 - similarity) * (1 - 0.5**self.bits)
        tail_prob = 0.0
        for distance in range(n, 0, -1):
            tail_prob += (
                math.comb(n, distance)
                * mismatch_prob**distance
                * (1 - mismatch_prob) ** (n - distance)
            )
            if tail_prob > miss_rate:
                return distance
        return 0


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing symbols between corresponding signature rows."""
    return np.bitwise_count((left != right).view(np.uint64)).sum(-1, dtype=np.int32)
