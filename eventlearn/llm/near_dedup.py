"""Near-duplicate detection using a multi-index Hamming join over b-bit MinHash signatures.

Based on Li and König, "b-Bit Minwise Hashing" (2010), and Norouzi, Punjani and Fleet, "Fast Search in Hamming Space
with Multi-Index Hashing" (2012).
"""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from eventlearn.llm.duplicates import Duplicates, SignatureIndex
from eventlearn.llm.minhash import MinHash


def pigeonhole_keys(
    n_symbols: int, radius: int, chunk_errors: int
) -> list[tuple[int, ...]]:
    """Return sets of positions such that any two signatures within ``radius`` match exactly on at least one set.

    With ``radius // (chunk_errors + 1) + 1`` chunks, at least one chunk has at most ``chunk_errors`` mismatches.
    Each key is a chunk with one possible combination of mismatched positions removed.
    """
    chunks = np.array_split(np.arange(n_symbols), radius // (chunk_errors + 1) + 1)
    return [
        key
        for chunk in chunks
        for key in combinations(chunk.tolist(), max(len(chunk) - chunk_errors, 0))
    ]


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    permutations: int = 128,
    bits: int = 8,
    chunk_errors: int = 1,
    miss_rate: float = 1e-5,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_documents: int = 1000,
) -> Duplicates:
    """Cluster documents that are linked, directly or transitively, by a Jaccard similarity of at least ``similarity``.

    The join finds all signature pairs within a Hamming radius, measured in symbols of ``bits`` bits. It uses the
    smallest radius that misses a pair exactly at the threshold with probability at most ``miss_rate``; more similar
    pairs are missed far less often. Candidates are verified on the full shingle sets, so there are no false positives.
    The threshold is inclusive. Above a billion documents, use 16 bits to avoid bucket collisions of unrelated ones.

    A text with fewer than ``shingle_words`` words is treated as one shingle. See ``Duplicates`` for the handling of
    empty texts and duplicate or null ids.
    """
    minhash = MinHash(shingle_words, permutations, bits)
    radius = minhash.radius(similarity, miss_rate)
    index = SignatureIndex(
        minhash, pigeonhole_keys(permutations, radius, chunk_errors), radius, similarity
    )
    return Duplicates(docs, index, id_col, text_col, block_documents)
