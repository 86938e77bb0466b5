"""64-bit hashing of the words and shingles in a block of texts.

Words are delimited by ASCII whitespace. Only A-Z are lowercased, so results do not depend on the locale or the
Unicode version.
"""

from dataclasses import dataclass

import numpy as np

from eventlearn.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + (data - ord("A") < 26).view(np.uint8) * 32


def hash_spans(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte span's hash, and its 8-byte prefix as an integer that preserves lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    prefixes = windows[starts] & _LOW_BYTES[np.minimum(sizes, 8)]
    hashes = mix64(prefixes + sizes.astype(np.uint64) * GOLDEN_GAMMA)

    long_spans = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        windows[starts[span_ids] + offsets]
        & _LOW_BYTES[np.minimum(sizes[span_ids] - offsets, 8)]
    )
    np.add.at(
        hashes, span_ids, mix64(tail_chunks - offsets.astype(np.uint64) * GOLDEN_GAMMA)
    )
    return hashes, prefixes.byteswap()


@dataclass(frozen=True)
class Words:
    """``hashes`` has one row per text. The other arrays have one entry per word. Positions are block byte offsets."""

    hashes: Ragged
    prefixes: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def split_words(texts: Ragged) -> Words:
    in_word = (texts.values != ord(" ")) & (texts.values - ord("\t") >= 5)
    is_start, is_end = in_word.copy(), in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    is_end[:-1] &= ~in_word[1:]
    is_start[texts.firsts], is_end[texts.lasts] = (
        in_word[texts.firsts],
        in_word[texts.lasts],
    )
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(is_end)
    hashes, prefixes = hash_spans(lower_ascii(texts.values), starts, ends - starts + 1)
    return Words(
        Ragged(hashes, np.searchsorted(starts, texts.offsets)), prefixes, starts, ends
    )


def ngrams(items: Ragged, width: int) -> Ragged:
    """Hash every n-gram of ``width`` items in each row. A shorter row yields one n-gram and an empty row none."""
    sizes = items.sizes
    starts = items.offsets[:-1] + (width - 1) * np.arange(len(items))
    padded = np.zeros(len(items.values) + (width - 1) * (len(items) + 1), np.uint64)
    padded[concat_ranges(starts, sizes)] = items.values
    hashes = padded[: len(padded) - width + 1].copy()
    for step in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[step : step + len(hashes)]
    ngram_counts = np.maximum(sizes - width + 1, sizes > 0)
    return Ragged(
        mix64(hashes[concat_ranges(starts, ngram_counts)]),
        sizes_to_offsets(ngram_counts),
    )


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return the sorted, distinct hashes of the ``width``-word shingles in each text."""
    return ngrams(split_words(texts).hashes, width).distinct()
