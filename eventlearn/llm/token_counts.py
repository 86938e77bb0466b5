"""Exact token counting with a finite-state compilation of the tokenizer, without materializing token ids.

Two deterministic transducers run in sequence. The first (``pieces``) marks piece boundaries. The second consumes the
bytes and boundary markers, and each transition emits the number of tokens it completes. Its input is split into short
chunks that are processed in lockstep. This gives each chunk a map from entry state to exit state and token count, and
a prefix scan composes those maps.
"""

from functools import cached_property
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.pieces import PreTokenizer
from eventlearn.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from eventlearn.llm.tasks import map_blocks
from eventlearn.llm.vocabulary import Vocabulary
from eventlearn.llm.words import GOLDEN_GAMMA
from eventlearn.operators.sharing import share

# Prime, so that chunks of a long repeating pattern start at every phase and quickly discover all of its states.
_CHUNK_SYMBOLS = 61
_BLOCK_BYTES = 1 << 19

_PIECE_END, _SYMBOLS = 256, 257
_START = 1
_COUNT_BITS = 10


class _TransitionTable:
    """A hash table from positive 32-bit keys to positive 31-bit values, with vectorized linear probing."""

    def __init__(self, bits: int = 16):
        self._slots = np.zeros(1 << bits, np.uint64)
        self._bits = bits
        self.size = 0

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot index and the entry stored there. A missing key resolves to its first empty slot."""
        slots = (keys * GOLDEN_GAMMA >> 64 - self._bits).view(np.int64)
        entries = self._slots.take(slots)
        unresolved = np.flatnonzero(entries >> 32 != keys)
        while len(unresolved := unresolved[entries[unresolved] != 0]):
            slots[unresolved] = (slots[unresolved] + 1) % len(self._slots)
            entries[unresolved] = self._slots[slots[unresolved]]
            unresolved = unresolved[entries[unresolved] >> 32 != keys[unresolved]]
        return slots, entries

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        return self._probe(keys)[1] & 0xFFFFFFFF

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        entries = keys << 32 | values
        self.size += len(entries)
        if 2 * self.size > len(self._slots):
            entries, self._bits = (
                np.append(self._slots[self._slots != 0], entries),
                self.size.bit_length() + 1,
            )
            self._slots = np.zeros(1 << self._bits, np.uint64)
        while len(entries):
            slots, _ = self._probe(entries >> 32)
            self._slots[slots] = entries
            entries = entries[self._slots[slots] != entries]


class CountingTransducer:
    """A BPE transducer whose state is the trailing bytes whose tokenization still depends on later input.

    The full transducer is too large to build, so transitions are compiled lazily on first use.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._token_sizes = vocabulary.tokens.sizes.tolist()
        tokens = vocabulary.tokens.to_binary().to_pylist()
        self._stems = {token[:end] for token in tokens for end in range(len(token))}
        self.forget()

    def forget(self) -> None:
        self.transitions, self._states, self._same_ways = (
            _TransitionTable(),
            {b"": _START},
            {},
        )
        self._pending, self._ways = [None, b""], [None, ((),)]

    def run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its given entry state and return the exit states and token counts."""
        states = states.astype(np.uint64)
        counts = np.zeros(len(chunks), np.uint64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states * _SYMBOLS + symbols
            transitions = self.transitions.get(keys)
            if len(missing := np.flatnonzero(transitions == 0)):
                new_keys, inverse = np.unique(keys[missing], return_inverse=True)
                compiled = np.array(
                    [
                        self._compile(*divmod(key, _SYMBOLS))
                        for key in new_keys.tolist()
                    ],
                    np.uint64,
                )
                self.transitions.add(new_keys, compiled)
                transitions[missing] = compiled[inverse]
            counts += transitions & (1 << _COUNT_BITS) - 1
            states = transitions >> _COUNT_BITS
        return states.astype(np.int64), counts.astype(np.int64)

    def _compile(self, state: int, symbol: int) -> int:
        """Compile a transition, returning the next state and token count packed into one integer.

        For any continuation, the output starts with the tokenization of the pending bytes up to some position where a
        longer token can begin. Each such position gives a **candidate** tokenization, stored in ``_ways`` as a tuple
        of token sizes. The common prefix of all candidates is final.
        """
        if symbol == _PIECE_END:
            return _START << _COUNT_BITS | len(self._ways[state][-1])
        text = self._pending[state] + bytes([symbol])
        candidates = [
            candidate
            for candidate in self._ways[state]
            if text[sum(candidate) :] in self._stems
        ]
        candidates.append(
            tuple([self._token_sizes[id_] for id_ in self._vocabulary.merge(text)])
        )
        common_prefix = commonprefix(candidates)
        remainder = text[sum(common_prefix) :]
        if remainder not in self._states:
            self._states[remainder] = len(self._pending)
            suffixes = tuple(
                [candidate[len(common_prefix) :] for candidate in candidates]
            )
            self._pending.append(remainder)
            self._ways.append(self._same_ways.setdefault(suffixes, suffixes))
        return self._states[remainder] << _COUNT_BITS | len(common_prefix)


class TokenCounter:
    """Counts tokens in blocks of texts, caching up to ``max_transitions`` (100 bytes each) between blocks."""

    def __init__(self, vocabulary: Vocabulary, max_transitions: int = 1_000_000):
        self._vocabulary = vocabulary
        self._max_transitions = max_transitions
        self._splitter = PreTokenizer(vocabulary.specials)

    @cached_property
    def _transducer(self) -> CountingTransducer:
        return CountingTransducer(self._vocabulary)

    def count(self, texts: Ragged) -> np.ndarray:
        return sum(
            self._count_part(part) for part in self._splitter.parts(texts, _BLOCK_BYTES)
        )

    def _count_part(self, texts: Ragged) -> np.ndarray:
        if self._transducer.transitions.size > self._max_transitions:
            self._transducer.forget()
        chunks, chunk_offsets = self._chunks(texts)
        successors, counts = self._state_maps(chunks, chunk_offsets)
        # Pointer jumping: each iteration composes every entry with its successor, doubling the chunks it covers.
        while (successors >= 0).any():
            successors, counts = successors[successors], counts + counts[successors]
        return np.where(np.diff(chunk_offsets) > 0, counts[chunk_offsets[:-1]], 0)

    def _chunks(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return symbol chunks and per-text chunk offsets. Markers end each piece and pad each text's last chunk."""
        pieces = self._splitter.split(texts)
        symbols = texts.values.astype(np.uint16)
        offsets = pieces.spans.offsets
        # Keep only the first byte of each special token so that it counts as one token.
        symbols[
            concat_ranges(
                offsets[pieces.special] + 1, pieces.spans.sizes[pieces.special] - 1
            )
        ] = _PIECE_END
        lengths = texts.sizes + np.diff(pieces.of_text)
        padding = -lengths % _CHUNK_SYMBOLS
        delimited = np.insert(
            symbols,
            np.concatenate([offsets[1:], np.repeat(texts.offsets[1:], padding)]),
            _PIECE_END,
        )
        return delimited.reshape(-1, _CHUNK_SYMBOLS), sizes_to_offsets(
            (lengths + padding) // _CHUNK_SYMBOLS
        )

    def _state_maps(
        self, chunks: np.ndarray, chunk_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Evaluate each chunk from the start state and from every possible exit state of the previous chunk.

        Returns the successor index and token count of each (chunk, state) entry. Entry ``i`` is chunk ``i`` run from
        the start state. Every text ends at the last entry, a sentinel that points to itself.
        """
        n = len(chunks)
        next_chunk = np.arange(1, n + 1)
        next_chunk[np.isin(next_chunk, chunk_offsets)] = -1
        chunk_ids = np.arange(n)
        states = np.full(n, _START)
        entry_ids = {}
        successors = []
        counts = []
        while len(chunk_ids):
            exit_states, chunk_counts = self._transducer.run(chunks[chunk_ids], states)
            next_entry = next_chunk[chunk_ids]
            has_pending = exit_states != _START
            n_known = n + len(entry_ids)
            keys = (exit_states * n + next_entry)[has_pending]
            next_entry[has_pending] = [
                entry_ids.setdefault(key, n + len(entry_ids)) for key in keys.tolist()
            ]
            successors.append(next_entry)
            counts.append(chunk_counts)
            entries, first_indices = np.unique(
                next_entry[has_pending], return_index=True
            )
            states, chunk_ids = np.divmod(keys[first_indices[entries >= n_known]], n)
        return np.concatenate([*successors, [-1]]), np.concatenate([*counts, [0]])


def count_tokens(
    spark: SparkSession, text: Column | str, vocabulary: Vocabulary
) -> Column:
    """Count the tokens that the ``tokenizers`` library produces for each full text, without adding special tokens.

    A special token that appears in the text counts as one token. Null and empty texts have zero tokens. Invalid UTF-8
    bytes are treated as replacement characters.
    """
    counter = share(spark, TokenCounter(vocabulary))

    def count_block(texts: pa.Array) -> pa.Array:
        return pa.array(counter.value.count(Ragged.of_texts(texts)))

    return map_blocks(F.make_valid_utf8(text), count_block, "long", _BLOCK_BYTES)
