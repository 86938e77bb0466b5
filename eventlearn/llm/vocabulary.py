"""A byte-level BPE vocabulary and its merge algorithm, loaded from a ``tokenizers`` JSON file."""

import heapq
import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd

from eventlearn.llm.ragged import Ragged, sizes_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"

# Bytes that a byte-level vocabulary maps to their own code points. The rest map to consecutive code points from 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """``tokens`` maps each id to its bytes. ``merges`` has one ``left, right, merged`` row per rule, in rank order."""

    tokens: Ragged
    byte_ids: np.ndarray
    merges: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``. Only the driver needs the file."""
        spec = json.loads(
            Path(
                path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
            ).read_bytes()
        )
        if not _is_plain_byte_level(spec):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without normalizer or prefix space"
            )
        remapped = sorted(set(range(256)) - set(_PRINTABLE))
        byte_to_char = {byte: chr(byte) for byte in _PRINTABLE} | {
            byte: chr(256 + n) for n, byte in enumerate(remapped)
        }
        char_to_byte = {char: byte for byte, char in byte_to_char.items()}
        ids = spec["model"]["vocab"]
        specials = {
            added["content"].encode(): added["id"] for added in spec["added_tokens"]
        }
        id_to_bytes = {id_: text for text, id_ in specials.items()}
        id_to_bytes |= {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in ids.items()
            if id_ not in id_to_bytes
        }
        tokens = [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)]
        pairs = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        ]
        return cls(
            Ragged(
                np.frombuffer(b"".join(tokens), np.uint8),
                sizes_to_offsets([*map(len, tokens)]),
            ),
            np.array([ids[byte_to_char[byte]] for byte in range(256)], np.int32),
            np.array(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
                np.int32,
            ).reshape(-1, 3),
            specials,
        )

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(self.merges.tolist())
        }

    @cached_property
    def _pairs(self) -> pd.Index:
        return pd.Index(
            self.merges[:, 0].astype(np.int64) * len(self.tokens) + self.merges[:, 1]
        )

    def merge(self, piece: bytes) -> list[int]:
        """Encode one piece as token ids by applying the lowest-rank merge, leftmost first, until none applies."""
        ids = [*self.byte_ids[list(piece)].tolist(), None]
        rules = self._rules
        next_pos = [*range(1, len(ids) + 1)]
        prev_pos = [*range(-1, len(piece))]
        heap = [
            (rule, pos)
            for pos in range(len(piece) - 1)
            if (rule := rules.get((ids[pos], ids[pos + 1])))
        ]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            if rules.get((ids[pos], ids[next_pos[pos]])) is not rule:
                continue
            ids[pos], ids[next_pos[pos]] = rule[1], None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and (rule := rules.get((ids[left], ids[next_pos[left]]))):
                    heapq.heappush(heap, (rule, left))
        return [id_ for id_ in ids if id_ is not None]

    def merge_all(self, pieces: Ragged) -> Ragged:
        """Vectorized ``merge`` for many short, non-empty pieces. Each iteration applies one merge per piece."""
        ids = self.byte_ids[pieces.values]
        sizes = pieces.sizes
        rows = np.arange(len(pieces))
        ranks = self._ranks(ids, np.roll(ids, -1))
        finished = [Ragged(ids[:0], sizes_to_offsets(sizes[:0]))]
        finished_rows = [rows[:0]]
        while len(rows):
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_rank, pos = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), offsets[:-1]),
                1 << 32,
            )
            active = min_rank != _NO_MERGE
            keep_mask = np.repeat(active, sizes)
            finished.append(Ragged(ids[~keep_mask], sizes_to_offsets(sizes[~active])))
            finished_rows.append(rows[~active])

            pos = pos[active]
            ids[pos] = self.merges[min_rank[active], 2]
            ranks[pos - 1] = self._ranks(ids[pos - 1], ids[pos])
            ranks[pos] = self._ranks(ids[pos], ids.take(pos + 2, mode="clip"))
            keep_mask[pos + 1] = False
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            sizes = sizes[active] - 1
            rows = rows[active]
        return Ragged.stack(finished).take(np.argsort(np.concatenate(finished_rows)))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            left.astype(np.int64) * len(self.tokens) + right
        )
        return np.where(ranks < 0, _NO_MERGE, ranks)


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            added[option]
            for added in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (model.get("type"), pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not any(unsupported_options)
