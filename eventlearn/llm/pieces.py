"""Pre-tokenization for byte-level BPE: a finite-state transducer splits text into independently encoded pieces.

A piece is an English contraction, a run of letters, digits or other symbols with an optional leading space, or a run of
whitespace. Each byte defines a state-to-state transition map. All compositions of these maps are precomputed, so a
prefix scan finds the state before every byte of a block in a logarithmic number of vectorized steps.
"""

import re
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from eventlearn.llm.ragged import Ragged, concat_ranges

# Byte classes. The first four cover the letters in the contractions 's 't 'm 'd, 're 've and 'll.
_KINDS = (
    _STMD,
    _RV,
    _E,
    _L,
    _LETTER,
    _DIGIT,
    _APOSTROPHE,
    _SIGN,
    _SPACE,
    _WHITE,
    _TRAILING,
) = range(11)
_NAMED_KINDS = {
    "stmd": _STMD,
    "rv": _RV,
    "e": _E,
    "l": _L,
    "'": _APOSTROPHE,
    " ": _SPACE,
}

# States are named after the contents of the current piece. Whitespace runs are named after their last character.
_STATES = range(11)
(
    _NOTHING,
    _LETTERS,
    _DIGITS,
    _SIGNS,
    _ONE_SPACE,
    _ONE_WHITE,
    _SPACES,
    _WHITES,
    _QUOTE,
    _QUOTE_RV,
    _QUOTE_L,
) = _STATES

# Transition output flags: a piece starts at the current character, or at the previous one.
_HERE, _BEFORE = 1, 2


def _transition(state: int, kind: int, is_text_start: bool) -> tuple[int, int]:
    if kind == _TRAILING:
        return state, 0
    is_whitespace = kind in (_SPACE, _WHITE)
    run_state = (
        _LETTERS
        if kind <= _LETTER
        else _DIGITS if kind == _DIGIT else None if is_whitespace else _SIGNS
    )
    start_state = {_APOSTROPHE: _QUOTE, _SPACE: _ONE_SPACE, _WHITE: _ONE_WHITE}.get(
        kind, run_state
    )
    if state in (_QUOTE_RV, _QUOTE_L):
        if not is_text_start and (state, kind) in ((_QUOTE_RV, _E), (_QUOTE_L, _L)):
            return _NOTHING, 0
        next_state, flags = _transition(_LETTERS, kind, is_text_start)
        return next_state, flags | _BEFORE
    if is_text_start:
        return start_state, _HERE
    if state == _QUOTE:
        contraction_states = {_STMD: _NOTHING, _RV: _QUOTE_RV, _L: _QUOTE_L}
        return (
            (contraction_states[kind], 0)
            if kind in contraction_states
            else _transition(_SIGNS, kind, False)
        )
    if state in (_ONE_SPACE, _ONE_WHITE, _SPACES, _WHITES):
        if is_whitespace:
            return _SPACES if kind == _SPACE else _WHITES, 0
        split_flag = _BEFORE if state in (_SPACES, _WHITES) else 0
        return (
            (run_state, split_flag)
            if state in (_ONE_SPACE, _SPACES)
            else (start_state, split_flag | _HERE)
        )
    return (state, 0) if state == run_state else (start_state, _HERE)


def prefix_scan(
    items: np.ndarray, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the inclusive prefix scan of an associative operation, with linear work and logarithmic depth."""
    if len(items) < 2:
        return items
    scanned = items.copy()
    scanned[1::2] = prefix_scan(combine(items[:-1:2], items[1::2]), combine)
    scanned[2::2] = combine(scanned[1:-1:2], items[2::2])
    return scanned


@dataclass(frozen=True)
class Pieces:
    """Text ``i`` consists of rows ``of_text[i]:of_text[i + 1]`` of ``spans``. ``special`` indexes special tokens."""

    spans: Ragged
    of_text: np.ndarray
    special: np.ndarray


class PreTokenizer:
    """Compiled transducer. Each special token is one piece, and the text on either side is split independently."""

    def __init__(self, special_tokens: Collection[bytes]):
        self._specials = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        # Whitespace after a visible character always starts a piece, unless a special token can span it.
        self._sure_start = re.compile(
            b"(?!)" if re.search(rb"\s", b"".join(special_tokens)) else rb"(?<=[!-~])\s"
        )
        self._kind_of = {
            ord(char): kind for chars, kind in _NAMED_KINDS.items() for char in chars
        }
        self._byte_kinds = np.array(
            [self._kind(codepoint) for codepoint in range(128)] + [_TRAILING] * 128,
            np.uint8,
        )

        transitions = [
            [_transition(state, kind, is_start) for state in _STATES]
            for is_start in (False, True)
            for kind in _KINDS
        ]
        self._emitted = np.array(transitions, np.uint8)[:, :, 1]
        symbol_maps = [
            tuple(next_state for next_state, _ in row) for row in transitions
        ]
        maps = list(dict.fromkeys(symbol_maps))
        for first in maps:
            maps.extend(
                sorted(
                    {_compose_transitions(first, second) for second in symbol_maps}
                    - set(maps)
                )
            )
        map_ids = {state_map: i for i, state_map in enumerate(maps)}
        self._map_of = np.array(
            [map_ids[state_map] for state_map in symbol_maps], np.uint16
        )
        self._composed = np.array(
            [
                [map_ids[_compose_transitions(first, second)] for second in maps]
                for first in maps
            ],
            np.uint16,
        )
        self._state_after = np.array(
            [state_map[_NOTHING] for state_map in maps], np.uint8
        )

    def parts(self, texts: Ragged, chunk_size: int) -> Iterator[Ragged]:
        """Split a block with very long texts at piece boundaries into chunks that can be tokenized independently.

        Every chunk has one row per text. The row is empty if the text lies outside the chunk.
        """
        bounds, end = [0], len(texts.values)
        while end - bounds[-1] > 2 * chunk_size and (
            match := self._sure_start.search(texts.values, bounds[-1] + chunk_size)
        ):
            bounds.append(match.start())
        return (
            Ragged(texts.values[a:b], texts.offsets.clip(a, b) - a)
            for a, b in pairwise([*bounds, end])
        )

    def special_spans(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of the special tokens in the block."""
        data = texts.values.tobytes()
        offsets = texts.offsets.tolist() if self._specials.search(data) else []
        spans = [
            match.span()
            for bounds in pairwise(offsets)
            for match in self._specials.finditer(data, *bounds)
        ]
        return tuple(np.array(spans, np.int64).reshape(-1, 2).T)

    def split(self, texts: Ragged) -> Pieces:
        special_starts, special_ends = self.special_spans(texts)
        symbols = np.append(self._kinds(texts.values), np.uint8(_SIGN))
        symbols[np.concatenate([texts.offsets, special_starts, special_ends])] += len(
            _KINDS
        )

        n_maps = len(self._composed)
        maps = prefix_scan(
            self._map_of.take(symbols),
            lambda left, right: self._composed.take(left * n_maps + right),
        )
        flags = self._emitted.take(
            symbols * len(_STATES) + np.roll(self._state_after.take(maps), 1)
        )

        is_start = (flags & _HERE).view(bool)
        prev_char_idx = np.flatnonzero(flags >= _BEFORE) - 1
        while (is_continuation := symbols[prev_char_idx] == _TRAILING).any():
            prev_char_idx -= is_continuation
        is_start[prev_char_idx] = True
        is_start[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        offsets = np.flatnonzero(is_start)
        text_offsets = np.searchsorted(offsets, texts.offsets)
        special_idx = np.searchsorted(offsets, special_starts)
        return Pieces(Ragged(texts.values, offsets), text_offsets, special_idx)

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        kinds = self._byte_kinds.take(data)
        non_ascii = data[data >= 0x80].tobytes().decode().encode("utf-32-le")
        codepoints, inverse = np.unique(
            np.frombuffer(non_ascii, "<u4"), return_inverse=True
        )
        kinds[data >= 0xC0] = np.array(
            [self._kind(codepoint) for codepoint in codepoints.tolist()], np.uint8
        )[inverse]
        return kinds

    def _kind(self, codepoint: int) -> int:
        """Classify a code point by probing the ``tokenizers`` library, to stay consistent with its Unicode version."""
        if codepoint not in self._kind_of:
            split = ByteLevel(add_prefix_space=False).pre_tokenize_str
            probes = {"a": _LETTER, "1": _DIGIT, "!": _SIGN}
            self._kind_of[codepoint] = next(
                (
                    probes[char]
                    for char in probes
                    if len(split(char + chr(codepoint))) == 1
                ),
                _WHITE,
            )
        return self._kind_of[codepoint]


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
