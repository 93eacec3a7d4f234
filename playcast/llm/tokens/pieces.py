r"""A transducer that splits text into the pieces (pre-tokens) within which BPE merges apply.

It is the deterministic equivalent of the byte-level pre-tokenizer regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Where the regex looks ahead or backtracks, the transducer emits the boundary one character late.
"""

from __future__ import annotations

import sys
from enum import IntEnum

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from playcast.llm.tokens.scan import transduce

Kind = IntEnum(
    "Kind", "END SPACE BLANK DIGIT SYMBOL APOSTROPHE LETTER STMD RV E L", start=0
)
State = IntEnum(
    "State", "START SPACE BLANK DIGITS SYMBOLS LETTERS APOSTROPHE RV L", start=0
)

# Literal characters in the regex. BLANK covers all other whitespace; END marks the end of a text.
NAMED_KINDS = {
    " ": Kind.SPACE,
    "'": Kind.APOSTROPHE,
    **dict.fromkeys("stmd", Kind.STMD),
    **dict.fromkeys("rv", Kind.RV),
    "e": Kind.E,
    "l": Kind.L,
}

# Output flags: a piece starts at the current character, or at the previous one.
CUT_HERE, CUT_BEFORE = 1, 2

_UNSEEN = 255
_INITIAL_STATE_BY_KIND = {
    Kind.END: State.START,
    Kind.SPACE: State.SPACE,
    Kind.BLANK: State.BLANK,
    Kind.DIGIT: State.DIGITS,
    Kind.SYMBOL: State.SYMBOLS,
    Kind.APOSTROPHE: State.APOSTROPHE,
}
_CONTRACTIONS = {
    (State.APOSTROPHE, Kind.STMD): State.START,
    (State.APOSTROPHE, Kind.RV): State.RV,
    (State.APOSTROPHE, Kind.L): State.L,
    (State.RV, Kind.E): State.START,
    (State.L, Kind.L): State.START,
}


class PreTokenizer:
    """A transducer from character classes (``Kind``) to piece boundaries."""

    def __init__(self) -> None:
        transitions = np.array(
            [_transition(state, kind) for state in State for kind in Kind], np.uint8
        )
        self._targets, self._cuts = np.ascontiguousarray(transitions.T)
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = (states * len(Kind) + symbols).astype(np.intp)
        return self._targets.take(indices), self._cuts.take(indices)

    def compact(self, state: int) -> int:
        return state

    def piece_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of bytes that start a piece, for UTF-8 texts delimited by ``offsets``."""
        data = np.insert(data, offsets[1:], 0)
        is_end = np.zeros(len(data), bool)
        is_end[offsets[1:] + np.arange(len(offsets) - 1)] = True
        is_char_start = data & 0xC0 != 0x80

        kinds = self._kinds_of(
            np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        )
        kinds[is_end[is_char_start]] = Kind.END
        boundary_flags = transduce(self, kinds)
        is_boundary = boundary_flags & CUT_HERE > 0
        is_boundary[:-1] |= boundary_flags[1:] & CUT_BEFORE > 0

        is_piece_start = np.zeros(len(data), bool)
        is_piece_start[is_char_start] = is_boundary
        return is_piece_start[~is_end]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        kinds = self._kinds[code_points]
        unseen = np.unique(code_points[kinds == _UNSEEN]).tolist()
        self._kinds[unseen] = [
            _classify_character(chr(code_point)) for code_point in unseen
        ]
        return self._kinds[code_points] if unseen else kinds


def _transition(state: State, kind: Kind) -> tuple[State, int]:
    if (state, kind) in _CONTRACTIONS:
        return _CONTRACTIONS[state, kind], 0
    if state in (State.RV, State.L):
        # The contraction did not match, so the letter after the apostrophe starts a new word.
        next_state, boundary_flags = _transition(State.LETTERS, kind)
        return next_state, boundary_flags | CUT_BEFORE

    initial_state = _INITIAL_STATE_BY_KIND.get(kind, State.LETTERS)
    continuation_state = (
        State.SYMBOLS if initial_state == State.APOSTROPHE else initial_state
    )
    if state in (State.SPACE, State.BLANK):
        if kind in (Kind.END, Kind.SPACE, Kind.BLANK):
            return initial_state, 0
        # Split off the last whitespace character. If it is a space, it prefixes the next piece.
        return (
            (continuation_state, CUT_BEFORE)
            if state == State.SPACE
            else (initial_state, CUT_BEFORE | CUT_HERE)
        )
    if continuation_state == (State.SYMBOLS if state == State.APOSTROPHE else state):
        return continuation_state, 0
    return initial_state, CUT_HERE


def _classify_character(character: str) -> Kind:
    """Classify a character using ``tokenizers``, since categories vary by Unicode version."""
    if character in NAMED_KINDS:
        return NAMED_KINDS[character]
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for example, kind in (("a", Kind.LETTER), ("1", Kind.DIGIT), ("!", Kind.SYMBOL)):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return kind
    return Kind.BLANK
