"""A transducer that counts the tokens in each piece (pre-token) after BPE merges.

A state is the pending byte string whose tokenization may still change. Reading a byte finalizes the
tokens common to all possible continuations, and the transition outputs their count. BPE needs only
finite lookahead (Berglund and van der Merwe, 2023), so the state space is finite. It is still too
large to enumerate, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np

from playcast.llm.tokens.scan import START

# An input symbol is a byte value, with this flag added for the last byte of a piece.
END_OF_PIECE = 256

# The tables are reset when they exceed this many states. Each state takes about 300 bytes.
MAX_STATES = 600_000
ENCODING_CACHE_SIZE = 1 << 16

_COUNT_BITS = 9


class BpeTokenCounter:
    """A transducer from bytes to token counts, given ``merges`` in priority order.

    Few of a state's 256 transitions are ever used, so they are stored in rows of 16. A byte's high
    nibble selects one of the state's rows, and its low nibble a cell with the next state and count.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._no_merge = len(merges)
        tokens = [left + right for left, right in merges]
        self._unfinished = {
            token[:end] for token in tokens for end in range(1, len(token))
        }
        self._token_ends = lru_cache(ENCODING_CACHE_SIZE)(self._encode)
        self._reset()

    @property
    def n_states(self) -> int:
        return len(self._pending)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = states << 8 | symbols & 255
        cells = self._look_up(keys)
        if len(missing := np.flatnonzero(cells == 0)):
            self._compile(np.unique(keys[missing]))
            cells[missing] = self._look_up(keys[missing])
        states = cells >> _COUNT_BITS
        is_piece_end = symbols >= END_OF_PIECE
        counts = (cells & (1 << _COUNT_BITS) - 1) + self._n_pending.take(
            states
        ) * is_piece_end
        return np.where(is_piece_end, START, states), counts

    def compact(self, state: int) -> int:
        if self.n_states <= MAX_STATES:
            return state
        pending = self._pending[state]
        self._reset()
        return self._state_of(pending, self._token_ends(pending).bit_count())

    def _reset(self) -> None:
        self._pending, self._numbers = [b""], {b"": START}
        self._n_pending = np.zeros(1, np.uint16)
        # Row 0 stays empty. Compiled cells are nonzero: each has a count or a non-START state.
        self._rows, self._cells, self._n_rows = (
            np.zeros(16, np.int32),
            np.zeros(16, np.uint32),
            1,
        )

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        return self._cells.take(self._rows.take(keys >> 4) << 4 | keys & 15).astype(
            np.intp
        )

    def _compile(self, keys: np.ndarray) -> None:
        cells = [self._transition(*divmod(key, 256)) for key in keys.tolist()]
        unallocated_slots = np.unique(keys[self._rows[keys >> 4] == 0] >> 4)
        self._rows[unallocated_slots] = self._n_rows + np.arange(len(unallocated_slots))
        self._n_rows += len(unallocated_slots)
        self._cells = _ensure_capacity(self._cells, 16 * self._n_rows)
        self._cells[self._rows[keys >> 4] << 4 | keys & 15] = cells

    def _transition(self, state: int, byte: int) -> int:
        """Return the packed next state and token count for reading ``byte`` in ``state``.

        For any continuation, the piece's tokenization starts with that of either the whole buffer
        or the prefix before an incomplete token. Tokens common to all of these are finalized.
        """
        buffer = self._pending[state] + byte.to_bytes()
        finalized_ends = token_ends = self._token_ends(buffer)
        for split_idx in range(len(buffer)):
            if finalized_ends and buffer[split_idx:] in self._unfinished:
                finalized_ends &= self._token_ends(buffer[:split_idx])
        count = finalized_ends.bit_count()
        next_state = self._state_of(
            buffer[finalized_ends.bit_length() :], token_ends.bit_count() - count
        )
        if count >> _COUNT_BITS:
            raise ValueError(
                "The merges need more lookahead than a transition can count"
            )
        return next_state << _COUNT_BITS | count

    def _state_of(self, pending: bytes, n_tokens: int) -> int:
        state_id = self._numbers.setdefault(pending, len(self._pending))
        if state_id == len(self._pending):
            self._pending.append(pending)
            if state_id == len(self._n_pending):
                self._n_pending = _ensure_capacity(self._n_pending, state_id + 1)
                self._rows = _ensure_capacity(self._rows, 16 * len(self._n_pending))
            self._n_pending[state_id] = n_tokens
        return state_id

    def _encode(self, piece: bytes) -> int:
        """Return a bitmask of the bytes that end a token. Merges apply by rank, leftmost first."""
        get_rank = self._ranks.get
        no_merge = self._no_merge
        parts = [byte.to_bytes() for byte in piece]
        ranks = [get_rank(pair, no_merge) for pair in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) < no_merge:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((parts[i - 1], parts[i]), no_merge)
            if i < len(ranks):
                ranks[i] = get_rank((parts[i], parts[i + 1]), no_merge)
        token_ends = 0
        for part in reversed(parts):
            token_ends = (token_ends << 1 | 1) << len(part) - 1
        return token_ends


def _ensure_capacity(table: np.ndarray, size: int) -> np.ndarray:
    if size <= len(table):
        return table
    resized = np.zeros(max(size, len(table) * 3 // 2), table.dtype)
    resized[: len(table)] = table
    return resized
