"""Run a deterministic transducer over a long input, vectorized across chunks.

A chunk's state map gives its end state for each possible start state. Map composition is
associative, so a parallel prefix scan (Hillis and Steele, 1986) finds every chunk's actual start
state in a logarithmic number of steps (Mytkowicz, Musuvathi and Schulte, 2014).

A tokenizer has too many states to enumerate, so the maps are sparse. Each is seeded with a
speculative start state and extended until it covers every end state of the previous map.
"""

from __future__ import annotations

from typing import Protocol

import numpy as np

START = 0

CHUNK_SYMBOLS = 256
SPECULATION_SYMBOLS = 16

# A transducer can only free memory between scans, so this caps table growth on noisy input.
CHUNKS_PER_SCAN = 4_352

# Each state map entry has one integer key: chunk index * _STRIDE + start state.
_STRIDE = 1 << 32


class Transducer(Protocol):
    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and output (below 65,536) for each (state, symbol) pair."""

    def compact(self, state: int) -> int:
        """Free memory if needed, which may reassign state IDs. Return the new ID of ``state``."""


def transduce(transducer: Transducer, symbols: np.ndarray) -> np.ndarray:
    """Run ``transducer`` over ``symbols`` from ``START`` and return each transition's output."""
    outputs = np.empty(len(symbols), np.uint16)
    state = START
    batch_size = CHUNK_SYMBOLS * CHUNKS_PER_SCAN
    for offset in range(0, len(symbols), batch_size):
        batch = symbols[offset : offset + batch_size]
        chunks = np.pad(batch, (0, -len(batch) % CHUNK_SYMBOLS)).reshape(
            -1, CHUNK_SYMBOLS
        )
        state, batch_outputs = _scan_chunks(
            transducer, np.ascontiguousarray(chunks.T), transducer.compact(state)
        )
        outputs[offset : offset + batch_size] = batch_outputs.T.ravel()[: len(batch)]
    return outputs


def _scan_chunks(
    transducer: Transducer, chunks: np.ndarray, initial_state: int
) -> tuple[int, np.ndarray]:
    """Return the final state and all outputs for consecutive chunks, stored one per column."""
    n_chunks = chunks.shape[1]
    suffixes = chunks[-SPECULATION_SYMBOLS:, :-1]
    predicted_starts = np.append(
        initial_state,
        _run_transducer(transducer, suffixes, np.full(n_chunks - 1, START))[0],
    )
    end_states, outputs = _run_transducer(transducer, chunks, predicted_starts)

    entries, end_states = _complete_state_maps(
        transducer, chunks, np.arange(n_chunks) * _STRIDE + predicted_starts, end_states
    )
    entry_indices = _compose_prefixes(entries, end_states, initial_state, n_chunks)
    start_states = entries[entry_indices] % _STRIDE
    if len(mispredicted := np.flatnonzero(start_states != predicted_starts)):
        outputs[:, mispredicted] = _run_transducer(
            transducer, chunks[:, mispredicted], start_states[mispredicted]
        )[1]
    return int(end_states[entry_indices[-1]]), outputs


def _run_transducer(
    transducer: Transducer, chunks: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    outputs = np.empty(chunks.shape, np.uint16)
    for position, symbols in enumerate(chunks):
        states, outputs[position] = transducer.step(states, symbols)
    return states, outputs


def _successor_entries(entries: np.ndarray, end_states: np.ndarray) -> np.ndarray:
    """For each entry, return the entry of the next chunk that starts in its end state."""
    return (entries // _STRIDE + 1) * _STRIDE + end_states


def _complete_state_maps(
    transducer: Transducer,
    chunks: np.ndarray,
    entries: np.ndarray,
    end_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Add entries until each has a successor. Return the sorted entries and their end states.

    In typical text, a mispredicted state converges within a word. In a long run of one character it
    never does, so each iteration tries its new states on twice as many subsequent chunks.
    """
    entry_limit = chunks.shape[1] * _STRIDE
    window_size = 1
    while True:
        missing = np.setdiff1d(_successor_entries(entries, end_states), entries)
        new_entries = np.add.outer(missing, np.arange(window_size) * _STRIDE)
        new_entries = np.setdiff1d(new_entries[new_entries < entry_limit], entries)
        if not len(new_entries):
            order = np.argsort(entries)
            return entries[order], end_states[order]
        for batch in np.array_split(
            new_entries, len(new_entries) // CHUNKS_PER_SCAN + 1
        ):
            end_states = np.append(
                end_states,
                _run_transducer(
                    transducer, chunks[:, batch // _STRIDE], batch % _STRIDE
                )[0],
            )
        entries = np.append(entries, new_entries)
        window_size = min(2 * window_size, max(1, CHUNKS_PER_SCAN // len(missing)))


def _compose_prefixes(
    entries: np.ndarray, end_states: np.ndarray, initial_state: int, n: int
) -> np.ndarray:
    """Return the index of the entry used by each of ``n`` chunks, starting from ``initial_state``.

    Uses pointer jumping: ``jump_table`` holds the composed maps of the next 1, 2, 4, ... chunks.
    """
    jump_table = np.minimum(
        entries.searchsorted(_successor_entries(entries, end_states)), len(entries) - 1
    )
    entry_indices = entries.searchsorted([initial_state])
    while len(entry_indices) < n:
        entry_indices = np.append(entry_indices, jump_table[entry_indices])
        jump_table = jump_table[jump_table]
    return entry_indices[:n]
