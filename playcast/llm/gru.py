"""A bidirectional GRU (Cho et al., 2014) that classifies every byte in a window.

A batch is a matrix of symbols with one window per column, so each time step is vectorized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Symbol used to right-pad a window after the end of its text.
PADDING = 256

UPDATE, RESET, CANDIDATE = range(3)

_MOMENT_DECAYS = (0.9, 0.99)
_MAX_GRADIENT_NORM = 1.0


class StepCache(NamedTuple):
    """Activations from one time step, cached for backpropagation."""

    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


class GruDirection(NamedTuple):
    """Weights for one direction of the GRU.

    Attributes:
        inputs: Input embeddings, with shape (gate, symbol, unit).
        recurrent: Hidden-to-hidden weights, with shape (gate, input unit, output unit).
        outputs: Projection from hidden state to logits, with shape (class, unit).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    @classmethod
    def random(
        cls, n_units: int, n_classes: int, rng: np.random.Generator
    ) -> GruDirection:
        inputs = rng.normal(0, 0.1, (3, PADDING + 1, n_units))
        # Bias the update gate to retain state. Padding saturates it, leaving the state unchanged.
        inputs[UPDATE] += np.linspace(0, 3, n_units)
        inputs[UPDATE, PADDING] = 1e4
        recurrent = rng.normal(0, 0.5 / np.sqrt(n_units), (3, n_units, n_units))
        outputs = rng.normal(0, 1 / np.sqrt(n_units), (n_classes, n_units))
        return cls(
            *(weights.astype(np.float32) for weights in (inputs, recurrent, outputs))
        )

    def steps(self, windows: np.ndarray) -> Iterator[StepCache]:
        state = np.zeros((windows.shape[1], self.inputs.shape[2]), self.inputs.dtype)
        for symbols in windows:
            gates = self.inputs.take(symbols, axis=1)
            hidden_proj = state @ self.recurrent
            gates[:CANDIDATE] += hidden_proj[:CANDIDATE]
            _sigmoid_in_place(gates[:CANDIDATE])
            update, reset, candidate = gates
            candidate += reset * hidden_proj[CANDIDATE]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= update
            state += candidate
            yield StepCache(
                prev_state, update, reset, hidden_proj[CANDIDATE], candidate, state
            )

    def backpropagate(
        self, windows: np.ndarray, steps: list[StepCache], d_logits: np.ndarray
    ) -> GruDirection:
        """Compute weight gradients from logit gradients of shape (position, class, window)."""
        d_recurrent = np.zeros_like(self.recurrent)
        d_outputs = np.zeros_like(self.outputs)
        d_all_gates = np.empty(
            (3, *windows.shape, self.inputs.shape[2]), self.inputs.dtype
        )
        d_state = np.zeros_like(steps[0].after)
        for t, step in reversed(list(enumerate(steps))):
            d_outputs += d_logits[t] @ step.after
            d_state += d_logits[t].T @ self.outputs
            d_candidate = d_state * (1 - step.update)
            d_gates = d_all_gates[:, t]
            d_gates[UPDATE] = d_candidate * step.update * (step.before - step.candidate)
            d_gates[CANDIDATE] = d_candidate * (1 - step.candidate**2)
            d_candidate_proj = d_gates[CANDIDATE] * step.reset
            d_gates[RESET] = d_candidate_proj * step.recalled * (1 - step.reset)
            d_hidden_proj = np.stack(
                [d_gates[UPDATE], d_gates[RESET], d_candidate_proj]
            )
            d_recurrent += step.before.T @ d_hidden_proj
            d_state = d_state * step.update + (d_hidden_proj @ self.recurrent.mT).sum(
                axis=0
            )

        n_units = self.inputs.shape[2]
        flat_idx = np.add.outer(
            windows.astype(np.intp) * n_units, np.arange(n_units)
        ).ravel()
        d_inputs = [
            np.bincount(flat_idx, d_gate.ravel(), self.inputs[0].size)
            for d_gate in d_all_gates
        ]
        return GruDirection(
            np.reshape(d_inputs, self.inputs.shape), d_recurrent, d_outputs
        )


@dataclass(frozen=True)
class BidirectionalGru:
    forward: GruDirection
    backward: GruDirection

    @classmethod
    def random(
        cls, n_units: int, n_classes: int, rng: np.random.Generator
    ) -> BidirectionalGru:
        return cls(*(GruDirection.random(n_units, n_classes, rng) for _ in range(2)))

    @classmethod
    def of(cls, weights: list[np.ndarray]) -> BidirectionalGru:
        """Build a network from a list of arrays ordered as in :attr:`weights`."""
        n_fields = len(GruDirection._fields)
        return cls(GruDirection(*weights[:n_fields]), GruDirection(*weights[n_fields:]))

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.forward, *self.backward]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, class, window), with 0 at padded positions."""
        fwd = self.forward.steps(windows)
        bwd = self.backward.steps(windows[::-1])
        return self._softmax(windows, fwd, bwd)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the mean cross-entropy gradient, using a window's label at each text position."""
        fwd = list(self.forward.steps(windows))
        bwd = list(self.backward.steps(windows[::-1]))
        d_logits = self._softmax(windows, iter(fwd), iter(bwd))
        is_text = windows != PADDING
        d_logits[:, labels, np.arange(len(labels))] -= is_text
        d_logits /= is_text.sum()
        return [
            *self.forward.backpropagate(windows, fwd, d_logits),
            *self.backward.backpropagate(windows[::-1], bwd, d_logits[::-1]),
        ]

    def train(
        self,
        batches: Iterator[tuple[np.ndarray, np.ndarray]],
        learning_rates: np.ndarray,
    ) -> None:
        """Run one Adam step (Kingma and Ba, 2015) per learning rate, each on the next batch."""
        beta1, beta2 = _MOMENT_DECAYS
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in self.weights
        ]
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            grads = self.gradient(*batch)
            norm = np.sqrt(sum(np.vdot(grad, grad) for grad in grads))
            for weights, grad, (exp_avg, exp_avg_sq) in zip(
                self.weights, grads, moments
            ):
                grad = grad * (_MAX_GRADIENT_NORM / max(norm, _MAX_GRADIENT_NORM))
                exp_avg += (1 - beta1) * (grad - exp_avg)
                exp_avg_sq += (1 - beta2) * (grad**2 - exp_avg_sq)
                denom = np.sqrt(exp_avg_sq / (1 - beta2**step)) + 1e-8
                weights -= lr / (1 - beta1**step) * exp_avg / denom

    def _softmax(
        self, windows: np.ndarray, fwd: Iterator[StepCache], bwd: Iterator[StepCache]
    ) -> np.ndarray:
        outputs = self.forward.outputs
        logits = np.empty((len(windows), len(outputs), windows.shape[1]), outputs.dtype)
        for step_logits, step in zip(logits, fwd):
            np.matmul(outputs, step.after.T, out=step_logits)
        for step_logits, symbols, step in zip(logits[::-1], windows[::-1], bwd):
            step_logits += self.backward.outputs @ step.after.T
            step_logits -= step_logits.max(axis=0)
            np.exp(step_logits, out=step_logits)
            step_logits *= (symbols != PADDING) / step_logits.sum(axis=0)
        return logits


def _sigmoid_in_place(values: np.ndarray) -> None:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
