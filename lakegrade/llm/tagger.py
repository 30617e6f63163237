"""A character-level bidirectional LSTM-CRF (Huang, Xu and Yu, 2015), implemented in NumPy.

The model tags batches of character windows. Arrays are laid out as (position, ..., window), so each recurrent step is
a few operations vectorised across windows. Tags use BIO encoding: 0 is outside any span, and entity type `k` has begin
tag `2k + 1` and inside tag `2k + 2`. Scores are relative to tag 0.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_NUM_SYMBOLS = 128
_NON_ASCII_SYMBOL = 127
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
_FORBIDDEN_SCORE = -1e4


def to_symbols(text: str) -> np.ndarray:
    """Encode text as one symbol per code point. All digits map to one symbol, and non-ASCII characters to another."""
    code_points = np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), _NON_ASCII_SYMBOL
    ).astype(np.uint8)
    return np.frombuffer(code_points.tobytes().translate(_DIGITS_AS_ZERO), np.uint8)


class Tagger(NamedTuple):
    """Model weights. For each direction, `gates` maps (state, embedding, 1) to input, forget, output and candidate."""

    embedding: np.ndarray
    gates: np.ndarray
    emission: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_entity_types: int,
        hidden_dim: int,
        embed_dim: int,
        rng: np.random.Generator,
    ) -> Tagger:
        """Initialise random weights. Letters get similar embeddings, as do non-letters, to help with rare symbols."""
        embedding = rng.normal(0, 0.7, (embed_dim, _NUM_SYMBOLS)) + rng.normal(
            0, 0.5, (embed_dim, 1)
        )
        letters = [*string.ascii_letters.encode(), _NON_ASCII_SYMBOL]
        embedding[:, letters] = 0.3 * embedding[:, letters] + rng.normal(
            0, 1, (embed_dim, 1)
        )
        gates = rng.normal(
            0,
            0.6 / np.sqrt(hidden_dim + embed_dim),
            (2, 4 * hidden_dim, hidden_dim + embed_dim + 1),
        )
        gates[:, hidden_dim : 2 * hidden_dim, -1] = 0.8
        num_tags = 2 * num_entity_types + 1
        emission = rng.normal(0, 0.3, (num_tags - 1, 2 * hidden_dim))
        weights = (
            embedding,
            gates,
            emission,
            np.full((num_tags - 1, 1), -1.0),
            np.zeros((num_tags, num_tags)),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence for each window, using the Viterbi algorithm."""
        scores = self._emissions(self._states(symbols))
        transitions = self._allowed_transitions()
        for previous, current in zip(scores, scores[1:]):
            current += (previous[:, None] + transitions[:, :, None]).max(axis=0)
        # Backtrack only the windows whose best path scores higher than the path with no spans.
        tags = np.zeros(symbols.shape, np.int8)
        span_windows = np.flatnonzero(scores[-1].max(axis=0) > 0)
        next_transition = 0.0
        for position in reversed(range(len(scores) if len(span_windows) else 0)):
            tags[position, span_windows] = best = (
                scores[position][:, span_windows] + next_transition
            ).argmax(axis=0)
            next_transition = transitions[:, best]
        return tags

    def loss_and_gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Tagger]:
        """Return the negative log-likelihood of the true `tags`, summed over the windows, and its gradient."""
        cache: list[tuple[np.ndarray, ...]] = []
        states = self._states(symbols, cache)
        loss, d_emissions, d_transitions = _crf_loss_and_gradients(
            self._emissions(states), self._allowed_transitions(), tags
        )
        d_emissions = d_emissions[:, 1:].astype(states.dtype)
        d_gates, d_inputs = self._back_through_time(
            self.emission.T @ d_emissions, cache
        )
        d_embedding = [
            np.bincount(symbols.ravel(), row.ravel(), _NUM_SYMBOLS)
            for row in d_inputs.swapaxes(0, 1)
        ]
        d_emission_weights = np.tensordot(d_emissions, states, ([0, 2], [0, 2]))
        d_bias = d_emissions.sum(axis=(0, 2))[:, None]
        return loss, Tagger(
            np.array(d_embedding), d_gates, d_emission_weights, d_bias, d_transitions
        )

    def _allowed_transitions(self) -> np.ndarray:
        from_tag, to_tag = np.indices(self.transitions.shape)
        is_forbidden = (
            (to_tag > 0)
            & (to_tag % 2 == 0)
            & (from_tag != to_tag)
            & (from_tag != to_tag - 1)
        )
        return np.where(
            is_forbidden, _FORBIDDEN_SCORE, self.transitions - self.transitions[0, 0]
        )

    def _emissions(self, states: np.ndarray) -> np.ndarray:
        scores = np.pad(self.emission, ((1, 0), (0, 0))) @ states
        scores[:, 1:] += self.bias
        return scores

    def _states(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return both directions' hidden states at each position. Gates use `(1 + tanh(x)) / 2`, or `sigmoid(2x)`."""
        (seq_len, batch_size), hidden_dim, dtype = (
            symbols.shape,
            self.gates.shape[1] // 4,
            self.gates.dtype,
        )
        embedded = (
            np.ascontiguousarray(self.embedding.T).take(symbols, axis=0).swapaxes(1, 2)
        )
        states = np.empty((seq_len, 2, hidden_dim, batch_size), dtype)
        inputs = np.zeros((2, self.gates.shape[2], batch_size), dtype)
        cell = np.zeros((2, hidden_dim, batch_size), dtype)
        inputs[:, -1] = 1
        for step in range(seq_len):
            inputs[0, hidden_dim:-1], inputs[1, hidden_dim:-1] = (
                embedded[step],
                embedded[~step],
            )
            gates = (self.gates @ inputs).reshape(2, 4, hidden_dim, batch_size)
            np.tanh(gates, out=gates)
            gates[:, :3] += 1
            gates[:, :3] *= 0.5
            prev_cell = cell
            cell = cell * gates[:, 1] + gates[:, 0] * gates[:, 3]
            tanh_cell = np.tanh(cell)
            if cache is not None:
                cache.append((inputs.copy(), gates, prev_cell, tanh_cell))
            states[step, 0], states[~step, 1] = np.multiply(
                gates[:, 2], tanh_cell, out=inputs[:, :hidden_dim]
            )
        return states.reshape(seq_len, 2 * hidden_dim, batch_size)

    def _back_through_time(
        self, d_states: np.ndarray, cache: list
    ) -> tuple[np.ndarray, np.ndarray]:
        inputs, gates, prev_cell, tanh_cell = map(np.array, zip(*cache))
        seq_len, _, hidden_dim, batch_size = tanh_cell.shape
        d_states = np.stack(
            [d_states[:, :hidden_dim], d_states[::-1, hidden_dim:]], axis=1
        )
        input_gate, forget_gate, output_gate, candidate = gates.transpose(2, 0, 1, 3, 4)
        d_preact = np.stack(
            [candidate, prev_cell, tanh_cell, input_gate * (1 - candidate**2)], axis=2
        )
        d_preact[:, :, :3] *= 2 * gates[:, :, :3] * (1 - gates[:, :, :3])
        d_state_d_cell = output_gate * (1 - tanh_cell**2)

        d_inputs = np.empty_like(inputs)
        d_next_state = 0.0
        d_cell = 0.0
        for step in reversed(range(seq_len)):
            d_hidden = d_states[step] + d_next_state
            d_cell = d_cell + d_hidden * d_state_d_cell[step]
            d_preact[step] *= np.stack([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_inputs[step] = self.gates.swapaxes(1, 2) @ d_preact[step].reshape(
                2, 4 * hidden_dim, batch_size
            )
            d_next_state = d_inputs[step, :, :hidden_dim]
            d_cell = d_cell * forget_gate[step]
        d_gates = (
            d_preact.reshape(seq_len, 2, 4 * hidden_dim, batch_size)
            @ inputs.swapaxes(2, 3)
        ).sum(axis=0)
        return d_gates, d_inputs[:, 0, hidden_dim:-1] + d_inputs[::-1, 1, hidden_dim:-1]


def train(
    tagger: Tagger,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    lr: float = 0.03,
) -> Tagger:
    """Run Adam for `num_steps` on (symbols, tags) batches, with gradient clipping and learning rate decay to 0."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in tagger] for _ in range(2)
    )
    tagger = Tagger(*(param.copy() for param in tagger))
    for step, (symbols, tags) in zip(range(1, num_steps + 1), batches):
        _, grads = tagger.loss_and_gradient(symbols, tags)
        norm = max(np.sqrt(sum((grad**2).sum() for grad in grads)), symbols.shape[1])
        step_size = (
            lr
            * min(1, 2 * (1 - step / (num_steps + 1)))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            tagger, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.01 * ((grad / norm) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return tagger


def _crf_loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple:
    """Compute the CRF loss and its gradients (expected minus observed counts) with the forward-backward algorithm."""
    emissions = emissions.astype(np.float64)
    exp_transitions = np.exp(transitions.astype(np.float64))
    emissions -= emissions.max(axis=1, keepdims=True)
    potentials = np.exp(emissions)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scale = np.empty_like(potentials[:, :1])
    for position, current in enumerate(forward):
        if position:
            current *= exp_transitions.T @ forward[position - 1]
        scale[position] = current.sum(axis=0)
        current /= scale[position]
    potentials /= scale
    for position in reversed(range(1, len(potentials))):
        backward[position - 1] = exp_transitions @ (
            potentials[position] * backward[position]
        )

    one_hot_tags = np.eye(len(exp_transitions))[tags].swapaxes(1, 2)
    observed_counts = np.tensordot(
        one_hot_tags[:-1], one_hot_tags[1:], ([0, 2], [0, 2])
    )
    expected_counts = exp_transitions * np.tensordot(
        forward[:-1], (potentials * backward)[1:], ([0, 2], [0, 2])
    )
    loss = (
        np.log(scale).sum()
        - (emissions * one_hot_tags).sum()
        - (transitions * observed_counts).sum()
    )
    return loss, forward * backward - one_hot_tags, expected_counts - observed_counts
