"""A character-level BiLSTM-CRF with backpropagation, implemented in NumPy.

Inputs are symbol ids of shape (position, window). Both directions are computed in one matrix product
per step. Gates use hard sigmoid and cells use softsign, which cost a fifth as much as ``tanh`` on a CPU
and make it practical to run on every character of a corpus. Tag 0 means "outside any span".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BiLstmNetwork:
    """BiLSTM-CRF. ``recurrent`` maps (hidden, embedding, 1) to the input, forget, output and candidate rows."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def initial(
        cls,
        n_symbols: int,
        n_tags: int,
        rng: np.random.Generator,
        hidden: int = 8,
        width: int = 7,
    ) -> BiLstmNetwork:
        recurrent = rng.normal(0, 0.25, (2, 4, hidden, hidden + width + 1))
        # Initialise gates well within their linear range, and vary the forget bias to cover several timescales.
        recurrent[:, :3] *= 0.15
        recurrent[:, :3, :, -1] = 0.5
        recurrent[:, 1, :, -1] = np.linspace(0.5, 0.9, hidden)
        parameters = (
            rng.normal(0, 0.7, (n_symbols, width)),
            recurrent.reshape(2, 4 * hidden, -1),
            rng.normal(0, 0.5, (2, n_tags, hidden)),
            np.zeros((n_tags, 1)),
            2 * np.eye(n_tags),
        )
        return cls(*(param.astype(np.float32) for param in parameters))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.recurrent,
            self.output,
            self.bias,
            self.transitions,
        ]

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return scores of shape (position, tag, window). ``cache`` collects activations for backpropagation."""
        (length, n_windows), (_, n_tags, hidden) = symbols.shape, self.output.shape
        inputs = np.zeros((2, self.recurrent.shape[2], n_windows), self.output.dtype)
        inputs[:, -1] = 1
        state = inputs[:, :hidden]
        cell = np.zeros_like(inputs[:, :hidden])
        scores = np.empty((length, 2, n_tags, n_windows), inputs.dtype)
        for step, step_symbols in enumerate(_stack_directions(symbols)):
            inputs[:, hidden:-1] = self.embedding.take(step_symbols, axis=0).transpose(
                0, 2, 1
            )
            preactivations = (self.recurrent @ inputs).reshape(2, 4, hidden, n_windows)
            gates = preactivations[:, :3].clip(0, 1)
            candidate = _softsign(preactivations[:, 3])
            prev_cell, cell = cell, gates[:, 1] * cell
            cell += gates[:, 0] * candidate
            cell_activation = _softsign(cell)
            if cache is not None:
                cache.append(
                    (inputs.copy(), gates, candidate, prev_cell, cell_activation)
                )
            np.multiply(gates[:, 2], cell_activation, out=state)
            np.matmul(self.output, state, out=scores[step])
        return scores[:, 0] + scores[::-1, 1] + self.bias

    def best_tags(self, emissions: np.ndarray) -> np.ndarray:
        """Return the Viterbi path of each window as an array of shape (position, window)."""
        tags = np.zeros(emissions[:, 0].shape, np.int8)
        # Skip decoding windows where tag 0 wins at every position by a margin that transitions can't offset.
        margins = emissions[:, 0] - emissions[:, 1:].max(axis=1)
        needs_decoding = margins.min(axis=0) <= 2 * (
            self.transitions.max() - self.transitions[0, 0]
        )
        if needs_decoding.any():
            tags[:, needs_decoding] = self._viterbi(emissions[:, :, needs_decoding])
        return tags

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the negative log-likelihood of ``tags`` and its gradients with respect to ``parameters``."""
        cache, hidden = [], self.output.shape[2]
        loss, d_emissions, d_transitions = self._crf_gradients(
            self.emissions(symbols, cache), tags
        )
        d_embedding, d_recurrent, d_output = map(np.zeros_like, self.parameters[:3])
        d_state, d_cell, d_embedded = 0, 0, []
        for step_cache, d_scores in zip(
            reversed(cache), _stack_directions(d_emissions)[::-1]
        ):
            inputs, gates, candidate, prev_cell, cell_activation = step_cache
            d_output += d_scores @ (gates[:, 2] * cell_activation).mT
            d_state = d_state + self.output.mT @ d_scores
            d_cell = d_cell + d_state * gates[:, 2] * (1 - abs(cell_activation)) ** 2
            d_candidate = d_cell * gates[:, 0] * (1 - abs(candidate)) ** 2
            d_preactivations = np.stack(
                [
                    d_cell * candidate,
                    d_cell * prev_cell,
                    d_state * cell_activation,
                    d_candidate,
                ],
                axis=1,
            )
            d_preactivations[:, :3] *= (gates > 0) & (gates < 1)
            d_preactivations = d_preactivations.reshape(2, 4 * hidden, -1)
            d_recurrent += d_preactivations @ inputs.mT
            d_inputs = self.recurrent.mT @ d_preactivations
            d_state = d_inputs[:, :hidden]
            d_cell = d_cell * gates[:, 1]
            d_embedded.append(d_inputs[:, hidden:-1].mT)
        np.add.at(d_embedding, _stack_directions(symbols), np.array(d_embedded[::-1]))
        d_bias = d_emissions.sum(axis=(0, 2))[:, None]
        return loss, [d_embedding, d_recurrent, d_output, d_bias, d_transitions]

    def _crf_gradients(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the CRF loss and gradients (expected minus observed counts) using forward-backward."""
        max_scores = emissions.max(axis=1, keepdims=True)
        exp_emissions = np.exp(emissions - max_scores, dtype=np.float64)
        exp_transitions = np.exp(self.transitions, dtype=np.float64)
        forward = np.empty_like(exp_emissions)
        backward = np.ones_like(exp_emissions)
        scales = np.empty(max_scores.shape)
        for step in range(len(exp_emissions)):
            unnormalised = exp_emissions[step] * (
                exp_transitions.T @ forward[step - 1] if step else 1
            )
            scales[step] = unnormalised.sum(axis=0)
            forward[step] = unnormalised / scales[step]
        exp_emissions /= scales
        for step in reversed(range(1, len(exp_emissions))):
            backward[step - 1] = exp_transitions @ (
                exp_emissions[step] * backward[step]
            )

        observed = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
            np.float64
        )
        observed_transitions = (observed[:-1] @ observed[1:].mT).sum(axis=0)
        expected_transitions = exp_transitions * (
            forward[:-1] @ (exp_emissions * backward)[1:].mT
        ).sum(axis=0)
        path_score = (observed * emissions).sum() + (
            observed_transitions * self.transitions
        ).sum()
        loss = (np.log(scales) + max_scores).sum() - path_score
        return (
            loss,
            (forward * backward - observed).astype(emissions.dtype),
            expected_transitions - observed_transitions,
        )

    def _viterbi(self, emissions: np.ndarray) -> np.ndarray:
        best_scores = emissions.copy()
        for step in range(1, len(best_scores)):
            best_scores[step] += (
                best_scores[step - 1][:, None] + self.transitions[:, :, None]
            ).max(axis=0)
        path = [best_scores[-1].argmax(axis=0)]
        for scores in best_scores[-2::-1]:
            path.append((scores + self.transitions[:, path[-1]]).argmax(axis=0))
        return np.array(path[::-1])


def _stack_directions(sequence: np.ndarray) -> np.ndarray:
    """Stack a sequence with its reverse into an array of shape (step, direction, ...)."""
    return np.stack([sequence, sequence[::-1]], axis=1)


def _softsign(values: np.ndarray) -> np.ndarray:
    result = np.abs(values)
    result += 1
    return np.divide(values, result, out=result)
