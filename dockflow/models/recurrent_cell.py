"""Forward and backward passes of a small gated recurrent network, run per shard in a Spark task.

The cell is the minimal gated unit (Zhou et al., 2016). It consumes a sequence of input vectors, and
a linear head maps the final hidden state to the logarithms of several scaling factors. All weights
are stored in one flat vector so that Spark can average them.
"""

from dataclasses import dataclass

import numpy as np

_MAX_LOG_FACTOR = 8.0

# The loss is the absolute error, smoothed within about this distance of zero.
SMOOTHING = 0.1


@dataclass(frozen=True)
class RecurrentNetwork:
    """A stateless network defined by its layer sizes. Weights are passed to its methods."""

    inputs: int
    hidden: int
    outputs: int

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return small random gate weights and a zero head, so that all initial factors are 1."""
        fan_in = self.inputs + self.hidden + 1
        gates = np.random.default_rng(seed).normal(
            0, fan_in**-0.5, 2 * fan_in * self.hidden
        )
        return np.concatenate([gates, np.zeros((self.hidden + 1) * self.outputs)])

    def factors(self, weights: np.ndarray, sequences: np.ndarray) -> np.ndarray:
        """Predict the scaling factors for sequences of shape (samples, steps, inputs)."""
        return self._forward(weights, sequences)[0]

    def gradient(
        self,
        weights: np.ndarray,
        sequences: np.ndarray,
        counts: np.ndarray,
        base_forecast: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the mean loss of ``factors * base_forecast`` vs. ``counts``."""
        w_gate, w_candidate, w_output = self._unpack(weights)
        gradient = np.zeros_like(weights)
        d_w_gate, d_w_candidate, d_w_output = self._unpack(gradient)
        factors, head_input, activations = self._forward(weights, sequences)

        predictions = factors * base_forecast
        residual = predictions - counts
        d_log_factors = (
            residual / np.hypot(residual, SMOOTHING) * predictions / len(sequences)
        )
        d_w_output += head_input.T @ d_log_factors
        d_state = d_log_factors @ w_output[: self.hidden].T
        for prev_state, gate_input, gate, candidate_input, candidate in reversed(
            activations
        ):
            d_candidate_preact = d_state * gate * (1 - candidate**2)
            d_gated_state = d_candidate_preact @ w_candidate[: self.hidden].T
            d_gate_preact = (
                (d_state * (candidate - prev_state) + d_gated_state * prev_state)
                * gate
                * (1 - gate)
            )
            d_w_candidate += candidate_input.T @ d_candidate_preact
            d_w_gate += gate_input.T @ d_gate_preact
            d_state = d_state * (1 - gate) + d_gated_state * gate
            d_state += d_gate_preact @ w_gate[: self.hidden].T
        return gradient

    def _forward(self, weights: np.ndarray, sequences: np.ndarray) -> tuple:
        w_gate, w_candidate, w_output = self._unpack(weights)
        state = np.zeros((len(sequences), self.hidden))
        ones = np.ones((len(sequences), 1))
        activations = []
        for step_input in sequences.swapaxes(0, 1):
            gate_input = np.hstack([state, step_input, ones])
            gate = (1 + np.tanh(gate_input @ w_gate / 2)) / 2
            candidate_input = np.hstack([gate * state, step_input, ones])
            candidate = np.tanh(candidate_input @ w_candidate)
            activations.append((state, gate_input, gate, candidate_input, candidate))
            state = state + gate * (candidate - state)
        head_input = np.hstack([state, ones])
        return (
            np.exp((head_input @ w_output).clip(max=_MAX_LOG_FACTOR)),
            head_input,
            activations,
        )

    def _unpack(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gate_size = (self.inputs + self.hidden + 1) * self.hidden
        w_gate, w_candidate, w_output = np.split(weights, [gate_size, 2 * gate_size])
        return (
            w_gate.reshape(-1, self.hidden),
            w_candidate.reshape(-1, self.hidden),
            w_output.reshape(-1, self.outputs),
        )
