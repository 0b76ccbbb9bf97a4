"""Forward-backward and Baum-Welch steps for a hidden Markov model, vectorized over a batch of sequences."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from lapsewise.llm import arrays


class PackedSequences:
    """Non-empty, variable-length sequences packed in time-major order: all first symbols, then all second, and so on.

    Each time step is sorted by descending sequence length, so the sequences still active always form a prefix.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        step_offsets = arrays.lengths_to_offsets(arrays.count_active_sequences(lengths))
        self.offsets = offsets
        self.steps = list(pairwise(step_offsets.tolist()))
        self.places = step_offsets[arrays.concat_ranges(0, lengths)] + np.repeat(
            length_ranks, lengths
        )
        self.symbols = np.empty(len(symbols), np.intp)
        self.symbols[self.places] = symbols


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM with nonzero probabilities ``start[state]``, ``transition[state, next]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize from randomly perturbed symbol frequencies. Sticky transitions help states specialize quickly."""
        emission = frequencies[:, None] * np.random.default_rng(seed).lognormal(
            0, 1, (len(frequencies), num_states)
        )
        return cls(
            np.full(num_states, 1 / num_states),
            0.95 * np.eye(num_states) + 0.05 / num_states,
            emission / emission.sum(axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the M-step on the output of :meth:`expected_counts`, smoothing emissions towards ``frequencies``."""
        num_states = counts.shape[1]
        transition_probs = counts[: 1 + num_states] + 0.5
        transition_probs /= transition_probs.sum(axis=1, keepdims=True)
        emission = (
            counts[1 + num_states :] + 0.5 * frequencies[:, None] / frequencies.mean()
        )
        return cls(
            transition_probs[0], transition_probs[1:], emission / emission.sum(axis=0)
        )

    def log10_likelihoods(self, sequences: PackedSequences) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        _, scales = self._forward(sequences, np.float64)
        return arrays.sums(np.log10(scales)[sequences.places], sequences.offsets)

    def expected_counts(self, sequences: PackedSequences) -> np.ndarray:
        """Run the E-step and return the start (one row), transition and emission counts, stacked in that order."""
        state_probs, _ = self._forward(sequences, np.float32)
        transition = self.transition.astype(np.float32)
        transition_t = transition.T.copy()
        transition_weights = np.zeros_like(self.transition)
        # The backward pass converts filtered state probabilities into smoothed posteriors in place.
        for (start, stop), (prev_start, _) in pairwise(reversed(sequences.steps)):
            prev_probs = state_probs[prev_start : prev_start + stop - start]
            posterior_ratio = state_probs[start:stop] / prev_probs.dot(transition)
            transition_weights += prev_probs.T.dot(posterior_ratio)
            prev_probs *= posterior_ratio.dot(transition_t)
        start_counts = state_probs[slice(*sequences.steps[0])].sum(
            axis=0, dtype=np.float64
        )
        emission_counts = [
            np.bincount(sequences.symbols, probs, len(self.emission))
            for probs in state_probs.T
        ]
        return np.vstack(
            [
                start_counts,
                transition_weights * self.transition,
                np.column_stack(emission_counts),
            ]
        )

    def _forward(
        self, sequences: PackedSequences, dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the scaled forward pass. Return filtered state probabilities and conditional symbol probabilities."""
        state_probs = self.emission.astype(dtype).take(sequences.symbols, axis=0)
        scales = np.empty(len(state_probs), dtype)
        transition = self.transition.astype(dtype)
        predicted = self.start.astype(dtype)[None]
        ones = np.ones_like(transition)
        for start, stop in sequences.steps:
            step_probs = state_probs[start:stop]
            step_probs *= predicted[: stop - start]
            totals = step_probs.dot(ones)
            step_probs /= totals
            scales[start:stop] = totals[:, 0]
            predicted = step_probs.dot(transition)
        return state_probs, scales
