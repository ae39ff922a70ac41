"""Scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989), vectorized across sequences."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from hirescope.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    lengths_to_starts,
)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Discrete HMM with start, transition (source by target state) and emission (state by symbol) probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence concatenated in ``symbols``."""
        symbols, sequence_ids, step_bounds = _to_time_major(symbols, lengths)
        scales = self._forward(self.emissions.take(symbols, axis=1), step_bounds)
        return np.bincount(sequence_ids, np.log10(scales), len(lengths))

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the expected start, transition and emission counts (Baum-Welch E-step), with one row per state."""
        symbols, _, step_bounds = _to_time_major(symbols, lengths)
        messages = self.emissions.take(symbols, axis=1)
        posteriors = messages.copy()
        messages /= self._forward(posteriors, step_bounds)

        transition_sums = np.zeros_like(self.transitions)
        for (begin, _), (next_begin, next_end) in reversed(list(pairwise(step_bounds))):
            active = slice(begin, begin + next_end - next_begin)
            next_messages = messages[:, next_begin:next_end]
            transition_sums += posteriors[:, active] @ next_messages.T
            beta = self.transitions @ next_messages
            posteriors[:, active] *= beta
            messages[:, active] *= beta

        emission_counts = [
            np.bincount(symbols, weights, self.emissions.shape[1])
            for weights in posteriors
        ]
        return np.column_stack(
            [
                posteriors[:, : step_bounds[0][1]].sum(axis=1),
                transition_sums * self.transitions,
                emission_counts,
            ]
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Build the maximum likelihood model from positive counts in the layout returned by ``expected_counts``."""
        start, transitions, emissions = np.split(counts, [1, 1 + len(counts)], axis=1)
        return cls(
            start[:, 0] / start.sum(),
            *(
                rows / rows.sum(axis=1, keepdims=True)
                for rows in (transitions, emissions)
            )
        )

    def _forward(
        self, probs: np.ndarray, step_bounds: list[tuple[int, int]]
    ) -> np.ndarray:
        """Overwrite the emission probabilities in ``probs`` with scaled forward probabilities.

        Returns the scaling factors: the probability of each symbol given the preceding symbols.
        """
        scales = np.empty(probs.shape[1])
        prior = self.start[:, None]
        transitions_t = self.transitions.T
        for begin, end in step_bounds:
            alpha = probs[:, begin:end]
            alpha *= prior[:, : end - begin]
            alpha /= np.add.reduce(alpha, axis=0, out=scales[begin:end])
            prior = transitions_t @ alpha
        return scales


def _to_time_major(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Return the symbols in time-major order, the sequence ID of each, and the slice bounds of each time step.

    Each step is sorted by descending sequence length, so sequences still active at the next step form a prefix.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    sequence_ids = longest_first[
        concat_ranges(np.zeros_like(active_counts), active_counts)
    ]
    reordered = symbols[
        lengths_to_starts(lengths)[sequence_ids] + lengths_to_segment_ids(active_counts)
    ].astype(np.intp)
    return (
        reordered,
        sequence_ids,
        list(pairwise(lengths_to_offsets(active_counts).tolist())),
    )
