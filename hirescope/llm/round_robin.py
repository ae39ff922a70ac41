"""Closed-form deficit round-robin scheduling over token queues.

In each round, every queue receives its quantum of credit and sends as many whole packets as that credit allows. The
remainder (the deficit) carries over to the next round. After r rounds a queue has sent ``floor(r * quantum / packet)``
packets, so each task can compute its initial deficits without waiting for earlier tasks.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hirescope.llm.batches import lengths_to_segment_ids, concat_ranges, find_run_starts

# Fixed-point scale for credit, which keeps all arithmetic exact up to 10^14 tokens per queue.
CREDITS_PER_TOKEN = 2**16


class TokenRuns(NamedTuple):
    """Runs of tokens that are contiguous in both the source document and the output."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    position: np.ndarray


class DeficitRoundRobin:
    """Scheduler that divides each round of ``window`` tokens among queues of ``sizes`` tokens by their ``shares``."""

    def __init__(
        self, sizes: Sequence[int], shares: Sequence[float], window: int, packet: int
    ):
        self.window, self.packet = window, packet
        self.sizes = np.array(sizes, np.int64)
        self.quanta = np.maximum(
            np.rint(np.array(shares) * window * CREDITS_PER_TOKEN).astype(np.int64), 1
        )
        self._packet_cost = packet * CREDITS_PER_TOKEN
        self._last_rounds = self._round_of(
            np.arange(len(sizes)), (self.sizes - 1) // packet
        )

    def place(
        self, queues: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> TokenRuns:
        """Compute output positions for documents of ``lengths`` tokens that start at ``offsets`` in their ``queues``.

        Runs never cross a window boundary. They are ordered by document, then by offset within the document.
        """
        documents, packets = _find_overlapping_cells(offsets, lengths, self.packet)
        rounds = self._round_of(queues[documents], packets)
        turn_indices = find_run_starts(documents, rounds)
        documents = documents[turn_indices]
        rounds = rounds[turn_indices]
        turn_offsets = np.maximum(
            packets[turn_indices] * self.packet, offsets[documents]
        )
        positions = turn_offsets + self._sent_by_others(queues[documents], rounds)

        # Merge consecutive turns into one run when no other queue sends between them.
        run_indices = find_run_starts(documents, positions - turn_offsets)
        documents, positions, starts = (
            documents[run_indices],
            positions[run_indices],
            (turn_offsets - offsets[documents])[run_indices],
        )
        next_starts = np.roll(starts, -1)
        run_lengths = (
            np.where(next_starts > 0, next_starts, lengths[documents]) - starts
        )

        run_ids, windows = _find_overlapping_cells(positions, run_lengths, self.window)
        output_starts = np.maximum(positions[run_ids], windows * self.window)
        output_ends = np.minimum(
            (positions + run_lengths)[run_ids], (windows + 1) * self.window
        )
        return TokenRuns(
            documents[run_ids],
            starts[run_ids] + output_starts - positions[run_ids],
            output_ends - output_starts,
            output_starts,
        )

    def _round_of(self, queues: np.ndarray, packets: np.ndarray) -> np.ndarray:
        """Return the first round (1-based) in which each queue has enough credit to send the given packet."""
        return -(-(packets + 1) * self._packet_cost // self.quanta[queues])

    def _sent_by_others(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens sent by all other queues before each queue's turn in the given round."""
        total = np.zeros(len(queues), np.int64)
        for other_queue, (size, quantum, last_round) in enumerate(
            zip(self.sizes, self.quanta, self._last_rounds)
        ):
            rounds_served = np.minimum(rounds - (other_queue > queues), last_round) * (
                other_queue != queues
            )
            total += np.minimum(
                rounds_served * quantum // self._packet_cost * self.packet, size
            )
        return total


def _find_overlapping_cells(
    starts: np.ndarray, lengths: np.ndarray, cell_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of interval and cell indices, one entry per fixed-size cell that an interval overlaps."""
    first_cells = starts // cell_size
    counts = (starts + lengths - 1) // cell_size - first_cells + 1
    return lengths_to_segment_ids(counts), concat_ranges(first_cells, counts)
