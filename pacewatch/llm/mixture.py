"""Deficit round-robin scheduling over token queues, with random access into the output stream.

Based on Shreedhar and Varghese (SIGCOMM 1995). Each window is one round. In its turn, a queue is
credited its share of the remaining capacity, emits as many whole tokens as its credit allows, and
carries the remainder over to the next window as its deficit. The last queue gets all remaining
capacity, so every window is filled exactly. Credit uses integer arithmetic to avoid rounding drift.

Credit is additive: two rounds give the same totals and deficits as one round with their combined
capacity. A task can therefore compute the deficits carried over from all earlier windows by
simulating one large round, without waiting for the tasks that fill those windows. For the same
reason, computing the cumulative totals for many windows can be vectorized.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_ROUNDS_PER_BATCH = 4_096


class _Phase(NamedTuple):
    """A range of the stream with a fixed set of active queues. Empty queues have weight 0."""

    begin: int
    sent_before: list[int]
    weights: list[int]
    weights_from: list[int]

    def play(
        self, capacity: int | np.ndarray, deficits: list[int]
    ) -> tuple[list, list]:
        """Simulate one round over the first ``len(deficits)`` queues for each ``capacity``.

        Returns each queue's emitted token count and updated deficit.
        """
        emitted, new_deficits = [], []
        for deficit, weight, token_cost in zip(
            deficits, self.weights, self.weights_from
        ):
            credit = deficit + capacity * weight
            n_tokens = credit // (token_cost or 1)
            emitted.append(n_tokens)
            new_deficits.append(credit - n_tokens * token_cost)
            capacity = capacity - n_tokens
        return emitted, new_deficits

    def room_for(self, queue: int, n_tokens: int) -> int:
        """Return the minimum capacity needed for ``queue`` to emit ``n_tokens`` tokens."""
        capacity = -(-n_tokens * self.weights_from[queue] // self.weights[queue])
        for prev_queue in reversed(range(queue)):
            capacity = (capacity - 1) * self.weights_from[
                prev_queue
            ] // self.weights_from[prev_queue + 1] + 1
        return capacity


class Mixture:
    """Map tokens from queues of known ``sizes`` to positions in a stream of fixed-size windows.

    ``weights`` must be positive integers. When a queue is exhausted, its share is redistributed
    among the others, and their deficits (each less than one token) are reset to zero.
    """

    def __init__(self, sizes: Sequence[int], weights: Sequence[int], window: int):
        self.window = window
        self._phases: list[_Phase] = []
        emitted = [0] * len(sizes)
        while remaining := {
            q: size - emitted[q] for q, size in enumerate(sizes) if size > emitted[q]
        }:
            active_weights = [
                weight if queue in remaining else 0
                for queue, weight in enumerate(weights)
            ]
            phase = _Phase(
                sum(emitted),
                emitted,
                active_weights,
                list(accumulate(active_weights[::-1]))[::-1],
            )
            self._phases.append(phase)
            phase_length = min(
                phase.room_for(queue, n_tokens) for queue, n_tokens in remaining.items()
            )
            emitted = [
                a + b
                for a, b in zip(emitted, phase.play(phase_length, [0] * len(sizes))[0])
            ]
        self._ends = [phase.begin for phase in self._phases[1:]] + [sum(sizes)]

    def pieces(self, queue: int, start: int, count: int) -> np.ndarray:
        """Split ``count`` tokens at queue offset ``start`` into (stream position, length) pairs."""
        chunks = [np.empty((0, 2), np.int64)]
        stop = start + count
        while start < stop:
            positions, queue_offsets = self._turns(queue, start, stop)
            boundaries = queue_offsets.clip(start, stop)
            lengths = np.diff(boundaries)
            chunks.append(
                np.column_stack(
                    [positions + (boundaries - queue_offsets)[:-1], lengths]
                )[lengths > 0]
            )
            start = int(boundaries[-1])
        return np.concatenate(chunks)

    def _turns(
        self, queue: int, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a batch of the queue's turns in one phase, from token ``start`` towards ``stop``.

        Returns each turn's stream position, and the queue offsets before each turn and after the
        last one.
        """
        phase_index = (
            bisect_right(self._phases, start, key=lambda p: p.sent_before[queue]) - 1
        )
        phase = self._phases[phase_index]
        phase_end = self._ends[phase_index]
        base_offset = phase.sent_before[queue]
        start_window = (
            phase.begin + phase.room_for(queue, start - base_offset + 1) - 1
        ) // self.window
        stop_window = -(
            -min(phase.begin + phase.room_for(queue, stop - base_offset), phase_end)
            // self.window
        )
        windows = np.arange(
            start_window, min(stop_window, start_window + _ROUNDS_PER_BATCH) + 1
        )
        boundaries = (windows * self.window).clip(phase.begin, phase_end)

        skipped, deficits = phase.play(
            int(boundaries[0]) - phase.begin, [0] * (queue + 1)
        )
        capacities = boundaries - boundaries[0]
        # Credit can overflow int64 on a very large corpus, so fall back to Python integers.
        if (int(capacities[-1]) + 1) * phase.weights_from[0] >= 2**63:
            capacities = capacities.astype(object)
        totals = np.array(phase.play(capacities, deficits)[0], np.int64)
        positions = boundaries[:-1] + np.diff(totals[:queue].sum(axis=0))
        return positions, base_offset + skipped[queue] + totals[queue]
