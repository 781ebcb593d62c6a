"""Deficit round-robin scheduling over token queues, resumable from any round.

In each round, a queue's deficit grows by its quantum, which is its target share of one window. The queue emits
as many whole tokens as the deficit covers and carries the remainder over. When a queue is exhausted, its quantum
is redistributed among the others. Quanta therefore change at most once per queue, so the deficits at the start of
any round can be derived from a short list of phases, and tasks processing different rounds match a sequential run.
"""

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Fixed-point scale for quanta and deficits, which keeps all arithmetic exact.
CREDIT_PER_TOKEN = 1 << 16


class _Phase(NamedTuple):
    """A span of rounds with constant ``quanta``, starting at ``first_round`` with cumulative ``credit`` per queue."""

    first_round: int
    credit: np.ndarray
    quanta: np.ndarray


class Grants(NamedTuple):
    """Token ranges in output order, each mapping ``queue_start`` in a ``queue`` to ``position`` in the output."""

    queue: np.ndarray
    queue_start: np.ndarray
    position: np.ndarray
    length: np.ndarray


def allocate_quanta(
    weights: np.ndarray, totals: np.ndarray, is_active: np.ndarray, window: int
) -> np.ndarray:
    """Divide a window among the active queues. Zero-weight queues are served only once all others are exhausted."""
    shares = (
        weights * is_active
        if (weights * is_active).any()
        else totals * is_active.astype(np.float64)
    )
    quanta = np.maximum(
        np.floor(shares / shares.sum() * window * CREDIT_PER_TOKEN), shares > 0
    ).astype(np.int64)
    quanta[quanta.argmax()] += window * CREDIT_PER_TOKEN - quanta.sum()
    return quanta


class RoundRobin:
    """Deficit round-robin schedule for queues with the given token ``totals`` and target ``weights``."""

    def __init__(self, totals: np.ndarray, weights: np.ndarray, window: int):
        self.totals = totals
        self.rounds = 0
        self._phases: list[_Phase] = []
        credit = np.zeros_like(totals)
        while (is_active := credit < totals * CREDIT_PER_TOKEN).any():
            quanta = allocate_quanta(weights, totals, is_active, window)
            self._phases.append(_Phase(self.rounds, credit, quanta))
            is_served = quanta > 0
            phase_rounds = int(
                (
                    -(
                        (credit - totals * CREDIT_PER_TOKEN)[is_served]
                        // quanta[is_served]
                    )
                ).min()
            )
            credit = credit + phase_rounds * quanta
            self.rounds += phase_rounds

    def grants(self, first_round: int, end_round: int) -> Grants:
        """Return the token ranges emitted from ``first_round`` (inclusive) to ``end_round`` (exclusive)."""
        sent_before, lengths = (
            np.stack(column)
            for column in zip(*self._serve(first_round, end_round), strict=True)
        )
        rounds, queues = np.nonzero(lengths)
        lengths = lengths[rounds, queues]
        positions = sent_before[0].sum() + np.cumsum(lengths) - lengths
        return Grants(queues, sent_before[rounds, queues], positions, lengths)

    def round_of(self, queues: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Return the round that emits each token, given its queue and zero-based index in that queue."""
        first_rounds, credit, quanta = (
            np.stack(column) for column in zip(*self._phases, strict=True)
        )
        rounds = np.zeros_like(token_indices)
        for queue in np.unique(queues):
            required_credit = (token_indices[queues == queue] + 1) * CREDIT_PER_TOKEN
            phases = np.searchsorted(credit[:, queue], required_credit) - 1
            rounds_into_phase = (required_credit - credit[phases, queue] - 1) // quanta[
                phases, queue
            ]
            rounds[queues == queue] = first_rounds[phases] + rounds_into_phase
        return rounds

    def _serve(
        self, first_round: int, end_round: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the per-queue counts of tokens emitted before and during each round."""
        phase_starts = [phase.first_round for phase in self._phases]
        initial_phase = self._phases[bisect_right(phase_starts, first_round) - 1]
        sent, deficits = np.divmod(
            initial_phase.credit
            + (first_round - initial_phase.first_round) * initial_phase.quanta,
            CREDIT_PER_TOKEN,
        )
        sent = np.minimum(sent, self.totals)
        for round_idx in range(first_round, min(end_round, self.rounds)):
            deficits += self._phases[bisect_right(phase_starts, round_idx) - 1].quanta
            granted = np.minimum(deficits // CREDIT_PER_TOKEN, self.totals - sent)
            yield sent, granted
            deficits -= granted * CREDIT_PER_TOKEN
            sent = sent + granted
