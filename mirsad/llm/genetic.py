"""Grouping genetic algorithm for bin packing: evolves a single island for one epoch.

Based on Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (Journal of Heuristics, 1996). A packing
is an array that maps each item to its bin index. The genetic operators treat whole bins as genes.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_INJECTED_BINS = 6
_EMPTIED_BINS = 3
_ORDER_NOISE = 0.02


class Island:
    """Evolves a population of packings of the same items. ``lengths`` must be sorted in descending order."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths.astype(np.int32)
        self.capacity = capacity
        self.random = rng

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths).astype(np.int32)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared bin loads. Lower is better.

        The tie-breaker favors uneven loads because nearly empty bins are easier to eliminate.
        """
        loads = self._fills(packing).astype(np.int64)
        return len(loads), -int(loads @ loads)

    def _best_fit(self, order: np.ndarray) -> np.ndarray:
        packing = np.empty(len(order), np.int32)
        open_bins: list[tuple[int, int]] = []
        for item, length in zip(order.tolist(), self.lengths[order].tolist()):
            index = bisect_left(open_bins, (length, 0))
            free_space, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, len(open_bins))
            )
            packing[item] = bin_id
            insort(open_bins, (free_space - length, bin_id))
        return packing

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population by running best fit on increasingly noisy item orders.

        The first packing is plain best-fit decreasing, so the final result is never worse than that baseline.
        """
        noise_stds = _ORDER_NOISE * self.capacity * np.arange(population_size)
        return [
            self._best_fit(
                np.argsort(-self.random.normal(self.lengths, std), kind="stable")
            )
            for std in noise_stds
        ]

    def _settle(self, packing: np.ndarray, displaced: np.ndarray) -> np.ndarray:
        """Reinsert the displaced items using best fit, longest first.

        An item that fits in no bin evicts a shorter item if that frees enough space, and otherwise opens a new bin.
        """
        lengths = self.lengths
        unassigned_bin = packing.max() + 1
        packing[displaced] = unassigned_bin
        free_space = np.zeros(unassigned_bin + 1 + len(displaced), np.int32)
        loads = self._fills(packing)[:unassigned_bin]
        free_space[:unassigned_bin] = np.where(loads > 0, self.capacity - loads, 0)
        last_bin_id = unassigned_bin
        pending = displaced.tolist()
        while pending:
            item = heapq.heappop(pending)
            # Negative remainders wrap around when viewed as unsigned, so bins without enough space rank last.
            bin_id = (free_space - lengths[item]).view(np.uint32).argmin()
            if free_space[bin_id] < lengths[item]:
                gains = lengths[item] - lengths
                space_after_swap = np.where(gains > 0, free_space[packing] - gains, -1)
                evicted = space_after_swap.view(np.uint32).argmin()
                if space_after_swap[evicted] >= 0:
                    bin_id, packing[evicted] = packing[evicted], unassigned_bin
                    free_space[bin_id] += lengths[evicted]
                    heapq.heappush(pending, int(evicted))
                else:
                    bin_id = last_bin_id = last_bin_id + 1
                    free_space[bin_id] = self.capacity
            packing[item] = bin_id
            free_space[bin_id] -= lengths[item]
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _extreme_bins(self, scores: np.ndarray, count: int) -> np.ndarray:
        """Return a mask of up to ``count`` high-scoring bins, chosen by tournament selection."""
        candidates = self.random.integers(len(scores), size=(count, 4))
        selected = np.zeros(len(scores), bool)
        selected[candidates[np.arange(count), scores[candidates].argmax(axis=1)]] = True
        return selected

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting well-filled donor bins and removing the recipient bins that overlap them.

        As a mutation, also remove the recipient's emptiest bin and a few underfilled ones. Displaced items are
        then reinserted.
        """
        injected_items = self._extreme_bins(self._fills(donor), _INJECTED_BINS)[donor]
        loads = self._fills(recipient)
        removed_bins = self._extreme_bins(-loads, _EMPTIED_BINS)
        removed_bins[loads.argmin()] = removed_bins[recipient[injected_items]] = True
        child = np.where(injected_items, donor + len(loads), recipient)
        return self._settle(
            child, np.flatnonzero(removed_bins[recipient] & ~injected_items)
        )

    def evolve(
        self, population: Sequence[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Generate offspring and return the top ``population_size`` packings with distinct costs, best first."""
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_offspring):
            ranked = sorted(packings_by_cost)[:population_size]
            rank_a, rank_b, donor_rank = self.random.integers(len(ranked), size=3)
            child = self.crossover(
                packings_by_cost[ranked[min(rank_a, rank_b)]],
                packings_by_cost[ranked[donor_rank]],
            )
            packings_by_cost = {cost: packings_by_cost[cost] for cost in ranked} | {
                self.cost(child): child
            }
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]
