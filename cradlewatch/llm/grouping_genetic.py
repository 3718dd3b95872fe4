"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a bin, so crossover transfers whole bins rather than individual items.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 12
_MAX_REMOVED_BINS = 8
_MAX_SWAP_ITEMS = 40


class Packing(NamedTuple):
    """``bins`` holds each item's bin id and ``loads`` each bin's total length. No bin is empty."""

    bins: np.ndarray
    loads: np.ndarray

    @property
    def cost(self) -> tuple[int, int]:
        """Prefer fewer bins, then more uneven loads, as a nearly empty bin is easier to remove."""
        return len(self.loads), -int(self.loads @ self.loads)


class Island:
    """Evolves packings of items with the given ``lengths``. Deterministic for a given seed."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]):
        self.lengths, self.capacity = lengths, capacity
        self.random = np.random.default_rng(seed)

    def packing(self, bins: np.ndarray) -> Packing:
        loads = np.bincount(bins, self.lengths).astype(np.int64)
        return Packing((np.cumsum(loads > 0) - 1)[bins], loads[loads > 0])

    def founder(self, disorder: float) -> Packing:
        """Pack by best-fit decreasing, with up to ``disorder`` relative noise in the sort keys."""
        return self._best_fit(np.full(len(self.lengths), _UNASSIGNED), disorder)

    def evolve(
        self, population: list[Packing], size: int, max_offspring: int
    ) -> list[Packing]:
        """Evolve and return the ``size`` best packings, sorted by cost.

        Stops after ``max_offspring`` offspring, or once the bin count reaches its lower bound.
        """
        min_bins = -(-int(self.lengths.sum()) // self.capacity)
        by_cost = {packing.cost: packing for packing in population}
        for _ in range(max_offspring):
            costs = sorted(by_cost)[:size]
            if costs[0][0] == min_bins:
                break
            by_cost = {cost: by_cost[cost] for cost in costs}
            first, second, donor = self.random.integers(len(costs), size=3)
            child = self.offspring(
                by_cost[costs[min(first, second)]], by_cost[costs[donor]]
            )
            by_cost[child.cost] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def offspring(self, receiver: Packing, donor: Packing) -> Packing:
        """Inject donor bins, remove receiver bins with duplicates, and reinsert displaced items.

        As a mutation, also remove the least loaded bin and a few others with spare capacity.
        """
        is_injected = np.isin(donor.bins, self._well_filled(donor, receiver))
        underfilled = np.flatnonzero(receiver.loads < self.capacity)
        mutated = self._some(underfilled, _MAX_REMOVED_BINS)
        removed = np.concatenate(
            [receiver.bins[is_injected], mutated, [receiver.loads.argmin()]]
        )
        bins = np.where(np.isin(receiver.bins, removed), _UNASSIGNED, receiver.bins)
        _, new_bins = np.unique(donor.bins[is_injected], return_inverse=True)
        bins[is_injected] = len(receiver.loads) + new_bins
        self._top_up(bins)
        return self._best_fit(bins, disorder=self.random.choice([0.0, 0.3]))

    def _top_up(self, bins: np.ndarray) -> None:
        """Swap an assigned item for one or two unassigned items where that fills its bin better."""
        assigned = np.flatnonzero(bins != _UNASSIGNED)
        unassigned = np.flatnonzero(bins == _UNASSIGNED)
        sampled = self.random.permutation(unassigned)[:_MAX_SWAP_ITEMS]
        pairs = sampled[np.column_stack(np.triu_indices(len(sampled)))]
        sizes = self.lengths[pairs].sum(axis=1) // (1 + (pairs[:, 0] == pairs[:, 1]))
        pairs = pairs[np.argsort(sizes, kind="stable")]
        sizes = np.append(0, np.sort(sizes))
        available = self._room(bins)[bins[assigned]] + self.lengths[assigned]
        best = np.searchsorted(sizes, available, side="right") - 1
        improving = np.flatnonzero(sizes[best] > self.lengths[assigned])
        swap_order = improving[
            np.argsort((available - sizes[best])[improving], kind="stable")
        ]
        changed_bins = set()
        for idx in swap_order[: 2 * _MAX_SWAP_ITEMS]:
            bin_id = bins[assigned[idx]]
            pair = pairs[best[idx] - 1]
            if bin_id not in changed_bins and (bins[pair] == _UNASSIGNED).all():
                bins[pair], bins[assigned[idx]] = bin_id, _UNASSIGNED
                changed_bins.add(bin_id)

    def _room(self, bins: np.ndarray) -> np.ndarray:
        assigned = bins != _UNASSIGNED
        return self.capacity - np.bincount(
            bins[assigned], self.lengths[assigned]
        ).astype(np.int64)

    def _well_filled(self, donor: Packing, receiver: Packing) -> np.ndarray:
        """Sample donor bins of at least median load that are fuller than an item's receiver bin."""
        loads = donor.loads[donor.bins]
        is_better = (loads > receiver.loads[receiver.bins]) & (
            loads >= np.median(donor.loads)
        )
        return self._some(np.unique(donor.bins[is_better]), _MAX_INJECTED_BINS)

    def _some(self, bins: np.ndarray, max_count: int) -> np.ndarray:
        return self.random.permutation(bins)[: self.random.integers(1, max_count + 1)]

    def _best_fit(self, bins: np.ndarray, disorder: float) -> Packing:
        """Assign the remaining items by best-fit decreasing; ``disorder`` perturbs their order."""
        unassigned = np.flatnonzero(bins == _UNASSIGNED)
        free = self._room(bins)
        usable = np.flatnonzero((free > 0) & (free < self.capacity))
        open_bins = sorted(zip(free[usable].tolist(), usable.tolist(), strict=True))
        n_bins = len(free)
        sort_keys = self.lengths[unassigned] * (
            1 + disorder * self.random.random(len(unassigned))
        )
        unassigned = unassigned[np.argsort(-sort_keys, kind="stable")]
        assignments = []
        for length in self.lengths[unassigned].tolist():
            idx = bisect_left(open_bins, (length, 0))
            slack, bin_id = (
                open_bins.pop(idx) if idx < len(open_bins) else (self.capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            assignments.append(bin_id)
            if slack > length:
                insort(open_bins, (slack - length, bin_id))
        bins[unassigned] = assignments
        return self.packing(bins)
