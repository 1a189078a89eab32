"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), run on a single island.

A packing is an array mapping each item to its bin. Genes are whole bins rather than items, so a
child inherits its parents' well-filled bins intact.
"""

from bisect import bisect_left, insort

import numpy as np

from civiscope.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

UNASSIGNED = -1

_CROSSOVER_BINS = 16
_MUTATION_BINS = 4
_SWAPS_PER_REPAIR = 12
_ORDER_NOISE = 0.02


class Island:
    """Evolves a population of packings for the given item sizes. No size may exceed capacity."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self.random = rng
        self.fewest_possible = max(
            -(-self.sizes.sum() // capacity), (2 * sizes > capacity).sum()
        )

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus variants with perturbed order."""
        stddevs = [0.0] + [_ORDER_NOISE] * (count - 1)
        sort_keys = (
            self.sizes * self.random.normal(1, std, len(self.sizes)) for std in stddevs
        )
        empty = np.full(len(self.sizes), UNASSIGNED, np.int32)
        return [
            self._best_fit(empty.copy(), np.argsort(-key, stable=True))
            for key in sort_keys
        ]

    def evolve(
        self, packings: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the ``size`` fittest packings, best first.

        Stops early if the bin count reaches its lower bound.
        """
        population = dict(sorted({self.cost(p): p for p in packings}.items())[:size])
        for _ in range(generations):
            costs = sorted(population)
            if costs[0][0] <= self.fewest_possible:
                break
            base, donor = self.random.integers(len(costs), size=(2, 2)).min(axis=0)
            child = self.mutated(
                self.crossover(population[costs[base]], population[costs[donor]])
            )
            population.setdefault(self.cost(child), child)
            if len(population) > size:
                del population[max(population)]
        return [population[cost] for cost in sorted(population)]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared loads. Lower is better.

        Ties favour uneven loads, since the lightest bin is then easier to eliminate.
        """
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, base: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting well-filled ``donor`` bins that improve on ``base``.

        Base bins that would hold duplicate items are removed and their other items reinserted.
        """
        donor_loads = self._fills(donor)
        is_improvement = (
            np.bincount(donor, donor_loads[donor] > self._fills(base)[base]) > 0
        )
        scores = is_improvement * (donor_loads + self.random.random(len(donor_loads)))
        injected = np.argpartition(-scores, min(_CROSSOVER_BINS, len(scores) - 1))[
            :_CROSSOVER_BINS
        ]
        is_injected = np.isin(donor, injected, kind="table")
        child = np.where(
            np.isin(base, base[is_injected], kind="table"), UNASSIGNED, base
        )
        child[is_injected] = donor[is_injected] + base.max() + 1
        return self._repaired(child)

    def mutated(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few random bins, weighted by unused capacity, and reinsert their items."""
        slack = self.capacity - self._fills(packing) + 0.01
        removed_bins = self.random.choice(
            len(slack), _MUTATION_BINS, p=slack / slack.sum()
        )
        return self._repaired(
            np.where(np.isin(packing, removed_bins), UNASSIGNED, packing)
        )

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def _repaired(self, packing: np.ndarray) -> np.ndarray:
        """Swap unassigned items with slightly smaller packed items, then best-fit the rest."""
        slack = np.append(self.capacity - self._fills(packing), 0)
        unassigned = self.random.permutation(np.flatnonzero(packing == UNASSIGNED))
        movable = np.flatnonzero(slack[packing] > 0)
        bins = packing[movable].astype(np.intp)
        sizes = self.sizes[movable]
        for i, item in enumerate(
            unassigned[:_SWAPS_PER_REPAIR] if len(movable) else ()
        ):
            gains = self.sizes[item] - sizes
            gains[gains > slack[bins]] = 0
            best = gains.argmax()
            if gains[best] > 0:
                slack[bins[best]] -= gains[best]
                unassigned[i], movable[best], sizes[best] = (
                    movable[best],
                    item,
                    self.sizes[item],
                )
                packing[item], packing[unassigned[i]] = bins[best], UNASSIGNED
        return self._best_fit(
            packing, unassigned[np.argsort(-self.sizes[unassigned], stable=True)]
        )

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item to the fullest bin it fits in, then renumber the bins from 0."""
        slack = self.capacity - self._fills(packing)
        bin_ids = np.flatnonzero((slack > 0) & (slack < self.capacity))
        open_bins = np.sort(slack[bin_ids] << 32 | bin_ids).tolist()
        n_bins = len(slack)
        assignments = []
        for size_key in (self.sizes[items] << 32).tolist():
            index = bisect_left(open_bins, size_key)
            if index == len(open_bins):
                open_bins.append(self.capacity << 32 | n_bins)
                n_bins += 1
            entry = open_bins.pop(index) - size_key
            assignments.append(entry & 0xFFFFFFFF)
            if entry >> 32:
                insort(open_bins, entry)
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]
