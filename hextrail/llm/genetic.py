"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), as one island runs it inside a task.

A packing gives each item its bin. Its genes are whole bins, not single placements.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_MAX_CROSSOVER_BINS = 8
_MAX_MUTATION_BINS = 12


@dataclass
class Island:
    lengths: np.ndarray
    capacity: int
    draws: np.random.Generator

    def found(self, size: int) -> list[np.ndarray]:
        """A first population: best-fit decreasing, and best fit in ever more disturbed orders."""
        nothing = np.full(len(self.lengths), _UNASSIGNED)
        return [
            self._best_fit(nothing, disorder=0.05 * member) for member in range(size)
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """The ``size`` fittest packings, best first, after breeding one child per generation."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda pair: pair[0],
        )[:size]
        for _ in range(generations):
            host, donor = sorted(self.draws.integers(len(ranked), size=2))
            child = self._best_fit(
                self._mutate(self.cross(ranked[host][1], ranked[donor][1])),
                self.draws.random() / 4,
            )
            cost = self.cost(child)
            # A child replaces only its own host, which keeps the lines different enough to learn from each other.
            if cost <= ranked[host][0]:
                ranked[host] = (cost, child)
                ranked.sort(key=lambda pair: pair[0])
        return [packing for _, packing in ranked]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Fewer bins are better, and then more uneven ones, since a nearly empty bin is the next to go."""
        fills = self._fills(packing)
        return len(fills), -int(fills @ fills)

    def cross(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's well-filled bins, and dissolve the host's bins that held their items.

        A bin counts as well filled if it is fuller than the bins that its items have in the host.
        """
        host_fills = self._fills(host)
        donor_fills = self._fills(donor)
        better = np.flatnonzero(
            np.bincount(donor, donor_fills[donor] - host_fills[host]) > 0
        )
        injected = np.isin(donor, self._some(better, _MAX_CROSSOVER_BINS))
        child = np.where(np.isin(host, host[injected]), _UNASSIGNED, host)
        child[injected] = donor[injected] + len(host_fills)
        return child

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Dissolve the emptiest bin and a few others that have room."""
        fills = self._fills(packing)
        loose = np.flatnonzero((fills > 0) & (fills < self.capacity))
        if not len(loose):
            return packing
        dissolved = [
            loose[fills[loose].argmin()],
            *self._some(loose, _MAX_MUTATION_BINS),
        ]
        return np.where(np.isin(packing, dissolved), _UNASSIGNED, packing)

    def _best_fit(self, packing: np.ndarray, disorder: float) -> np.ndarray:
        """Put each unplaced item, roughly the longest first, where it leaves least room, and close up bin numbers."""
        packing, fills = packing.copy(), self._fills(packing)
        waiting = np.flatnonzero(packing == _UNASSIGNED)
        weights = self.lengths[waiting] * self.draws.lognormal(
            0, disorder, len(waiting)
        )
        waiting = waiting[np.argsort(-weights, kind="stable")]

        loose = np.flatnonzero((fills > 0) & (fills < self.capacity))
        gaps = np.sort((self.capacity - fills[loose]) << 32 | loose).tolist()
        n_bins = len(fills)
        for item, length in zip(
            waiting.tolist(), self.lengths[waiting].tolist(), strict=True
        ):
            if (place := bisect_left(gaps, length << 32)) < len(gaps):
                room, bin_no = divmod(gaps.pop(place), 1 << 32)
            else:
                room = self.capacity
                bin_no = n_bins
                n_bins = n_bins + 1
            packing[item] = bin_no
            if room > length:
                insort(gaps, (room - length) << 32 | bin_no)
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _some(self, bins: np.ndarray, most: int) -> np.ndarray:
        return self.draws.choice(
            bins, min(len(bins), self.draws.integers(1, most + 1)), replace=False
        )
