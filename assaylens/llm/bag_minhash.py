"""BagMinHash signatures (Ertl, KDD 2018) for texts represented as bags (multisets) of word shingles.

Weights are discretised into levels 1, 2, 3, ..., and a shingle of weight ``w`` has one unit-rate Poisson process
for each level up to ``w``. Each point of a process is assigned to a random signature component, which stores the
minimum arrival time. The probability that two bags match in a component equals their weighted Jaccard similarity.

Rather than being simulated individually, the processes form the leaves of binary trees over the levels (1, 2],
(2, 4], (4, 8] and so on. Each node represents all of its levels at their combined rate. A node is split only if its
first arrival is within the time limit, so a large weight costs little more than a small one. All randomness is
derived by hashing the shingle and the node, and the computation is vectorised across all bags in a batch.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assaylens.llm.arrays import (
    GOLDEN_GAMMA,
    mix,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)
from assaylens.llm.words import Spellings, Words

# Margin of the initial time limit over the typical time to fill all components. About 5% of bags need another pass.
_HEADROOM = 3


@dataclass(frozen=True)
class Bags:
    """A batch of multisets.

    Bag ``i`` holds the sorted, distinct ``elements[offsets[i]:offsets[i + 1]]`` with integer ``weights``.
    """

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build a bag of hashed, lower-case word shingles for each text.

        A text with fewer than ``shingle_size`` words yields one shingle, and an empty text yields none.
        """
        words = Words.of(texts)
        # Zero-pad each text so that shingles never cross document boundaries.
        padded_offsets = lengths_to_offsets(words.counts + shingle_size)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes = Spellings.of(pc.utf8_lower(words.vocabulary)).word_hashes()
        padded_hashes[ranges(padded_offsets[:-1], words.counts)] = word_hashes[
            words.indices
        ]
        window_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
        for position in range(shingle_size):
            window_hashes = (
                window_hashes * GOLDEN_GAMMA
                + padded_hashes[position : position + len(window_hashes)]
            )

        shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        shingles = window_hashes[ranges(padded_offsets[:-1], shingle_counts)]
        offsets = lengths_to_offsets(shingle_counts)
        for start, stop in zip(offsets, offsets[1:]):
            shingles[start:stop].sort()
        is_run_start = np.ones(len(shingles), bool)
        is_run_start[1:] = shingles[1:] != shingles[:-1]
        is_run_start[offsets[:-1][shingle_counts > 0]] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            shingles[run_starts],
            np.diff(run_starts, append=len(shingles)),
            np.searchsorted(run_starts, offsets),
        )

    def as_sets(self) -> list[np.ndarray]:
        """Expand each bag into a set with one member per unit of weight.

        The Jaccard similarity of the sets equals the weighted Jaccard similarity of the bags.
        """
        members = mix(np.repeat(self.elements, self.weights)) + ranges(
            0, self.weights
        ).view(np.uint64)
        return np.split(members, lengths_to_offsets(self.weights)[self.offsets[1:-1]])

    def signatures(self, component_count: int) -> np.ndarray:
        """Return the minimum arrival time for each bag and component, or infinity for an empty bag."""
        bag_ids = lengths_to_segment_ids(np.diff(self.offsets))
        total_weights = np.diff(lengths_to_offsets(self.weights)[self.offsets])
        min_times = np.full((len(total_weights), component_count), np.inf)
        time_limits = (
            component_count
            * (math.log(component_count) + _HEADROOM)
            / np.maximum(total_weights, 1)
        )
        pending_indices = np.arange(len(bag_ids))
        while len(pending_indices):
            leaves = self._leaves(pending_indices, time_limits[bag_ids])
            _simulate_processes(
                min_times,
                bag_ids[leaves.sources],
                leaves.seeds,
                leaves.times,
                time_limits,
            )
            # All points up to the time limit have been generated, so a bag is done if they filled every component.
            pending_indices = pending_indices[
                (min_times.max(axis=1) > time_limits)[bag_ids[pending_indices]]
            ]
            time_limits *= 2
        return min_times

    def _leaves(
        self, element_indices: np.ndarray, time_limits: np.ndarray
    ) -> "_Processes":
        """Return the given elements' single-level processes whose first arrival is within the element's time limit."""
        repeated_indices = element_indices[self.weights[element_indices] > 1]
        nodes = self._start(repeated_indices[:0], 0, 1)
        for height in reversed(
            range(int(self.weights[repeated_indices].max(initial=1) - 1).bit_length())
        ):
            width = 1 << height
            roots = self._start(
                repeated_indices[self.weights[repeated_indices] > width], width, width
            )
            nodes = _Processes.joined(roots, *self._halves(nodes, width))
            nodes = nodes.where(
                (nodes.floors < self.weights[nodes.sources])
                & (nodes.times <= time_limits[nodes.sources])
            )
        first_level = self._start(element_indices, 0, 1)
        return _Processes.joined(
            nodes, first_level.where(first_level.times <= time_limits[element_indices])
        )

    def _start(
        self, element_indices: np.ndarray, lower_bounds: np.ndarray | int, width: int
    ) -> "_Processes":
        """Initialise processes for the ``width`` levels above ``lower_bounds`` at their first arrival after time 0."""
        lower_bounds = np.broadcast_to(lower_bounds, element_indices.shape)
        seeds = mix(
            mix(self.elements[element_indices])
            + (2 * lower_bounds + width).astype(np.uint64) * GOLDEN_GAMMA
        )
        return _Processes(
            element_indices, lower_bounds, seeds, _exponential(seeds) / width
        )

    def _halves(self, nodes: "_Processes", width: int) -> list["_Processes"]:
        """Split each node into two children.

        One child, chosen uniformly at random, inherits the first arrival. The other draws its own after that time.
        """
        children = []
        for side in (0, 1):
            child = self._start(nodes.sources, nodes.floors + side * width, width)
            wait_times = np.where(nodes.seeds & np.uint64(1) == side, 0, child.times)
            children.append(
                _Processes(
                    child.sources, child.floors, child.seeds, nodes.times + wait_times
                )
            )
        return children


@dataclass(frozen=True)
class _Processes:
    """A batch of Poisson processes.

    ``sources`` holds element indices, ``floors`` the exclusive lower bounds of the weight levels, and ``times`` the
    next arrival times.
    """

    sources: np.ndarray
    floors: np.ndarray
    seeds: np.ndarray
    times: np.ndarray

    @classmethod
    def joined(cls, *parts: "_Processes") -> "_Processes":
        return cls(*map(np.concatenate, zip(*(vars(part).values() for part in parts))))

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(values[indices] for values in vars(self).values()))


def _simulate_processes(
    min_times: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
    time_limits: np.ndarray,
) -> None:
    """Simulate single-level processes until each passes its bag's time limit, updating ``min_times`` in place.

    Points are generated in blocks of increasing size.
    """
    component_count = min_times.shape[1]
    steps_done = 0
    while len(seeds):
        block_size = steps_done // 3 + 1
        random_bits = mix(
            seeds
            + np.arange(steps_done + 1, steps_done + block_size + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_GAMMA
        )
        component_ids = (
            (random_bits & np.uint64(0xFFFFFF)) * np.uint64(component_count)
            >> np.uint64(24)
        ).view(np.int64)
        arrival_times = np.concatenate([times[None], _exponential(random_bits)])
        for step in range(block_size):
            arrival_times[step + 1] += arrival_times[step]
        np.minimum.at(
            min_times.reshape(-1),
            (bag_ids * component_count + component_ids).ravel(),
            arrival_times[:-1].ravel(),
        )
        active = np.flatnonzero(arrival_times[-1] <= time_limits[bag_ids])
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        times = arrival_times[-1][active]
        steps_done = steps_done + block_size


def _exponential(random_bits: np.ndarray) -> np.ndarray:
    """Sample Exp(1) waiting times from the upper 40 bits of random integers, leaving the lower bits for other uses."""
    return -np.log(((random_bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40)
