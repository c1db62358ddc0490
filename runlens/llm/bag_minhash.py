"""Represent texts as multisets of word shingles and compute their BagMinHash signatures (Ertl, 2018).

Each unit of a shingle's weight has a rate-1 Poisson process whose points are assigned to random signature
components. Each component stores the earliest point assigned to it by any unit in the text. The probability
that two texts match in a component therefore equals their weighted Jaccard similarity.

Units are not enumerated individually. One process covers a range of weights and is split only when its next point
is early enough to affect the signature, so most shingles need a single split regardless of the signature size.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from runlens.llm.support.arrays import offsets, splitmix64, concat_ranges, uniform
from runlens.llm.support.words import Words

_MAX_WEIGHT = 1 << 32
_POINTS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Bags:
    """Shingle multisets for a batch of texts, stored as flat arrays.

    ``shingles[bounds[i]:bounds[i + 1]]`` holds the sorted, distinct 64-bit shingle hashes of text ``i``, and the
    same slice of ``weights`` holds their counts.
    """

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int = 5) -> "Bags":
        """Build shingle multisets from texts, splitting on ASCII whitespace and lowercasing each word.

        A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
        """
        words = Words.of(texts)
        lowercase_vocab = (
            pc.utf8_lower(words.vocabulary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercase_vocab),
            np.uint64,
            len(lowercase_vocab),
        )

        # Zero-pad each text so that short texts still fill a complete shingle.
        text_offsets = offsets(words.counts + shingle_size)
        padded_hashes = np.zeros(text_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(text_offsets[:-1], words.counts)] = word_hashes[
            words.entries
        ]
        shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        shingle_starts = concat_ranges(text_offsets[:-1], shingle_counts)
        shingles = padded_hashes[shingle_starts]
        for step in range(1, shingle_size):
            shingles = splitmix64(shingles, padded_hashes[shingle_starts + step])

        bounds = offsets(shingle_counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[bounds] = True
        run_offsets = np.flatnonzero(is_run_start)
        return cls(
            shingles[run_offsets[:-1]],
            np.diff(run_offsets),
            np.searchsorted(run_offsets, bounds),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def each(self) -> list["Bag"]:
        return [
            Bag(self.shingles[start:end], self.weights[start:end])
            for start, end in pairwise(self.bounds.tolist())
        ]

    def totals(self) -> np.ndarray:
        return np.diff(offsets(self.weights)[self.bounds])

    def least(self) -> np.ndarray:
        """Return each text's minimum shingle hash as a signed integer, or 0 if it has no shingles."""
        return np.append(self.shingles.view(np.int64), 0)[self.bounds[:-1]] * (
            np.diff(self.bounds) > 0
        )

    def signatures(self, size: int) -> np.ndarray:
        """Compute a signature of ``size`` components per text. All components are infinite if it has no shingles.

        Points are generated only up to a time horizon, chosen so that every component is likely to receive one.
        Texts with unfilled components are retried with double the horizon. The result doesn't depend on the horizon.
        """
        signatures = np.full((len(self), size), np.inf)
        total_weights = self.totals()
        distinct_counts = np.diff(self.bounds)
        horizons = size * (math.log(size) + 2) / np.maximum(total_weights, 1)
        pending = np.flatnonzero(total_weights)
        while len(pending):
            shingle_indices = concat_ranges(
                self.bounds[pending], distinct_counts[pending]
            )
            text_indices = np.repeat(pending, distinct_counts[pending])
            units = _split_into_unit_processes(
                self.shingles[shingle_indices],
                self.weights[shingle_indices],
                horizons[text_indices],
            )
            _update_signatures(signatures, units, text_indices[units.shingle], horizons)
            pending = pending[np.isinf(signatures[pending]).any(axis=1)]
            horizons = 2 * horizons
        return signatures


class Bag(NamedTuple):
    shingles: np.ndarray
    weights: np.ndarray

    def fingerprint(self) -> bytes:
        return xxhash.xxh3_128_digest(self.shingles.tobytes() + self.weights.tobytes())

    def shared_with(self, other: "Bag") -> int:
        """Return the size of the multiset intersection with ``other``, which must not be empty."""
        indices = other.shingles.searchsorted(self.shingles)
        is_match = other.shingles.take(indices, mode="clip") == self.shingles
        return int(
            np.minimum(self.weights[is_match], other.weights[indices[is_match]]).sum()
        )


class _Processes(NamedTuple):
    """A batch of Poisson processes, each with a shingle's weight range ``(low, high]`` and its next ``point``."""

    shingle: np.ndarray
    seed: np.ndarray
    low: np.ndarray
    high: np.ndarray
    point: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(field[indices] for field in self))

    @staticmethod
    def joined(batches: list["_Processes"]) -> "_Processes":
        return _Processes(*map(np.concatenate, zip(*batches)))

    def split(self) -> list["_Processes"]:
        """Split each process into two child processes that cover its lower and upper weight ranges.

        One child inherits the point, with probability proportional to its rate; the other draws a later point.
        Ranges are split at 1, 2, 4 and so on before being bisected, since most weights are small.
        """
        split_weight = np.minimum(
            np.maximum(2 * self.low, 1), (self.low + self.high) >> 1
        )
        lower_inherits = (
            uniform(splitmix64(self.seed, 1)) * (self.high - self.low)
            < split_weight - self.low
        )
        children = []
        lower = (self.low, split_weight, lower_inherits)
        upper = (split_weight, self.high, ~lower_inherits)
        for step, (low, high, inherits) in enumerate((lower, upper), 2):
            seed = splitmix64(self.seed, step)
            wait_time = -np.log(uniform(seed)) / (high - low)
            children.append(
                _Processes(
                    self.shingle,
                    seed,
                    low,
                    high,
                    np.where(inherits, self.point, self.point + wait_time),
                )
            )
        return children


def _split_into_unit_processes(
    shingles: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> _Processes:
    """Return all unit-weight processes that have a point within their shingle's horizon."""
    count = len(shingles)
    seeds = splitmix64(shingles, 1)
    first_points = -np.log(uniform(seeds)) / _MAX_WEIGHT
    pending = _Processes(
        np.arange(count),
        seeds,
        np.zeros(count, np.int64),
        np.full(count, _MAX_WEIGHT),
        first_points,
    )
    units = []
    while len(pending.shingle):
        next_pending = []
        for child in pending.split():
            is_relevant = (child.low < weights[child.shingle]) & (
                child.point <= horizons[child.shingle]
            )
            is_unit = child.high - child.low == 1
            units.append(child.where(is_relevant & is_unit))
            next_pending.append(child.where(is_relevant & ~is_unit))
        pending = _Processes.joined(next_pending)
    return _Processes.joined(units)


def _update_signatures(
    signatures: np.ndarray,
    units: _Processes,
    text_indices: np.ndarray,
    horizons: np.ndarray,
) -> None:
    """Update each signature component in place with the minimum of its points within the horizon.

    More points are drawn per process in each iteration as fewer processes remain active.
    """
    size = signatures.shape[1]
    seeds = units.seed
    points = units.point
    num_drawn = 0
    while len(seeds):
        batch_size = max(min(_POINTS_PER_BATCH // len(seeds), num_drawn), 1)
        random_bits = splitmix64(
            seeds, np.arange(num_drawn + 1, num_drawn + batch_size + 1)[:, None]
        )
        arrival_times = np.cumsum(
            np.vstack([points, -np.log(uniform(random_bits))]), axis=0
        )
        in_horizon = arrival_times <= horizons[text_indices]
        component_indices = text_indices * size + (random_bits % np.uint64(size)).view(
            np.int64
        )
        np.minimum.at(
            signatures.reshape(-1),
            component_indices[in_horizon[:-1]],
            arrival_times[:-1][in_horizon[:-1]],
        )
        seeds = seeds[in_horizon[-1]]
        points = arrival_times[-1][in_horizon[-1]]
        text_indices = text_indices[in_horizon[-1]]
        num_drawn = num_drawn + batch_size
