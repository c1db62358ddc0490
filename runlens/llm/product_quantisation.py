"""Inverted file index of unit vectors with product-quantised residuals (IVF-PQ; Jégou, Douze and Schmid, 2011)."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_CODEBOOK_SIZE = 256
_SAMPLES_PER_CENTROID = 8
_KMEANS_ITERATIONS = 8
_TRIAL_PAIRS = 4000
_DISTANCES_PER_BATCH = 1 << 21
_ARGSORT_THRESHOLD = 32


@dataclass(frozen=True)
class Quantiser:
    """IVF-PQ quantiser with one coarse centroid (``centres``) per inverted list and one residual codebook per subspace.

    A vector is stored in the list of its nearest centroid. A query searches its ``probes`` nearest lists.
    """

    centres: np.ndarray
    codebooks: list[np.ndarray]
    probes: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_lists: int,
        subspace_size: int,
        cosine: float,
        recall: float,
    ) -> "Quantiser":
        """Train on unit vectors, choosing enough probes to reach ``recall`` for pairs with similarity ``cosine``."""
        rng = np.random.default_rng(0)
        sample = sample.astype(np.float32)
        centroids = _deduplicate_centroids(
            _fit_kmeans(sample, num_lists, rng), math.sqrt(2 - 2 * cosine) / 2
        )
        residuals = sample - centroids[_find_nearest_centroids(sample, centroids)[:, 0]]
        subspaces = np.array_split(
            residuals, math.ceil(sample.shape[1] / subspace_size), axis=1
        )
        codebooks = [
            _fit_kmeans(np.ascontiguousarray(subspace), _CODEBOOK_SIZE, rng)
            for subspace in subspaces
        ]
        return cls(
            centroids,
            codebooks,
            _estimate_probe_count(sample, centroids, cosine, recall, rng),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's lists to probe (its assigned list first), PQ codes and reconstruction error."""
        vectors = vectors.astype(np.float32)
        list_ids = _find_nearest_centroids(vectors, self.centres, self.probes)
        residuals = vectors - self.centres[list_ids[:, 0]]
        codes = [
            _find_nearest_centroids(part, codebook)[:, 0]
            for part, codebook in self._by_subspace(residuals)
        ]
        reconstructed = np.hstack(
            [codebook[code] for code, codebook in zip(codes, self.codebooks)]
        )
        return (
            list_ids,
            np.column_stack(codes).astype(np.uint8),
            np.linalg.norm(residuals - reconstructed, axis=1),
        )

    def ranks(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned list and, for every list, the number of probes needed to reach it."""
        num_lists = len(self.centres)
        list_ids = _find_nearest_centroids(
            vectors.astype(np.float32), self.centres, num_lists
        )
        ranks = np.empty(list_ids.shape, np.min_scalar_type(num_lists))
        np.put_along_axis(ranks, list_ids, np.arange(1, num_lists + 1), axis=1)
        return list_ids[:, 0].copy(), ranks

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances between a list's encoded vectors (rows) and queries (columns) by table lookup."""
        residuals = queries.astype(np.float32) - self.centres[list_id]
        squared_distances = np.zeros((len(codes), len(queries)), np.float32)
        for code, (part, codebook) in zip(codes.T, self._by_subspace(residuals)):
            lookup_table = (
                (codebook**2).sum(axis=1)[:, None]
                - 2 * codebook @ part.T
                + (part**2).sum(axis=1)
            )
            squared_distances += lookup_table[code]
        return np.sqrt(np.maximum(squared_distances, 0))

    def _by_subspace(self, vectors: np.ndarray) -> zip:
        return zip(np.array_split(vectors, len(self.codebooks), axis=1), self.codebooks)


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest centroids, nearest first."""
    half_norms = (centroids**2).sum(axis=1) / 2
    batch_size = max(_DISTANCES_PER_BATCH // len(centroids), 1)
    indices = np.empty((len(vectors), k), np.int32)
    for start in range(0, len(vectors), batch_size):
        scores = vectors[start : start + batch_size] @ centroids.T
        scores -= half_norms
        if k >= _ARGSORT_THRESHOLD:
            indices[start : start + batch_size] = np.argsort(-scores, axis=1)[:, :k]
            continue
        for rank in range(k):
            indices[start : start + batch_size, rank] = best = scores.argmax(axis=1)
            scores[np.arange(len(best)), best] = -np.inf
    return indices


def _fit_kmeans(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    num_clusters = max(min(max_clusters, len(points) // _SAMPLES_PER_CENTROID), 1)
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(assignments, minlength=num_clusters)
        sums = np.column_stack(
            [np.bincount(assignments, values, num_clusters) for values in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _deduplicate_centroids(centroids: np.ndarray, min_distance: float) -> np.ndarray:
    """Drop centroids that lie within ``min_distance`` of an earlier retained centroid.

    A large group of near-duplicates attracts many centroids, which would spread its members over more lists than
    they probe.
    """
    keep_mask = np.ones(len(centroids), bool)
    for index, centroid in enumerate(centroids):
        if keep_mask[index]:
            keep_mask[index + 1 :] &= (
                np.linalg.norm(centroids[index + 1 :] - centroid, axis=1) > min_distance
            )
    return centroids[keep_mask]


def _estimate_probe_count(
    sample: np.ndarray,
    centroids: np.ndarray,
    cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate the number of probes needed to reach ``recall`` by simulating pairs at the ``cosine`` threshold.

    A pair counts as found if either vector retrieves the other. One trial perturbs vectors with Gaussian noise, and
    the other along differences between sample vectors. If the sample varies in few directions, noise rarely crosses
    a list boundary, but a step along those differences does.
    The centroids fit the training sample better than unseen vectors, so the pairs are first moved away from it.
    """
    half_norms = (centroids**2).sum(axis=1) / 2

    def sample_vectors() -> np.ndarray:
        return sample[rng.integers(len(sample), size=_TRIAL_PAIRS)]

    def sample_noise() -> np.ndarray:
        return rng.standard_normal((_TRIAL_PAIRS, sample.shape[1]), np.float32)

    def count_probes(queries: np.ndarray, targets: np.ndarray) -> list[int]:
        scores = (centroids @ query - half_norms for query in queries)
        return [
            (row >= row[list_id]).sum()
            for row, list_id in zip(
                scores, _find_nearest_centroids(targets, centroids)[:, 0]
            )
        ]

    def run_trial(sample_directions: Callable[[], np.ndarray]) -> int:
        anchors = _rotate_to_cosine(sample_vectors(), sample_directions(), cosine)
        neighbours = _rotate_to_cosine(anchors, sample_directions(), cosine)
        required_probes = np.minimum(
            count_probes(anchors, neighbours), count_probes(neighbours, anchors)
        )
        return int(np.quantile(required_probes, recall, method="higher"))

    return max(
        run_trial(sample_noise), run_trial(lambda: sample_vectors() - sample_vectors())
    )


def _rotate_to_cosine(
    vectors: np.ndarray, directions: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = (
        directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
    )
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
