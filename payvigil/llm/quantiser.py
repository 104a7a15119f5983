"""A product quantiser over coarse inverted lists (IVF-PQ; Jegou, Douze and Schmid, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_CODES, _CODE_TRAINING_ROWS = 256, 4_096
_DISTANCES_PER_BATCH = 1 << 21
# K-means stops when an iteration reduces the error by less than this fraction.
_MIN_GAIN = 0.01
# Loosens every bound so that rounding errors can only admit extra candidates.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Quantiser:
    """Inverted list centroids (``centres``) and per-subspace ``codebooks`` for the residuals."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspace_width: int) -> Quantiser:
        """Fit both levels on shuffled vectors whose width is a multiple of ``subspace_width``."""
        centroids = _fit_kmeans(sample, lists)
        subsample = sample[-_CODE_TRAINING_ROWS:]
        residuals = _split_subspaces(
            subsample - centroids[_nearest_centroids(subsample, centroids)],
            subspace_width,
        )
        return cls(
            centroids,
            np.stack([_fit_kmeans(residual, _CODES) for residual in residuals]),
        )

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    @property
    def rows_at_once(self) -> int:
        """Recommended batch size, in vectors, for the methods below."""
        return max(1, _DISTANCES_PER_BATCH // max(self.centres.shape))

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's list ID, PQ codes and Euclidean reconstruction error."""
        list_ids = _nearest_centroids(vectors, self.centres)
        residuals = self._residuals(vectors, list_ids)
        codes = np.stack(
            [
                _nearest_centroids(residual, codebook)
                for residual, codebook in zip(residuals, self.codebooks)
            ]
        )
        decoded = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        return (
            list_ids,
            codes.T.astype(np.uint8),
            np.sqrt(((residuals - decoded) ** 2).sum(axis=(0, 2))),
        )

    def probes(
        self, vectors: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """For each vector, flag the lists whose boundary with its own list is within ``radius``."""
        distances = _squared_distances(vectors, self.centres)
        margins = distances - np.take_along_axis(distances, list_ids[:, None], axis=1)
        centroid_distances = np.sqrt(
            _squared_distances(self.centres[list_ids], self.centres)
        )
        return margins <= 2 * radius * centroid_distances + _TOLERANCE

    def least_distances(
        self, vectors: np.ndarray, list_id: int, codes: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        """Return lower bounds on the distances from exact vectors to one list's encoded vectors.

        The asymmetric distance sums one lookup table entry per subspace. It differs from the true
        distance by at most the encoded vector's reconstruction error.
        """
        total = np.zeros((len(codes), len(vectors)))
        for residual, codebook, code in zip(
            self._residuals(vectors, list_id), self.codebooks, codes.T
        ):
            total += _squared_distances(codebook, residual)[code]
        return np.sqrt(total.T) - errors - _TOLERANCE

    def _residuals(self, vectors: np.ndarray, list_ids: np.ndarray | int) -> np.ndarray:
        return _split_subspaces(
            vectors - self.centres[list_ids], self.codebooks.shape[2]
        )


def _split_subspaces(vectors: np.ndarray, width: int) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, width).swapaxes(0, 1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = left @ (-2 * right.T)
    distances += (left**2).sum(axis=1)[:, None]
    distances += (right**2).sum(axis=1)
    return np.maximum(distances, 0, out=distances)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, 1 + len(points) * len(centroids) // _DISTANCES_PER_BATCH
    )
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's k-means, initialised with the first ``k`` points."""
    centroids, prev_error = points[:k].copy(), np.inf
    while True:
        nearest = _nearest_centroids(points, centroids)
        error = ((points - centroids[nearest]) ** 2).sum()
        if error >= (1 - _MIN_GAIN) * prev_error:
            return centroids
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        np.add.at(sums, nearest, points)
        centroids = np.divide(sums, sizes, out=centroids, where=sizes > 0)
        prev_error = error
