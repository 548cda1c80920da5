"""IVF-PQ: inverted lists with product-quantised residuals (Jégou, Douze and Schmid, TPAMI 2011)."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_SCORES_AT_ONCE = 1 << 21
_CODEBOOK_SIZE = 256
_CODEBOOK_SAMPLE_SIZE = 8192
_CALIBRATION_PAIRS = 4096


class Quantizer(NamedTuple):
    """An IVF-PQ quantizer: inverted list `centroids` and per-subspace residual `codebooks`.

    Vectors are zero-padded so that their dimension is a multiple of the number of subspaces.
    """

    centroids: np.ndarray
    codebooks: np.ndarray

    def nearest_lists(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's `n_probes` nearest lists, ordered by distance. The vector is stored in the first."""
        results = []
        for chunk in split_into_chunks(vectors, len(self.centroids)):
            distances = _distances(chunk, self.centroids)
            nearest = np.argpartition(distances, n_probes - 1, axis=1)[:, :n_probes]
            results.append(
                np.take_along_axis(
                    nearest,
                    np.take_along_axis(distances, nearest, 1).argsort(axis=1),
                    1,
                )
            )
        return np.concatenate(results)

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per subspace) and L2 reconstruction error."""
        residuals = _subvectors(vectors - self.centroids[lists], len(self.codebooks))
        codes = np.stack(
            [
                _nearest_centres(subvectors, codebook)
                for subvectors, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def code_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's codes (rows) to unquantised queries (columns) by table lookup."""
        residuals = _subvectors(queries - self.centroids[list_id], len(self.codebooks))
        distances = np.tile((residuals**2).sum(axis=(0, 2)), (len(codes), 1))
        for subvectors, codebook, subspace_codes in zip(
            residuals, self.codebooks, codes.T
        ):
            lookup_table = (codebook**2).sum(
                axis=1, keepdims=True
            ) - 2 * codebook @ subvectors.T
            distances += lookup_table[subspace_codes]
        return distances

    def list_places(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based distance rank of every list (columns) for each vector (rows)."""
        ranks = np.empty((len(vectors), len(self.centroids)), np.int32)
        for chunk, out in zip(
            split_into_chunks(vectors, len(self.centroids)),
            split_into_chunks(ranks, len(self.centroids)),
        ):
            order = _distances(chunk, self.centroids).argsort(axis=1)
            np.put_along_axis(out, order, 1 + np.arange(len(self.centroids)), axis=1)
        return ranks

    def least_probes(
        self, sample: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> int:
        """Return the minimum probe count that achieves `recall` on simulated pairs at exactly this cosine similarity.

        A pair is found if either vector probes the other's list. Pairs are simulated by rotating unit vectors from
        the sample, once in isotropic directions and once in the directions in which the sample varies. Real pairs
        may need more probes, so this is only a lower bound for when few real pairs are known.
        """
        anchors = sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)]
        isotropic_noise = rng.standard_normal(anchors.shape)
        starts, ends = rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))
        required_probes = []
        for tangents in (isotropic_noise, sample[ends] - sample[starts]):
            tangents -= anchors * (tangents * anchors).sum(axis=1, keepdims=True)
            tangents /= np.maximum(
                np.linalg.norm(tangents, axis=1, keepdims=True), 1e-30
            )
            rotated = cosine * anchors + math.sqrt(1 - cosine**2) * tangents
            probes = np.minimum(
                self._place_of_list(anchors, rotated),
                self._place_of_list(rotated, anchors),
            )
            required_probes.append(int(np.quantile(probes, recall, method="higher")))
        return max(required_probes)

    def _place_of_list(
        self, queries: np.ndarray, stored_vectors: np.ndarray
    ) -> np.ndarray:
        """Return the 1-based rank of each stored vector's list in the probe order of the corresponding query."""
        ranks = []
        lists = _nearest_centres(stored_vectors, self.centroids)
        for chunk, target_lists in zip(
            split_into_chunks(queries, len(self.centroids)),
            split_into_chunks(lists, len(self.centroids)),
        ):
            distances = _distances(chunk, self.centroids)
            ranks.append(
                1
                + (
                    distances
                    < np.take_along_axis(distances, target_lists[:, None], axis=1)
                ).sum(axis=1)
            )
        return np.concatenate(ranks)


def train_quantizer(
    sample: np.ndarray,
    n_lists: int,
    n_subspaces: int,
    rng: np.random.Generator,
    least_gap: float = 0.0,
) -> Quantizer:
    """Fit the list centroids to `sample`, and a 256-entry codebook per subspace to the residuals.

    Centroids closer than `least_gap` are merged. Otherwise a large cluster of near-duplicates would be split across
    more lists than are probed.
    """
    centroids = _k_means(sample, n_lists, rng)
    merged_into = np.arange(len(centroids))
    for i, centroid in enumerate(centroids):
        if merged_into[i] == i:
            merged_into[i:][
                np.linalg.norm(centroids[i:] - centroid, axis=1) < least_gap
            ] = i
    centroids = np.stack(
        [centroids[merged_into == i].mean(axis=0) for i in np.unique(merged_into)]
    )
    subsample = rng.permutation(sample)[:_CODEBOOK_SAMPLE_SIZE]
    residuals = _subvectors(
        subsample - centroids[_nearest_centres(subsample, centroids)], n_subspaces
    )
    return Quantizer(
        centroids,
        np.stack(
            [_k_means(subvectors, _CODEBOOK_SIZE, rng) for subvectors in residuals]
        ),
    )


def split_into_chunks(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    """Split `rows` into chunks small enough to score against `n_columns` vectors, or a full codebook, at once."""
    chunk_size = max(1, _SCORES_AT_ONCE // max(n_columns, _CODEBOOK_SIZE))
    return np.split(rows, range(chunk_size, len(rows), chunk_size))


def _k_means(
    points: np.ndarray, k: int, rng: np.random.Generator, n_iterations: int = 8
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:k]].astype(np.float32)
    for _ in range(n_iterations):
        assignments = _nearest_centres(points, centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T],
            axis=1,
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _subvectors(vectors: np.ndarray, n_subspaces: int) -> np.ndarray:
    padded = np.pad(
        vectors.astype(np.float32), [(0, 0), (0, -vectors.shape[1] % n_subspaces)]
    )
    return np.ascontiguousarray(
        padded.reshape(len(vectors), n_subspaces, -1).swapaxes(0, 1)
    )


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared L2 distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - points.astype(np.float32) @ (2 * centroids.T)


def _nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _distances(chunk, centroids).argmin(axis=1)
            for chunk in split_into_chunks(points, len(centroids))
        ]
    )
