"""Inverted lists with product-quantised residuals (Jégou, Douze and Schmid, TPAMI 2011), for unit vectors."""

from typing import NamedTuple

import numpy as np

SUBSPACE_WIDTH, CODEWORDS = 4, 256
KMEANS_STEPS = 8

# Sample sizes for fitting the codebooks and for calibrating the probe count.
CODEBOOK_ROWS, CALIBRATION_ROWS = 8192, 4096

# Approximate number of distances computed per tile.
TILE_SIZE = 1 << 20


class Quantizer(NamedTuple):
    """An IVF-PQ quantiser: one centroid per inverted list, and one residual codebook per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    def nearest_lists(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's ``k`` nearest inverted lists, with its assigned list first."""
        return nearest_centroids(vectors, self.centres, k)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per subspace) and its L2 reconstruction error."""
        residuals = _split_subspaces(vectors - self.centres[list_ids])
        codes = np.stack(
            [
                nearest_centroids(part, codebook, 1)[:, 0]
                for part, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return np.ascontiguousarray(codes.T, np.uint8), np.sqrt(
            (errors**2).sum(axis=(0, 2))
        )

    def squared_distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's encoded vectors to exact queries, with one lookup per subspace."""
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for part, codebook, code in zip(
            _split_subspaces(queries - self.centres[list_id]), self.codebooks, codes.T
        ):
            lookup_table = (
                (codebook**2).sum(axis=1)[:, None]
                + (part**2).sum(axis=1)
                - 2 * codebook @ part.T
            )
            distances += lookup_table[code]
        return distances


def padded_width(dimensions: int) -> int:
    """Return the length to which vectors are zero-padded so that they split evenly into subspaces."""
    return -(-dimensions // SUBSPACE_WIDTH) * SUBSPACE_WIDTH


def fit_quantizer(sample: np.ndarray, num_lists: int) -> Quantizer:
    """Fit the coarse centroids and the PQ codebooks by k-means. ``sample`` must be in random order."""
    centroids = _kmeans(sample, num_lists)
    codebook_sample = sample[:CODEBOOK_ROWS]
    residuals = (
        codebook_sample
        - centroids[nearest_centroids(codebook_sample, centroids, 1)[:, 0]]
    )
    return Quantizer(
        centroids,
        np.stack([_kmeans(part, CODEWORDS) for part in _split_subspaces(residuals)]),
    )


def estimate_probe_count(
    quantizer: Quantizer, sample: np.ndarray, cosine: float, recall: float
) -> int:
    """Estimate how many lists to probe to reach ``recall`` on worst-case pairs, with similarity exactly ``cosine``.

    Pairs are generated symmetrically around sampled vectors. A pair is found if either side probes the other's list.
    """
    rng = np.random.default_rng(0)
    midpoints, directions = sample[
        rng.integers(len(sample), size=(2, CALIBRATION_ROWS))
    ]
    tangents = directions + rng.normal(0, sample.shape[1] ** -0.5, directions.shape)
    tangents -= (tangents * midpoints).sum(axis=1, keepdims=True) * midpoints
    tangents *= np.sqrt((1 - cosine) / 2) / np.linalg.norm(
        tangents, axis=1, keepdims=True
    )
    pairs = [
        (midpoints * np.sqrt((1 + cosine) / 2) + sign * tangents).astype(np.float32)
        for sign in (1, -1)
    ]
    num_probes = 2
    while num_probes < len(quantizer.centres):
        left, right = (quantizer.nearest_lists(side, num_probes) for side in pairs)
        if ((left == right[:, :1]) | (right == left[:, :1])).any(
            axis=1
        ).mean() >= recall:
            break
        num_probes += 1 + num_probes // 4
    return min(num_probes, len(quantizer.centres))


def nearest_centroids(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, with the nearest first."""
    half_norms = (centroids**2).sum(axis=1) / 2
    nearest = []
    for tile in np.array_split(points, 1 + len(points) * len(centroids) // TILE_SIZE):
        distances = half_norms - tile @ centroids.T
        if k == 1:
            nearest.append(distances.argmin(axis=1)[:, None])
        else:
            nearest.append(np.argpartition(distances, (0, k - 1), axis=1)[:, :k].copy())
    return np.concatenate(nearest)


def _kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(KMEANS_STEPS):
        assignments = nearest_centroids(points, centroids, 1)[:, 0]
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).transpose(1, 0, 2), np.float32
    )
