"""Inverted multi-index whose cells are the Cartesian product of two codebooks, one per half of a unit vector.

See Babenko and Lempitsky, "The Inverted Multi-Index" (2012).
"""

from collections.abc import Iterator, Sequence

import numpy as np

_KMEANS_ITERATIONS = 12
_CALIBRATION_PAIRS = 4000


def fit_codebooks(
    sample: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Fit a k-means codebook of size `n_centroids` to each half of the sample's dimensions."""
    codebooks = []
    for subvectors in np.hsplit(sample, 2):
        centroids = subvectors[rng.choice(len(subvectors), n_centroids, replace=False)]
        for _ in range(_KMEANS_ITERATIONS):
            batches = np.array_split(subvectors, len(subvectors) // 1024 + 1)
            assignments = np.concatenate(
                [
                    _centroid_distances(batch, centroids).argmin(axis=1)
                    for batch in batches
                ]
            )
            sums = np.zeros_like(centroids)
            counts = np.bincount(assignments, minlength=n_centroids)[:, None]
            np.add.at(sums, assignments, subvectors)
            centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
        codebooks.append(centroids)
    return codebooks


def nearest_cells(
    vectors: np.ndarray, codebooks: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield one cell id per vector at each step, nearest first, using the multi-sequence algorithm.

    For each centroid in the first codebook, the frontier tracks the nearest centroid in the second that it has not
    yet been paired with. Only the frontier is searched, which avoids scanning the full grid.
    """
    dists_a, dists_b = (
        _centroid_distances(half, centroids)
        for half, centroids in zip(np.hsplit(vectors, 2), codebooks)
    )
    rows = np.arange(len(vectors))
    n_centroids = len(codebooks[1])
    order = np.argsort(dists_b, axis=1, kind="stable")
    dists_b = np.column_stack(
        [np.take_along_axis(dists_b, order, axis=1), np.full(len(vectors), np.inf)]
    )
    next_rank = np.zeros(dists_a.shape, np.int64)
    frontier = dists_a + dists_b[:, :1]
    for _ in range(len(codebooks[0]) * n_centroids):
        best = frontier.argmin(axis=1)
        yield best * n_centroids + order[rows, next_rank[rows, best]]
        next_rank[rows, best] += 1
        frontier[rows, best] = (
            dists_a[rows, best] + dists_b[rows, next_rank[rows, best]]
        )


def estimate_probe_count(
    sample: np.ndarray,
    codebooks: Sequence[np.ndarray],
    cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate how many cells to probe per vector to reach `recall` on worst-case pairs.

    Calibration pairs have a similarity of exactly `cosine`: a sample vector and a copy rotated along a direction in
    which the sample varies. A pair is found if either vector probes the other's nearest cell.
    """
    anchors, sample_a, sample_b = sample[
        rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))
    ]
    directions = sample_a - sample_b + rng.normal(0, 1e-6, anchors.shape)
    directions = l2_normalize(
        directions - (directions * anchors).sum(axis=1, keepdims=True) * anchors
    )
    rotated = cosine * anchors + np.sqrt(1 - cosine**2) * directions
    anchor_cells, rotated_cells = (
        next(nearest_cells(vectors, codebooks)) for vectors in (anchors, rotated)
    )
    is_found = np.zeros(len(anchors), bool)
    n_probes = 0
    for anchor_probes, rotated_probes in zip(
        nearest_cells(anchors, codebooks), nearest_cells(rotated, codebooks)
    ):
        is_found |= (anchor_probes == rotated_cells) | (rotated_probes == anchor_cells)
        n_probes += 1
        if is_found.mean() >= recall:
            break
    return n_probes


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T
