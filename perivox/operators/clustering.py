"""Distributed k-means over all embeddings.

Initialisation follows Bahmani et al., "Scalable K-Means++" (2012): a few passes sample candidates,
favouring points far from existing candidates, and one more weights each candidate by the number of
points assigned to it. Lloyd's algorithm then refines the centres.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from perivox.functions.batched import batch_udf, map_batches
from perivox.functions.numbers import uniform
from perivox.functions.vectors import from_matrix, squared_distances, to_matrix
from perivox.operators.statistics import group_sums, sum_over_batches

DRAWING_PASSES, CANDIDATES_PER_CLUSTER = 2, 32
# Stop iterating once at most this fraction of points would be reassigned.
CONVERGENCE_THRESHOLD = 0.015


class Clustering(NamedTuple):
    """A k-means result. `means` and `sizes` are exact for the nearest-centre assignment."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    # Upper bound on the within-cluster sum of squares.
    cost: float


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, 1 + len(vectors) * len(centres) // 2**22)
    return np.concatenate(
        [squared_distances(chunk, centres).argmin(axis=1) for chunk in chunks]
    )


def refine_groups(
    points: DataFrame,
    dim: int,
    assign_groups: Callable[[np.ndarray], np.ndarray],
    n_groups: int,
    n_clusters: int,
    seed: int,
) -> Clustering:
    """Fit at most `n_clusters` clusters with a cost no higher than that of the given grouping."""

    def sum_by_group(vectors: np.ndarray) -> np.ndarray:
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        return group_sums(
            np.column_stack([vectors, sq_norms]), assign_groups(vectors), n_groups
        )

    sums = sum_over_batches(points, dim, (n_groups, dim + 2), sum_by_group)
    sums = sums[sums[:, 0] > 0]
    sizes = sums[:, 0]
    means = sums[:, 1:-1] / sums[:, :1]
    if not len(sums):
        return Clustering(means, means, sizes, 0.0)
    baseline_cost = sums[:, -1].sum() - sizes @ (means * means).sum(axis=1)

    candidates, n_samples = means, CANDIDATES_PER_CLUSTER * n_clusters
    for iteration in range(DRAWING_PASSES):
        samples = _sample_distant_embeddings(
            points, candidates, n_samples, seed + iteration
        )
        candidates = np.vstack([candidates, samples])

    def sum_by_candidate(vectors: np.ndarray) -> np.ndarray:
        return group_sums(vectors, nearest_centre(vectors, candidates), len(candidates))

    cell_sums = sum_over_batches(
        points, dim, (len(candidates), dim + 1), sum_by_candidate
    )
    cell_sums = cell_sums[cell_sums[:, 0] > 0]
    cell_means = cell_sums[:, 1:] / cell_sums[:, :1]
    centres = seeds = _select_kmeans_pp_seeds(
        cell_means, cell_sums[:, 0], means, n_clusters, seed
    )
    for _ in range(30):
        cluster_sums = group_sums(
            cell_sums, nearest_centre(cell_means, centres), len(centres)
        )
        centres = _cluster_means(cluster_sums[:, 1:], centres)
    clustering = _run_lloyd_iterations(points, centres)
    # Seeds that include the group means take more iterations but cannot exceed the baseline cost.
    return (
        clustering
        if clustering.cost <= baseline_cost
        else _run_lloyd_iterations(points, seeds)
    )


def with_nearest_centre(
    points: DataFrame, centres: np.ndarray, means: np.ndarray | None = None
) -> DataFrame:
    """Add the nearest `centre_no` (lowest on ties) and the `distance` to it or its cluster mean."""
    if not len(centres):
        return points.selectExpr(
            "*", "int(NULL) AS centre_no", "double(NULL) AS distance"
        )

    @batch_udf("centre_no int, distance double")
    def assign(embeddings: pa.Array) -> pa.Array:
        vectors = to_matrix(embeddings, centres.shape[1])
        deltas = (vectors - centre for centre in centres)
        nearest = np.argmin(
            [np.einsum("ij,ij->i", delta, delta) for delta in deltas], axis=0
        )
        distance = np.linalg.norm(
            vectors - (centres if means is None else means)[nearest], axis=1
        )
        columns = [nearest.astype(np.int32), distance]
        return pa.StructArray.from_arrays(columns, ["centre_no", "distance"])

    return points.withColumn("_nearest", assign("embedding")).select(
        *points.columns, "_nearest.*"
    )


def _sample_distant_embeddings(
    points: DataFrame, centres: np.ndarray, n_samples: int, seed: int
) -> np.ndarray:
    """Sample distinct embeddings, weighted by squared distance to the nearest of `centres`.

    Uses weighted reservoir sampling: each embedding gets an exponential arrival time with its
    weight as the rate, and the `n_samples` earliest are kept.
    """
    dim = centres.shape[1]

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, reservoir = np.empty(0), np.empty((0, dim))
        for batch in batches:
            vectors = to_matrix(batch["embedding"], dim)
            sq_dists = ((vectors - centres[nearest_centre(vectors, centres)]) ** 2).sum(
                axis=1
            )
            batch_times = (
                -np.log1p(-batch["draw"].to_numpy()[sq_dists > 0])
                / sq_dists[sq_dists > 0]
            )
            times, indices = np.unique(
                np.concatenate([times, batch_times]), return_index=True
            )
            reservoir = np.vstack([reservoir, vectors[sq_dists > 0]])[
                indices[:n_samples]
            ]
            times = times[:n_samples]
        yield pa.record_batch({"time": times, "embedding": from_matrix(reservoir)})

    draws = points.select(
        "embedding", uniform("seeds", seed, ["embedding"]).alias("draw")
    )
    samples = map_batches(
        draws, sample_partition, "time double, embedding array<double>"
    ).distinct()
    return to_matrix(
        samples.orderBy("time").limit(n_samples).toArrow()["embedding"], dim
    )


def _select_kmeans_pp_seeds(
    candidates: np.ndarray,
    weights: np.ndarray,
    seeds: np.ndarray,
    n_seeds: int,
    seed: int,
) -> np.ndarray:
    """Extend `seeds` by sampling candidates by weight times squared distance (k-means++)."""
    rng = np.random.default_rng(seed)
    costs = weights * np.min(
        [((candidates - centre) ** 2).sum(axis=1) for centre in seeds], axis=0
    )
    while len(seeds) < n_seeds and costs.sum() > 0:
        new_centre = rng.choice(candidates, p=costs / costs.sum())
        seeds = np.vstack([seeds, new_centre])
        costs = np.minimum(
            costs, weights * ((candidates - new_centre) ** 2).sum(axis=1)
        )
    return seeds


def _run_lloyd_iterations(points: DataFrame, centres: np.ndarray) -> Clustering:
    """Run Lloyd's algorithm over all points until convergence."""
    current = None
    while True:
        sums = _assignment_sums(
            points, centres, centres if current is None else current.centres
        )
        sizes, (cost, n_reassigned) = sums[:, 0], sums[:, -2:].sum(axis=0)
        if current is not None and n_reassigned <= CONVERGENCE_THRESHOLD * sizes.sum():
            return current
        current = Clustering(
            centres, _cluster_means(sums[:, :-2], centres), sizes, cost
        )
        centres = current.means


def _assignment_sums(
    points: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> np.ndarray:
    """Return each centre's point count, vector sum, cost and number of reassigned points."""

    def sum_by_centre(vectors: np.ndarray) -> np.ndarray:
        sq_dists = squared_distances(vectors, centres)
        nearest = sq_dists.argmin(axis=1)
        is_reassigned = nearest != nearest_centre(vectors, prev_centres)
        values = np.column_stack([vectors, sq_dists.min(axis=1), is_reassigned])
        return group_sums(values, nearest, len(centres))

    dim = centres.shape[1]
    return sum_over_batches(points, dim, (len(centres), dim + 3), sum_by_centre)


def _cluster_means(sums: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    return np.where(sums[:, :1] > 0, sums[:, 1:] / np.maximum(sums[:, :1], 1), fallback)
