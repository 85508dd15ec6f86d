"""Sums, means and covariances of embeddings."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from perivox.functions.vectors import to_matrix


class Moments(NamedTuple):
    """Per-group embedding count, mean and scatter matrix (the sum of centred outer products)."""

    count: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray


def sum_over_batches(
    df: DataFrame,
    width: int,
    shape: tuple[int, ...],
    agg_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum the fixed-shape result of `agg_fn` over all batches of valid embeddings, in one pass.

    Each task emits one partial sum and Spark aggregates them, so only the total is collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            partial_sum += agg_fn(to_matrix(batch["embedding"], width))
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"place": indices, "value": partial_sum.ravel()[indices]})

    partial_sums = df.select("embedding").mapInArrow(
        sum_partition, "place bigint, value double"
    )
    indices, values = partial_sums.groupBy("place").sum("value").toArrow().columns
    result = np.zeros(shape)
    result.flat[np.asarray(indices, dtype=np.int64)] = np.asarray(
        values, dtype=np.float64
    )
    return result


def group_sums(values: np.ndarray, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    """Return each group's row count followed by its column sums."""
    column_sums = [np.bincount(group_ids, column, n_groups) for column in values.T]
    return np.column_stack([np.bincount(group_ids, minlength=n_groups), *column_sums])


def compute_moments(
    df: DataFrame,
    width: int,
    n_groups: int = 1,
    group_fn: Callable[[np.ndarray], np.ndarray] = lambda vectors: np.zeros(
        len(vectors), int
    ),
) -> Moments:
    """Compute the moments of valid embeddings, grouped by applying `group_fn` to the embeddings."""

    def sum_by_group(vectors: np.ndarray) -> np.ndarray:
        return group_sums(vectors, group_fn(vectors), n_groups)

    # Centre on first-pass means to avoid the catastrophic cancellation of raw sums of squares.
    sums = sum_over_batches(df, width, (n_groups, width + 1), sum_by_group)
    initial_means = sums[:, 1:] / np.maximum(sums[:, :1], 1)

    def sum_outer_products(vectors: np.ndarray) -> np.ndarray:
        group_ids = group_fn(vectors)
        centred = np.column_stack(
            [np.ones(len(vectors)), vectors - initial_means[group_ids]]
        )
        groups = (centred[group_ids == group_id] for group_id in range(n_groups))
        return np.array([group.T @ group for group in groups])

    sums = sum_over_batches(
        df, width, (n_groups, width + 1, width + 1), sum_outer_products
    )
    count = sums[:, 0, 0]
    first_order = sums[:, 0, 1:]
    second_order = sums[:, 1:, 1:]
    offset = first_order / np.maximum(count, 1)[:, None]
    return Moments(
        count,
        initial_means + offset,
        second_order - first_order[:, :, None] * offset[:, None, :],
    )
