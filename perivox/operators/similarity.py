"""Approximate nearest neighbour search over embeddings, using an inverted file (IVF) index.

Targets are clustered into k-means cells, fitted in Spark on all targets, and nearby cells are
grouped into a *shard* that fits in one task. Each source probes a *beam* of its nearest cells. It
is shuffled once to each shard containing one of its top-ranked cells, so a wider beam adds compute
but no shuffle. The beam needed for a given recall depends on the data, so it is tuned on a sample.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, expr, xxhash64

from perivox.functions.batched import batch_udf, map_batches
from perivox.functions.numbers import uniform
from perivox.functions.vectors import mean_vector, squared_distances, to_matrix
from perivox.operators.blocks import column_ddl
from perivox.operators.ranking import top_k
from perivox.operators.skew import Lookup
from perivox.scratch import materialise, materialise_compressed
from perivox.settings import task_rows

# Minimum average rows per cell, and the largest row count that is kept as a single cell.
CELL_ROWS, TOP_ROWS = 128, 2_048
# Target and source rows per task, as multiples of `task_rows`.
TARGETS_PER_TASK, SOURCES_PER_TASK = 8, 16
# Distances computed per NumPy chunk, and source rows searched per batch.
STEP_SIZE, STEP_ROWS = 1 << 20, 16_384
# Cost of shuffling a source to one more shard, measured in target comparisons.
VISIT_COST = 10_000


class _Beam(NamedTuple):
    """Search parameters: probe the `width` nearest cells within the `lead` nearest ones' shards."""

    width: int
    lead: int


class _Cells(NamedTuple):
    """The non-empty target cells, ordered by shard."""

    numbers: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    shards: np.ndarray

    def reached(self, vectors: np.ndarray, beam: _Beam) -> tuple[np.ndarray, ...]:
        """Return each probe's row, cell index, and whether it is the row's first in its shard."""
        indices, scores = _nearest(vectors, self.centres, beam.width)
        indices = np.take_along_axis(indices, scores.argsort(), 1)
        indices = np.sort(np.where(self.are_visited(indices, beam.lead), indices, -1))
        rows = np.nonzero(indices >= 0)[0]
        indices = indices[indices >= 0]
        return (
            rows,
            indices,
            np.diff([rows, self.shards[indices]], prepend=-1).any(axis=0),
        )

    def are_visited(self, cell_indices: np.ndarray, lead: int) -> np.ndarray:
        """Return a mask of the cells sharing a shard with one of the first `lead` in their row."""
        shards = self.shards[cell_indices]
        is_visited = np.zeros((len(cell_indices), self.shards[-1] + 1), bool)
        np.put_along_axis(is_visited, shards[:, :lead], True, 1)
        return np.take_along_axis(is_visited, shards, 1)


def similarity_join(
    sources: DataFrame,
    targets: DataFrame,
    width: int,
    k: int,
    recall: float,
    slack: float = 1.0,
    seed: int = 0,
    n_trials: int = 600,
) -> DataFrame:
    """Join each source to its approximate `k` nearest targets, or all if there are fewer.

    Both inputs need `id` and a valid `embedding`, and are read several times. The result has `id`,
    `neighbour_no`, `neighbour_id`, the exact `distance` and the target's extra columns. `recall` is
    the approximate fraction of result rows within `slack` times the true k-th nearest distance,
    estimated by brute-force search for about `n_trials` random sources. If `sources` is `targets`,
    self-matches are excluded.
    """
    n_self = int(sources is targets)
    indexed, cells = _assign_targets_to_cells(
        _drop_excess_duplicates(targets, k + n_self), width, seed
    )
    sources = sources.select("id", "embedding")
    trial_rate = min(1.0, n_trials / max(sources.count(), 1))
    trials = sources.filter(uniform("trials", seed, ["id"]) < trial_rate).toArrow()
    vectors = to_matrix(trials["embedding"], width)

    # Cells are non-empty, so probing this many always yields enough targets.
    beam = _Beam(k + n_self, k + n_self)
    if len(trials) and beam.width < len(cells.numbers):
        self_ids = trials["id"].to_numpy() if n_self else None
        hit_counts = _count_acceptable_neighbours(
            indexed, cells, vectors, self_ids, k, slack
        )
        beam = _select_cheapest_beam(
            cells, vectors, hit_counts, k, recall, least=k + n_self
        )

    _, cell_indices, is_first = cells.reached(vectors, beam)
    visits = (
        np.bincount(cell_indices[is_first], minlength=len(cells.numbers)) / trial_rate
    )
    routed = sources.withColumn("cells", explode(_cells_by_shard(cells, beam)))
    pairs = _search(
        routed,
        indexed,
        _plan_tasks(indexed.sparkSession, cells, visits),
        width,
        k + n_self,
    )
    candidates = pairs.filter("id <> neighbour_id") if n_self else pairs
    neighbours = top_k(
        candidates, ["id"], ["distance", "neighbour_id"], k, "neighbour_no"
    )
    return neighbours.select("id", "neighbour_no", *pairs.columns[1:])


def _drop_excess_duplicates(targets: DataFrame, k: int) -> DataFrame:
    """Keep the first `k` targets per distinct embedding, since later ones can never be returned.

    Only embeddings with more than `k` copies are shuffled for ranking.
    """
    hashed = targets.withColumn("_site", xxhash64("embedding"))
    hot_keys = Lookup.computed(
        hashed.groupBy("_site").count().filter(f"count > {k}").select("_site")
    )
    if not hot_keys.n_bytes:
        return targets
    capped = materialise(
        top_k(hot_keys.join(hashed, ["_site"], "left_semi"), ["embedding"], ["id"], k)
    )
    return (
        hot_keys.join(hashed, ["_site"], "left_anti").unionByName(capped).drop("_site")
    )


def _assign_targets_to_cells(
    targets: DataFrame, width: int, seed: int
) -> tuple[DataFrame, _Cells]:
    """Assign each target to its nearest `cell`, returning the targets and the cell metadata."""
    centres = _fit_centres(targets, width, seed)
    indexed = materialise_compressed(targets.withColumn("cell", _nearest_cell(centres)))
    cell_ids, sizes = np.array(
        sorted(indexed.groupBy("cell").count().collect()) or [(0, 0)]
    ).T
    max_rows = TARGETS_PER_TASK * task_rows(targets.sparkSession)
    groups = list(_partition_cells(centres[cell_ids], sizes, max_rows))
    order = np.concatenate(groups)
    shards = np.arange(len(groups)).repeat(list(map(len, groups)))
    return indexed, _Cells(
        cell_ids[order], centres[cell_ids[order]], sizes[order], shards
    )


def _fit_centres(df: DataFrame, width: int, seed: int) -> np.ndarray:
    """Fit k-means centres with one Lloyd iteration, initialised from randomly sampled rows.

    The number of centres grows with the square root of the row count, which balances the cost of
    selecting cells against the cost of searching them.
    """
    n_rows = df.count()
    if n_rows > TOP_ROWS:
        sample_rate = min(1 / CELL_ROWS, 2 / math.sqrt(n_rows))
        sample = (
            df.filter(uniform("centres", seed, ["id"]) < sample_rate)
            .toArrow()
            .sort_by("id")
        )
        if len(sample):
            cell = _nearest_cell(to_matrix(sample["embedding"], width))
            by_cell = df.withColumn("cell", cell).groupBy("cell")
            means = by_cell.agg(mean_vector("embedding", width).alias("mean"))
            return to_matrix(means.toArrow().sort_by("cell")["mean"], width)
    return np.zeros((1, width))


def _partition_cells(
    centres: np.ndarray, sizes: np.ndarray, max_rows: int
) -> Iterator[np.ndarray]:
    """Split cells by bisecting k-means until each group has one cell or at most `max_rows` rows."""
    pending = [np.arange(len(sizes))]
    while pending:
        group = pending.pop()
        if len(group) == 1 or sizes[group].sum() <= max_rows:
            yield group
            continue
        centred = centres[group] - centres[group].mean(axis=0)
        projection = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        is_upper = projection.argsort().argsort() >= len(group) // 2
        for _ in range(10):
            means = np.array(
                [centred[mask].mean(axis=0) for mask in (~is_upper, is_upper)]
            )
            is_nearer_upper = squared_distances(centred, means).argmin(axis=1) == 1
            if 0 < is_nearer_upper.sum() < len(group):
                is_upper = is_nearer_upper
        pending += [group[is_upper], group[~is_upper]]


def _nearest_cell(centres: np.ndarray) -> Column:
    @batch_udf("bigint")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _nearest(to_matrix(embeddings, centres.shape[1]), centres, 1)[0].ravel()
        )

    return assign_cell("embedding")


def _cells_by_shard(cells: _Cells, beam: _Beam) -> Column:
    """Return a column of the cells each source probes, grouped into one list per shard."""

    @batch_udf("array<array<int>>")
    def select_cells(embeddings: pa.Array) -> pa.Array:
        rows, indices, is_first = cells.reached(
            to_matrix(embeddings, cells.centres.shape[1]), beam
        )
        inner_offsets = np.append(np.flatnonzero(is_first), is_first.size).astype(
            np.int32
        )
        outer_offsets = np.searchsorted(
            rows[is_first], np.arange(len(embeddings) + 1)
        ).astype(np.int32)
        cell_lists = pa.ListArray.from_arrays(
            inner_offsets, cells.numbers[indices].astype(np.int32)
        )
        return pa.ListArray.from_arrays(outer_offsets, cell_lists)

    return select_cells("embedding")


def _select_cheapest_beam(
    cells: _Cells,
    trials: np.ndarray,
    hit_counts: np.ndarray,
    k: int,
    recall: float,
    least: int,
) -> _Beam:
    """Return the cheapest beam of `least` or more cells that achieves `recall` on the trials."""
    ranked_cells = squared_distances(trials, cells.centres).argsort()
    hit_counts = np.take_along_axis(hit_counts, ranked_cells, 1)
    n_cells = len(cells.numbers)
    has_hit = np.arange(k) < hit_counts.sum(axis=1, keepdims=True)
    costs = {}
    for lead in np.unique(
        np.geomspace(least, n_cells, 24).round().astype(int)
    ).tolist():
        cumulative_hits = (hit_counts * cells.are_visited(ranked_cells, lead)).cumsum(
            axis=1
        )
        min_widths = np.column_stack(
            [(cumulative_hits <= i).sum(axis=1) + 1 for i in range(k)]
        )
        beam = _Beam(
            max(least, int(np.quantile(min_widths[has_hit], recall, method="higher"))),
            lead,
        )
        if beam.width <= n_cells:
            _, probed_cells, is_first = cells.reached(trials, beam)
            costs[beam] = VISIT_COST * is_first.sum() + cells.sizes[probed_cells].sum()
        if beam.width <= lead:
            break
    return min(costs, key=costs.get)


def _count_acceptable_neighbours(
    filed: DataFrame,
    cells: _Cells,
    trials: np.ndarray,
    self_ids: np.ndarray | None,
    k: int,
    slack: float,
) -> np.ndarray:
    """Count the targets within `slack` times the true k-th nearest distance, per trial and cell."""

    def compute_sq_distances(targets: pa.RecordBatch) -> np.ndarray:
        sq_distances = squared_distances(
            trials, to_matrix(targets["embedding"], trials.shape[1])
        )
        if self_ids is not None:
            sq_distances[self_ids[:, None] == np.asarray(targets["id"])] = np.inf
        return sq_distances

    exact_knn, thresholds = _smallest_k_per_trial(
        filed, compute_sq_distances, len(trials), k
    ), np.zeros(len(trials))
    np.maximum.at(
        thresholds, exact_knn["trial"].to_numpy(), exact_knn["value"].to_numpy()
    )
    # Add a tolerance for floating-point rounding, which may differ between the two passes.
    thresholds = slack**2 * thresholds + 1e-12 * (thresholds + (trials**2).sum(axis=1))
    shape = (len(trials), cells.numbers.max() + 1)
    chunk_size = max(STEP_SIZE // len(trials), 1)

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                targets = batch.slice(start, chunk_size)
                trial, target = np.nonzero(
                    compute_sq_distances(targets) <= thresholds[:, None]
                )
                np.add.at(counts, (trial, targets["cell"].to_numpy()[target]), 1)
        trial, cell = np.nonzero(counts)
        yield pa.record_batch({"trial": trial, "cell": cell, "n": counts[trial, cell]})

    partial_counts = map_batches(
        filed, count_hits, "trial bigint, cell bigint, n bigint"
    )
    total_counts = partial_counts.groupBy("trial", "cell").sum("n").toArrow()
    trial, cell, totals = map(np.asarray, total_counts.columns)
    hit_counts = np.zeros(shape, np.int64)
    hit_counts[trial, cell] = totals
    return hit_counts[:, cells.numbers]


def _smallest_k_per_trial(
    df: DataFrame,
    distance_fn: Callable[[pa.RecordBatch], np.ndarray],
    n_trials: int,
    k: int,
) -> pa.Table:
    """Return the `k` smallest finite values of `distance_fn` over all rows, for each `trial`."""
    chunk_size = max(STEP_SIZE // n_trials, 1)

    def find_local_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smallest = np.full((n_trials, k), np.inf)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                candidates = np.hstack(
                    [smallest, distance_fn(batch.slice(start, chunk_size))]
                )
                smallest = np.partition(candidates, k)[:, :k]
        yield pa.record_batch(
            {"trial": np.arange(n_trials).repeat(k), "value": smallest.ravel()}
        )

    values = map_batches(df, find_local_top_k, "trial bigint, value double")
    return top_k(
        values.filter(col("value") < np.inf), ["trial"], ["value"], k
    ).toArrow()


def _plan_tasks(spark: SparkSession, cells: _Cells, visits: np.ndarray) -> DataFrame:
    """Map cells to tasks, splitting oversized shards and replicating those with many `visits`."""
    base_rows = task_rows(spark)
    n_targets = np.bincount(cells.shards, cells.sizes)
    n_sources = np.bincount(cells.shards, visits)
    # The trial sample may miss a hot shard, so assume a load at least proportional to its size.
    n_sources = np.maximum(
        n_sources, n_sources.sum() * n_targets / max(n_targets.sum(), 1)
    )
    sources_per_core = n_sources.sum() / spark.sparkContext.defaultParallelism
    n_splits = np.ceil(n_targets / (TARGETS_PER_TASK * base_rows)).clip(1)
    n_replicas = np.ceil(
        n_sources / np.clip(sources_per_core, base_rows, SOURCES_PER_TASK * base_rows)
    ).clip(1)
    layout = {
        "_parts": n_splits,
        "_copies": n_replicas,
        "_end": np.cumsum(n_splits * n_replicas),
    }
    columns = {
        name: values[cells.shards].astype(np.int32) for name, values in layout.items()
    }
    return spark.createDataFrame(pa.table({"cell": cells.numbers, **columns}))


def _search(
    sources: DataFrame, filed: DataFrame, tasks: DataFrame, width: int, k: int
) -> DataFrame:
    """Find the `k` nearest targets in each source row's `cells`, per split of their shard."""
    extra_cols = [
        name for name in filed.columns if name not in ("id", "embedding", "cell")
    ]

    def assign_tasks(df: DataFrame, hash_over: str, replicate_over: str) -> DataFrame:
        return (
            df.join(broadcast(tasks), "cell")
            .withColumn(f"{hash_over}_no", expr(f"pmod(hash(id), {hash_over})"))
            .withColumn(
                f"{replicate_over}_no",
                expr(f"explode(sequence(0, {replicate_over} - 1))"),
            )
            .selectExpr(
                *df.columns, "_end - 1 - _parts_no * _copies - _copies_no AS _task"
            )
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_tables, shard = [], None
        for table in _coalesce_batches(batches):
            if n_targets := table["cells"].null_count:
                target_tables.append(table[:n_targets])
            if n_targets < len(table):
                if target_tables:
                    target_tables, shard = [], _Shard(
                        pa.concat_tables(target_tables), width, extra_cols
                    )
                if shard:
                    yield from shard.answers(table[n_targets:], k).to_batches()

    queries = assign_tasks(
        sources.withColumn("cell", expr("cells[0]")),
        hash_over="_copies",
        replicate_over="_parts",
    )
    combined = assign_tasks(
        filed, hash_over="_parts", replicate_over="_copies"
    ).unionByName(queries, True)
    partitioned = combined.repartitionById(
        max(tasks.toArrow()["_end"].to_pylist()), "_task"
    )
    targets_first = expr(f"if(cells IS NULL, cell, cell + {1 << 32})")
    schema = [
        "id bigint",
        "neighbour_id bigint",
        "distance double",
        *column_ddl(filed, extra_cols),
    ]
    return map_batches(
        partitioned.sortWithinPartitions(targets_first, "id"),
        search_partition,
        ", ".join(schema),
    )


class _Shard:
    """An in-memory index of one task's targets, sorted by cell."""

    def __init__(self, targets: pa.Table, width: int, extra_cols: list[str]):
        self._vectors = to_matrix(targets["embedding"], width)
        self._cells = targets["cell"].to_numpy()
        self._facts = targets.select(["id", *extra_cols]).combine_chunks()

    def answers(self, sources: pa.Table, k: int) -> pa.Table:
        """Return the `k` nearest targets in each source's `cells`, with exact distances."""
        vectors = to_matrix(sources["embedding"], self._vectors.shape[1])
        cell_lists = sources["cells"].combine_chunks()
        cells = cell_lists.flatten().to_numpy()
        source_rows = np.arange(len(cell_lists)).repeat(
            cell_lists.value_lengths().to_numpy()
        )[cells.argsort()]
        cells, counts = np.unique(cells, return_counts=True)
        best = np.full((len(vectors), k), -1)
        scores = np.full((len(vectors), k), np.inf)
        for cell, rows in zip(cells, np.split(source_rows, counts.cumsum())):
            start, stop = np.searchsorted(self._cells, [cell, cell + 1])
            if start < stop:
                indices, new_scores = _nearest(
                    vectors[rows], self._vectors[start:stop], k
                )
                merged_scores = np.hstack([scores[rows], new_scores])
                top = merged_scores.argsort(axis=1, kind="stable")[:, :k]
                best[rows] = np.take_along_axis(
                    np.hstack([best[rows], start + indices]), top, 1
                )
                scores[rows] = np.take_along_axis(merged_scores, top, 1)
        distances = [
            np.linalg.norm(vectors - self._vectors[idx], axis=1) for idx in best.T
        ]
        row, rank = np.nonzero(best >= 0)
        ids, *extra_cols = self._facts.take(best[row, rank]).columns
        columns = [
            sources["id"].take(row),
            ids,
            np.array(distances)[rank, row],
            *extra_cols,
        ]
        return pa.table(
            columns, ["id", "neighbour_id", "distance", *self._facts.column_names[1:]]
        )


def _nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of up to `k` nearest candidates per query, unsorted.

    Scores increase with distance but are not distances themselves.
    """
    k = min(k, len(candidates))
    half_sq_norms = np.einsum("ij,ij->i", candidates, candidates) / 2
    indices = np.empty((len(queries), k), np.int64)
    best_scores = np.empty((len(queries), k))
    chunk_size = max(STEP_SIZE // len(candidates), 1)
    buffer = np.empty((min(chunk_size, len(queries)), len(candidates)))
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores = np.matmul(
            queries[chunk], candidates.T, out=buffer[: len(queries) - start]
        )
        np.subtract(half_sq_norms, scores, out=scores)
        indices[chunk] = _smallest_k_indices(scores, k)
        best_scores[chunk] = np.take_along_axis(scores, indices[chunk], 1)
    return indices, best_scores


def _smallest_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the `k` smallest scores in each row.

    `min` is much cheaper than `argpartition`, so columns are pruned in groups first: the `k` groups
    with the smallest minima contain the `k` smallest grouped scores.
    """
    n_rows, n_columns = scores.shape
    group_size = math.isqrt(n_columns // k)
    if k == 1:
        return scores.argmin(axis=1)[:, None]
    if group_size < 3:
        return scores.argpartition(k - 1)[:, :k]
    n_groups = n_columns // group_size
    minima = (
        scores[:, : group_size * n_groups]
        .reshape(n_rows, group_size, n_groups)
        .min(axis=1)
    )
    members = minima.argpartition(k - 1)[:, :k, None] + n_groups * np.arange(group_size)
    ungrouped = np.tile(np.arange(group_size * n_groups, n_columns), (n_rows, 1))
    candidates = np.hstack([members.reshape(n_rows, -1), ungrouped])
    top = np.take_along_axis(scores, candidates, 1).argpartition(k - 1)[:, :k]
    return np.take_along_axis(candidates, top, 1)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= STEP_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
