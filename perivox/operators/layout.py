"""A neighbour-preserving 2-D layout of embeddings, fitted on the full dataset.

Each distinct embedding is linked to its most similar neighbours and initialised at its first two
principal components. Edges then attract while the rest of the layout repels (McInnes et al.,
"UMAP", 2018). Each pass partitions the layout into tiles. A task updates its own tile's rows, given
the positions of their neighbours in other tiles and the global density of the layout.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, floor, sort_array, xxhash64

from perivox.functions.batched import batch_udf
from perivox.functions.vectors import to_matrix
from perivox.operators.similarity import similarity_join
from perivox.operators.skew import lookup_join
from perivox.operators.statistics import compute_moments
from perivox.operators.tiles import TILE, NeighborSearchSpec, plan_tiles
from perivox.scratch import IterationCheckpoints, materialise, materialise_with_cleanup
from perivox.settings import task_rows

MAP_COLUMNS = ("map_x", "map_y")
NEIGHBOURS, RECALL = 10, 0.6
PASSES, STEPS_PER_PASS = 3, 70
# Number of negative samples per row and step, and the repulsion strength of each.
PUSHES, PUSH = 5, 6.0
# Coordinates are clipped to [-EXTENT, EXTENT] to bound the size of the density grid.
EXTENT, GRID_STEP = 32.0, 0.25


def with_map_position(df: DataFrame, width: int, seed: int) -> DataFrame:
    """Add `map_x` and `map_y` to rows with a valid `embedding`. Duplicates share a position."""
    keyed_df = df.withColumn("_site", xxhash64("embedding"))
    sites = materialise(
        keyed_df.selectExpr("_site AS id", "embedding").dropDuplicates(["id"])
    )
    checkpoints = IterationCheckpoints()
    with checkpoints.next():
        layout = materialise_with_cleanup(
            df.sparkSession, partial(_build_neighbour_graph, sites, width, seed)
        )
    for pass_index in range(PASSES):
        with checkpoints.next():
            updated = _update_positions(layout, pass_index, seed)
            layout = materialise(
                updated if pass_index + 1 < PASSES else updated.drop("neighbours")
            )
    joined_df = lookup_join(
        keyed_df, layout.withColumnRenamed("id", "_site"), ["_site"]
    )
    return joined_df.select(*df.columns, *MAP_COLUMNS)


def _build_neighbour_graph(sites: DataFrame, width: int, seed: int) -> DataFrame:
    """Return each site's `id`, initial position and the ids of its `neighbours`."""
    # Single precision is enough for the similarity search and halves the data it shuffles.
    embeddings = sites.selectExpr("id", "CAST(embedding AS array<float>) AS embedding")
    pairs = similarity_join(
        embeddings, embeddings, width, NEIGHBOURS, RECALL, seed=seed
    )
    neighbours = sort_array(collect_list("neighbour_id")).alias("neighbours")
    adjacency = pairs.groupBy("id").agg(neighbours)
    return _project_to_2d(sites, width).join(adjacency.hint("merge"), "id", "left")


def _project_to_2d(sites: DataFrame, width: int) -> DataFrame:
    count, mean, scatter = (values[0] for values in compute_moments(sites, width))
    variances, eigenvectors = np.linalg.eigh(scatter / max(count, 1))
    axes = np.resize(eigenvectors.T[::-1], (2, width))
    scale = 3 / (variances[-1] ** 0.5 or 1)

    @batch_udf("map_x double, map_y double")
    def project(embeddings: pa.Array) -> pa.Array:
        centred = to_matrix(embeddings, width) - mean
        position = axes @ centred.T
        # Offset by the PCA residual. Otherwise a cluster far from the plane would start among
        # unrelated points and be too small to separate from them.
        position[1] += np.linalg.norm(centred - position.T @ axes, axis=1)
        return pa.StructArray.from_arrays(
            list((scale * position).clip(-EXTENT, EXTENT)), MAP_COLUMNS
        )

    return sites.withColumn("place", project("embedding")).select("id", "place.*")


def _update_positions(layout: DataFrame, pass_index: int, seed: int) -> DataFrame:
    cells = layout.groupBy(
        *[floor(col(axis) / GRID_STEP).alias(axis) for axis in MAP_COLUMNS]
    )
    density = (
        cells.count().toArrow().sort_by([(axis, "ascending") for axis in MAP_COLUMNS])
    )
    corners = GRID_STEP * _as_complex(density)
    counts = density["count"].to_numpy()

    def optimise_tile(tile: pa.Table, endpoints: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        endpoints = endpoints.sort_by("end")
        ids = tile["id"].to_numpy()
        adjacency = tile["neighbours"].combine_chunks()
        edge_src = adjacency.value_parent_indices().to_numpy()
        dst_ids = adjacency.flatten().to_numpy()
        local_idx = np.searchsorted(ids, dst_ids) % len(ids)
        remote_idx = len(ids) + np.searchsorted(endpoints["end"].to_numpy(), dst_ids)
        edge_dst = np.where(ids[local_idx] == dst_ids, local_idx, remote_idx)
        positions = np.concatenate([_as_complex(tile), _as_complex(endpoints)])

        rng = np.random.default_rng([seed % 2**32, pass_index])
        negatives = rng.choice(
            corners, 2 * PUSHES * len(ids) + 10_000, p=counts / counts.sum()
        )
        negatives += GRID_STEP * (
            rng.random(len(negatives)) + 1j * rng.random(len(negatives))
        )
        updated = _descend(
            positions, len(ids), edge_src, edge_dst, negatives, pass_index, rng
        )
        columns = [
            ids,
            updated.real.astype(float),
            updated.imag.astype(float),
            adjacency,
        ]
        return pa.table(columns, ["id", *MAP_COLUMNS, "neighbours"])

    tiled_df = plan_tiles(
        layout, ["id"], [], NeighborSearchSpec(axes=MAP_COLUMNS)
    ).settle(layout)
    # Deduplicate so that each tile receives a neighbour's position only once.
    requests = tiled_df.selectExpr(
        f"{TILE} AS asker", "explode(neighbours) AS end"
    ).distinct()
    position_lookup = layout.select("id", *MAP_COLUMNS).toDF("end", *MAP_COLUMNS)
    endpoints = requests.join(position_lookup.hint("merge"), "end")
    # Updating a row costs far more than reading it, so Spark must not coalesce these partitions.
    n_tasks = int(counts.sum()) // task_rows(layout.sparkSession) + 1
    by_tile = tiled_df.repartition(n_tasks, TILE).groupBy(TILE)
    cogrouped = by_tile.cogroup(
        endpoints.repartition(n_tasks, "asker").groupBy("asker")
    )
    return cogrouped.applyInArrow(optimise_tile, layout.schema)


def _descend(
    positions: np.ndarray,
    n_local: int,
    edge_src: np.ndarray,
    edge_dst: np.ndarray,
    negatives: np.ndarray,
    pass_index: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run one pass of gradient descent on the first `n_local` positions (complex numbers)."""
    local = positions[:n_local]
    velocity = np.zeros(n_local, positions.dtype)
    inertia = (
        1
        + np.bincount(np.concatenate([edge_src, edge_dst]), minlength=len(positions))[
            :n_local
        ]
    )
    for step in range(pass_index * STEPS_PER_PASS, (pass_index + 1) * STEPS_PER_PASS):
        deltas = positions[edge_dst] - positions[edge_src]
        force = np.zeros_like(positions)
        attraction = deltas * (1 / (1 + _squared_magnitude(deltas)))
        np.add.at(force, edge_src, attraction)
        np.subtract.at(force, edge_dst, attraction)
        offset = rng.integers(len(negatives) - PUSHES * n_local)
        deltas = local - negatives[offset : offset + PUSHES * n_local].reshape(
            PUSHES, -1
        )
        dist_sq = _squared_magnitude(deltas)
        repulsion = (deltas * (PUSH / ((0.05 + dist_sq) * (1 + dist_sq)))).sum(axis=0)
        learning_rate = 1 - step / (PASSES * STEPS_PER_PASS)
        velocity = (
            0.8 * velocity + learning_rate * (force[:n_local] + repulsion) / inertia
        )
        local += velocity
    return local.real.clip(-EXTENT, EXTENT) + 1j * local.imag.clip(-EXTENT, EXTENT)


def _squared_magnitude(values: np.ndarray) -> np.ndarray:
    return values.real**2 + values.imag**2


def _as_complex(table: pa.Table) -> np.ndarray:
    x, y = (table[axis].to_numpy() for axis in MAP_COLUMNS)
    return (x + 1j * y).astype(np.complex64)
