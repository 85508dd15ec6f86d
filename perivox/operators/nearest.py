"""Exact nearest-neighbour join on positions in any number of dimensions."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, row_number

from perivox.functions.geometry import AXES
from perivox.operators.blocks import Block, map_blocks, column_ddl
from perivox.operators.kdforest import KdForest, positions_in_runs
from perivox.operators.ranking import top_k
from perivox.operators.tiles import (
    TILE,
    NeighborSearchSpec,
    TilePartitioner,
    plan_tiles,
)

# Grid cell size as a multiple of the radius. At 16, a target is replicated to 1.4 cells on average.
CELL_RADII = 16


def nearest_join(
    sources: DataFrame,
    targets: DataFrame,
    source_id: str,
    target_id: str,
    by: Sequence[str] = (),
    k: int = 1,
    apart: str | None = None,
    axes: Sequence[str] = AXES,
    plan_by: DataFrame | None = None,
) -> DataFrame:
    """Join each source to its `k` nearest targets among those with equal `by` keys.

    There is no radius limit, and ties go to the smaller `target_id`. If `apart` names a column on
    both sides, targets with the same value as the source are excluded. `axes` names the coordinate
    columns on both sides, which must be finite doubles. Keys must be non-null, and ids unique
    within a group; duplicate target rows are allowed only for `k` = 1. If the sources are expensive
    to read, pass roughly the same positions as `plan_by`, which is then sampled to plan the join.

    The result has the source's columns, the target's other columns, `distance_nm`, and a 1-based
    `neighbour_no`. An unmatched source keeps one row, in which the added columns are null.

    The join takes one shuffle by group. Hot groups are split into tiles first, and a second
    shuffle merges the partial results of sources that were replicated to several tiles.
    """
    search_spec = NeighborSearchSpec(k=k, owner=apart, axes=axes)
    source_columns = sources.columns
    target_columns = [name for name in targets.columns if name not in source_columns]
    planning_df = sources if plan_by is None else plan_by
    partitioner = plan_tiles(
        targets, [target_id], by, search_spec, planning_df, [source_id]
    )
    if partitioner.has_piles:
        # Tasks prune small sets of co-located targets. Large sets must be pruned beforehand.
        targets = _drop_excess_duplicates(targets, target_id, [*by, *axes], k, apart)

    def match_block(block: Block) -> Iterator[pa.Table]:
        members = search_spec.positions(block.members, block.member_groups)
        probes = search_spec.positions(block.visitors, block.visitor_groups)
        ids = block.members[target_id].to_numpy()
        candidates = members.first_of_equals(ids, k)
        pairs = KdForest(members.take(candidates)).nearest(probes, k, ids[candidates])
        unmatched = np.flatnonzero(
            np.bincount(pairs.probe, minlength=len(probes.tree)) == 0
        )
        source_rows = np.concatenate([pairs.probe, unmatched])
        null_mask = np.arange(len(source_rows)) >= len(pairs.probe)

        def pad_with_nulls(values: np.ndarray) -> pa.Array:
            return pa.array(np.pad(values, (0, len(unmatched))), mask=null_mask)

        columns = [
            *block.visitors.select(source_columns).take(source_rows).columns,
            *block.members.select(target_columns)
            .take(pad_with_nulls(candidates[pairs.member]))
            .columns,
            pad_with_nulls(np.sqrt(pairs.squared)),
            pad_with_nulls(positions_in_runs(pairs.probe).astype(np.int32) + 1),
        ]
        yield pa.table(
            columns, [*source_columns, *target_columns, "distance_nm", "neighbour_no"]
        )

    def search(
        partitioner: TilePartitioner, sources: DataFrame, targets: DataFrame
    ) -> DataFrame:
        matches = map_blocks(
            partitioner.settle(targets),
            partitioner.send(sources, [source_id]),
            [*by, TILE],
            match_block,
            column_ddl(sources, source_columns)
            + column_ddl(targets, target_columns)
            + ["distance_nm double", "neighbour_no int"],
            partitioner.n_rows * k,
        )
        return (
            keep_nearest(matches, source_id, target_id, by, k)
            if partitioner.is_split
            else matches
        )

    if plan_by is not None or not partitioner.lists_split_groups:
        return search(partitioner, sources, targets)
    # Reading both sides twice lets the results of unsplit groups skip the second shuffle.
    hot, unsplit = zip(partitioner.divide(sources), partitioner.divide(targets))
    return search(partitioner, *hot).union(
        search(TilePartitioner(by, n_rows=partitioner.n_rows), *unsplit)
    )


def nearest_within(
    sources: DataFrame,
    targets: DataFrame,
    source_id: str,
    target_id: str,
    by: Sequence[str],
    radius: float,
    plan_by: DataFrame | None = None,
) -> DataFrame:
    """Add to each source the `target_id` and `distance_nm` of its nearest target within `radius`.

    The radius allows every group to be partitioned on a uniform grid, with targets replicated to
    each cell in range. A source then searches only its own cell, and only hot cells need tiling.
    """
    cell_size = f"{max(CELL_RADII * radius, 1.0)}D"
    margin = f"{radius * (1 + 1e-6)}D"
    cell_columns = [f"_cell_{a}" for a in AXES]
    for a in AXES:
        cell_range = f"floor(({a} - {margin}) / {cell_size}), floor(({a} + {margin}) / {cell_size})"
        targets = targets.selectExpr(
            "*", f"explode(sequence({cell_range})) AS _cell_{a}"
        )
    # Hash collisions between cells are harmless: they only add candidate targets.
    cell_key = F.hash(*[expr(f"floor({a} / {cell_size})") for a in AXES])
    matches = nearest_join(
        sources.withColumn("_cell", cell_key),
        targets.withColumn("_cell", F.hash(*cell_columns)).drop(*cell_columns),
        source_id,
        target_id,
        [*by, "_cell"],
        plan_by=None if plan_by is None else plan_by.withColumn("_cell", cell_key),
    )
    match_exprs = [
        f"if(distance_nm <= {radius}D, {c}, NULL) AS {c}"
        for c in (target_id, "distance_nm")
    ]
    return matches.selectExpr(*sources.columns, *match_exprs)


def keep_nearest(
    matches: DataFrame,
    source_id: str,
    target_id: str,
    by: Sequence[str] = (),
    k: int = 1,
) -> DataFrame:
    """Merge partial results of `nearest_join`. The output is partitioned and sorted by source."""
    window = Window.partitionBy(source_id, *by).orderBy(
        asc_nulls_last("distance_nm"), target_id
    )
    return (
        matches.repartition(source_id)
        .withColumn("neighbour_no", row_number().over(window))
        .filter(f"neighbour_no <= if(distance_nm IS NULL, 1, {k})")
        .withColumn("neighbour_no", expr("if(distance_nm IS NULL, NULL, neighbour_no)"))
    )


def _drop_excess_duplicates(
    targets: DataFrame, target_id: str, site: list[str], k: int, apart: str | None
) -> DataFrame:
    """Drop targets that can never match because enough targets at their site have smaller ids."""
    if apart is None:
        return top_k(targets, site, [target_id], k)
    # A source excludes one `apart` value, and so at most k of the remaining rows at a site.
    return top_k(
        top_k(targets, [*site, apart], [target_id], k), site, [target_id], 2 * k
    )
