"""Range joins between positions and boxes, implemented as equi-joins on grid cells.

Each box is indexed by the few cells it overlaps on a grid whose cells roughly match its size and
shape. A position then looks up one cell per grid in use. A box that spans the whole volume thus
needs barely more index rows than a small one, and adjacent long, thin boxes do not cause skew.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from perivox.concurrency import run_concurrently
from perivox.functions.geometry import (
    AXES,
    BOUNDS,
    LOWER,
    UPPER,
    has_volume,
    is_inside,
    snap_bounds_to_voxels,
)
from perivox.operators.skew import Lookup, fixed_row_bytes

SIDES = [f"_side_{a}" for a in AXES]
CELL = ["_grid", "_cell_x", "_cell_y", "_cell_z"]
# Up to this many boxes need no dedicated grid: testing a position against each is cheap enough.
SMALL_BOX_COUNT = 16
# Number of buckets per axis used to group boxes for the range filters pushed down to a scan.
STRETCHES = 3
# A region is this many levels above the median box, so that most boxes lie in one or two.
REGION_LEVELS = 2

# Per axis, the exponent of a box's edge rounded up to a power of two. Cell sizes are powers of two.
_LEVELS = [f"least(ceil(log2({a}_max - {a}_min)), 1025)" for a in AXES]
# A grid indexes boxes up to this many levels above its own.
SPAN = 2
_EXTREMES = [
    *(f"min({bound})" for bound in LOWER),
    *(f"max({bound})" for bound in UPPER),
]


def get_valid_boxes(boxes: DataFrame, voxel_nm: Sequence[float]) -> DataFrame:
    """Return the id and voxel-aligned bounds of every box with positive volume."""
    return (
        boxes.withColumns(snap_bounds_to_voxels(voxel_nm))
        .filter(has_volume())
        .select("box_id", *BOUNDS)
    )


class BoxIndex:
    """Spatial index over valid boxes for point-in-box and box overlap queries."""

    def __init__(self, boxes: DataFrame):
        self.boxes = boxes
        volume_sql = f"sum({' * '.join(f'({a}_max - {a}_min)' for a in AXES)})"
        aggregates = map(expr, ["count(1)", *_EXTREMES, volume_sql])
        per_shape = boxes.groupBy(*map(expr, _LEVELS)).agg(*aggregates)
        stats = np.array(per_shape.collect() or [[0] * len(per_shape.columns)], float)
        shapes = stats[:, :3].astype(int)
        counts = stats[:, 3]
        self.n_boxes = int(counts.sum())
        envelope = (
            stats[:, 4:7].min(axis=0).tolist() + stats[:, 7:10].max(axis=0).tolist()
        )
        # Multiple range filters add a per-row cost, so use them only if they prune most of the space.
        is_sparse = stats[:, 10].sum() < _volume(envelope) / 4
        self.ranges = _envelope_filter_sql(
            self._group_envelopes(envelope) if is_sparse else [envelope]
        )
        region_size = f"pow(2, {_median_level(shapes, counts) + REGION_LEVELS})"
        region_coords = [
            f"floor(({a} - {start}D) / {region_size})"
            for a, start in zip(AXES, envelope)
        ]
        # SQL expression for a spatial key shared by positions in a region a few boxes wide.
        self.region = f"hash({', '.join(region_coords)})"

        levels = _choose_grids(shapes, counts)
        self.grids = _grids_to_sql(levels)
        assigned_levels = levels[
            (shapes[:, None] - SPAN <= levels).all(axis=2).argmax(axis=1)
        ]
        max_cells = counts @ (np.ceil(2.0 ** (shapes - assigned_levels)) + 1).prod(
            axis=1
        )
        cells = _assign_boxes_to_cells(boxes, self.grids)
        self.cells = Lookup(cells, int(max_cells) * fixed_row_bytes(cells))

    def _group_envelopes(self, envelope: list[float]) -> list[Sequence[float]]:
        """Return the bounds of each group of nearby boxes, or of each box if there are few."""
        buckets = [
            f"width_bucket({a}_min, {start}D, {end}D, {STRETCHES})"
            for a, start, end in zip(AXES, envelope[:3], envelope[3:])
        ]
        group_keys = ["box_id"] if self.n_boxes <= STRETCHES**3 else buckets
        envelopes = (
            self.boxes.groupBy(*map(expr, group_keys))
            .agg(*map(expr, _EXTREMES))
            .collect()
        )
        return sorted(row[-6:] for row in envelopes)

    def place(self, df: DataFrame) -> DataFrame:
        """Join rows to the boxes that contain them. Return `box_id`, then the columns of `df`."""
        matches = self.cells.join(
            _assign_rows_to_cells(df.filter(self.ranges), self.grids), CELL
        )
        return matches.filter(is_inside()).selectExpr("box_id", *df.columns)

    def overlaps(self) -> DataFrame:
        """Return each pair of boxes that share volume once. One box's columns start with `other_`."""
        # A few boxes can produce many pairs, so repartition regardless of their size on disk.
        n_tasks = self.boxes.sparkSession.sparkContext.defaultParallelism
        # Boxes from two grids are joined on cells that use the larger cell size on each axis.
        join_cells = _explode_overlapping_cells(
            self.boxes.repartition(n_tasks, "box_id")
            .selectExpr(
                "*",
                f"{_finest_grid_sql(self.grids)} AS own",
                f"explode({self.grids}) AS other",
            )
            .selectExpr(
                *self.boxes.columns,
                "other._grid - own._grid AS _step",
                "least(own._grid, other._grid) * 65536 + greatest(own._grid, other._grid) AS _grid",
                *[f"greatest(own.{side}, other.{side}) AS {side}" for side in SIDES],
            )
        )
        cell_lookup = Lookup.measured(
            join_cells.filter("_step <= 0").drop("_step", *SIDES)
        )
        renames = {name: f"other_{name}" for name in self.boxes.columns}
        probes = join_cells.filter("_step >= 0").withColumnsRenamed(renames)
        # Boxes on the same grid match twice, and a pair can match in several cells. Deduplicate by
        # keeping one ordering, in the cell that contains the lower corner of the intersection.
        conditions = ["(_step > 0 OR other_box_id < box_id)"]
        for a in AXES:
            start = f"greatest({a}_min, other_{a}_min)"
            conditions.append(f"{start} < least({a}_max, other_{a}_max)")
            conditions.append(f"floor({start} / _side_{a}) = _cell_{a}")
        pairs = cell_lookup.join(probes, CELL).filter(" AND ".join(conditions))
        return pairs.drop("_step", *CELL, *SIDES)


class TargetIndex:
    """Finds the valid boxes that both contain a position and list its root as a target.

    If boxes and targets can be broadcast, positions are joined to boxes and then filtered by the
    target list, without a shuffle. Otherwise, box-target pairs are indexed by root and cell, so
    that a single shuffle joins a position only to boxes that target its root.
    """

    def __init__(self, boxes: DataFrame, targets: DataFrame):
        """`targets` has non-null `box_id` and `root_id` columns and may contain duplicates."""
        self.boxes, self.targets = run_concurrently(
            boxes.sparkSession,
            lambda: BoxIndex(boxes),
            lambda: Lookup.measured(targets),
        )
        bounds = Lookup(boxes, self.boxes.n_boxes * fixed_row_bytes(boxes))
        if not self.targets.is_small:
            # A worker with a few boxes needs only their subset of a large target list.
            self.targets = Lookup.computed(
                bounds.join(targets, ["box_id"], "left_semi").distinct()
            )
        self.is_broadcast = self.boxes.cells.is_small and self.targets.is_small
        if not self.is_broadcast:
            pairs = bounds.join(self.targets.table.distinct(), ["box_id"])
            has_many_boxes = (F.count("*") > SMALL_BOX_COUNT).alias("_is_crowded")
            self._roots = Lookup.computed(pairs.groupBy("root_id").agg(has_many_boxes))
            self._crowded = Lookup.measured(self._roots.table.filter("_is_crowded"))
            cells = _assign_boxes_to_cells(self._with_grids(pairs), "_grids").drop(
                "_grids"
            )
            # Bounds that can be broadcast need not be shuffled with every target of their box.
            self._cells = Lookup.computed(
                cells.drop(*BOUNDS) if bounds.is_small else cells
            )
            self._bounds = bounds

    def place(
        self, df: DataFrame, shrink: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Join rows to their matching boxes. Return `box_id`, then the columns of `shrink(df)`.

        `shrink` is an expensive transformation that reduces row size. It runs after every filter
        that needs no shuffle, and before any shuffle.
        """
        if self.is_broadcast:
            matches = self.targets.join(
                self.boxes.place(df), ["box_id", "root_id"], "left_semi"
            )
            return shrink(matches.selectExpr("box_id", *df.columns))
        candidates_df = shrink(self.candidates(df))
        probes = _assign_rows_to_cells(self._with_grids(candidates_df), "_grids").drop(
            "_grids"
        )
        matches = self._cells.join(probes, ["root_id", *CELL])
        if self._bounds.is_small:
            matches = self._bounds.join(matches, ["box_id"])
        return matches.filter(is_inside()).selectExpr("box_id", *candidates_df.columns)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Prefilter rows without a shuffle. Some rows that match no box may remain."""
        in_range_df = df.filter(self.boxes.ranges)
        return (
            in_range_df
            if self.is_broadcast
            else self._roots.narrow(in_range_df, ["root_id"])
        )

    def _with_grids(self, df: DataFrame) -> DataFrame:
        """Add the grids for each row's root. Roots that need no grid get a single infinite cell."""
        grids = f"if(_is_crowded, {self.boxes.grids}, {_grids_to_sql([[1025] * 3])}) AS _grids"
        return self._crowded.join(df, ["root_id"], "left").selectExpr(
            *df.columns, grids
        )


def _envelope_filter_sql(envelopes: Sequence[Sequence[float]]) -> str:
    """Build a pushdown filter. Parquet orders -0 below 0, so lower bounds include a margin."""
    return " OR ".join(
        " AND ".join(
            f"{a} >= {start - 0.5}D AND {a} < {end}D"
            for a, start, end in zip(AXES, bounds[:3], bounds[3:])
        )
        for bounds in envelopes
    )


def _volume(bounds: Sequence[float]) -> float:
    return math.prod(end - start for start, end in zip(bounds[:3], bounds[3:]))


def _median_level(shapes: np.ndarray, counts: np.ndarray) -> int:
    """Return the median level of the boxes' longest edges."""
    longest = shapes.max(axis=1)
    by_length = np.argsort(longest)
    return longest[
        by_length[np.searchsorted(np.cumsum(counts[by_length]), counts.sum() / 2)]
    ]


def _choose_grids(shapes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the grid levels, finest first, given the box count for each triple of levels.

    One cubic grid fits the median box, and the others are spaced from it at a fixed stride. Each
    costs a lookup per position, so a finer grid is added only for many boxes that are much smaller
    along some axis.
    """
    median = _median_level(shapes, counts)
    aligned_levels = shapes - (shapes - median) % (SPAN + 1)
    cubic = np.maximum(aligned_levels.max(axis=1, keepdims=True), median).repeat(
        3, axis=1
    )
    fitted = np.where(shapes < cubic - SPAN, aligned_levels + SPAN + 1, cubic)
    boxes_per_grid = Counter()
    for grid, count in zip(fitted, counts):
        boxes_per_grid[tuple(grid)] += count
    has_many_boxes = np.array(
        [[boxes_per_grid[tuple(grid)] > SMALL_BOX_COUNT] for grid in fitted]
    )
    grids = np.unique(np.where(has_many_boxes, fitted, cubic), axis=0)
    return grids[np.argsort(grids.sum(axis=1), kind="stable")]


def _grids_to_sql(levels: Sequence[Sequence[int]]) -> str:
    """Build a SQL array of structs holding each grid's index `_grid` and its SIDES."""
    sides = [
        ", ".join(f"pow(2, {n}) AS {side}" for n, side in zip(grid, SIDES))
        for grid in levels
    ]
    return f"array({', '.join(f'struct({n} AS _grid, {fields})' for n, fields in enumerate(sides))})"


def _finest_grid_sql(grids: str) -> str:
    conditions = [
        f"grid.{side} >= pow(2, {level} - {SPAN})"
        for side, level in zip(SIDES, _LEVELS)
    ]
    return f"filter({grids}, grid -> {' AND '.join(conditions)})[0]"


def _assign_boxes_to_cells(boxes: DataFrame, grids: str) -> DataFrame:
    """Explode each box into its cells on the finest grid that fits it."""
    boxes_with_grid = boxes.selectExpr("*", f"inline(array({_finest_grid_sql(grids)}))")
    return _explode_overlapping_cells(boxes_with_grid).drop(*SIDES)


def _explode_overlapping_cells(boxes: DataFrame) -> DataFrame:
    for a in AXES:
        cell_range = f"floor({a}_min / _side_{a}), floor({a}_max / _side_{a})"
        boxes = boxes.selectExpr("*", f"explode(sequence({cell_range})) AS _cell_{a}")
    return boxes


def _assign_rows_to_cells(df: DataFrame, grids: str) -> DataFrame:
    """Replicate each row once per grid and add the cell that contains it."""
    cells = [f"floor({a} / _side_{a}) AS _cell_{a}" for a in AXES]
    return df.selectExpr("*", f"inline({grids})").selectExpr("*", *cells).drop(*SIDES)
