"""Tests that grid joins match brute-force results for boxes of widely varying sizes."""

import numpy as np
import pyarrow as pa
import pytest

from perivox.functions.geometry import AXES, BOUNDS
from perivox.operators.placement import CELL, BoxIndex, TargetIndex, get_valid_boxes
from perivox.operators.skew import fixed_row_bytes

RNG = np.random.default_rng(9)
# Integer corners and power-of-two edge lengths put many faces on cell boundaries.
SIZES = 2.0 ** RNG.choice([0, 1, 6, 6, 6, 7, 12, 40], (240, 1))
# Elongate about half of the boxes along a random axis.
AXIS_SCALES = np.where(RNG.integers(6, size=(240, 1)) == np.arange(3), 64, 1)
EDGE_LENGTHS = SIZES * AXIS_SCALES * RNG.integers(1, 3, (240, 3))
BOX_MIN = RNG.integers(-40, 40, (240, 3)) * 4.0
BOX_MAX = BOX_MIN + EDGE_LENGTHS
TEST_POINTS = np.vstack([BOX_MIN, BOX_MAX, RNG.uniform(-200, 200, (500, 3))])
CONTAINMENT_MASK = (
    (BOX_MIN[:, None] <= TEST_POINTS) & (TEST_POINTS < BOX_MAX[:, None])
).all(axis=2)


@pytest.fixture
def boxes(spark):
    bounds = dict(zip(BOUNDS, np.hstack([BOX_MIN, BOX_MAX]).T))
    boxes_df = spark.createDataFrame(
        pa.table({"box_id": np.arange(len(BOX_MIN)), **bounds})
    )
    return get_valid_boxes(boxes_df, voxel_nm=(1, 1, 1))


@pytest.fixture
def spots(spark):
    ids = np.arange(len(TEST_POINTS))
    columns = {"id": ids, "root_id": np.where(ids % 3 == 0, 0, ids % 50)}
    return spark.createDataFrame(pa.table(columns | dict(zip(AXES, TEST_POINTS.T))))


def collect_pairs(df):
    return sorted([row.box_id, row.id] for row in df.collect())


def test_box_index_matches_all_contained_points(each_layout, boxes, spots):
    assert (
        collect_pairs(BoxIndex(boxes).place(spots))
        == np.argwhere(CONTAINMENT_MASK).tolist()
    )


def test_target_index_matches_only_target_roots(spark, each_layout, boxes, spots):
    root_id_expr = "explode(array(0L, 0L, id % 50, id * 7 % 60)) AS root_id"
    targets_df = spark.range(5, 260).selectExpr("id AS box_id", root_id_expr)
    target_pairs = set(map(tuple, targets_df.collect()))
    root_by_point = {row.id: row.root_id for row in spots.collect()}
    assert collect_pairs(TargetIndex(boxes, targets_df).place(spots)) == [
        [box, point]
        for box, point in np.argwhere(CONTAINMENT_MASK).tolist()
        if (box, root_by_point[point]) in target_pairs
    ]


def test_overlaps_are_unique_and_exclude_touching_boxes(boxes):
    overlap_lengths = np.minimum(BOX_MAX[:, None], BOX_MAX) - np.maximum(
        BOX_MIN[:, None], BOX_MIN
    )
    overlaps = BoxIndex(boxes).overlaps().collect()
    pairs = sorted(sorted([row.box_id, row.other_box_id]) for row in overlaps)
    assert pairs == np.argwhere(np.triu((overlap_lengths > 0).all(axis=2), 1)).tolist()


def test_index_size_does_not_exceed_estimate(boxes):
    cells = BoxIndex(boxes).cells
    assert (
        cells.table.count() * fixed_row_bytes(cells.table) <= cells.n_bytes < 4 * 10**6
    )


def test_parallel_elongated_boxes_keep_cell_occupancy_bounded(spark):
    min_exprs = [
        "0D AS x_min",
        "id % 140 * 800D AS y_min",
        "id DIV 140 * 800D AS z_min",
    ]
    max_exprs = ["4e5 AS x_max", "y_min + 400 AS y_max", "z_min + 400 AS z_max"]
    index = BoxIndex(
        spark.range(20_000).selectExpr("id AS box_id", *min_exprs, *max_exprs)
    )
    assert (
        max(row["count"] for row in index.cells.table.groupBy(*CELL).count().collect())
        <= 36
    )
    assert index.overlaps().isEmpty()
