"""Data quality checks for input tables. Each returns failing rows as (reason, row_id, n_rows)."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnull, lit, when

from perivox.functions.geometry import (
    has_bounds,
    has_position,
    has_volume,
    snap_bounds_to_voxels,
)
from perivox.functions.vectors import is_valid_vector
from perivox.operators.skew import lookup_join


def union_faults(*faults: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, faults)


def find_failed_checks(df: DataFrame, id_column: str, **checks: Column) -> DataFrame:
    """Return one row per input row and failed check, evaluating all checks in a single pass."""
    reasons = array(*[when(condition, name) for name, condition in checks.items()])
    return (
        df.filter(reduce(Column.__or__, checks.values()))
        .select(explode(reasons).alias("reason"), col(id_column).alias("row_id"))
        .filter("reason IS NOT NULL")
        .withColumn("n_rows", lit(1).cast("bigint"))
    )


def find_invalid_boxes(boxes: DataFrame) -> DataFrame:
    return find_failed_checks(
        boxes,
        "box_id",
        box_bad_bounds=~has_bounds(),
        box_inverted=has_bounds() & ~has_volume(),
    )


def find_thin_boxes(
    boxes: DataFrame, voxel_nm: tuple[float, float, float]
) -> DataFrame:
    """Find otherwise valid boxes that have no volume after snapping to the voxel grid."""
    snapped = boxes.filter(has_volume()).withColumns(snap_bounds_to_voxels(voxel_nm))
    return find_failed_checks(snapped, "box_id", box_too_thin=~has_volume())


def find_invalid_targets(targets: DataFrame, boxes: DataFrame) -> DataFrame:
    return find_failed_checks(
        with_known_box_flag(targets, boxes),
        "line_no",
        target_null_id=expr("root_id IS NULL OR box_id IS NULL"),
        target_unknown_box=expr("box_id IS NOT NULL AND NOT is_known"),
    )


def find_duplicate_targets(targets: DataFrame) -> DataFrame:
    non_null = targets.dropna()
    first_lines = non_null.groupBy("box_id", "root_id").agg(
        F.min("line_no").alias("line_no")
    )
    duplicates = non_null.join(first_lines, "line_no", "left_anti")
    return find_failed_checks(duplicates, "line_no", target_repeated=lit(True))


def find_invalid_points(points: DataFrame, dim: int) -> DataFrame:
    return find_failed_checks(
        points,
        "point_id",
        point_bad_position=~has_position(),
        point_bad_embedding=~is_valid_vector("embedding", dim),
    )


def find_invalid_point_positions(points: DataFrame) -> DataFrame:
    return find_failed_checks(points, "point_id", point_bad_position=~has_position())


def find_unscored_points(predictions: DataFrame) -> DataFrame:
    """Find points selected for a box that the model could not label."""
    return find_failed_checks(
        predictions, "point_id", point_bad_embedding=isnull("pred_label")
    )


def find_invalid_nodes(node_rows: DataFrame) -> DataFrame:
    return find_failed_checks(
        node_rows, "level2_id", node_bad_position=~has_position()
    ).distinct()


def find_duplicate_nodes(node_rows: DataFrame) -> DataFrame:
    duplicates = node_rows.groupBy("level2_id").count().filter("count > 1")
    return duplicates.selectExpr(
        "'node_repeated' AS reason", "level2_id AS row_id", "count - 1 AS n_rows"
    )


def find_incomplete_nodes(nodes_with_ancestors: DataFrame) -> DataFrame:
    return find_failed_checks(
        nodes_with_ancestors,
        "level2_id",
        node_missing_measure=expr("size_nm3 IS NULL OR area_nm2 IS NULL"),
        node_missing_ancestor=expr("level4_id IS NULL OR level6_id IS NULL"),
    )


def unusable_requests(requests: DataFrame, boxes: DataFrame) -> DataFrame:
    return find_failed_checks(
        with_known_box_flag(requests.select("request_id", "box_id").distinct(), boxes),
        "request_id",
        request_null_box=expr("box_id IS NULL"),
        request_unknown_box=expr("box_id IS NOT NULL AND NOT is_known"),
    )


def with_known_box_flag(df: DataFrame, boxes: DataFrame) -> DataFrame:
    """Add an `is_known` flag indicating whether the row's `box_id` exists in `boxes`."""
    known_boxes = boxes.select("box_id", lit(True).alias("is_known"))
    return lookup_join(df, known_boxes, ["box_id"], "left").fillna({"is_known": False})
