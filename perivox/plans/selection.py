"""Spatial queries on boxes: bounds, targets, points, nodes and overlaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, isnull, lit, when

from perivox.functions.geometry import (
    AXES,
    LOWER,
    UPPER,
    has_bounds,
    has_volume,
    to_voxel_coords,
    snap_bounds_to_voxels,
)
from perivox.functions.numbers import total
from perivox.operators.placement import BoxIndex, get_valid_boxes
from perivox.operators.skew import Lookup
from perivox.plans.box_job import ROOT_KEY, BoxJob, get_distinct_targets
from perivox.settings import DEFAULTS, Settings
from perivox.sources.tables import Tables


def snap_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return box bounds snapped to the voxel grid, in voxels and nm, and flag empty boxes."""
    boxes = (
        Tables(spark, data_dir)
        .read("boxes")
        .withColumns(snap_bounds_to_voxels(settings.voxel_nm))
    )
    bounds = {
        "voxel_min": to_voxel_coords(LOWER, settings.voxel_nm),
        "voxel_max": to_voxel_coords(UPPER, settings.voxel_nm),
        "snapped_min": array(*LOWER),
        "snapped_max": array(*UPPER),
    }
    return boxes.select(
        "box_id",
        "box_name",
        *[when(has_bounds(), coords).alias(name) for name, coords in bounds.items()],
        (~has_volume()).alias("is_empty"),
    )


def points_in_box(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the embedding points inside each box that belong to its target roots."""
    return BoxJob.over(spark, data_dir, settings).placed_points()


def nodes_in_box(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the targeted nodes in each box, flagging those whose root also has points in it."""
    job = BoxJob.over(spark, data_dir, settings)
    roots_with_points = (
        job.placed_points().selectExpr(*ROOT_KEY, "true AS root_found").distinct()
    )
    nodes = job.placed_nodes()
    flagged_nodes = (
        Lookup.computed(roots_with_points)
        .join(nodes, ROOT_KEY, "left")
        .fillna({"root_found": False})
    )
    return flagged_nodes.select(*nodes.columns, "root_found")


def root_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return volume, node count and point count for each (box, root) with both nodes and points."""
    job = BoxJob.over(spark, data_dir, settings)
    node_stats = (
        job.placed_nodes()
        .groupBy(*ROOT_KEY)
        .agg(
            total("size_nm3").alias("approx_size_in_box"),
            count("*").alias("n_level2_ids"),
        )
    )
    point_counts = (
        job.placed_points().groupBy(*ROOT_KEY).agg(count("*").alias("n_points"))
    )
    return node_stats.join(point_counts, ROOT_KEY)


def target_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each box's found and missing targets, and the found targets that have no nodes."""
    job = BoxJob.over(spark, data_dir, settings)
    roots_with_nodes = (
        job.placed_nodes().select(*ROOT_KEY, lit(True).alias("has_nodes")).distinct()
    )
    found_counts = (
        job.placed_points()
        .select(*ROOT_KEY)
        .distinct()
        .join(roots_with_nodes, ROOT_KEY, "left")
        .groupBy("box_id")
        .agg(
            count("*").alias("n_found"),
            count_if(isnull("has_nodes")).alias("n_without_nodes"),
        )
    )
    return (
        job.definitions()
        .join(found_counts, "box_id", "left")
        .fillna(0)
        .selectExpr(
            "box_id",
            "n_targets",
            "n_found",
            "n_targets - n_found AS n_missing",
            "n_without_nodes",
        )
    )


def discover_targets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all roots with nodes in each box, flagging those already in the target list."""
    tables = Tables(spark, data_dir, settings)
    index = BoxIndex(get_valid_boxes(tables.read("boxes"), settings.voxel_nm))
    targets = get_distinct_targets(tables.read("box_targets")).withColumn(
        "is_listed", lit(True)
    )
    return (
        index.place(tables.located_nodes())
        .groupBy(*ROOT_KEY)
        .agg(count("*").alias("n_nodes"), total("size_nm3"))
        .join(targets, ROOT_KEY, "left")
        .fillna({"is_listed": False})
    )


def overlapping_boxes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return pairs of overlapping boxes, whose shared tissue is processed and counted twice."""
    boxes = get_valid_boxes(Tables(spark, data_dir).read("boxes"), settings.voxel_nm)

    def volume_sql(edge_template: str) -> str:
        return " * ".join(f"({edge_template.format(a=axis)})" for axis in AXES)

    overlap_volume = volume_sql(
        "least({a}_max, other_{a}_max) - greatest({a}_min, other_{a}_min)"
    )
    smaller_volume = f"least({volume_sql('{a}_max - {a}_min')}, {volume_sql('other_{a}_max - other_{a}_min')})"
    pairs = BoxIndex(boxes).overlaps()
    return pairs.selectExpr(
        "least(box_id, other_box_id) AS box_a",
        "greatest(box_id, other_box_id) AS box_b",
        f"{overlap_volume} AS overlap_nm3",
        f"{overlap_volume} / {smaller_volume} AS share_of_smaller",
    )
