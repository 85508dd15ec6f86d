"""Intermediate results of the box job, exposed individually to trace how a label was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr

from perivox.functions.geometry import AXES, corner_columns
from perivox.functions.labels import (
    label_color,
    count_column,
    label_indicators,
    posterior_columns,
)
from perivox.functions.vectors import distance, widened
from perivox.operators import hierarchy
from perivox.operators.hierarchy import SEGMENT_KEY
from perivox.operators.node_labels import within_max_distance_sql
from perivox.operators.ranking import top_k
from perivox.operators.review import LABEL_KEY, labelled_segments
from perivox.operators.scoring import with_label, with_predictions
from perivox.operators.skew import lookup_join
from perivox.plans.box_job import NODE_KEY, ROOT_KEY, BoxJob, get_distinct_targets
from perivox.settings import DEFAULTS, Settings
from perivox.sources.result_files import result_file_name
from perivox.sources.tables import Tables


def box_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and bounds of each requested box."""
    tables = Tables(spark, data_dir)
    requested_box_ids = tables.read("box_requests").select("box_id").distinct()
    return tables.read("boxes").join(requested_box_ids, "box_id")


def box_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corners of each box's outline for the viewer, using the unsnapped bounds."""
    return Tables(spark, data_dir).read("boxes").select("box_id", *corner_columns())


def result_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export file names for each box's points and nodes."""
    file_names = [
        result_file_name(kind).alias(f"{kind}_file") for kind in ("point", "level2")
    ]
    return Tables(spark, data_dir).read("boxes").select("box_id", *file_names)


def listed_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct target roots of each box in the boxes table."""
    tables = Tables(spark, data_dir)
    box_ids = tables.read("boxes").select("box_id")
    return lookup_join(
        get_distinct_targets(tables.read("box_targets")),
        box_ids,
        ["box_id"],
        "left_semi",
    )


def targets_per_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the target roots of each box."""
    return (
        BoxJob.over(spark, data_dir)
        .definitions()
        .select("box_id", "box_name", "n_targets")
    )


def limit_targets(
    spark: SparkSession, data_dir: str, target_limit: int = 50
) -> DataFrame:
    """Return the first `target_limit` target rows per box, as used by a trial run."""
    targets = Tables(spark, data_dir).read("box_targets").filter("box_id IS NOT NULL")
    return top_k(targets, ["box_id"], ["line_no"], target_limit, "place")


def found_roots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the target roots with at least one valid point in each box."""
    return (
        BoxJob.over(spark, data_dir, settings)
        .placed_points()
        .select(*ROOT_KEY)
        .distinct()
    )


def found_nodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the nodes in each box whose target root also has points in that box."""
    job = BoxJob.over(spark, data_dir, settings)
    return job.found_nodes(job.placed_points())


def point_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each box's points with one column per embedding dimension, for external tools."""
    points = BoxJob.over(spark, data_dir, settings).placed_points()
    return points.select("*", *widened("embedding", settings.embedding_width)).drop(
        "embedding"
    )


def point_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the points in each box with their nearest node and the distance to it."""
    return BoxJob.over(spark, data_dir, settings).matched_points()


def distance_from_centre(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each targeted node's distance from its box centre, where the vessel branch is."""
    job = BoxJob.over(spark, data_dir, settings)
    midpoint = array(*[expr(f"({axis}_min + {axis}_max) / 2") for axis in AXES])
    centres = job.boxes.select("box_id", midpoint.alias("centre"))
    return lookup_join(job.nodes, centres, ["box_id"]).select(
        *NODE_KEY, distance(array(*AXES), "centre").alias("distance_nm")
    )


def predict_label(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the most likely class for every valid point in the volume."""
    tables = Tables(spark, data_dir, settings)
    labelled_points = with_label(tables.embedded_points(), tables.classifier())
    return labelled_points.select("point_id", "root_id", "pred_label")


def box_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the posteriors and predicted class of each box's points, before node matching."""
    job = BoxJob.over(spark, data_dir, settings)
    return with_predictions(job.placed_points(), job.model).drop("embedding", *AXES)


def kept_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the matched points within `max_distance_nm` of their node."""
    return point_matches(spark, data_dir, settings).filter(
        within_max_distance_sql(settings.max_distance_nm)
    )


def kept_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the point posteriors that contribute to each node's mean."""
    job = BoxJob.over(spark, data_dir, settings)
    points_in_range = job.scored_points().filter(
        within_max_distance_sql(settings.max_distance_nm)
    )
    return points_in_range.select(*NODE_KEY, "point_id", *posterior_columns(job.labels))


def points_per_node(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each node's matched points within `max_distance_nm`, omitting nodes with none."""
    points_in_range = kept_points(spark, data_dir, settings)
    return points_in_range.groupBy(*NODE_KEY).agg(count("*").alias("n_points"))


def node_mean_posterior(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean posteriors of each node with matched points within `max_distance_nm`."""
    return (
        BoxJob.over(spark, data_dir, settings).evidence().filter("n_points IS NOT NULL")
    )


def attach_node_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the labelled nodes of every box without storing them."""
    return BoxJob.over(spark, data_dir, settings).labelled_nodes()


def one_hot_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """One-hot encode each node's label."""
    job = BoxJob.over(spark, data_dir, settings)
    return job.labelled_nodes().select(
        "box_id", "level2_id", *label_indicators(job.labels)
    )


def ancestor_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each node's ancestor segment at every hierarchy level."""
    job = BoxJob.over(spark, data_dir, settings)
    return job.with_ancestors(job.tables.nodes().select("level2_id", "root_id"))


def segment_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the segment-to-node mapping for all levels in long format."""
    stacked = hierarchy.stack_levels(
        ancestor_lookup(spark, data_dir, settings), settings.levels
    )
    return stacked.select("level", "node_id", "level2_id")


def hierarchy_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate totals, class counts and mean posteriors per box and segment, before labelling."""
    job = BoxJob.over(spark, data_dir, settings)
    return hierarchy.roll_up(
        job.with_ancestors(job.labelled_nodes()), job.labels, settings.levels
    )


def segment_measures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return volume and area per box and segment, summed exactly and then cast to double."""
    return hierarchy_rollup(spark, data_dir, settings).select(
        *SEGMENT_KEY, "size_nm3", "area_nm2"
    )


def class_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the nodes of each class per box and segment."""
    job = BoxJob.over(spark, data_dir, settings)
    return job.label_summary().select(
        *SEGMENT_KEY, *map(count_column, sorted(job.labels))
    )


def segment_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the class with the highest mean posterior per box and segment."""
    return (
        BoxJob.over(spark, data_dir, settings)
        .label_summary()
        .select(*SEGMENT_KEY, "label")
    )


def shuffle_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sort key that lets the viewer list each box's segments in random order."""
    return (
        BoxJob.over(spark, data_dir, settings)
        .label_summary()
        .select(*SEGMENT_KEY, "random")
    )


def sample_population(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the segments (level 6 by default) eligible for sampling per box and label."""
    segments = labelled_segments(
        segment_labels(spark, data_dir, settings), settings.sample_level
    )
    return segments.select(*LABEL_KEY, "node_id")


def label_colors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the display colour of each labelled segment eligible for sampling."""
    return sample_population(spark, data_dir, settings).withColumn(
        "color", label_color("label")
    )
