"""Nearest-neighbour joins and reports on point-to-node match quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    lit,
    when,
)

from perivox.functions.geometry import AXES
from perivox.functions.labels import argmax_label, posterior_columns
from perivox.functions.numbers import share_of_group_total, total
from perivox.operators import nearest
from perivox.operators.node_labels import (
    within_max_distance_sql,
    match_to_nodes,
    node_evidence,
)
from perivox.operators.placement import BoxIndex, get_valid_boxes
from perivox.operators.ranking import exact_quantiles
from perivox.plans.box_job import NODE_KEY, BoxJob
from perivox.plans.volume import label_volume
from perivox.scratch import materialise
from perivox.settings import DEFAULTS, Settings
from perivox.sources.tables import Tables


def nearest_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each point's nearest node across all roots, to detect points closer to another root."""
    tables = Tables(spark, data_dir, settings)
    nodes = tables.located_node_rows().selectExpr(
        "level2_id", "root_id AS node_root_id", *AXES
    )
    return nearest.nearest_join(
        tables.located_points(), nodes, "point_id", "level2_id"
    ).selectExpr(
        "point_id",
        "root_id",
        "level2_id",
        "node_root_id",
        "distance_nm",
        "root_id = node_root_id AS same_root",
    )


def grouped_nearest_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each point's nearest node within the same root, regardless of root size."""
    tables = Tables(spark, data_dir, settings)
    matched = match_to_nodes(
        tables.located_points(), tables.located_node_rows(), ["root_id"]
    )
    return matched.select("point_id", "root_id", "level2_id", "distance_to_level2")


def k_nearest_nodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, k: int = 3
) -> DataFrame:
    """Find each point's `k` nearest nodes within the same root, to assess match ambiguity."""
    tables = Tables(spark, data_dir, settings)
    points = tables.located_points()
    nodes = materialise(tables.located_nodes().drop("size_nm3", "area_nm2"))
    return (
        nearest.nearest_join(points, nodes, "point_id", "level2_id", ["root_id"], k)
        .filter("level2_id IS NOT NULL")
        .select("point_id", "neighbour_no", "root_id", "level2_id", "distance_nm")
    )


def feature_nearest_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each labelled node inside a box to the most similar control node outside all boxes.

    The features are log size, log area and the class posteriors.
    """
    tables = Tables(spark, data_dir, settings)
    model = tables.classifier()
    features = ["log_size", "log_area", *posterior_columns(model.labels)]
    boxes = BoxIndex(get_valid_boxes(tables.read("boxes"), settings.voxel_nm))
    inside = (
        boxes.place(tables.node_rows())
        .selectExpr("level2_id", "true AS is_inside")
        .distinct()
    )
    nodes = materialise(
        label_volume(tables, model)
        .filter("pred_label IS NOT NULL AND size_nm3 > 0 AND area_nm2 > 0")
        .selectExpr("*", "ln(size_nm3) AS log_size", "ln(area_nm2) AS log_area")
        .join(inside, "level2_id", "left")
    )
    sources = nodes.filter("is_inside").select(
        "level2_id", "root_id", "pred_label", *features
    )
    controls = nodes.filter("is_inside IS NULL").selectExpr(
        "level2_id AS control_level2_id", "pred_label AS control_label", *features
    )
    pairs = nearest.nearest_join(
        sources, controls, "level2_id", "control_level2_id", axes=features
    )
    return pairs.drop(*features, "neighbour_no").withColumnRenamed(
        "distance_nm", "distance"
    )


def perivascular_distance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each labelled, non-perivascular node's distance to the nearest perivascular node.

    Candidates must be in the same box and belong to a different root.
    """
    nodes = materialise(
        BoxJob.over(spark, data_dir, settings)
        .labelled_nodes()
        .filter("pred_label IS NOT NULL")
        .select("box_id", "level2_id", "root_id", "pred_label", *AXES)
    )
    perivascular = nodes.filter("pred_label = 'perivascular'").selectExpr(
        "box_id",
        "root_id",
        *AXES,
        "level2_id AS nearest_level2_id",
        "root_id AS nearest_root_id",
    )
    other_nodes = nodes.filter("pred_label <> 'perivascular'")
    return nearest.nearest_join(
        other_nodes,
        perivascular,
        "level2_id",
        "nearest_level2_id",
        ["box_id"],
        apart="root_id",
    ).drop(*AXES, "neighbour_no")


def vessel_distance_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    shell_nm: int = 2_000,
) -> DataFrame:
    """Compute the class distribution per box, binned by distance from perivascular tissue.

    Each row covers the distance interval [`from_nm`, `from_nm` + `shell_nm`).
    """
    bin_start = (floor(col("distance_nm") / shell_nm) * shell_nm).alias("from_nm")
    return (
        perivascular_distance(spark, data_dir, settings)
        .filter("distance_nm IS NOT NULL")
        .groupBy("box_id", bin_start, "pred_label")
        .agg(count("*").alias("n_nodes"), count_distinct("root_id").alias("n_roots"))
        .withColumn(
            "share_of_shell", share_of_group_total("n_nodes", ["box_id", "from_nm"])
        )
    )


def match_distance_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise match distances per box, to detect misalignment between points and nodes."""
    matched = BoxJob.over(spark, data_dir, settings).matched_points()
    distances = materialise(matched.select("box_id", "distance_to_level2"))
    quantiles = {"median_nm": 0.5, "p95_nm": 0.95}
    box_quantiles = exact_quantiles(
        distances, ["box_id"], "distance_to_level2", quantiles
    )
    return (
        distances.groupBy("box_id")
        .agg(
            count("*").alias("n_points"),
            count_if(isnull("distance_to_level2")).alias("n_unmatched"),
            count_if(~expr(within_max_distance_sql(settings.max_distance_nm))).alias(
                "n_far"
            ),
            avg("distance_to_level2").alias("mean_nm"),
            F.max("distance_to_level2").alias("max_nm"),
        )
        .join(box_quantiles, "box_id", "left")
        .select(
            "box_id",
            "n_points",
            "n_unmatched",
            "n_far",
            "mean_nm",
            *quantiles,
            "max_nm",
        )
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    thresholds_nm: Sequence[int] = (1_000, 2_500, 5_000, 10_000, 20_000),
) -> DataFrame:
    """Count retained points, labelled nodes and label changes per box and distance threshold."""
    job = BoxJob.over(spark, data_dir, settings)
    baseline_nm = float(settings.max_distance_nm)
    threshold = explode(lit(sorted({baseline_nm, *map(float, thresholds_nm)})))
    per_node = node_evidence(
        job.scored_points().withColumn("threshold_nm", threshold),
        [*NODE_KEY, "threshold_nm"],
        job.labels,
        "threshold_nm",
    ).select(
        *NODE_KEY, "threshold_nm", "n_points", argmax_label(job.labels).alias("label")
    )
    baseline_label = F.max(when(col("threshold_nm") == baseline_nm, col("label")))
    return (
        per_node.withColumn(
            "usual_label", baseline_label.over(Window.partitionBy(*NODE_KEY))
        )
        .filter(col("threshold_nm").isin(*thresholds_nm))
        .groupBy("box_id", col("threshold_nm").cast("int").alias("threshold_nm"))
        .agg(
            total("n_points").alias("n_kept"),
            count("label").alias("n_labelled"),
            expr("count_if(label <> usual_label) AS n_changed"),
        )
    )
