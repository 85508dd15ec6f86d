"""Tissue composition around vessels, per box, per branch and across all boxes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
)

from perivox.functions.labels import posterior_columns
from perivox.functions.numbers import share_of_group_total, total
from perivox.operators.ranking import top_k
from perivox.operators.skew import lookup_join
from perivox.plans.box_job import BoxJob
from perivox.scratch import resolve_output_folder
from perivox.settings import DEFAULTS, Settings
from perivox.sources.commits import CommitLog

# HyperLogLog (HLL) sketches with 2^14 registers have a 0.8% standard error and take at most 16 kB.
SKETCH_BITS = 14


def box_composition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return node count, object count, volume and area per box and class."""
    nodes = BoxJob.over(spark, data_dir, settings).labelled_nodes()
    labelled = nodes.withColumn("label", coalesce("pred_label", lit("unlabelled")))
    return _aggregate_class_profile(labelled, "box_id", ["size_nm3", "area_nm2"])


def branch_composition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each named vessel branch's class profile, deduplicating nodes in overlapping boxes."""
    job = BoxJob.over(spark, data_dir, settings)
    box_names = job.boxes.select("box_id", "box_name").dropna()
    nodes = (
        job.labelled_nodes()
        .withColumnRenamed("pred_label", "label")
        .filter("label IS NOT NULL")
    )
    branch_nodes = lookup_join(nodes, box_names, ["box_id"])
    deduplicated = top_k(
        branch_nodes, ["box_name", "level2_id"], [desc("n_points"), "box_id"], 1
    )
    return _aggregate_class_profile(deduplicated, "box_name", ["size_nm3"])


def merged_node_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one label per node, from the box where it has the most points, and flag conflicts."""
    job = BoxJob.over(spark, data_dir, settings)
    value_cols = ["n_points", *posterior_columns(job.labels), "pred_label"]
    best_row = min_by(
        struct("root_id", col("box_id").alias("source_box_id"), *value_cols),
        expr("struct(-coalesce(n_points, 0), box_id)"),
    )
    merged = (
        job.labelled_nodes()
        .groupBy("level2_id")
        .agg(
            best_row.alias("winner"),
            count("*").alias("n_boxes"),
            expr("NOT (min(pred_label) <=> max(pred_label)) AS has_conflict"),
        )
        .select("level2_id", "winner.*", "n_boxes", "has_conflict")
    )
    return CommitLog(spark, resolve_output_folder(spark, out_dir)).store(
        merged_node_labels=merged
    )[0]


def approx_distinct_objects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write HLL sketches per box and class, then estimate distinct object and node counts."""
    sketches = (
        BoxJob.over(spark, data_dir, settings)
        .labelled_nodes()
        .filter("pred_label IS NOT NULL")
        .groupBy("box_id", col("pred_label").alias("label"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("root_id", SKETCH_BITS).alias("roots"),
            hll_sketch_agg("level2_id", SKETCH_BITS).alias("nodes"),
        )
    )
    (stored,) = CommitLog(spark, resolve_output_folder(spark, out_dir)).store(
        label_sketches=sketches
    )
    return estimate_distinct(stored)


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Merge the sketches of any set of boxes to estimate distinct counts by class and for `all`."""
    return (
        sketches.withColumn("label", explode(array("label", lit("all"))))
        .groupBy("label")
        .agg(
            total("n_rows"),
            hll_sketch_estimate(hll_union_agg("roots")).alias("approx_roots"),
            hll_sketch_estimate(hll_union_agg("nodes")).alias("approx_nodes"),
        )
    )


def _aggregate_class_profile(
    nodes: DataFrame, group_col: str, measures: Sequence[str]
) -> DataFrame:
    return (
        nodes.groupBy(group_col, "label")
        .agg(
            count("*").alias("n_nodes"),
            count_distinct("root_id").alias("n_roots"),
            *map(total, measures),
        )
        .withColumn("size_share", share_of_group_total("size_nm3", [group_col]))
    )
