"""Labels rolled up to coarser hierarchy levels, and extracts for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, expr, isnull, lit

from perivox.functions.labels import (
    count_column,
    label_indicators,
    label_counts,
    argmax_label,
    mean_posteriors,
    posterior_column,
    posterior_columns,
    ranked_classes,
)
from perivox.operators.hierarchy import SEGMENT_KEY, level_order, roll_up, stack_levels
from perivox.operators.ranking import top_k, with_running_totals
from perivox.operators.review import (
    LABEL_KEY,
    describe_segments,
    labelled_segments,
    get_top_segments,
    sample_segments,
)
from perivox.operators.skew import Lookup
from perivox.plans.box_job import ROOT_KEY, BoxJob
from perivox.scratch import materialise
from perivox.settings import DEFAULTS, Settings


def label_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each box's roots, level-6 segments and level-4 segments by aggregating their nodes."""
    return BoxJob.over(spark, data_dir, settings).label_summary()


def attach_hierarchy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each node's ancestor IDs and one-hot encoded label, for grouping at any level."""
    job = BoxJob.over(spark, data_dir, settings)
    hierarchy_columns = ["level2_id", "level4_id", "level6_id", "root_id"]
    nodes = job.with_ancestors(job.labelled_nodes())
    return nodes.select(
        "box_id", *hierarchy_columns, "pred_label", *label_indicators(job.labels)
    )


def sort_by_size(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank segments by volume within each box and level, with their cumulative volume share."""
    segments = label_summary(spark, data_dir, settings).select(
        *SEGMENT_KEY, "label", "size_nm3"
    )
    order_by = [desc("size_nm3"), "node_id"]
    return with_running_totals(
        segments, ["box_id", "level"], order_by, "size_nm3"
    ).selectExpr(
        *segments.columns,
        "rank AS size_rank",
        "try_divide(running_total, group_total) AS cumulative_share",
    )


def top_per_label(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top segments per box and label for the viewer, coarsest and largest first."""
    summary = label_summary(spark, data_dir, settings)
    return get_top_segments(summary, settings.list_size, settings.levels).select(
        *SEGMENT_KEY,
        "label",
        "list_rank",
        "size_nm3",
        "area_nm2",
        "n_points",
        "n_level2",
    )


def sample_per_label(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Randomly sample segments (level 6 by default) per box and label for manual review."""
    summary = label_summary(spark, data_dir, settings).select(*SEGMENT_KEY, "label")
    population = materialise(labelled_segments(summary, settings.sample_level))
    population_counts = population.groupBy(*LABEL_KEY).agg(
        count("*").alias("n_population")
    )
    return (
        sample_segments(
            population, settings.sample_size, settings.seed, settings.sample_level
        )
        .join(population_counts, LABEL_KEY)
        .select(*LABEL_KEY, "draw_no", "node_id", "n_population")
    )


def property_documents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the segment properties JSON document that the viewer loads for each box and label."""
    job = BoxJob.over(spark, data_dir, settings)
    top_segments = get_top_segments(
        job.label_summary(), settings.list_size, settings.levels
    )
    return describe_segments(top_segments, job.labels)


def uncertain_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each box's segments with the smallest margin between their top two classes.

    Only segments at `settings.sample_level` (level 6 by default) are considered.
    """
    job = BoxJob.over(spark, data_dir, settings)
    margins = (
        labelled_segments(job.label_summary(), settings.sample_level)
        .withColumn("classes", ranked_classes(job.labels))
        .selectExpr(
            "box_id",
            "node_id",
            "label",
            "classes[1].label AS runner_up",
            "classes[0].posterior - classes[1].posterior AS margin",
            "size_nm3",
        )
    )
    ranked = top_k(
        margins, ["box_id"], ["margin", "node_id"], settings.sample_size, "review_rank"
    )
    return ranked.select("box_id", "node_id", "review_rank", *margins.columns[2:])


def fill_from_ancestors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each node's label, filling nulls from its closest labelled ancestor."""
    job = BoxJob.over(spark, data_dir, settings)
    nodes = materialise(job.with_ancestors(job.labelled_nodes()))
    segments = roll_up(nodes, job.labels).select(
        *SEGMENT_KEY, argmax_label(job.labels).alias("label")
    )
    node_key = ["box_id", "level2_id", "root_id"]
    ancestors = stack_levels(nodes.filter("pred_label IS NULL")).select(
        *node_key, "level", "node_id"
    )
    ancestor_labels = Lookup.computed(segments).join(ancestors, SEGMENT_KEY, "left")
    filled_nodes = top_k(
        ancestor_labels, node_key, [isnull("label"), level_order().desc()], 1
    ).selectExpr(
        *node_key,
        "label AS filled_label",
        "if(label IS NULL, NULL, level) AS label_source",
    )
    return filled_nodes.union(
        nodes.filter("pred_label IS NOT NULL").select(
            *node_key, "pred_label", lit("level2")
        )
    )


def label_rule_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each root's default label with its point-weighted mean and plurality vote labels."""
    job = BoxJob.over(spark, data_dir, settings)
    weighted_label = argmax_label(
        job.labels, lambda label: f"weighted_{posterior_column(label)}"
    )
    weighted_posteriors = [
        expr(f"sum({name} * n_points) / sum(n_points) AS weighted_{name}")
        for name in posterior_columns(job.labels)
    ]
    return (
        job.labelled_nodes()
        .filter("pred_label IS NOT NULL")
        .groupBy(*ROOT_KEY)
        .agg(
            count("*").alias("n_labelled"),
            *mean_posteriors(job.labels),
            *weighted_posteriors,
            *label_counts(job.labels),
        )
        .select(
            *ROOT_KEY,
            "n_labelled",
            argmax_label(job.labels).alias("label"),
            weighted_label.alias("weighted_label"),
            argmax_label(job.labels, count_column).alias("vote_label"),
        )
        .selectExpr("*", "label = weighted_label AND label = vote_label AS all_agree")
    )
