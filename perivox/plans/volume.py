"""Whole-volume labelling, independent of boxes, and spatial analyses of the labelled nodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, when

from perivox.concurrency import run_concurrently
from perivox.functions.geometry import AXES, bounding_box_diagonal, has_position
from perivox.functions.labels import NON_NEURONAL, argmax_label, mean_posteriors
from perivox.functions.numbers import total
from perivox.functions.vectors import is_valid_vector
from perivox.operators.neighbourhoods import (
    count_contacts,
    with_nearest_seed,
    with_patch,
)
from perivox.operators.node_labels import attach_labels, aggregate_evidence
from perivox.operators.scoring import with_posteriors
from perivox.operators.skew import Lookup, lookup_join
from perivox.scratch import materialise, resolve_output_folder
from perivox.settings import DEFAULTS, Settings
from perivox.sources.commits import CommitLog
from perivox.sources.models import Classifier
from perivox.sources.tables import Tables

# Maximum distance at which two nodes of the same object are neighbours.
LINK_NM = 5_000.0


def aggregate_node_posteriors(
    points: DataFrame, nodes: DataFrame, model: Classifier, settings: Settings
) -> DataFrame:
    """Return `n_points` and mean posteriors for each node with valid matches in `points`."""
    located = points.filter(has_position())
    threshold = settings.max_distance_nm
    valid_points = located.filter(is_valid_vector("embedding", model.width))
    scored = with_posteriors(valid_points, model).drop("embedding")
    evidence = aggregate_evidence(
        scored, nodes, ["root_id"], model.labels, threshold, located
    )
    return evidence.filter("level2_id IS NOT NULL")


def label_volume(tables: Tables, model: Classifier | None = None) -> DataFrame:
    """Label every node that has a position, using points from the same object."""
    model = model or tables.classifier()
    nodes = materialise(tables.located_nodes())
    evidence = aggregate_node_posteriors(tables.points(), nodes, model, tables.settings)
    return attach_labels(nodes, evidence, ["level2_id", "root_id"], model.labels)


def label_roots(tables: Tables) -> DataFrame:
    """Label each root object by aggregating its labelled nodes with equal weight."""
    model = tables.classifier()
    nodes = label_volume(tables, model)
    roots = nodes.groupBy("root_id").agg(
        count("*").alias("n_level2"),
        count("pred_label").alias("n_labelled"),
        *map(total, ["size_nm3", "area_nm2", "n_points"]),
        *mean_posteriors(model.labels),
        bounding_box_diagonal().alias("extent_nm"),
    )
    return roots.select(
        *roots.columns[:-1], argmax_label(model.labels).alias("label"), "extent_nm"
    )


def volume_node_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Match, score and average points across the whole volume, then commit the node labels."""
    nodes = label_volume(Tables(spark, data_dir, settings))
    return CommitLog(spark, resolve_output_folder(spark, out_dir)).store(
        volume_node_labels=nodes
    )[0]


def volume_root_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the class, size and extent of every root object."""
    return label_roots(Tables(spark, data_dir, settings))


def suspect_merges(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_nodes: int = 3,
) -> DataFrame:
    """Find likely merge errors: objects with several neuronal and several non-neuronal nodes."""
    kind = when(col("pred_label").isin(*NON_NEURONAL), "non_neuronal").otherwise(
        "neuronal"
    )
    kind_stats = (
        label_volume(Tables(spark, data_dir, settings))
        .filter("pred_label IS NOT NULL")
        .groupBy("root_id", kind.alias("kind"))
        .agg(
            expr("count(1) AS n"),
            expr("max_by(level2_id, struct(size_nm3, ~level2_id)) AS largest"),
        )
    )
    return (
        kind_stats.filter(col("n") >= min_nodes)
        .groupBy("root_id")
        .agg(
            expr("max(if(kind = 'neuronal', n, NULL)) AS n_neuronal"),
            expr("max(if(kind = 'non_neuronal', n, NULL)) AS n_non_neuronal"),
            expr("min_by(kind, struct(n, kind = 'neuronal')) AS minority"),
            expr("min(n) / sum(n) AS minority_share"),
            expr("min_by(largest, struct(n, kind = 'neuronal')) AS inspect_level2_id"),
        )
        .dropna()
    )


def object_contacts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    contact_nm: float = 2_000.0,
) -> DataFrame:
    """Return pairs of objects with nodes within `contact_nm` of each other, and their classes."""
    tables = Tables(spark, data_dir, settings)
    labels, contacts = run_concurrently(
        spark,
        lambda: Lookup.computed(label_roots(tables).select("root_id", "label")),
        lambda: materialise(
            count_contacts(tables.located_nodes(), "root_id", contact_nm)
        ),
    )
    pairs = contacts.withColumnsRenamed({"low": "root_a", "high": "root_b"})
    for root_col, label_col in (("root_a", "label_a"), ("root_b", "label_b")):
        pairs = labels.renamed(root_col, label_col).join(pairs, [root_col], "left")
    return pairs.select(
        "root_a", "root_b", "label_a", "label_b", "n_contacts", "min_distance_nm"
    )


def label_patches(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    link_nm: float = LINK_NM,
) -> DataFrame:
    """Find patches: connected components per object and class, such as a stretch of vessel wall."""
    nodes = materialise(
        label_volume(Tables(spark, data_dir, settings))
        .filter("pred_label IS NOT NULL")
        .select("level2_id", "root_id", "pred_label", *AXES, "size_nm3")
    )
    patch_nodes = materialise(
        with_patch(nodes, "level2_id", ["root_id", "pred_label"], link_nm)
    )
    patch_stats = patch_nodes.groupBy("patch_id").agg(
        count("*").alias("patch_nodes"), total("size_nm3").alias("patch_size_nm3")
    )
    return lookup_join(patch_nodes, patch_stats, ["patch_id"]).select(
        "level2_id", "root_id", "pred_label", *patch_stats.columns
    )


def spread_labels(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    link_nm: float = LINK_NM,
) -> DataFrame:
    """Propagate to each unlabelled node the nearest label in the same object, by hop count."""
    nodes = _materialise_graph_nodes(Tables(spark, data_dir, settings))
    seeded = nodes.withColumn("seed", expr("if(pred_label IS NULL, NULL, level2_id)"))
    paths = with_nearest_seed(seeded, "seed", ["root_id"], link_nm, count_links=True)
    labels = nodes.selectExpr(
        "level2_id AS source", "pred_label AS spread_label"
    ).dropna()
    return lookup_join(
        paths.filter("pred_label IS NULL"), labels, ["source"], "left"
    ).selectExpr(
        "level2_id",
        "root_id",
        "spread_label",
        "source AS source_level2_id",
        "int(path) AS n_hops",
    )


def soma_path_distance(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    link_nm: float = LINK_NM,
) -> DataFrame:
    """Return each node's shortest-path distance to the soma, for objects that have one."""
    nodes = _materialise_graph_nodes(Tables(spark, data_dir, settings))
    roots_with_soma = nodes.filter("pred_label = 'soma'").select("root_id").distinct()
    # It does not matter which soma node is nearest, so they all share one seed id.
    seeded = lookup_join(nodes, roots_with_soma, ["root_id"], "left_semi").withColumn(
        "seed", expr("if(pred_label = 'soma', 0L, NULL)")
    )
    return with_nearest_seed(seeded, "seed", ["root_id"], link_nm).selectExpr(
        "level2_id", "root_id", "pred_label", "path AS path_nm"
    )


def _materialise_graph_nodes(tables: Tables) -> DataFrame:
    return materialise(
        label_volume(tables).select("level2_id", "root_id", "pred_label", *AXES)
    )
