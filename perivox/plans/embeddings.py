"""Embedding analysis: node features, PCA, clustering, outliers, similarity and 2-D projection."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from perivox.functions.batched import batch_udf
from perivox.functions.labels import argmax_label, mean_posteriors
from perivox.functions.vectors import from_matrix, mean_vector, to_matrix
from perivox.operators.clustering import refine_groups, with_nearest_centre
from perivox.operators.layout import with_map_position
from perivox.operators.node_labels import within_max_distance_sql
from perivox.operators.scoring import with_label
from perivox.operators.similarity import similarity_join
from perivox.operators.statistics import Moments, compute_moments
from perivox.plans.box_job import NODE_KEY, BoxJob
from perivox.scratch import materialise, materialise_compressed, resolve_output_folder
from perivox.settings import DEFAULTS, Settings
from perivox.sources.commits import CommitLog
from perivox.sources.models import Classifier
from perivox.sources.small_tables import create_local_df
from perivox.sources.tables import Tables


def node_mean_embeddings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each labelled node's size, area, label and mean embedding over its in-range points."""
    job = BoxJob.over(spark, data_dir, settings)
    features = (
        job.scored_points()
        .filter(within_max_distance_sql(settings.max_distance_nm))
        .groupBy(*NODE_KEY)
        .agg(
            F.count("*").alias("n_points"),
            *mean_posteriors(job.labels),
            mean_vector("embedding", settings.embedding_width).alias("mean_embedding"),
        )
    )
    return features.join(job.nodes, NODE_KEY).select(
        "box_id",
        "level2_id",
        "root_id",
        "size_nm3",
        "area_nm2",
        "n_points",
        argmax_label(job.labels).alias("pred_label"),
        "mean_embedding",
    )


def embedding_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project the labelled nodes of all boxes into one 2-D space, keeping similar nodes close."""
    features = node_mean_embeddings(spark, data_dir, settings).selectExpr(
        "box_id",
        "level2_id",
        "root_id",
        "pred_label",
        "n_points",
        "mean_embedding AS embedding",
    )
    projected = with_map_position(
        materialise(features), settings.embedding_width, settings.seed
    )
    return projected.drop("embedding")


def approx_similar_objects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, k: int = 5
) -> DataFrame:
    """Find each object's approximate `k` nearest neighbours by mean embedding (recall > 85%)."""
    width = settings.embedding_width
    roots = materialise_compressed(
        Tables(spark, data_dir, settings)
        .embedded_points()
        .groupBy(col("root_id").alias("id"))
        .agg(mean_vector("embedding", width).alias("embedding"))
    )
    return similarity_join(
        roots, roots, width, k, recall=0.93, seed=settings.seed
    ).toDF("root_id", "neighbour_no", "neighbour_root_id", "distance")


def embedding_components(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    n_components: int = 8,
) -> DataFrame:
    """Return the embeddings' principal components. Also writes the mean and projected points."""
    points = Tables(spark, data_dir, settings).embedded_points()
    count, mean, scatter = (
        values[0] for values in compute_moments(points, settings.embedding_width)
    )
    schema = "component_no int, variance double, variance_share double, direction array<double>"
    if scatter.trace() <= 0:
        return create_local_df(spark, [], schema)
    variances, eigenvectors = np.linalg.eigh(scatter / (count - 1))
    variances, directions = (
        np.maximum(variances[::-1], 0),
        eigenvectors.T[::-1][:n_components],
    )
    # Eigenvector signs are arbitrary. Normalise them so that runs are comparable.
    directions *= np.where(directions.max(axis=1) >= -directions.min(axis=1), 1, -1)[
        :, None
    ]
    components = [
        (i + 1, float(variance), float(variance / variances.sum()), direction.tolist())
        for i, (variance, direction) in enumerate(zip(variances, directions))
    ]

    @batch_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return from_matrix((to_matrix(embeddings, len(mean)) - mean) @ directions.T)

    return CommitLog(spark, resolve_output_folder(spark, out_dir)).store(
        components=create_local_df(spark, components, schema),
        mean_embedding=create_local_df(
            spark, [(mean.tolist(),)], "mean_embedding array<double>"
        ),
        point_coordinates=points.select(
            "point_id", project("embedding").alias("coordinates")
        ),
    )[0]


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    n_clusters: int = 16,
) -> DataFrame:
    """Cluster all points to find tissue the classes do not separate. Writes the cluster means."""
    tables = Tables(spark, data_dir, settings)
    model = tables.classifier()
    points = tables.embedded_points()
    result = refine_groups(
        points,
        model.width,
        model.classify,
        len(model.labels),
        n_clusters,
        settings.seed,
    )
    clusters = [
        (cluster_id, int(size), mean.tolist())
        for cluster_id, (size, mean) in enumerate(zip(result.sizes, result.means))
        if size
    ]
    CommitLog(spark, resolve_output_folder(spark, out_dir)).store(
        cluster_means=create_local_df(
            spark,
            clusters,
            "cluster_id int, n_points bigint, mean_embedding array<double>",
        )
    )
    return with_nearest_centre(
        with_label(points, model), result.centres, result.means
    ).selectExpr("point_id", "pred_label", "centre_no AS cluster_id", "distance")


def embedding_outliers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    ridge: float = 0.01,
    cut_off: float = 10.0,
) -> DataFrame:
    """Compute each point's Mahalanobis distance from its predicted class to detect image defects.

    `ridge` is added to the diagonal of each class's covariance matrix, so that it is invertible
    even for small classes.
    """
    tables = Tables(spark, data_dir, settings)
    model = tables.classifier()
    points = tables.embedded_points()
    moments = compute_moments(points, model.width, len(model.labels), model.classify)
    return (
        points.withColumn("measured", _distance_from_class(model, moments, ridge))
        .select("point_id", "root_id", "measured.*")
        .withColumn("is_outlier", col("outlier_score") > cut_off)
    )


def _distance_from_class(model: Classifier, moments: Moments, ridge: float) -> Column:
    variances, axes = np.linalg.eigh(
        moments.scatter / np.maximum(moments.count, 1)[:, None, None]
    )
    whiteners = axes / np.sqrt(np.maximum(variances, 0) + ridge)[:, None, :]

    @batch_udf("pred_label string, outlier_score double")
    def score_outliers(embeddings: pa.Array) -> pa.Array:
        vectors = to_matrix(embeddings, model.width)
        predictions = model.classify(vectors)
        scores = np.zeros(len(vectors))
        for class_index, (mean, whitener) in enumerate(zip(moments.mean, whiteners)):
            mask = predictions == class_index
            scores[mask] = np.linalg.norm(
                np.einsum("ij,jk", vectors[mask] - mean, whitener), axis=1
            )
        labels = pa.array(model.labels).take(predictions)
        return pa.StructArray.from_arrays(
            [labels, scores], ["pred_label", "outlier_score"]
        )

    return score_outliers("embedding")
