"""Evaluate, calibrate and retrain classifiers using hand-labelled points."""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, lit, stack

from perivox.concurrency import run_concurrently
from perivox.functions.labels import confidence
from perivox.functions.numbers import share_of_group_total, uniform
from perivox.functions.vectors import mean_vector
from perivox.operators.clustering import with_nearest_centre
from perivox.operators.scoring import with_label, with_predictions
from perivox.operators.similarity import similarity_join
from perivox.operators.skew import Lookup
from perivox.operators.training import fit_classifier, fit_temperature, join_hand_labels
from perivox.scratch import materialise, materialise_with_metrics, resolve_output_folder
from perivox.settings import DEFAULTS, Settings
from perivox.sources.models import open_model_table
from perivox.sources.small_tables import create_local_df
from perivox.sources.tables import SCHEMAS, Tables


def get_training_examples(tables: Tables) -> DataFrame:
    """Return points with a valid embedding whose latest hand label is a known class."""
    labels = tables.classifier().labels
    points = tables.embedded_points().select("point_id", "root_id", "embedding")
    return join_hand_labels(points, tables.read("point_labels"), labels)


def classifier_confusion(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_names: Sequence[str] = ("base", "revised"),
) -> DataFrame:
    """Compute a confusion matrix per model. The diagonal shares are recall and precision."""
    tables = Tables(spark, data_dir, settings)
    examples = get_training_examples(tables)
    stack_args = []
    for index, name in enumerate(model_names):
        examples = with_label(examples, tables.classifier(name), f"answer_{index}")
        stack_args += [lit(name), col(f"answer_{index}")]
    stacked = stack(lit(len(model_names)), *stack_args).alias(
        "model_name", "pred_label"
    )
    return (
        examples.select("hand_label", stacked)
        .groupBy("model_name", "hand_label", "pred_label")
        .agg(count("*").alias("n_points"))
        .withColumn(
            "share_of_hand_label",
            share_of_group_total("n_points", ["model_name", "hand_label"]),
        )
        .withColumn(
            "share_of_pred_label",
            share_of_group_total("n_points", ["model_name", "pred_label"]),
        )
    )


def nearest_class_mean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each point by the nearest class centroid (mean embedding), as a simple baseline."""
    tables = Tables(spark, data_dir, settings)
    mean = mean_vector("embedding", settings.embedding_width)
    means = dict(
        sorted(get_training_examples(tables).groupBy("hand_label").agg(mean).collect())
    )
    label = get(lit(list(means)).cast("array<string>"), "centre_no").alias(
        "nearest_label"
    )
    assigned = with_nearest_centre(
        tables.embedded_points(), np.array(list(means.values()))
    )
    return assigned.select("point_id", label, "distance")


def approx_label_transfer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each non-training point from its approximate nearest example, as a cross-check.

    For well over 90% of points, the distance is at most 1.2 times that of the nearest example.
    """
    tables = Tables(spark, data_dir, settings)
    examples = materialise(
        get_training_examples(tables).withColumnRenamed("point_id", "id")
    )
    points = tables.embedded_points().selectExpr("point_id AS id", "embedding")
    unlabelled = Lookup.measured(examples.select("id")).join_sparsely(
        points, ["id"], "left_anti"
    )
    neighbours = similarity_join(
        unlabelled,
        examples.drop("root_id"),
        settings.embedding_width,
        k=1,
        recall=0.97,
        slack=1.2,
        seed=settings.seed,
    )
    return neighbours.withColumnRenamed("id", "point_id").drop("neighbour_no")


def train_point_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    new_model: str = "retrained",
) -> DataFrame:
    """Fit and save a linear classifier on all examples, replacing any model with the same name.

    To use it in other jobs, set `model_dir` to `out_dir` and `model_name` to `new_model`.
    """
    examples = materialise(get_training_examples(Tables(spark, data_dir, settings)))
    counts = examples.groupBy("hand_label").count().toDF("label", "n_examples")
    labels = sorted(row.label for row in counts.collect())
    classes = create_local_df(spark, [], SCHEMAS["classifiers"])
    if len(labels) >= 2:
        models = open_model_table(spark, resolve_output_folder(spark, out_dir))
        is_target_model = col("model_name") == new_model
        stale_rows = None
        if models.exists():
            stale_rows = models.read().filter(
                is_target_model & (col("class_idx") >= len(labels))
            )
        models.merge(
            fit_classifier(examples, labels, new_model).class_rows(spark), stale_rows
        )
        classes = models.read().filter(is_target_model)
    return classes.join(counts, "label").select(
        "label", "class_idx", "n_examples", "intercept", "weights"
    )


def cross_validate_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, n_folds: int = 5
) -> DataFrame:
    """Return out-of-fold predictions from k-fold cross-validation grouped by root."""
    examples = _assign_folds(
        get_training_examples(Tables(spark, data_dir, settings)), n_folds, settings.seed
    )
    fold_labels = examples.select("fold", "hand_label").distinct().collect()

    def predict_fold(fold: int) -> DataFrame:
        held_out = examples.filter(col("fold") == fold)
        base_columns = ["point_id", "root_id", "hand_label", "fold"]
        labels = sorted({row.hand_label for row in fold_labels if row.fold != fold})
        if len(labels) < 2:
            null_predictions = [
                "string(NULL) AS pred_label",
                "double(NULL) AS confidence",
            ]
            return held_out.selectExpr(*base_columns, *null_predictions)
        model = fit_classifier(
            examples.filter(col("fold") != fold), labels, f"without_{fold}"
        )
        predicted = with_predictions(held_out, model)
        return predicted.select(
            *base_columns, "pred_label", confidence(labels).alias("confidence")
        )

    folds = run_concurrently(
        spark, *[partial(predict_fold, fold) for fold in range(n_folds)]
    )
    return reduce(DataFrame.union, folds)


def calibrate_posteriors(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_names: Sequence[str] = ("base", "revised"),
) -> DataFrame:
    """Fit each model's temperature scaling parameter against the hand labels."""
    tables = Tables(spark, data_dir, settings)
    examples, (n_examples,) = materialise_with_metrics(
        get_training_examples(tables), "count(1)"
    )

    def calibrate(name: str) -> tuple:
        return name, n_examples, *fit_temperature(examples, tables.classifier(name))

    fits = run_concurrently(
        spark, *[partial(calibrate, name) for name in model_names if n_examples]
    )
    return create_local_df(
        spark,
        fits,
        "model_name string, n_examples bigint, temperature double,"
        " loss_before double, loss_after double",
    )


def _assign_folds(examples: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Randomly assign roots to folds, with roughly the same number of roots in each."""
    df = materialise(examples.withColumn("draw", uniform("fold", seed, ["root_id"])))
    probabilities = [fold / n_folds for fold in range(1, n_folds)]
    splits = df.select("draw").distinct().approxQuantile("draw", probabilities, 0.001)
    return df.withColumn(
        "fold", sum(((col("draw") > s).cast("int") for s in splits), lit(0))
    )
