"""Predict and summarise class probabilities for every point in the volume."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
)

from perivox.functions.geometry import AXES, has_position
from perivox.functions.labels import confidence, posterior_columns
from perivox.operators.scoring import with_predictions
from perivox.scratch import resolve_output_folder
from perivox.settings import DEFAULTS, Settings
from perivox.sources.commits import CommitLog
from perivox.sources.tables import Tables

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def predict_posteriors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score every point with the configured model, quarantining those with invalid embeddings.

    Both are written in one pass, to partitions `status=scored` and `status=point_bad_embedding`.
    """
    tables = Tables(spark, data_dir, settings)
    predictions = _predict(tables, tables.points())
    status = expr("if(pred_label IS NULL, 'point_bad_embedding', 'scored')")
    commit = CommitLog(spark, resolve_output_folder(spark, out_dir)).begin()
    stored = commit.write(
        "predictions", predictions.withColumn("status", status), ["status"]
    )
    commit.publish()
    return stored.filter("status = 'scored'").drop("status")


def predict_nonlinear(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    layered_model: str = "layered",
) -> DataFrame:
    """Score every point with a valid embedding using a model with a hidden layer."""
    tables = Tables(spark, data_dir, replace(settings, model_name=layered_model))
    return _predict(tables, tables.embedded_points())


def label_density_grid(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cell_sizes_nm: Sequence[int] = (10_000, 40_000, 160_000),
) -> DataFrame:
    """Aggregate point counts, root counts and mean confidence per class for 3-D grid maps."""
    cell_indices = [expr(f"floor({axis} / cell_nm) AS cell_{axis}") for axis in AXES]
    return (
        _with_confidence(Tables(spark, data_dir, settings))
        .filter(has_position())
        .withColumn("cell_nm", explode(lit(list(cell_sizes_nm))))
        .groupBy("cell_nm", *cell_indices, "pred_label")
        .agg(
            count("*").alias("n_points"),
            count_distinct("root_id").alias("n_roots"),
            avg("confidence").alias("mean_confidence"),
        )
    )


def approx_confidence_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate confidence percentiles per class (0.01% rank error), for choosing thresholds."""
    estimates = percentile_approx("confidence", [p / 100 for p in PERCENTILES], 10_000)
    by_percentile = map_from_arrays(lit(list(PERCENTILES)), "estimates")
    return (
        _with_confidence(Tables(spark, data_dir, settings))
        .groupBy("pred_label")
        .agg(count("*").alias("n_points"), estimates.alias("estimates"))
        .select("*", explode(by_percentile).alias("percentile", "confidence"))
        .select("pred_label", "percentile", "n_points", "confidence")
    )


def _predict(tables: Tables, points: DataFrame) -> DataFrame:
    model = tables.classifier()
    predicted = with_predictions(points, model)
    return predicted.select(
        "point_id", "root_id", "pred_label", *posterior_columns(model.labels)
    )


def _with_confidence(tables: Tables) -> DataFrame:
    model = tables.classifier()
    predicted = with_predictions(tables.embedded_points(), model)
    return predicted.withColumn("confidence", confidence(model.labels))
