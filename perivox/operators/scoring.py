"""Score embeddings with a classifier, one Arrow batch at a time and without a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from perivox.functions.batched import batch_udf
from perivox.functions.labels import argmax_label, posterior_column, posterior_columns
from perivox.functions.vectors import from_matrix, to_matrix, extract_valid_vectors
from perivox.sources.models import Classifier


def with_posteriors(
    points: DataFrame, model: Classifier, vector: str = "embedding"
) -> DataFrame:
    """Add one posterior probability column per class, null where the embedding is invalid."""
    names = [posterior_column(label) for label in model.labels]

    @batch_udf(", ".join(f"{name} double" for name in names))
    def predict_posteriors(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = extract_valid_vectors(vectors, model.width)
        values = np.zeros((len(names), len(vectors)))
        values[:, is_valid] = model.posteriors(matrix).T
        return pa.StructArray.from_arrays(
            [pa.array(row, mask=~is_valid) for row in values], names
        )

    return (
        points.withColumn("_posteriors", predict_posteriors(vector))
        .selectExpr(
            "*", *[f"_posteriors.{name}" for name in posterior_columns(model.labels)]
        )
        .drop("_posteriors")
    )


def with_predictions(
    points: DataFrame, model: Classifier, vector: str = "embedding"
) -> DataFrame:
    """Add the posterior columns and `pred_label`, the most probable class."""
    return with_posteriors(points, model, vector).withColumn(
        "pred_label", argmax_label(model.labels)
    )


def with_label(
    points: DataFrame,
    model: Classifier,
    output_col: str = "pred_label",
    vector: str = "embedding",
) -> DataFrame:
    """Add the most probable class as `output_col`, without the posterior columns."""
    labelled = with_posteriors(points, model, vector).withColumn(
        output_col, argmax_label(model.labels)
    )
    return labelled.drop(*posterior_columns(model.labels))


def with_class_scores(points: DataFrame, model: Classifier) -> DataFrame:
    """Add `scores`, the pre-softmax logits in class order. Embeddings must be valid."""

    @batch_udf("array<double>")
    def predict_scores(vectors: pa.Array) -> pa.Array:
        return from_matrix(model.scores(to_matrix(vectors, model.width)))

    return points.withColumn("scores", predict_scores("embedding"))
