"""Point classifiers, stored as one row per class plus one row per hidden unit, if any."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from perivox.functions.labels import sanitize_label
from perivox.sources.keyed_table import KeyedTable
from perivox.sources.small_tables import create_local_df


class ModelError(ValueError):
    """Raised when a model is missing, malformed or incompatible with the embeddings."""


@dataclass(frozen=True)
class Layer:
    """A dense layer with one row of `weights` and one bias in `offsets` per output."""

    weights: np.ndarray
    offsets: np.ndarray

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, einsum gives bit-identical results for a row at any batch position.
        return np.einsum("ij,kj->ik", inputs, self.weights) + self.offsets


@dataclass(frozen=True)
class Classifier:
    """A softmax classifier with an optional ReLU hidden layer.

    `labels` follows the model's class order, which is used to break ties.
    """

    name: str
    labels: tuple[str, ...]
    output: Layer
    hidden: Layer | None = None

    @property
    def width(self) -> int:
        return (self.hidden or self.output).weights.shape[1]

    def scores(self, embeddings: np.ndarray) -> np.ndarray:
        if self.hidden:
            embeddings = np.maximum(self.hidden.apply(embeddings), 0)
        return self.output.apply(embeddings)

    def classify(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the index into `labels` of the most likely class for each embedding."""
        return self.scores(embeddings).argmax(axis=1)

    def posteriors(self, embeddings: np.ndarray) -> np.ndarray:
        logits = self.scores(embeddings)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def class_rows(self, spark: SparkSession) -> DataFrame:
        """Return the output layer as a DataFrame with the `classifiers` table schema."""
        classes = zip(
            self.labels, self.output.offsets.tolist(), self.output.weights.tolist()
        )
        return create_local_df(
            spark,
            [
                (self.name, class_idx, *values)
                for class_idx, values in enumerate(classes)
            ],
            "model_name string, class_idx int, label string, intercept double,"
            " weights array<double>",
        )


def open_model_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open a keyed table of models with the `classifiers` table schema."""
    return KeyedTable(spark, folder, ["model_name", "class_idx"])


def load_classifier(
    classes: DataFrame, hidden_units: DataFrame | None, name: str, width: int
) -> Classifier:
    """Load a model by name and validate its layer shapes against each other and input `width`."""
    params = classes.selectExpr(
        "model_name",
        "false AS hidden",
        "class_idx AS place",
        "label",
        "intercept",
        "weights",
    )
    if hidden_units is not None:
        params = params.union(
            hidden_units.selectExpr(
                "model_name", "true", "unit_idx", "NULL", "bias", "weights"
            )
        )
    rows = sorted(
        params.filter(col("model_name") == name).collect(), key=lambda row: row.place
    )
    class_rows = [row for row in rows if not row.hidden]
    unit_rows = [row for row in rows if row.hidden]
    if not class_rows:
        raise ModelError(f"there is no model named {name!r}")
    labels = tuple(row.label for row in class_rows)
    if len({sanitize_label(label).lower() for label in labels}) < max(len(labels), 2):
        raise ModelError(
            f"model {name!r} needs at least two classes, all with different names"
        )
    hidden = (
        _parse_layer(unit_rows, width, f"hidden layer of model {name!r}")
        if unit_rows
        else None
    )
    output = _parse_layer(
        class_rows, len(unit_rows) or width, f"output layer of model {name!r}"
    )
    return Classifier(name, labels, output, hidden)


def _parse_layer(rows: list[Row], n_inputs: int, description: str) -> Layer:
    if [row.place for row in rows] != list(range(len(rows))):
        raise ModelError(f"the {description} is not numbered from 0 without gaps")
    if any(len(row.weights) != n_inputs for row in rows):
        raise ModelError(f"the {description} has the wrong width for {n_inputs} inputs")
    values = np.array([[row.intercept, *row.weights] for row in rows], dtype=np.float64)
    if not np.isfinite(values).all():
        raise ModelError(f"the {description} holds values that are not finite")
    return Layer(weights=values[:, 1:].copy(), offsets=values[:, 0].copy())
