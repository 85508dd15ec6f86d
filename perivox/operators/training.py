"""Fit and calibrate point classifiers on manually labelled examples."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, col, desc, expr, lit

from perivox.operators.ranking import top_k
from perivox.operators.scoring import with_class_scores
from perivox.operators.skew import Lookup
from perivox.scratch import materialise
from perivox.sources.models import Classifier, Layer


def join_hand_labels(
    points: DataFrame, annotations: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Return the points whose latest annotation is in `labels`, with that label as `hand_label`."""
    order = [desc("labelled_at"), desc("annotation_id")]
    latest = top_k(annotations, ["point_id"], order, 1).filter(
        col("label").isin(*labels)
    )
    label_lookup = Lookup.computed(latest.selectExpr("point_id", "label AS hand_label"))
    return label_lookup.join_sparsely(points, ["point_id"])


def fit_classifier(
    examples: DataFrame, labels: Sequence[str], name: str, l2_penalty: float = 0.005
) -> Classifier:
    """Fit a multinomial logistic regression with L2 regularisation.

    Minimises the mean log loss plus `l2_penalty` times the sum of squared weights. `labels` lists
    the classes present in the examples (at least two), in the model's output order.
    """
    estimator = LogisticRegression(
        family="multinomial",
        regParam=2 * l2_penalty,
        standardization=False,
        maxIter=500,
        tol=1e-5,
    )
    features = array_to_vector(col("embedding")).alias("features")
    model = estimator.fit(
        examples.select(features, _class_index(labels).alias("label"))
    )
    layer = Layer(
        model.coefficientMatrix.toArray().copy(), model.interceptVector.toArray()
    )
    return Classifier(name, tuple(labels), layer)


def fit_temperature(
    examples: DataFrame,
    model: Classifier,
    min_temp: float = 0.05,
    max_temp: float = 20.0,
) -> tuple[float, float, float]:
    """Return the softmax temperature minimising log loss, and the loss before and after scaling.

    The loss is unimodal, so each pass runs a grid search and narrows the range to the neighbours
    of the best temperature. Four passes give about six digits of precision.
    """
    scored = with_class_scores(examples, model).select(
        "scores",
        array_max("scores").alias("top"),
        _class_index(model.labels).alias("truth"),
    )
    # Subtract the maximum score so that every exponential is at most 1 and cannot overflow.
    names = [f"gap_{i}" for i in range(len(model.labels))]
    shifted_scores = materialise(
        scored.selectExpr(
            "scores[truth] - top AS true_gap",
            *[f"scores[{i}] - top AS {name}" for i, name in enumerate(names)],
        )
    )
    loss = expr(
        f"avg(ln({' + '.join(f'exp({name} / t)' for name in names)}) - true_gap / t)"
    )
    for _ in range(4):
        grid = np.geomspace(min_temp, max_temp, 65).tolist()
        candidates = expr(f"explode(array({', '.join(f'{t}D' for t in {1.0, *grid})}))")
        losses = dict(
            shifted_scores.withColumn("t", candidates).groupBy("t").agg(loss).collect()
        )
        best = min(range(len(grid)), key=lambda i: losses[grid[i]])
        min_temp = grid[max(best - 1, 0)]
        max_temp = grid[min(best + 1, len(grid) - 1)]
    return grid[best], losses[1.0], losses[grid[best]]


def _class_index(labels: Sequence[str]) -> Column:
    return (array_position(lit(list(labels)), col("hand_label")) - 1).cast("int")
