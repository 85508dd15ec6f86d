"""Expressions over class labels and their probabilities, stored as one column per class."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    expr,
    get,
    greatest,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    try_element_at,
)

# Display colour for each class: the first six colours of the Tableau 10 palette.
COLORS = {
    "dendrite": "#1f77b4",
    "axon": "#ff7f0e",
    "glia": "#2ca02c",
    "perivascular": "#d62728",
    "soma": "#9467bd",
    "thick/myelin": "#8c564b",
}
NON_NEURONAL = ("glia", "perivascular")


def sanitize_label(label: str) -> str:
    """Replace non-alphanumeric characters so the label is safe in column and file names."""
    return re.sub(r"[^0-9A-Za-z]", "_", label)


def posterior_column(label: str) -> str:
    return f"{sanitize_label(label)}_posterior"


def count_column(label: str) -> str:
    return f"n_level2_{sanitize_label(label)}"


def posterior_columns(labels: Sequence[str]) -> list[str]:
    """Return posterior column names sorted by label, regardless of the model's class order."""
    return [posterior_column(label) for label in sorted(labels)]


def argmax_label(
    labels: Sequence[str], name_fn: Callable[[str], str] = posterior_column
) -> Column:
    """Return the label with the largest column value (first on ties), or null if all are null."""
    values = array(*[name_fn(label) for label in labels])
    position = array_position(values, array_max(values)).cast("int")
    return get(lit(list(labels)), position - 1)


def ranked_classes(labels: Sequence[str]) -> Column:
    """Return (posterior, precedence, label) structs by descending posterior, then `labels` order."""
    entries = [
        struct(
            col(posterior_column(label)).alias("posterior"),
            lit(-index).alias("precedence"),
            lit(label).alias("label"),
        )
        for index, label in enumerate(labels)
    ]
    return sort_array(array(*entries), asc=False)


def confidence(labels: Sequence[str]) -> Column:
    """Return the maximum posterior probability."""
    return greatest(*posterior_columns(labels))


def label_indicators(labels: Sequence[str]) -> list[Column]:
    """One-hot encode `pred_label` as boolean `is_<class>` columns, all false for a null label."""
    predicted = col("pred_label")
    return [
        predicted.eqNullSafe(c).alias(f"is_{sanitize_label(c)}") for c in sorted(labels)
    ]


def label_counts(labels: Sequence[str]) -> list[Column]:
    """Return aggregates that count rows per `pred_label`, including classes with no rows."""
    predicted = col("pred_label")
    return [count_if(predicted == c).alias(count_column(c)) for c in sorted(labels)]


def mean_posteriors(labels: Sequence[str]) -> list[Column]:
    """Return aggregates for the unweighted mean of each posterior, ignoring nulls."""
    return [expr(f"avg({name}) AS {name}") for name in posterior_columns(labels)]


def label_color(label: str) -> Column:
    """Map a label column to its display colour, or null if the label is not in the palette."""
    palette = map_from_arrays(lit(list(COLORS)), lit(list(COLORS.values())))
    return try_element_at(palette, col(label))
