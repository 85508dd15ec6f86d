"""Roll up labelled nodes to their level-4 segments, level-6 segments and roots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, count, lit

from perivox.functions.labels import label_counts, argmax_label, mean_posteriors
from perivox.functions.numbers import total, uniform
from perivox.settings import DEFAULTS

LEVELS = DEFAULTS.levels
SEGMENT_KEY = ["box_id", "level", "node_id"]


def with_ancestors(nodes: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Add `level4_id` and `level6_id`, which are null when missing from the hierarchy."""
    joined = nodes.join(ancestors, "level2_id", "left")
    return joined.selectExpr(*nodes.columns, "level4_id", "level6_id")


def stack_levels(nodes: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Unpivot each node's ancestor IDs into `level` and `node_id` rows, dropping null IDs."""
    pairs = ", ".join(f"'{level}', {level}_id" for level in levels)
    stacked = nodes.selectExpr(
        "*", f"stack({len(levels)}, {pairs}) AS (level, node_id)"
    )
    return stacked.filter("node_id IS NOT NULL")


def level_order(levels: Sequence[str] = LEVELS) -> Column:
    """Return a sort key that orders `level` as in `levels` (coarsest to finest by default)."""
    return array_position(lit(list(levels)), col("level"))


def roll_up(
    nodes: DataFrame, labels: Sequence[str], levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Aggregate totals, class counts and mean posteriors by box, level and segment.

    Every level is computed directly from the nodes, and each labelled node has equal weight.
    """
    return (
        stack_levels(nodes, levels)
        .groupBy(*SEGMENT_KEY)
        .agg(
            total("size_nm3", "double"),
            total("area_nm2", "double"),
            total("n_points"),
            count("*").alias("n_level2"),
            *label_counts(labels),
            *mean_posteriors(labels),
        )
    )


def label_segments(segments: DataFrame, labels: Sequence[str], seed: int) -> DataFrame:
    """Add each segment's `label` and a `random` sort key for randomised ordering in a viewer."""
    return segments.withColumns(
        {"label": argmax_label(labels), "random": uniform("shuffle", seed, SEGMENT_KEY)}
    )
