"""Match points to nodes and label each node from the mean probabilities of its points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from perivox.functions.geometry import AXES
from perivox.functions.labels import argmax_label, posterior_columns
from perivox.operators.nearest import nearest_join, nearest_within
from perivox.operators.skew import Lookup

NODE_COLUMNS = ["level2_id", "root_id", *AXES, "size_nm3", "area_nm2"]
POINT_KEY = ["box_id", "point_id"]
MATCH_COLUMNS = [
    *POINT_KEY,
    "root_id",
    *AXES,
    "embedding",
    "level2_id",
    "distance_to_level2",
]


def scored_columns(labels: Sequence[str]) -> list[str]:
    return [*MATCH_COLUMNS, "pred_label", *posterior_columns(labels)]


def match_to_nodes(points: DataFrame, nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `level2_id` and `distance_to_level2` of the nearest node with the same keys, or nulls."""
    return _to_match_columns(
        nearest_join(
            points, _select_node_positions(nodes, by), "point_id", "level2_id", by
        )
    )


def aggregate_evidence(
    points: DataFrame,
    nodes: DataFrame,
    by: Sequence[str],
    labels: Sequence[str],
    max_distance_nm: float,
    plan_by: DataFrame,
) -> DataFrame:
    """Compute `node_evidence` per node and keys from scored points not yet matched to nodes.

    Only points within `max_distance_nm` need a match, so this is cheaper than `match_to_nodes`. The
    rest are grouped under a null `level2_id`. `plan_by` holds the points without their embeddings.
    """
    node_positions = _select_node_positions(nodes, by)
    matches = nearest_within(
        points, node_positions, "point_id", "level2_id", by, max_distance_nm, plan_by
    )
    return node_evidence(
        _to_match_columns(matches), ["level2_id", *by], labels, max_distance_nm
    )


def prefilter_nodes_by_root(nodes: DataFrame, points: DataFrame) -> DataFrame:
    """Filter nodes to the roots in `points` without shuffling nodes. A few others may remain."""
    return Lookup.computed(points.select("root_id").distinct()).narrow(
        nodes, ["root_id"]
    )


def within_max_distance_sql(max_distance_nm: float | str) -> str:
    """Return a SQL predicate for points in range of their node. The limit may be a column name."""
    return f"distance_to_level2 <= {max_distance_nm}"


def node_evidence(
    scored_df: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    max_distance_nm: float | str,
) -> DataFrame:
    """Compute `n_points` and mean posteriors of each group's in-range points, or nulls if none."""
    in_range = within_max_distance_sql(max_distance_nm)
    return scored_df.groupBy(*keys).agg(
        expr(f"sum(if({in_range}, 1, NULL)) AS n_points"),
        *[
            expr(f"avg(if({in_range}, {name}, NULL)) AS {name}")
            for name in posterior_columns(labels)
        ],
    )


def attach_labels(
    nodes: DataFrame, evidence: DataFrame, keys: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Left-join nodes to their evidence and add `pred_label`, the class with the largest mean."""
    return (
        nodes.join(evidence, list(keys), "left")
        .selectExpr(*nodes.columns, "n_points", *posterior_columns(labels))
        .withColumn("pred_label", argmax_label(labels))
    )


def _select_node_positions(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    return nodes.selectExpr(*by, "level2_id", *AXES)


def _to_match_columns(matches: DataFrame) -> DataFrame:
    return matches.withColumnRenamed("distance_nm", "distance_to_level2").drop(
        "neighbour_no"
    )
