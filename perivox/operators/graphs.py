"""Graph algorithms on edge tables, with iteration counts logarithmic in the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from perivox.operators.skew import Lookup, size_in_bytes
from perivox.scratch import IterationCheckpoints, materialise_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each vertex `id` to the minimum ID in its `component`, given edges with `low` < `high`.

    The minimum IDs themselves are omitted. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    checkpoints = IterationCheckpoints()
    with checkpoints.next():
        graph = Lookup.computed(edges.distinct())
    while not _is_star_forest(graph.table):
        with checkpoints.next():
            graph = _rewire_edges(graph, "low", "coalesce(least, low) AS low", "high")
        with checkpoints.next():
            graph = _rewire_edges(
                graph, "high", "least AS low", "if(low = least, high, low) AS high"
            )
    return graph.table.selectExpr("high AS id", "low AS component")


def _rewire_edges(
    graph: Lookup, join_key: str, low_expr: str, high_expr: str
) -> Lookup:
    """Rewrite each edge using `least`, the minimum lower neighbour of its `join_key` endpoint."""
    min_neighbours = (
        graph.table.groupBy("high").agg(F.min("low")).toDF(join_key, "least")
    )
    edges = Lookup(min_neighbours, graph.n_bytes).join(graph.table, [join_key], "left")
    return Lookup.computed(edges.selectExpr(low_expr, high_expr).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, low, false, high, true) AS (id, is_high)")
    degrees = endpoints.groupBy("id").agg(
        expr("bool_or(is_high) AND count(1) > 1 AS is_unsettled")
    )
    return degrees.filter("is_unsettled").isEmpty()


def find_reachable_sinks(edges: DataFrame) -> DataFrame:
    """Given edges from `start` to `stop`, find each start's reachable sinks and minimum `steps`.

    Each iteration joins unfinished paths to all paths, doubling their length. Cycles are safe: a
    suffix of a shortest path is also a shortest path, so once an iteration finds no new
    (start, sink) pair, no later iteration will.
    """
    edges = edges.select("start", "stop").distinct()
    non_sinks = edges.selectExpr("start AS stop", "false AS is_end").distinct()
    paths = (
        Lookup.measured(non_sinks)
        .join(edges, ["stop"], "left")
        .selectExpr("start", "stop", "coalesce(is_end, true) AS is_end", "1 AS steps")
    )
    prev_n_complete = 0
    checkpoints = IterationCheckpoints()
    while True:
        with checkpoints.next():
            paths, (n_paths, n_complete, n_bytes) = materialise_with_metrics(
                paths, "count(1)", "count_if(is_end)", size_in_bytes(paths)
            )
        complete_paths = paths.filter("is_end")
        if n_complete in (n_paths, prev_n_complete):
            return complete_paths.drop("is_end")
        prev_n_complete = n_complete
        prefixes = paths.filter("NOT is_end").selectExpr(
            "start", "stop AS middle", "steps AS so_far"
        )
        extended = Lookup(paths.withColumnRenamed("start", "middle"), n_bytes).join(
            prefixes, ["middle"]
        )
        paths = (
            complete_paths.union(
                extended.selectExpr("start", "stop", "is_end", "so_far + steps")
            )
            .groupBy("start", "stop", "is_end")
            .agg(F.min("steps").alias("steps"))
        )
