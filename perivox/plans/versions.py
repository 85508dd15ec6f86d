"""Data versions and proofreading edits: pinned snapshots, change detection and stale data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from perivox.concurrency import run_concurrently
from perivox.functions.geometry import AXES, has_position
from perivox.functions.numbers import total
from perivox.functions.vectors import distance
from perivox.operators import faults
from perivox.operators.graphs import find_reachable_sinks
from perivox.operators.nearest import keep_nearest, nearest_join
from perivox.operators.node_labels import NODE_COLUMNS, within_max_distance_sql
from perivox.operators.ranking import top_k
from perivox.operators.scoring import with_label
from perivox.operators.skew import Lookup, lookup_join
from perivox.plans.box_job import NODE_KEY, BoxJob, get_distinct_targets
from perivox.plans.runs import NODES, POINTS, store_boxes
from perivox.scratch import materialise, resolve_output_folder
from perivox.settings import DEFAULTS, Settings
from perivox.sources.box_store import BoxStore
from perivox.sources.commits import CommitLog
from perivox.sources.keyed_table import KeyedTable
from perivox.sources.request_queue import RequestQueue
from perivox.sources.tables import Tables, filter_by_version

OLD_VERSION, NEW_VERSION = 943, 1078


def snapshot_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store points and nodes partitioned by version, and report pinned snapshot root coverage."""
    tables = Tables(spark, data_dir, settings)
    commit = CommitLog(spark, resolve_output_folder(spark, out_dir)).begin()
    points, nodes = (
        commit.write(name, tables.read(name), partition_by=["version"])
        for name in ("embedding_points", "level2_nodes")
    )
    commit.publish()
    point_counts = (
        filter_by_version(points, settings.embedding_version)
        .groupBy("root_id")
        .agg(count("*").alias("n_points"))
    )
    node_stats = (
        filter_by_version(nodes, settings.segmentation_version)
        .dropDuplicates(["level2_id"])
        .groupBy("root_id")
        .agg(count("*").alias("n_nodes"), total("size_nm3"))
    )
    coverage = (
        when(col("n_nodes") == 0, "points_only")
        .when(col("n_points") == 0, "nodes_only")
        .otherwise("both")
    )
    roots = point_counts.join(node_stats, "root_id", "full").fillna(0)
    return roots.withColumn("coverage", coverage)


def diff_node_snapshots(old_nodes: DataFrame, new_nodes: DataFrame) -> DataFrame:
    """Return nodes that differ between two snapshots, with `old` and `new` values as structs."""
    values = struct(*NODE_COLUMNS[1:])
    change_kind_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        old_nodes.select("level2_id", values.alias("old"))
        .join(new_nodes.select("level2_id", values.alias("new")), "level2_id", "full")
        .filter("NOT (old <=> new)")
        .withColumn("change_kind", expr(change_kind_sql))
    )


def node_version_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old_version: int = OLD_VERSION,
    new_version: int = NEW_VERSION,
) -> DataFrame:
    """Merge changes between segmentation versions into a stored node table, and return them."""
    old_nodes, new_nodes = (
        _read_node_snapshot(spark, data_dir, version)
        for version in (old_version, new_version)
    )
    node_table = KeyedTable(spark, resolve_output_folder(spark, out_dir), ["level2_id"])
    if not node_table.exists():
        node_table.merge(old_nodes)
    changes = materialise(diff_node_snapshots(old_nodes, new_nodes))
    node_table.merge(
        upserts=changes.filter("new IS NOT NULL").select("level2_id", "new.*"),
        deletes=changes.filter("new IS NULL"),
    )
    changed_columns = [
        expr(
            f"if(change_kind <> 'changed' OR old.{name} <=> new.{name}, NULL, '{name}')"
        )
        for name in NODE_COLUMNS[1:]
    ]
    return changes.select(
        "level2_id",
        "change_kind",
        array_compact(array(*changed_columns)).alias("changed_columns"),
        col("old.root_id").alias("old_root_id"),
        col("new.root_id").alias("new_root_id"),
    )


def stale_boxes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    old_version: int = OLD_VERSION,
) -> DataFrame:
    """Find the boxes whose nodes changed since `old_version`, and enqueue them in `out_dir`."""
    job = BoxJob.over(spark, data_dir, settings)
    changes = diff_node_snapshots(
        _read_node_snapshot(spark, data_dir, old_version), job.tables.nodes()
    )
    node_versions = changes.selectExpr(
        "level2_id", "change_kind", "inline(array(old, new))"
    )
    change_kinds = ("added", "removed", "changed")
    box_change_counts = materialise(
        job.index.place(materialise(node_versions))
        .select("box_id", "level2_id", "change_kind")
        .distinct()
        .groupBy("box_id")
        .agg(
            *[
                expr(f"count_if(change_kind = '{kind}') AS n_{kind}")
                for kind in change_kinds
            ]
        )
    )
    RequestQueue(spark, resolve_output_folder(spark, out_dir)).add(box_change_counts)
    return box_change_counts


def embedding_version_drift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    new_version: int = NEW_VERSION,
) -> DataFrame:
    """Measure embedding and label drift per root between the pinned version and `new_version`."""
    old_tables = Tables(spark, data_dir, settings)
    new_tables = Tables(
        spark, data_dir, replace(settings, embedding_version=new_version)
    )
    model = old_tables.classifier()
    join_keys = [*AXES, "root_id"]

    def deduplicate_points(points: DataFrame, embedding_alias: str) -> DataFrame:
        unique_points = top_k(points.filter(has_position()), join_keys, ["point_id"], 1)
        return unique_points.select(*join_keys, col("embedding").alias(embedding_alias))

    # Usually few roots are re-embedded, so filter to those to avoid shuffling other embeddings.
    reembedded_roots = new_tables.points().select("root_id").distinct()
    old_points = deduplicate_points(
        lookup_join(old_tables.embedded_points(), reembedded_roots, ["root_id"]), "old"
    )
    pairs = old_points.join(
        deduplicate_points(new_tables.embedded_points(), "new").hint("merge"), join_keys
    )
    for side in ("old", "new"):
        pairs = with_label(pairs, model, f"{side}_label", vector=side)
    return (
        pairs.withColumn("shift", distance("old", "new"))
        .groupBy("root_id")
        .agg(
            count("*").alias("n_pairs"),
            avg("shift").alias("mean_shift"),
            F.max("shift").alias("max_shift"),
            expr("count_if(old_label <> new_label) AS n_label_changes"),
        )
    )


def resolve_root_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retired root to its current descendants, with the minimum edit count to each."""
    edits = Tables(spark, data_dir).read("root_edits")
    return find_reachable_sinks(
        edits.selectExpr("old_root_id AS start", "new_root_id AS stop")
    ).toDF("old_root_id", "current_root_id", "n_edits")


def refresh_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target list with each retired root replaced by its current descendants.

    `n_replaced` counts the retired targets that a row replaces. `status` is `current` if the row
    was already in the list, and `added` otherwise. Retired targets with no current descendant are
    retained as `unresolved`.
    """
    return _resolve_current_targets(
        Tables(spark, data_dir), resolve_root_lineage(spark, data_dir)
    )


def rehome_stale_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reassign each point with a retired root ID to the nearest node of that root's descendants."""
    return _reassign_stale_points(
        Tables(spark, data_dir, settings), resolve_root_lineage(spark, data_dir)
    )


def reconciled_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store points and nodes with the edit log applied, so stale points can label current nodes.

    Targets are resolved as in `refresh_targets` and points reassigned as in `rehome_stale_points`.
    Targets and points with no current root are recorded as rejects. `n_rehomed` counts a node's
    reassigned points within `max_distance_nm`, and `previous_label` is its label without the edits.
    """
    tables = Tables(spark, data_dir, settings)
    store = BoxStore(spark, resolve_output_folder(spark, out_dir))
    lineage = resolve_root_lineage(spark, data_dir)
    # Only descendant roots can gain points or boxes. All other remaining targets keep their labels.
    descendant_roots = Lookup.computed(
        lineage.selectExpr("current_root_id AS root_id").distinct()
    )
    affected_targets = descendant_roots.join(
        tables.read("box_targets"), ["root_id"], "left_semi"
    )
    baseline_job = BoxJob(tables, targets=materialise(affected_targets))
    targets, stale_points, previous_labels = run_concurrently(
        spark,
        lambda: materialise(
            _resolve_current_targets(tables, lineage).withColumn("line_no", lit(0))
        ),
        lambda: materialise(
            _reassign_stale_points(tables, lineage).select(
                "point_id", "current_root_id"
            )
        ),
        lambda: materialise(
            baseline_job.labelled_nodes().select(*NODE_KEY, "pred_label")
        ),
    )
    reassignments = Lookup.measured(stale_points.dropna())
    points = reassignments.join_sparsely(
        tables.read("embedding_points"), ["point_id"], "left"
    )
    points = points.withColumn("root_id", coalesce("current_root_id", "root_id"))
    unresolved = faults.union_faults(
        faults.find_failed_checks(
            targets, "root_id", target_unresolved=targets.status == "unresolved"
        ),
        faults.find_failed_checks(
            stale_points, "point_id", point_unresolved=isnull("current_root_id")
        ),
    )
    job = BoxJob(
        replace(tables, instead={"box_targets": targets, "embedding_points": points})
    )
    store_boxes(job, store, [POINTS, NODES], rejects=lambda: unresolved)

    points_in_range = (
        store.read(POINTS)
        .filter(within_max_distance_sql(settings.max_distance_nm))
        .select("point_id", *NODE_KEY)
    )
    reassigned_counts = (
        reassignments.join_sparsely(points_in_range, ["point_id"], "left_semi")
        .groupBy(*NODE_KEY)
        .count()
    )
    nodes = store.read(NODES)
    unaffected_nodes = descendant_roots.join_sparsely(nodes, ["root_id"], "left_anti")
    return (
        descendant_roots.join_sparsely(nodes, ["root_id"], "left_semi")
        .join(reassigned_counts, NODE_KEY, "left")
        .join(
            previous_labels.withColumnRenamed("pred_label", "previous_label"),
            NODE_KEY,
            "left",
        )
        .selectExpr(*nodes.columns, "ifnull(count, 0) AS n_rehomed", "previous_label")
        .union(
            unaffected_nodes.selectExpr(
                *nodes.columns, "0L", "pred_label AS previous_label"
            )
        )
    )


def _resolve_current_targets(tables: Tables, lineage: DataFrame) -> DataFrame:
    targets = get_distinct_targets(tables.read("box_targets")).toDF(
        "box_id", "old_root_id"
    )
    retired_roots = (
        tables.read("root_edits")
        .selectExpr("old_root_id", "true AS is_retired")
        .distinct()
    )
    root_mapping = Lookup.computed(retired_roots.join(lineage, "old_root_id", "left"))
    status_sql = """CASE WHEN bool_or(is_retired IS NULL) THEN 'current'
        WHEN count(current_root_id) > 0 THEN 'added' ELSE 'unresolved' END"""
    return (
        root_mapping.join(targets, ["old_root_id"], "left")
        .groupBy("box_id", coalesce("current_root_id", "old_root_id").alias("root_id"))
        .agg(
            expr(status_sql).alias("status"),
            count("current_root_id").alias("n_replaced"),
        )
    )


def _reassign_stale_points(tables: Tables, lineage: DataFrame) -> DataFrame:
    retired_roots = Lookup.measured(
        tables.read("root_edits").select("old_root_id").distinct()
    )
    points = tables.located_points().withColumnRenamed("root_id", "old_root_id")
    points = materialise(
        retired_roots.join_sparsely(points, ["old_root_id"], "left_semi")
    )
    nodes = tables.located_nodes().selectExpr(
        "root_id AS current_root_id", "level2_id", *AXES
    )

    # A root can have many ancestors or descendants. To limit fan-out, replicate only the smaller
    # side of each root pair (points or nodes) and use the larger side's root ID as the join key.
    point_counts = points.groupBy("old_root_id").agg(count("*").alias("n_points"))
    node_counts = nodes.groupBy("current_root_id").agg(count("*").alias("n_nodes"))
    root_pairs = materialise(
        lineage.join(point_counts, "old_root_id")
        .join(node_counts, "current_root_id")
        .selectExpr(
            "*", "if(n_points <= n_nodes, current_root_id, old_root_id) AS host_id"
        )
    )

    def with_join_key(df: DataFrame, root_column: str, how: str) -> DataFrame:
        joined = lookup_join(
            df, root_pairs.select(root_column, "host_id").distinct(), [root_column], how
        )
        return joined.withColumn("host_id", coalesce("host_id", root_column))

    keyed_points = with_join_key(points, "old_root_id", "left")
    keyed_nodes = materialise(with_join_key(nodes, "current_root_id", "inner"))
    matches = nearest_join(
        keyed_points, keyed_nodes, "point_id", "level2_id", ["host_id"]
    )
    return keep_nearest(matches, "point_id", "level2_id").select(
        "point_id", "old_root_id", "current_root_id", "level2_id", "distance_nm"
    )


def _read_node_snapshot(spark: SparkSession, data_dir: str, version: int) -> DataFrame:
    return Tables(spark, data_dir, Settings(segmentation_version=version)).nodes()
