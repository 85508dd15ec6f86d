"""Data quality checks that catch problems in the input tables before they affect a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, lit

from perivox.functions.geometry import AXES
from perivox.functions.numbers import total
from perivox.operators import faults
from perivox.operators.hierarchy import stack_levels, with_ancestors
from perivox.operators.skew import Lookup
from perivox.scratch import resolve_output_folder
from perivox.settings import DEFAULTS, Settings
from perivox.sources.commits import CommitLog
from perivox.sources.tables import Tables


def validate_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the box job's inputs, write the ids of failing rows, and return counts per check."""
    tables = Tables(spark, data_dir, settings)
    tables.check_schemas(
        ["boxes", "box_targets", "embedding_points", "level2_nodes", "node_ancestors"]
    )
    boxes = tables.read("boxes")
    targets = tables.read("box_targets")
    (failures,) = CommitLog(spark, resolve_output_folder(spark, out_dir)).store(
        failures=faults.union_faults(
            faults.find_invalid_boxes(boxes),
            faults.find_invalid_targets(targets, boxes),
            faults.find_duplicate_targets(targets),
            faults.find_invalid_points(tables.points(), settings.embedding_width),
            faults.find_duplicate_nodes(tables.node_rows()),
            faults.find_invalid_nodes(tables.node_rows()),
            faults.find_incomplete_nodes(
                with_ancestors(tables.nodes(), tables.read("node_ancestors"))
            ),
        )
    )

    def count_checked_rows(df: DataFrame, *checks: str) -> DataFrame:
        row_count = df.agg(count("*").alias("n_checked"))
        return row_count.select(
            explode(lit(list(checks))).alias("check_name"), "n_checked"
        )

    checked = faults.union_faults(
        count_checked_rows(boxes, "box_bad_bounds", "box_inverted"),
        count_checked_rows(
            targets, "target_null_id", "target_unknown_box", "target_repeated"
        ),
        count_checked_rows(
            tables.points(), "point_bad_position", "point_bad_embedding"
        ),
        count_checked_rows(tables.node_rows(), "node_repeated"),
        count_checked_rows(
            tables.nodes(),
            "node_bad_position",
            "node_missing_measure",
            "node_missing_ancestor",
        ),
    )
    failed = failures.selectExpr("reason AS check_name", "n_rows AS n_failed")
    counts = checked.unionByName(failed, allowMissingColumns=True)
    return counts.groupBy("check_name").agg(total("n_checked"), total("n_failed"))


def duplicate_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate point positions within a root, which cause fan-out in joins on position."""
    position_key = ["root_id", *AXES]
    tables = Tables(spark, data_dir, settings)
    # Duplicate positions are rare, so find them first without reading the embedding column.
    duplicates = (
        tables.located_points()
        .groupBy(*position_key)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    return (
        Lookup.computed(duplicates)
        .join(tables.embedded_points(), position_key, "left_semi")
        .groupBy(*position_key)
        .agg(
            F.min("point_id").alias("first_point_id"),
            count("*").alias("n_points"),
            count_distinct("embedding").alias("n_embeddings"),
        )
        .filter("n_points > 1")
        .select("first_point_id", *position_key, "n_points", "n_embeddings")
    )


def hierarchy_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find segments spanning multiple roots or level-6 segments, which would distort the rollup."""
    tables = Tables(spark, data_dir, settings)
    nodes = tables.nodes().join(tables.read("node_ancestors"), "level2_id")
    return (
        stack_levels(nodes, ["level4", "level6"])
        .groupBy("level", "node_id", "root_id", "level6_id")
        .count()
        .groupBy("level", "node_id")
        .agg(
            F.sum("count").alias("n_nodes"),
            count_distinct("root_id").alias("n_roots"),
            count_distinct("level6_id").alias("n_level6"),
        )
        .filter("n_roots > 1 OR n_level6 > 1")
    )
