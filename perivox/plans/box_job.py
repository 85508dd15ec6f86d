"""The box job: classify the tissue in boxes around blood vessels, all boxes in one plan.

For each box it selects the points and nodes of the box's target objects, matches every point to
the nearest node of the same object, scores the point's embedding, averages the scores per node,
and rolls the nodes up to coarser segments. `box_id` is part of every key, so overlapping boxes
never affect each other.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from perivox.concurrency import run_concurrently
from perivox.functions.geometry import AXES, BOUNDS
from perivox.functions.labels import argmax_label, posterior_columns
from perivox.functions.vectors import is_valid_vector
from perivox.operators.hierarchy import label_segments, roll_up, with_ancestors
from perivox.operators.node_labels import (
    aggregate_evidence,
    match_to_nodes,
    node_evidence,
    scored_columns,
)
from perivox.operators.placement import TargetIndex, get_valid_boxes
from perivox.operators.scoring import with_posteriors, with_predictions
from perivox.operators.skew import Lookup, split_by_bloom_filter
from perivox.scratch import materialise, materialise_compressed
from perivox.settings import DEFAULTS, Settings, task_rows
from perivox.sources.box_store import (
    SORT_ROWS_MULTIPLIER,
    aggregate_by_box,
    join_by_box,
)
from perivox.sources.models import Classifier
from perivox.sources.tables import Tables

ROOT_KEY = ["box_id", "root_id"]
NODE_KEY = ["level2_id", "box_id", "root_id"]


def get_distinct_targets(targets: DataFrame) -> DataFrame:
    """Return the distinct non-null (box_id, root_id) pairs in `targets`."""
    return targets.select(*ROOT_KEY).dropna().distinct()


class BoxJob:
    """The steps of the box job. `boxes` and `targets` default to the input tables."""

    def __init__(
        self,
        tables: Tables,
        boxes: DataFrame | None = None,
        targets: DataFrame | None = None,
    ):
        self.tables = tables
        self.settings = tables.settings
        self.boxes = tables.read("boxes") if boxes is None else boxes
        self.targets = tables.read("box_targets") if targets is None else targets

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> "BoxJob":
        return cls(Tables(spark, data_dir, settings))

    @cached_property
    def model(self) -> Classifier:
        return self.tables.classifier()

    @property
    def labels(self) -> tuple[str, ...]:
        return self.model.labels

    @cached_property
    def index(self) -> TargetIndex:
        boxes = get_valid_boxes(self.boxes, self.settings.voxel_nm)
        return TargetIndex(boxes, self.targets.select(*ROOT_KEY).dropna())

    @cached_property
    def nodes(self) -> DataFrame:
        """The result of `placed_nodes`, materialised once for reuse across steps."""
        return materialise_compressed(self.placed_nodes())

    def prepare(self) -> None:
        """Load the model and assign nodes to boxes, unless already cached."""
        run_concurrently(self.tables.spark, lambda: self.model, lambda: self.nodes)

    def definitions(self) -> DataFrame:
        """Return every box with `n_targets` and a `fingerprint` of its name, bounds and targets."""
        target_stats = (
            get_distinct_targets(self.targets)
            .groupBy("box_id")
            .agg(
                expr("count(1) AS n_targets"),
                expr("bit_xor(xxhash64(root_id)) AS roots"),
            )
        )
        # Adding zero normalises -0 to 0.
        bounds = f"array({', '.join(f'{bound} + 0' for bound in BOUNDS)}) AS bounds"
        return self.boxes.join(target_stats, "box_id", "left").selectExpr(
            *self.boxes.columns,
            "coalesce(n_targets, 0) AS n_targets",
            f"md5(to_json(struct(box_name, {bounds}, n_targets, roots))) AS fingerprint",
        )

    def placed_nodes(self) -> DataFrame:
        """Return the nodes of each box's targets that lie inside the box."""
        return self.index.place(self.tables.node_rows()).distinct()

    def placed_points(self) -> DataFrame:
        """Return the valid points of each box's targets that lie inside the box."""
        return self.index.place(self.tables.embedded_points())

    def match(self, points: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
        """Assign `points` to boxes and match each to its nearest node. Reads no embeddings."""
        box_points = self.index.place(points.drop("embedding"))
        return match_to_nodes(
            box_points, self.nodes if nodes is None else nodes, ROOT_KEY
        )

    def matched_points(self) -> DataFrame:
        """Return each box's valid target points with their nearest node. Requires no model."""
        return self.match(self.tables.embedded_points())

    def scored_points(self, keep_unusable: bool = False) -> DataFrame:
        """Match and score each box's valid target points, regardless of distance to the node.

        With `keep_unusable`, points whose embedding cannot be scored are kept with a null label.
        """
        return self.score(self.tables.points(), keep_unusable=keep_unusable)

    def score(
        self,
        points: DataFrame,
        nodes: DataFrame | None = None,
        keep_unusable: bool = False,
    ) -> DataFrame:
        """Match and score `points`. If given, `nodes` must include every node they could match.

        Matching shuffles only positions. Embeddings are shuffled once, and the output is
        partitioned by box.
        """
        spark = self.tables.spark
        index, model = run_concurrently(spark, lambda: self.index, lambda: self.model)
        positions, all_nodes = run_concurrently(
            spark,
            lambda: materialise_compressed(index.place(points.drop("embedding"))),
            lambda: self.nodes,
        )
        to_score = (
            points
            if keep_unusable
            else points.filter(is_valid_vector("embedding", model.width))
        )
        n_positions = positions.count()
        if index.is_broadcast and n_positions <= SORT_ROWS_MULTIPLIER * task_rows(
            spark
        ):
            group_col, to_score = "box_id", index.place(to_score)
        else:
            # Key by region, which is unique per position, to avoid duplicating embeddings per box.
            group_col, region = "_region", expr(index.boxes.region)
            candidates, _ = split_by_bloom_filter(
                index.candidates(to_score), positions.select("point_id"), n_positions
            )
            to_score, positions = (
                df.withColumn(group_col, region) for df in (candidates, positions)
            )
        matches = match_to_nodes(
            positions, all_nodes if nodes is None else nodes, ROOT_KEY
        )
        keys = positions.select(group_col, "point_id")
        matched = join_by_box(to_score, matches.drop("root_id", *AXES), keys)
        return with_predictions(matched, model).selectExpr(*scored_columns(self.labels))

    def evidence(self) -> DataFrame:
        """Count in-range points and average posteriors per box and node. Shuffles no embeddings."""
        self.prepare()
        scored = self.index.place(
            self.tables.embedded_points(),
            shrink=lambda df: with_posteriors(df, self.model).drop("embedding"),
        )
        positions = self.index.place(self.tables.points().drop("embedding"))
        threshold = self.settings.max_distance_nm
        return aggregate_evidence(
            scored, self.nodes, ROOT_KEY, self.labels, threshold, positions
        )

    def found_nodes(self, points: DataFrame) -> DataFrame:
        """Return the nodes whose root has a row in `points` for the same box."""
        point_roots = points.select(*ROOT_KEY).distinct()
        # Few roots have nodes but no points, so anti-joining on those avoids shuffling most nodes.
        missing = (
            self.nodes.select(*ROOT_KEY)
            .distinct()
            .join(point_roots, ROOT_KEY, "left_anti")
        )
        filtered_nodes = Lookup.computed(missing).join_sparsely(
            self.nodes, ROOT_KEY, "left_anti"
        )
        return filtered_nodes.selectExpr(*self.nodes.columns)

    def labelled_nodes(self, stored_points: DataFrame | None = None) -> DataFrame:
        """Label the nodes of roots that have points in a box, using their in-range points.

        Pass previously scored points as `stored_points` to skip matching and scoring.
        The output is partitioned by box.
        """
        if stored_points is None:
            evidence = source = materialise(self.evidence())
        else:
            source = stored_points
            evidence = node_evidence(
                source, NODE_KEY, self.labels, self.settings.max_distance_nm
            )
        nodes = self.found_nodes(source)
        keys = self.nodes.select("box_id", "level2_id")
        return (
            join_by_box(nodes, evidence.filter("n_points IS NOT NULL"), keys, "left")
            .selectExpr(*nodes.columns, "n_points", *posterior_columns(self.labels))
            .withColumn("pred_label", argmax_label(self.labels))
        )

    def with_ancestors(self, nodes: DataFrame) -> DataFrame:
        return with_ancestors(nodes, self.tables.read("node_ancestors"))

    def label_summary(self, labelled: DataFrame | None = None) -> DataFrame:
        """Return the labelled segments of each box at the configured hierarchy levels."""
        nodes = self.with_ancestors(
            self.labelled_nodes() if labelled is None else labelled
        )
        return self._segments(nodes)

    def summary_by_box(self, labelled: DataFrame) -> DataFrame:
        """Return the `label_summary` of the job's labelled nodes, partitioned for the box store."""
        return aggregate_by_box(
            self.with_ancestors(labelled), self._segments, self.nodes
        )

    def _segments(self, nodes: DataFrame) -> DataFrame:
        segments = roll_up(nodes, self.labels, self.settings.levels)
        return label_segments(segments, self.labels, self.settings.seed)
