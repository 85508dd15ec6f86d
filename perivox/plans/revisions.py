"""Revise what a store holds: chosen boxes, another model, other levels, or fewer files."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, count, count_if, explode, expr, lit

from perivox.functions.geometry import BOUNDS
from perivox.functions.numbers import total
from perivox.operators import faults
from perivox.operators.hierarchy import SEGMENT_KEY
from perivox.operators.node_labels import (
    MATCH_COLUMNS,
    NODE_COLUMNS,
    within_max_distance_sql,
    scored_columns,
)
from perivox.operators.review import get_top_segments, sample_segments
from perivox.operators.scoring import with_predictions
from perivox.operators.skew import lookup_join
from perivox.plans.box_job import NODE_KEY, BoxJob
from perivox.plans.runs import (
    ALL_OUTPUTS,
    NODES,
    POINTS,
    SUMMARY,
    group_by_settings,
    finish_run,
    run_all_boxes,
    store_boxes,
    build_store_report,
    with_reject_reason,
)
from perivox.scratch import materialise, resolve_output_folder, scratch_scope
from perivox.settings import DEFAULTS, Settings
from perivox.sources.box_store import BoxStore, cluster_by_box
from perivox.sources.commits import NothingStored
from perivox.sources.review_files import REVIEW, write_review
from perivox.sources.small_tables import create_local_df
from perivox.sources.tables import Tables

logger = logging.getLogger(__name__)


class StoredBoxJob(BoxJob):
    """A box job that reuses the stored outputs of the given ledger `entries`."""

    def __init__(self, tables: Tables, store: BoxStore, entries: DataFrame):
        super().__init__(tables, entries.select("box_id", "box_name", *BOUNDS))
        self._store, self._entries = store, entries

    @cached_property
    def nodes(self) -> DataFrame:
        return self._labelled.select("box_id", *NODE_COLUMNS)

    def definitions(self) -> DataFrame:
        return self._entries.select(*self.boxes.columns, "n_targets", "fingerprint")

    def scored_points(self, keep_unusable: bool = False) -> DataFrame:
        matches = self.stored(POINTS).select(*MATCH_COLUMNS)
        return with_predictions(matches, self.model).select(
            *scored_columns(self.labels)
        )

    def found_nodes(self, points: DataFrame) -> DataFrame:
        return self.nodes

    def labelled_nodes(self, stored_points: DataFrame | None = None) -> DataFrame:
        return (
            self._labelled
            if stored_points is None
            else super().labelled_nodes(stored_points)
        )

    @cached_property
    def _labelled(self) -> DataFrame:
        return self.stored(NODES)

    def stored(self, output: str) -> DataFrame:
        """Read the current rows of `output` for this job's boxes."""
        box_ids = self._entries.select("box_id")
        return lookup_join(self._store.read(output), box_ids, ["box_id"], "left_semi")


def rescore_with_new_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    new_model: str = "revised",
) -> DataFrame:
    """Relabel stored results with another model, reusing the matches, and show what changed.

    Each box keeps the other settings that it was stored with, and all its outputs are renewed. A
    store with a box that lacks points or nodes is refused, and an empty one is first filled.
    """
    store = _ensure_store_outputs(
        Tables(spark, data_dir, settings), out_dir, [POINTS, NODES]
    )
    before = store.read(NODES).select(
        *NODE_KEY, col("pred_label").alias("previous_label")
    )
    for stored_settings, outputs, entries in group_by_settings(store.ledger()):
        model_dir = settings.model_dir or stored_settings.model_dir
        tables = Tables(
            spark,
            data_dir,
            replace(stored_settings, model_name=new_model, model_dir=model_dir),
        )
        store_boxes(StoredBoxJob(tables, store, entries), store, outputs)
    after = store.read(NODES).drop(*NODE_COLUMNS[2:])
    return after.join(before, NODE_KEY).selectExpr(
        *after.columns,
        "previous_label",
        "NOT (pred_label <=> previous_label) AS changed",
    )


def review_at_levels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    levels: Sequence[str] = ("root", "level4", "level2"),
    sample_level: str = "level4",
) -> DataFrame:
    """Rebuild summaries and review files from stored nodes at `levels`, and return the segments.

    An empty store is populated first. Raises `NothingStored` if a box has no nodes output.
    """
    with_levels = partial(replace, levels=levels, sample_level=sample_level)
    store = _ensure_store_outputs(
        Tables(spark, data_dir, with_levels(DEFAULTS)), out_dir, [NODES]
    )
    all_segments = None
    for stored_settings, _, entries in group_by_settings(
        store.ledger(), or_else=DEFAULTS
    ):
        settings = with_levels(stored_settings)
        job = StoredBoxJob(Tables(spark, data_dir, settings), store, entries)
        store_boxes(job, store, [SUMMARY, REVIEW])
        summary = job.stored(SUMMARY)
        segments = _with_review_flags(summary, settings)
        all_segments = (
            segments if all_segments is None else all_segments.union(segments)
        )
    return all_segments


def run_boxes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    box_ids: Sequence[int],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute all outputs for `box_ids` only, and return counts for all stored boxes."""
    selected_ids = create_local_df(
        spark, [[box_id] for box_id in box_ids], "box_id bigint"
    )
    return _run_selected_boxes(
        Tables(spark, data_dir, settings), BoxStore(spark, out_dir), selected_ids
    )


def widen_poor_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    wider_nm: float = 10_000.0,
    far_ratio_denominator: int = 20,
) -> DataFrame:
    """Reprocess poorly matched stored boxes with `wider_nm` as the distance threshold.

    A box is poorly matched if more than 1 / `far_ratio_denominator` of its points exceed
    `settings.max_distance_nm`. An empty store is populated first.
    """
    store = _ensure_store_outputs(
        Tables(spark, data_dir, settings), out_dir, ALL_OUTPUTS
    )
    n_far = count_if(~expr(within_max_distance_sql(settings.max_distance_nm)))
    boxes = (
        store.read(POINTS)
        .groupBy("box_id")
        .agg(far_ratio_denominator * n_far > count("*"))
    )
    selected_ids = boxes.toDF("box_id", "is_poor").filter("is_poor").select("box_id")
    tables = Tables(spark, data_dir, replace(settings, max_distance_nm=wider_nm))
    return _run_selected_boxes(tables, store, selected_ids)


def compact_store(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Compact the small runs written by a worker and return the superseded runs.

    Boxes are compacted into one run per combination of settings and outputs. Rows are copied
    rather than recomputed, and review files are regenerated from the stored summaries. Nothing is
    deleted, and rejects stay in their original runs. Stop the worker first: a store supports only
    a single writer.
    """
    store = BoxStore(spark, out_dir)
    with scratch_scope():
        for settings, outputs, entries in group_by_settings(store.ledger()):
            if entries.select(explode("outputs.run")).distinct().count() > 1:
                job = StoredBoxJob(Tables(spark, data_dir, settings), store, entries)
                _compact_runs(job, store, outputs)
    return create_local_df(
        spark, [[run] for run in store.superseded_runs()], "run string"
    )


def _compact_runs(job: StoredBoxJob, store: BoxStore, outputs: Sequence[str]) -> None:
    run, copied = store.begin(), {}
    for output in (POINTS, NODES, SUMMARY):
        if output in outputs:
            df = cluster_by_box(job.stored(output))
            copied[output] = run.write(
                output, with_reject_reason(df) if output == POINTS else df
            )
    written = list(copied)
    if REVIEW in outputs and SUMMARY in outputs:
        write_review(run, copied[SUMMARY], job.boxes, job.labels, job.settings)
        written.append(REVIEW)
    finish_run(store, run, job.definitions(), written, job.settings)


def _ensure_store_outputs(
    tables: Tables, out_dir: str | None, outputs: Sequence[str]
) -> BoxStore:
    """Return the store, populating it if empty or else validating that every box has `outputs`."""
    store = BoxStore(tables.spark, resolve_output_folder(tables.spark, out_dir))
    if store.is_empty():
        return run_all_boxes(tables, store.log.folder, outputs)
    missing_output = explode(array_except(lit(list(outputs)), "outputs.name"))
    if missing := store.ledger().select("box_id", missing_output).first():
        raise NothingStored(
            f"box {missing[0]} in {store.log.folder} has no {missing[1]}"
        )
    return store


def _with_review_flags(summary: DataFrame, settings: Settings) -> DataFrame:
    segments = summary.select(*SEGMENT_KEY, "n_level2", "size_nm3", "label")
    top_segments = get_top_segments(segments, settings.list_size, settings.levels)
    sample = sample_segments(
        segments, settings.sample_size, settings.seed, settings.sample_level
    )
    sample_with_level = sample.withColumn("level", lit(settings.sample_level))
    return (
        segments.join(
            top_segments.select(*SEGMENT_KEY, "list_rank"), SEGMENT_KEY, "left"
        )
        .join(sample_with_level.select(*SEGMENT_KEY, "draw_no"), SEGMENT_KEY, "left")
        .selectExpr(*segments.columns, "list_rank", "draw_no IS NOT NULL AS is_sampled")
    )


def _run_selected_boxes(
    tables: Tables, store: BoxStore, selected_ids: DataFrame
) -> DataFrame:
    """Process the selected boxes, logging unknown ids and writing them to the run's rejects."""
    boxes = tables.read("boxes")
    flagged_ids = materialise(
        faults.with_known_box_flag(selected_ids.distinct(), boxes)
    )
    unknown = faults.find_failed_checks(
        flagged_ids, "box_id", box_unknown=~col("is_known")
    )
    if n_unknown := unknown.count():
        logger.warning(
            "%d ids are of no box, such as %s", n_unknown, unknown.first().row_id
        )
    if not flagged_ids.isEmpty():
        job = BoxJob(
            tables, materialise(boxes.join(flagged_ids, "box_id", "left_semi"))
        )
        store_boxes(job, store, rejects=lambda: unknown)
    extra_metrics = {
        NODES: total("n_points").alias("n_kept"),
        SUMMARY: count("label").alias("n_labelled_segments"),
    }
    threshold = (
        "int(double(get_json_object(settings, '$.max_distance_nm'))) AS threshold_nm"
    )
    counts = [
        "n_scored",
        "n_nodes",
        "n_labelled",
        "n_kept",
        "n_labelled_segments",
        "n_documents",
    ]
    return (
        build_store_report(store, ALL_OUTPUTS, extra_metrics)
        .join(boxes, "box_id", "left_semi")
        .join(store.ledger().selectExpr("box_id", threshold), "box_id")
        .select("box_id", "threshold_nm", *counts)
    )
