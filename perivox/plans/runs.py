"""Entry points that run the box job and store its results.

Each takes `out_dir`, the store directory, which defaults to a new directory under the session's
checkpoint directory. A run overwrites the outputs it produces for its boxes. Their other outputs
are retained unless the box or the settings they depend on have changed.
"""

import hashlib
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    size,
    sort_array,
)

from perivox.concurrency import run_concurrently
from perivox.operators import faults
from perivox.operators.skew import Lookup
from perivox.plans.box_job import ROOT_KEY, BoxJob
from perivox.scratch import materialise, resolve_output_folder, scratch_scope
from perivox.settings import DEFAULTS, Settings
from perivox.sources.box_store import REASON, BoxStore
from perivox.sources.commits import Commit
from perivox.sources.request_queue import RequestQueue
from perivox.sources.review_files import REVIEW, read_review, write_review
from perivox.sources.tables import Tables

logger = logging.getLogger(__name__)

POINTS = "scored_points"
NODES = "labelled_nodes"
SUMMARY = "label_summary"
ALL_OUTPUTS = (POINTS, NODES, SUMMARY, REVIEW)
REJECTS = "rejects"
# Settings keyed by the first output they affect. Unlisted settings affect every output.
DOWNSTREAM_SETTINGS = {
    NODES: ["max_distance_nm"],
    SUMMARY: ["levels", "seed"],
    REVIEW: ["list_size", "sample_size", "sample_level"],
}
JOB_INPUTS = (
    "boxes",
    "box_targets",
    "embedding_points",
    "level2_nodes",
    "node_ancestors",
    "classifiers",
)


class _IncrementalBoxJob(BoxJob):
    """Box job that relabels only the (box, root) pairs whose points have `changed`.

    Roots are labelled independently, so unchanged roots reuse their stored nodes. Reuse requires
    that the stored box is up to date and that retraining cannot have replaced the model.
    """

    def __init__(
        self, tables: Tables, boxes: DataFrame, store: BoxStore, changed: DataFrame
    ):
        super().__init__(tables, boxes)
        self._store = store
        self._changed = changed.select(*ROOT_KEY)

    def labelled_nodes(self, stored_points: DataFrame | None = None) -> DataFrame:
        if stored_points is not None or self.settings.model_dir:
            return super().labelled_nodes(stored_points)
        outdated_boxes = find_unfinished_boxes(self, self._store, [NODES])
        current_boxes = Lookup.computed(
            self.boxes.select("box_id").subtract(outdated_boxes.select("box_id"))
        )
        if not current_boxes.n_bytes:
            return super().labelled_nodes()
        outdated_targets = current_boxes.join(
            self.targets.select(*ROOT_KEY), ["box_id"], "left_anti"
        )
        relabel_job = BoxJob(
            self.tables, self.boxes, materialise(outdated_targets.union(self._changed))
        )
        stored_nodes = current_boxes.join(
            self._store.read(NODES), ["box_id"], "left_semi"
        )
        unchanged_nodes = Lookup.measured(self._changed).join_sparsely(
            stored_nodes, ROOT_KEY, "left_anti"
        )
        # Stored rows are already clustered by box, so no shuffle is needed.
        return relabel_job.labelled_nodes().unionByName(
            unchanged_nodes.sortWithinPartitions("box_id")
        )


def store_boxes(
    job: BoxJob,
    store: BoxStore,
    outputs: Sequence[str] = ALL_OUTPUTS,
    rejects: Callable[[], DataFrame] | None = None,
) -> None:
    """Overwrite the given outputs for the job's boxes in a single commit.

    `rejects` returns the rejected input rows to record with the run. The job cannot be reused
    afterwards.
    """
    if not set(outputs) <= set(ALL_OUTPUTS):
        raise ValueError(f"outputs must be among {ALL_OUTPUTS}, not {outputs}")
    # Accessing the model loads it, so an invalid model fails before anything is written.
    logger.info("making %s with model %s", ", ".join(outputs), job.model.name)
    with scratch_scope():
        commit = store.begin()
        tasks = [
            lambda: materialise(job.definitions()),
            lambda: _write_outputs(job, commit, outputs),
        ]
        if rejects is not None:
            tasks.append(lambda: commit.write(REJECTS, rejects()))
        boxes = run_concurrently(job.tables.spark, *tasks)[0]
        finish_run(store, commit, boxes, outputs, job.settings)


def with_reject_reason(points: DataFrame) -> DataFrame:
    """Add a reject reason to points that have no predicted label."""
    return points.withColumn(
        REASON, expr("if(pred_label IS NULL, 'point_bad_embedding', NULL)")
    )


def finish_run(
    store: BoxStore,
    commit: Commit,
    boxes: DataFrame,
    outputs: Sequence[str],
    settings: Settings,
) -> None:
    run_metadata = {"model_name": settings.model_name, "settings": settings.to_json()}
    store.finish(
        commit, boxes, outputs, _hash_output_settings(settings), **run_metadata
    )


def group_by_settings(
    entries: DataFrame, or_else: Settings | None = None
) -> Iterator[tuple[Settings, list[str], DataFrame]]:
    """Group ledger entries by settings and outputs, yielding (settings, output names, entries).

    If there are no entries and `or_else` is given, yield one empty group with those settings.
    """
    entries = materialise(entries.withColumn("names", sort_array("outputs.name")))
    group_keys = sorted(entries.select("settings", "names").distinct().collect())
    for settings_json, output_names in group_keys:
        group = entries.filter(
            (entries.settings == settings_json) & (entries.names == lit(output_names))
        )
        yield Settings.from_json(settings_json), output_names, group
    if or_else and not group_keys:
        yield or_else, [], entries


def reprocess_boxes(
    tables: Tables, store: BoxStore, boxes: DataFrame, changed: DataFrame | None = None
) -> None:
    """Reprocess each box with its stored settings and outputs, always including labelled nodes.

    Boxes missing from the store use the settings of `tables`. If only points have changed, pass
    the affected targets as `changed` to avoid relabelling the nodes of other targets.
    """
    job_factory = (
        BoxJob
        if changed is None
        else partial(_IncrementalBoxJob, store=store, changed=changed)
    )
    output_names = array_union(expr("ifnull(outputs.name, array())"), lit([NODES]))
    ledger = store.ledger().select("box_id", "settings", "outputs")
    entries = boxes.join(ledger, "box_id", "left").withColumns(
        {
            "settings": coalesce("settings", lit(tables.settings.to_json())),
            "outputs": arrays_zip(output_names.alias("name")),
        }
    )
    with scratch_scope():
        for settings, outputs, group in group_by_settings(entries):
            job = job_factory(
                replace(tables, settings=settings), group.select(*boxes.columns)
            )
            store_boxes(job, store, outputs)


def _hash_output_settings(settings: Settings) -> dict[str, str]:
    """Map each output to a hash of the settings it depends on."""
    hashes, excluded_settings = {}, []
    for output in reversed(ALL_OUTPUTS):
        hashes[output] = hashlib.sha256(
            settings.to_json(excluded_settings).encode()
        ).hexdigest()[:16]
        excluded_settings += DOWNSTREAM_SETTINGS.get(output, [])
    return hashes


def _write_outputs(job: BoxJob, commit: Commit, outputs: Sequence[str]) -> None:
    """Run only the steps that `outputs` require, reading back any upstream output once written."""
    points = None
    if POINTS in outputs:
        # Write unscorable points to the same files, flagged as rejects, to avoid a second scan.
        flagged_points = commit.write(
            POINTS, with_reject_reason(job.scored_points(keep_unusable=True))
        )
        points = flagged_points.filter(isnull(REASON))
    if set(outputs) <= {POINTS}:
        return
    nodes = job.labelled_nodes(points)
    if NODES in outputs:
        nodes = commit.write(NODES, nodes)
    if set(outputs) <= {POINTS, NODES}:
        return
    summary = commit.write(SUMMARY, job.summary_by_box(nodes))
    if REVIEW in outputs:
        write_review(commit, summary, job.boxes, job.labels, job.settings)


def store_in_batches(
    tables: Tables,
    boxes: DataFrame,
    store: BoxStore,
    outputs: Sequence[str],
    n_batches: int,
) -> None:
    """Store boxes in up to `n_batches` commits, so an interruption loses only the current batch.

    Boxes are batched by range along the x axis, so each batch reads only the input near its boxes.
    """
    x_min_sql = "nanvl(coalesce(x_min, 0), 0)"
    boundaries = []
    if n_batches > 1:
        probabilities = [batch_id / n_batches for batch_id in range(1, n_batches)]
        boundaries = boxes.selectExpr(f"{x_min_sql} AS start").approxQuantile(
            "start", probabilities, 0.001
        )
    batch_id_col = sum(
        ((expr(x_min_sql) > boundary).cast("int") for boundary in set(boundaries)),
        lit(0),
    )
    for batch_id in range(len(set(boundaries)) + 1):
        rejects = partial(unusable_input, tables, outputs) if batch_id == 0 else None
        store_boxes(
            BoxJob(tables, boxes.filter(batch_id_col == batch_id)),
            store,
            outputs,
            rejects,
        )


def unusable_input(tables: Tables, outputs: Sequence[str]) -> DataFrame:
    """Return the invalid boxes, targets and nodes that the job skips.

    Points without a valid position are included when scored points are among the `outputs`.
    """
    boxes = tables.read("boxes")
    reject_dfs = [
        faults.find_invalid_boxes(boxes),
        faults.find_thin_boxes(boxes, tables.settings.voxel_nm),
        faults.find_invalid_targets(tables.read("box_targets"), boxes),
        faults.find_invalid_nodes(tables.node_rows()),
    ]
    if POINTS in outputs:
        reject_dfs.append(faults.find_invalid_point_positions(tables.points()))
    return faults.union_faults(*reject_dfs)


def read_rejects(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the input rows rejected by a store's runs, with their reject reasons."""
    commit_log = BoxStore(spark, store_dir).log
    reject_dfs = [commit_log.read(REJECTS).drop("commit")]
    if commit_log.names(POINTS):
        reject_dfs.append(faults.find_unscored_points(commit_log.read(POINTS)))
    return faults.union_faults(*reject_dfs).distinct()


def run_all_boxes(
    tables: Tables, out_dir: str | None, outputs: Sequence[str], n_batches: int = 1
) -> BoxStore:
    store = BoxStore(tables.spark, resolve_output_folder(tables.spark, out_dir))
    store_in_batches(tables, tables.read("boxes"), store, outputs, n_batches)
    return store


def scored_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store every targeted point in each box with its nearest node and its class probabilities."""
    return run_all_boxes(Tables(spark, data_dir, settings), out_dir, [POINTS]).read(
        POINTS
    )


def labelled_nodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Label and store each box's nodes using the mean class probabilities of nearby points."""
    return run_all_boxes(Tables(spark, data_dir, settings), out_dir, [NODES]).read(
        NODES
    )


def store_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store scored points and labelled nodes without review files, and return counts per box."""
    store = run_all_boxes(Tables(spark, data_dir, settings), out_dir, [POINTS, NODES])
    return build_store_report(store, [POINTS, NODES]).drop("finished_in")


def review_package(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish segment properties, a coloured sample and the box outline for each box and label."""
    store = run_all_boxes(Tables(spark, data_dir, settings), out_dir, [SUMMARY, REVIEW])
    return read_review(store).drop("document")


def batch_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    n_batches: int = 1,
) -> DataFrame:
    """Store points, nodes, summaries and review files for every box, and return row counts.

    Boxes are committed in up to `n_batches` batches. After an interruption, `resume_run` continues
    from the last committed batch.
    """
    tables = Tables(spark, data_dir, settings)
    tables.check_schemas(JOB_INPUTS)
    report = build_store_report(
        run_all_boxes(tables, out_dir, ALL_OUTPUTS, n_batches), ALL_OUTPUTS
    )
    return report.join(tables.read("boxes"), "box_id", "left_semi").drop("finished_in")


def resume_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    settings: Settings = DEFAULTS,
    outputs: Sequence[str] = ALL_OUTPUTS,
    n_batches: int = 1,
) -> DataFrame:
    """Process only the boxes with missing or stale outputs, and return stored row counts."""
    tables = Tables(spark, data_dir, settings)
    store = BoxStore(spark, out_dir)
    with scratch_scope():
        pending_boxes = materialise(
            find_unfinished_boxes(BoxJob(tables), store, outputs)
        )
        if store.is_empty() or not pending_boxes.isEmpty():
            store_in_batches(tables, pending_boxes, store, outputs, n_batches)
    return build_store_report(store, outputs).join(
        tables.read("boxes"), "box_id", "left_semi"
    )


def find_unfinished_boxes(
    job: BoxJob, store: BoxStore, outputs: Sequence[str]
) -> DataFrame:
    """Return boxes missing any of `outputs` for their current bounds, targets and settings."""
    if store.is_empty():
        return job.boxes
    expected_hashes = lit(
        [_hash_output_settings(job.settings)[output] for output in outputs]
    ).cast("array<string>")
    finished_entries = store.ledger().filter(
        size(array_except(expected_hashes, "outputs.basis")) == 0
    )
    current_boxes = job.definitions().join(
        finished_entries, ["box_id", "fingerprint"], "left_semi"
    )
    return job.boxes.join(current_boxes, "box_id", "left_anti")


def build_store_report(
    store: BoxStore,
    outputs: Sequence[str],
    extra_aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return stored row counts and any `extra_aggregates` for each finished box."""
    count_columns = {
        POINTS: {"n_scored": "*"},
        NODES: {"n_nodes": "*", "n_labelled": "pred_label"},
        SUMMARY: {"n_segments": "*"},
        REVIEW: {"n_documents": "document"},
    }

    def aggregate_output(output: str) -> DataFrame:
        df = read_review(store) if output == REVIEW else store.read(output)
        aggregates = [
            count(column).alias(name) for name, column in count_columns[output].items()
        ]
        if extra_aggregates and output in extra_aggregates:
            aggregates.append(extra_aggregates[output])
        return df.groupBy("box_id").agg(*aggregates)

    report = store.ledger().select("box_id", "box_name", "finished_in", "n_targets")
    for box_stats in run_concurrently(
        store.log.spark, *[partial(aggregate_output, name) for name in outputs]
    ):
        report = report.join(box_stats, "box_id", "left")
    return report.fillna(0)


def trial_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    box_id: int | None = None,
    target_limit: int = 50,
) -> DataFrame:
    """Smoke-test the job on the first targets of one box, by default the one with the lowest ID."""
    tables = Tables(spark, data_dir, settings)
    boxes = tables.read("boxes")
    if box_id is None:
        box_id = boxes.agg(F.min("box_id")).first()[0]
    box_filter = col("box_id") == lit(box_id)
    targets = (
        tables.read("box_targets")
        .filter(box_filter)
        .orderBy("line_no")
        .limit(target_limit)
    )
    # Use a separate store so that partial trial results never overwrite a complete box.
    store = BoxStore(spark, f"{resolve_output_folder(spark, out_dir)}/trial")
    store_boxes(
        BoxJob(tables, boxes.filter(box_filter), targets), store, [POINTS, NODES]
    )
    return store.read(NODES).filter(box_filter)


def enqueue_boxes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    box_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Enqueue one request per box, optionally limited to `box_ids`, and return the whole queue."""
    queue = RequestQueue(spark, resolve_output_folder(spark, out_dir))
    boxes = Tables(spark, data_dir).read("boxes")
    queue.add(boxes if box_ids is None else boxes.filter(col("box_id").isin(*box_ids)))
    return queue.read().select("box_id", "request_id", "sent_at")
