"""Match, score and average points as they arrive from the embedding store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from perivox.functions.labels import argmax_label, posterior_columns
from perivox.functions.numbers import total
from perivox.operators.faults import find_invalid_points
from perivox.operators.node_labels import prefilter_nodes_by_root
from perivox.plans.box_job import BoxJob
from perivox.plans.runs import POINTS, REJECTS
from perivox.plans.volume import aggregate_node_posteriors
from perivox.scratch import materialise, scratch_scope
from perivox.settings import DEFAULTS, Settings
from perivox.sources.commits import MicroBatchId, CommitLog
from perivox.sources.keyed_table import KeyedTable
from perivox.sources.tables import Tables, filter_by_version
from perivox.streaming.batches import FILES_PER_BATCH, run_stream, stream_folder


def stream_scored_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    poll_seconds: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming points, append the results exactly once, and return the output table."""
    job = BoxJob.over(spark, data_dir, settings)
    log = CommitLog(spark, stream_folder(spark, out_dir, "stream_scored_points"))

    def append_batch(points: DataFrame, batch_id: MicroBatchId) -> None:
        if log.holds(batch_id):
            return
        commit = log.begin(batch_id)
        commit.write(
            POINTS, job.score(points, prefilter_nodes_by_root(job.nodes, points))
        )
        commit.write(REJECTS, find_invalid_points(points, settings.embedding_width))
        commit.publish()

    with scratch_scope():
        job.prepare()
        run_stream(
            _arriving_points(job.tables, files_per_batch),
            append_batch,
            log.folder,
            poll_seconds,
        )
    return log.read(POINTS).drop("commit")


def stream_node_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    poll_seconds: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each node's point count, mean posteriors and label, and return the output table.

    The stored counts and means are the only state. Each commit records its batch ID, so a batch
    replayed after a restart is skipped rather than double-counted.
    """
    tables = Tables(spark, data_dir, settings)
    model = tables.classifier()
    sink = KeyedTable(
        spark, stream_folder(spark, out_dir, "stream_node_labels"), ["level2_id"]
    )
    weighted_means = [
        expr(f"sum({name} * n_points) / sum(n_points) AS {name}")
        for name in posterior_columns(model.labels)
    ]

    def upsert_batch(points: DataFrame, batch_id: MicroBatchId) -> None:
        if sink.log.holds(batch_id):
            return
        stats = aggregate_node_posteriors(
            points, prefilter_nodes_by_root(nodes, points), model, settings
        )
        if sink.exists():
            stats = materialise(stats)
            combined = stats.unionByName(sink.rows_for(stats).drop("pred_label"))
            stats = combined.groupBy("level2_id", "root_id").agg(
                total("n_points"), *weighted_means
            )
        sink.merge(
            stats.withColumn("pred_label", argmax_label(model.labels)), batch=batch_id
        )

    with scratch_scope():
        nodes = materialise(tables.located_nodes())
        run_stream(
            _arriving_points(tables, files_per_batch),
            upsert_batch,
            sink.log.folder,
            poll_seconds,
        )
    return sink.read()


def _arriving_points(tables: Tables, files_per_batch: int) -> DataFrame:
    points = tables.stream("embedding_points", files_per_batch)
    return filter_by_version(points, tables.settings.embedding_version)
