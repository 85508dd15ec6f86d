"""Streaming worker that runs the box job for requested boxes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from perivox.operators.faults import unusable_requests
from perivox.plans.box_job import BoxJob
from perivox.plans.runs import NODES, store_boxes
from perivox.scratch import materialise, resolve_output_folder
from perivox.settings import DEFAULTS, Settings
from perivox.sources.box_store import BoxStore
from perivox.sources.commits import MicroBatchId
from perivox.sources.request_queue import RequestQueue
from perivox.sources.tables import Tables
from perivox.streaming.batches import FILES_PER_BATCH, run_stream


def incremental_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    queue_dir: str | None = None,
    poll_seconds: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Write all outputs for each requested box and return the stored nodes.

    Requests are read from `queue_dir` if set, otherwise from the `box_requests` table. All boxes
    in a micro-batch run as one job that overwrites their stored rows, so reruns are idempotent.
    """
    folder = resolve_output_folder(spark, out_dir)

    def process_batch(batch_df: DataFrame, _batch_id: MicroBatchId) -> None:
        tables = Tables(batch_df.sparkSession, data_dir, settings)
        boxes = tables.read("boxes")
        requests = materialise(batch_df.select("request_id", "box_id"))
        requested_boxes = materialise(
            boxes.join(requests.select("box_id").distinct(), "box_id")
        )
        store = BoxStore(batch_df.sparkSession, folder)
        find_rejects = partial(unusable_requests, requests, boxes)
        store_boxes(BoxJob(tables, requested_boxes), store, rejects=find_rejects)

    if queue_dir is None:
        stream = Tables(spark, data_dir).stream("box_requests", files_per_batch)
    else:
        stream = RequestQueue(spark, queue_dir).stream(files_per_batch)
    run_stream(stream, process_batch, folder, poll_seconds)
    return BoxStore(spark, folder).read(NODES)
