"""Run streaming queries with `foreachBatch`, storing checkpoints alongside the output."""

from collections.abc import Callable
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession

from perivox.scratch import resolve_output_folder, scratch_scope
from perivox.sources.commits import MicroBatchId

# Default limit on input files per micro-batch, which bounds the work lost if a query is
# interrupted. Remaining files are deferred to the next batch.
FILES_PER_BATCH = 1_000


def stream_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return a dedicated subfolder for the stream, so other jobs can share the output folder."""
    return f"{resolve_output_folder(spark, out_dir)}/{name}"


def run_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, MicroBatchId], None],
    folder: str,
    poll_seconds: int | None = None,
    output_mode: str = "append",
) -> None:
    """Call `batch_handler` with each micro-batch and its unique ID.

    If `poll_seconds` is None, process the available data and return; otherwise, keep polling. A
    batch is committed only after `batch_handler` returns. On restart, an unfinished batch is
    replayed with the same rows and batch number.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            batch_handler(batch_df, MicroBatchId(UUID(query_id).hex, batch_number))

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/_progress")
    )
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    writer.start().awaitTermination()
