"""Python steps over Arrow batches that finish reading before they start writing.

Spark feeds a Python worker until its socket is full, so a worker that answers batch by batch soon
waits to write while its own receive buffer is full too. Some Linux kernels never recover from that
state on loopback TCP, and the task hangs. Holding back either the results or the input avoids it on
any session. Unless they are few, results wait in a temporary file, so a worker's memory does not
grow with its partition.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# A batch of wide rows is buffered several times outside the heap, in the JVM and in Python. A
# session that leaves its size to Spark gets this smaller one.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20
# Once a task has more results than this, all of them move from memory to its file.
MAX_BUFFER_BYTES = 1 << 20


def batch_udf(
    return_type: str,
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Turn a function of Arrow arrays into a function of columns."""

    def decorate(function: Callable[..., pa.Array]) -> Callable[..., Column]:
        def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            arguments = (
                batch if isinstance(batch, tuple) else (batch,) for batch in batches
            )
            results = (
                pa.record_batch([function(*arrays)], ["value"]) for arrays in arguments
            )
            yield from (batch["value"] for batch in _buffer_batches(results))

        run.__name__ = function.__name__
        return arrow_udf(run, return_type)

    return decorate


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `function`, and hold back its results."""
    if rows.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return rows.mapInArrow(lambda batches: _buffer_batches(function(batches)), schema)


def map_entries(
    entries: DataFrame, function: Callable[..., Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Call `function` with the fields of each row of a work list, and stream its results.

    This is for small rows, such as file names, that each give results of any size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in [entry for batch in batches for entry in batch.to_pylist()]:
            yield from function(**entry)

    return entries.mapInArrow(run, schema)


def _buffer_batches(results: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches, of which the first comes only once the last has been computed."""
    with tempfile.SpooledTemporaryFile(MAX_BUFFER_BYTES) as file:
        for batch in results:
            # A stream of its own lets each batch keep its schema without a list of them in memory.
            with pa.ipc.new_stream(file, batch.schema) as stream:
                stream.write_batch(batch)
        end = file.tell()
        file.seek(0)
        while file.tell() < end:
            yield from pa.ipc.open_stream(file)
