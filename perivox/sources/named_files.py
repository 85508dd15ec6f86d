"""Text files with exact names, for tools that cannot read Spark's folders of part files."""

import itertools
import uuid
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from perivox.functions.batched import map_batches
from perivox.scratch import new_scratch_path, scratch_scope
from perivox.sources.filesystem import FileSystemPath
from perivox.sources.task_files import create_empty_folder, new_file, open_file

FAILURE_SCHEMA = "file_name string, error string"
PART_SCHEMA = "file_name string, spool string, start bigint, size bigint"


def write_named_files(
    df: DataFrame, folder: str, report_path: str, header: Column | None = None
) -> DataFrame:
    """Write one file per `file_name`, containing `header` followed by the `text` of its rows.

    The header may depend on the file name. The text is not shuffled or sorted, so row order is
    unspecified. Each task writes its rows to a spool file in the shared folder, and each file's
    parts are then concatenated, which is fastest when its rows are contiguous. A file becomes
    visible, replacing any existing file of that name, only once it is complete. A failed write
    does not stop the others. Failed files are recorded with their `error` in a table at
    `report_path`, which is returned.
    """
    spark = df.sparkSession
    output_path = FileSystemPath(spark, folder)
    output_path.make_folder()
    output_uri = output_path.uri

    def write_spool_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spool = uuid.uuid4().hex
        with new_file(spool_uri, spool) as stream:
            # Interleaved file names can produce one part per row, so yield parts after each batch.
            for batch in batches:
                parts = []
                for name, text in _concat_text_by_file(batch):
                    start, size = stream.tell(), text.size
                    parts.append(
                        {
                            "file_name": name,
                            "spool": spool,
                            "start": start,
                            "size": size,
                        }
                    )
                    stream.write(text)
                if parts:
                    yield pa.RecordBatch.from_pylist(parts)

    def assemble_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (name, header_str), parts in itertools.groupby(
            rows, itemgetter("file_name", "header")
        ):
            try:
                with new_file(output_uri, name) as stream:
                    stream.write(header_str.encode())
                    for part in parts:
                        with open_file(spool_uri, part["spool"]) as source:
                            stream.write(source.read_at(part["size"], part["start"]))
            except OSError as error:
                yield pa.record_batch({"file_name": [name], "error": [str(error)]})

    with scratch_scope():
        spool_uri = create_empty_folder(spark, new_scratch_path(spark))
        text_df = df.selectExpr("file_name", "binary(text) AS text")
        parts = (
            map_batches(text_df, write_spool_file, PART_SCHEMA)
            # These few rows reference a lot of data, so Spark must not coalesce their partitions.
            .repartition(spark.sparkContext.defaultParallelism, "file_name")
            .sortWithinPartitions("file_name", "spool", "start")
            .withColumn("header", lit("") if header is None else header)
        )
        map_batches(parts, assemble_files, FAILURE_SCHEMA).write.parquet(report_path)
    return spark.read.schema(FAILURE_SCHEMA).parquet(report_path)


def _concat_text_by_file(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield each file name in `batch` with the concatenated text of its rows."""
    sorted_batch = batch.sort_by("file_name")
    runs = pc.run_end_encode(sorted_batch["file_name"])
    offsets = np.concatenate([[0], runs.run_ends]).astype(np.int32)
    texts = pa.ListArray.from_arrays(offsets, sorted_batch["text"])
    concatenated = pc.binary_join(texts, pa.scalar(b"", sorted_batch["text"].type))
    for name, text in zip(runs.values.to_pylist(), concatenated):
        yield name, text.as_buffer()
