"""Aggregate corpus-wide counts into a fixed-size array, independent of corpus size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from perivox.functions.batched import map_batches

BLOCK_SIZE = 4096
BLOCK_SCHEMA = "first int, counts binary"


def aggregate_counts(
    texts: DataFrame, size: int, update: Callable[[np.ndarray, str], None]
) -> np.ndarray:
    """Return `size` counters, accumulated by calling `update(counters, text)` for every `text`.

    Each task computes partial counts for its partition. These are split into blocks that are
    summed separately, so neither a task nor the driver ever holds more than one array.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int32)
        for batch in batches:
            for text in batch["text"]:
                update(counters, text.as_py())
        blocks = {
            start: counters[start : start + BLOCK_SIZE]
            for start in range(0, size, BLOCK_SIZE)
        }
        yield _to_record_batch(
            {start: block for start, block in blocks.items() if block.any()}
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.int64(0)
        for batch in batches:
            for block in batch["counts"]:
                total = total + np.frombuffer(block.as_buffer(), np.int32)
        yield _to_record_batch({batch["first"][0].as_py(): total})

    partial_counts = map_batches(texts.select("text"), count_partition, BLOCK_SCHEMA)
    totals = np.zeros(size, np.int64)
    for start, counts in (
        partial_counts.groupBy("first").applyInArrow(sum_blocks, BLOCK_SCHEMA).collect()
    ):
        totals[start : start + BLOCK_SIZE] = np.frombuffer(counts, np.int64)
    return totals


def _to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
    return pa.record_batch(
        {"first": pa.array(list(blocks), pa.int32()), "counts": counts}
    )
