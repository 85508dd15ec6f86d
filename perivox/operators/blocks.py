"""A batched cogroup that scales to millions of small groups and streams its second input.

Spark's built-in cogroup calls Python once per group and holds both sides in memory. Here both
sides share one shuffle and one sort, and each Python call processes many groups. Only a group's
buffered side (`members`) must fit in memory; its streamed side (`visitors`) can be any size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from perivox.functions.batched import map_batches

# Processing a block uses many times its size in memory. Blocks only grow to fit a large group.
BLOCK_ROWS = 16_384
# Approximate cap on results per task, since a task buffers them until its input is consumed.
RESULTS_PER_TASK = 1_000_000


class Block(NamedTuple):
    """A batch of groups: all buffered rows (`members`) and some or all streamed rows (`visitors`).

    Groups with buffered rows are numbered from 0. Unmatched streamed rows get group ID -1.
    """

    members: pa.Table
    member_groups: np.ndarray
    visitors: pa.Table
    visitor_groups: np.ndarray


def column_ddl(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return DDL definitions of the given columns, for use in an output schema."""
    types = dict(df.dtypes)
    return [f"`{name}` {types[name]}" for name in columns]


def map_blocks(
    buffered_df: DataFrame,
    streamed_df: DataFrame | None,
    keys: Sequence[str],
    func: Callable[[Block], Iterable[pa.Table]],
    schema: Sequence[str],
    n_results: float = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cogroup by `keys` and apply `func` to each block. Each streamed row appears exactly once.

    Keys must not be null, and the caller must bound the buffered rows per key. A group's buffered
    rows are repeated in every block it spans; with no streamed side, each appears once. The
    `n_results` estimate raises the partition count if the session's shuffle setting is too low.
    """
    keys = list(keys)
    buffered_columns = buffered_df.columns
    streamed_columns = buffered_columns if streamed_df is None else streamed_df.columns
    # A single hash sorts several times faster than the keys. Its low bit puts buffered rows first.
    key_hash = f"xxhash64({', '.join(keys)})"
    df = buffered_df.selectExpr("*", f"{key_hash} & -2 AS _order")
    if streamed_df is not None:
        df = df.unionByName(
            streamed_df.selectExpr("*", f"{key_hash} | 1 AS _order"), True
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, block_rows):
            for result in func(
                as_block(table, keys, buffered_columns, streamed_columns)
            ):
                yield from result.to_batches()

    n_tasks = int(n_results // RESULTS_PER_TASK)
    use_default = n_tasks <= int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shuffled_df = (
        df.repartition(*keys) if use_default else df.repartition(n_tasks, *keys)
    )
    return map_batches(
        shuffled_df.sortWithinPartitions("_order"), process_partition, ", ".join(schema)
    )


def as_block(
    table: pa.Table,
    keys: list[str],
    buffered_columns: list[str],
    streamed_columns: list[str],
) -> Block:
    """Split rows sorted by `_order` into buffered and streamed sides, and assign group IDs."""
    key_hash, is_streamed = _unpack_order(table)
    is_group_start = _differs_from_previous(table, keys)
    if (is_group_start[1:] & (key_hash[1:] == key_hash[:-1])).any():
        # Hash collision: rows from different groups may be interleaved.
        table = table.sort_by([(key, "ascending") for key in keys])
        is_streamed = _unpack_order(table)[1]
        is_group_start = _differs_from_previous(table, keys)
    group_ids = np.cumsum(is_group_start)
    has_buffered_rows = np.bincount(group_ids, ~is_streamed) > 0
    group_ids = np.where(has_buffered_rows, np.cumsum(has_buffered_rows) - 1, -1)[
        group_ids
    ]
    return Block(
        table.select(buffered_columns).filter(~is_streamed),
        group_ids[~is_streamed],
        table.select(streamed_columns).filter(is_streamed),
        group_ids[is_streamed],
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    """Combine sorted batches into tables without splitting any group's buffered rows."""
    pending, rows_needed = [], block_rows
    for batch in batches:
        pending.append(batch)
        rows_needed -= batch.num_rows
        if rows_needed > 0:
            continue
        table = pa.Table.from_batches(pending).combine_chunks()
        key_hash, is_streamed = _unpack_order(table)
        in_last_group = key_hash == key_hash[-1]
        carryover = table.filter(in_last_group & ~is_streamed)
        # Release the input batches before yielding to avoid holding two copies in memory.
        pending, rows_needed = carryover.to_batches(), max(block_rows, len(carryover))
        # The last group may continue in the next batch. Its buffered side is only known to be
        # complete once a streamed row follows.
        n_ready = len(table) if is_streamed[-1] else int(np.argmax(in_last_group))
        if n_ready:
            yield table.slice(0, n_ready)
    if any(batch.num_rows for batch in pending):
        yield pa.Table.from_batches(pending).combine_chunks()


def _unpack_order(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sort_key = table["_order"].to_numpy()
    return sort_key >> 1, (sort_key & 1).astype(bool)


def _differs_from_previous(table: pa.Table, keys: list[str]) -> np.ndarray:
    differs = np.zeros(len(table), dtype=bool)
    for key in keys:
        differs[1:] |= np.asarray(
            pc.not_equal(table[key][1:], table[key][:-1]), dtype=bool
        )
    return differs
