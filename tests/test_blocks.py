"""Test that each visitor row is processed exactly once, with all members of its group."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from perivox.functions.batched import map_batches, map_entries
from perivox.operators.blocks import as_block, map_blocks

COUNT_FIELDS = ["id bigint", "n bigint"]


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def make_keyed_df(spark, n_rows, key_expr):
    return spark.range(n_rows).selectExpr("id", f"{key_expr} AS key")


def test_groups_spanning_multiple_blocks_keep_all_members(spark, tiny_batches):
    def count_members(block):
        sizes = np.append(np.bincount(block.member_groups), 0)
        yield pa.table({"id": block.visitors["id"], "n": sizes[block.visitor_groups]})

    members = make_keyed_df(spark, 300, "if(id < 100, 0, id % 40)")
    probes = make_keyed_df(spark, 500, "if(id < 200, 0, id % 50)")
    result = map_blocks(
        members, probes, ["key"], count_members, COUNT_FIELDS, block_rows=10
    )
    sizes = Counter(row.key for row in members.collect())
    assert sorted(map(tuple, result.collect())) == [
        (p.id, sizes[p.key]) for p in probes.collect()
    ]


def test_without_visitors_each_member_is_processed_once_with_its_full_group(
    spark, tiny_batches
):
    def count_members(block):
        sizes = np.bincount(block.member_groups)
        yield pa.table({"id": block.members["id"], "n": sizes[block.member_groups]})

    members = make_keyed_df(spark, 300, "if(id < 100, 0, id % 40)")
    result = map_blocks(
        members, None, ["key"], count_members, COUNT_FIELDS, block_rows=10
    )
    sizes = Counter(row.key for row in members.collect())
    assert sorted(map(tuple, result.collect())) == [
        (m.id, sizes[m.key]) for m in members.collect()
    ]


def test_hash_collisions_do_not_merge_groups():
    table = pa.table(
        {"key": ["b", "a", "b", "c", "a", "b"], "_order": [8, 8, 8, 9, 9, 9]}
    )
    block = as_block(table, ["key"], ["key"], ["key"])
    assert block.members["key"].to_pylist() == ["a", "b", "b"]
    assert block.member_groups.tolist() == [0, 1, 1]
    group_by_key = dict(zip(block.visitors["key"].to_pylist(), block.visitor_groups))
    assert group_by_key == {"a": 0, "b": 1, "c": -1}


@pytest.mark.parametrize("is_streamed", [False, True])
def test_python_step_consumes_all_input_before_yielding(spark, is_streamed):
    inputs = (pa.record_batch({"number": [number]}) for number in range(10))
    stub_df = SimpleNamespace(
        sparkSession=spark, mapInArrow=lambda func, _schema: func(inputs)
    )
    if is_streamed:
        results = map_entries(stub_df, lambda number: [number], "")
    else:
        results = map_batches(stub_df, lambda batches: batches, "")
    next(results)
    assert list(inputs) == [] and len(list(results)) == 9


def test_buffered_results_use_bounded_memory(spark):
    n_batches, n_rows = 96, 1 << 16

    def generate_batches(batches):
        list(batches)
        baseline_bytes = pa.total_allocated_bytes()
        for batch_index in range(n_batches):
            allocated = pa.repeat(pa.total_allocated_bytes() - baseline_bytes, n_rows)
            yield pa.record_batch(
                {"number": pa.repeat(batch_index, n_rows), "held": allocated}
            )

    df = map_batches(
        spark.range(1, numPartitions=1), generate_batches, "number bigint, held bigint"
    )
    df = df.selectExpr("*", f"monotonically_increasing_id() DIV {n_rows} AS place")
    n_in_order, peak_bytes = df.selectExpr(
        "count_if(number = place)", "max(held)"
    ).first()
    assert n_in_order == n_batches * n_rows and peak_bytes < 32 << 20


def test_large_partition_of_small_groups_uses_bounded_memory(spark):
    def report_memory(block):
        allocated = pa.repeat(pa.total_allocated_bytes(), len(block.members))
        yield pa.table({"id": block.members["id"], "n": allocated})

    # Keys with the same hash modulo the partition count share a shuffle partition.
    n_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    members = make_keyed_df(spark, 4_000_000, "id DIV 50").filter(
        f"pmod(hash(key), {n_partitions}) = 0"
    )
    result = map_blocks(members, None, ["key"], report_memory, COUNT_FIELDS)
    n_processed, memory_growth = result.selectExpr(
        "count(1)", "max(n) - min(n)"
    ).first()
    assert n_processed == members.count() > 400_000
    assert memory_growth < 2 << 20


@pytest.mark.parametrize("n_rows", [10, 200_000])
def test_results_round_trip_through_memory_and_spill_file(spark, n_rows):
    batch = pa.record_batch(
        {"id": np.arange(n_rows), "texts": [["a"], None] * (n_rows // 2)}
    )
    results = [
        batch,
        batch.slice(3, 4),
        batch.slice(0, 0),
        pa.record_batch({"id": [None]}),
    ]
    stub_df = SimpleNamespace(
        sparkSession=spark, mapInArrow=lambda func, _schema: func(iter(results))
    )
    assert list(map_batches(stub_df, lambda batches: batches, "")) == results
