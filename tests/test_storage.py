"""Tests for atomic table commits and session-configured scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from perivox import scratch
from perivox.sources import box_store, keyed_table
from perivox.sources.box_store import BoxStore
from perivox.sources.commits import CommitLog, NothingStored
from perivox.sources.keyed_table import KeyedTable
from perivox.sources.named_files import write_named_files


def make_box_values_df(spark, *rows):
    values = ", ".join(f"({box_id}L, '{value}')" for box_id, value in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS rows (box_id, value)")


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def run(store, box_id_range, *rows, output="out", fingerprint="same", basis=""):
    spark, commit = store.log.spark, store.begin()
    commit.write(output, make_box_values_df(spark, *rows))
    boxes_df = spark.range(*box_id_range).selectExpr(
        "id AS box_id", f"'{fingerprint}' AS fingerprint"
    )
    store.finish(commit, boxes_df, [output], {"out": basis, "other": ""})
    return commit.name


def test_run_overwrites_its_boxes_even_with_empty_output(spark, tmp_path):
    store = BoxStore(spark, str(tmp_path))
    first_run = run(store, (1, 4), (1, "a"), (2, "a"), (3, "a"))
    run(store, (2, 4), (2, "b"))
    assert collect_sorted(store.read("out")) == [(1, "a"), (2, "b")]
    assert store.superseded_runs() == []
    run(store, (1, 2), (1, "c"))
    assert store.superseded_runs() == [first_run]
    assert collect_sorted(store.read("out")) == [(1, "c"), (2, "b")]
    assert not any(first_run in file for file in store.read("out").inputFiles())


def test_other_outputs_are_invalidated_only_by_box_or_settings_changes(spark, tmp_path):
    store = BoxStore(spark, str(tmp_path))
    run(store, (1, 4), (1, "a"), (2, "a"), (3, "a"))
    run(store, (1, 2), (1, "b"), output="other")
    run(store, (2, 3), (2, "b"), output="other", fingerprint="moved")
    run(store, (3, 4), (3, "b"), output="other", basis="another model")
    assert collect_sorted(store.read("out")) == [(1, "a")]
    assert collect_sorted(store.read("other")) == [(1, "b"), (2, "b"), (3, "b")]
    assert store.superseded_runs() == []


def test_ledger_read_starts_at_latest_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(box_store, "RUNS_PER_WHOLE_LEDGER", 2)
    store = BoxStore(spark, str(tmp_path))
    run_names = [
        run(store, (step % 5, step % 5 + 1), (step % 5, step)) for step in range(7)
    ]
    assert collect_sorted(store.read("out")) == list(enumerate("56234"))
    assert [
        name for name in run_names if name in str(store.ledger().inputFiles())
    ] == run_names[-2:]
    assert store.superseded_runs() == run_names[:2]


def test_uncommitted_run_is_not_visible_to_readers(spark, tmp_path):
    store = BoxStore(spark, str(tmp_path))
    store.begin().write("out", make_box_values_df(spark, (1, "a")))
    assert store.is_empty()
    with pytest.raises(NothingStored):
        store.read("out")


def test_merge_applies_upserts_and_deletes_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 2)
    table = KeyedTable(spark, str(tmp_path), ["box_id"])
    expected = {}
    for step in range(6):
        upserts = [(step, f"v{step}"), (step + 2, f"v{step}")]
        table.merge(
            make_box_values_df(spark, *upserts),
            make_box_values_df(spark, (step + 1, "")) if step % 2 else None,
        )
        expected.update(upserts)
        if step % 2:
            del expected[step + 1]
        assert collect_sorted(table.read()) == sorted(expected.items())
    assert len(table.log.names("snapshot")) == 2


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["box_id"])
    table.merge(make_box_values_df(spark, (1, "a")))
    failing_df = spark.range(1).selectExpr("string(raise_error('disk full')) AS reason")
    with pytest.raises(Exception, match="disk full"):
        table.merge(make_box_values_df(spark, (1, "b")), rejected=failing_df)
    assert collect_sorted(table.read()) == [(1, "a")]


def test_failed_file_write_does_not_block_other_files(spark, tmp_path):
    file_names = ["a.txt", "x" * 300, "sub/b.txt", "../out.txt", "a.txt"]
    chunks_df = spark.createDataFrame(
        zip(file_names, "xyézx"), ["file_name", "text"]
    ).repartition(5)
    output_dir = tmp_path / "with space"
    failed_df = write_named_files(
        chunks_df, str(output_dir), str(tmp_path / "report"), header=lit(">")
    )
    assert {row.file_name for row in failed_df.collect()} == {"x" * 300, "../out.txt"}
    file_contents = {
        path.name: path.read_text(encoding="utf-8") for path in tmp_path.rglob("*.txt")
    }
    assert file_contents == {"a.txt": ">xx", "b.txt": ">é"}


def first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_only_latest_iteration_checkpoint_is_retained(spark):
    checkpoints = scratch.IterationCheckpoints()
    df = spark.range(3)
    files = []
    with scratch.scratch_scope():
        for _ in range(3):
            with checkpoints.next():
                df = scratch.materialise(df)
            files.append(first_input_file(df))
        assert [file.exists() for file in files] == [
            False,
            False,
            True,
        ] and df.count() == 3
    assert not files[-1].exists()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_file = first_input_file(scratch.materialise(spark.range(3)))
    with scratch.scratch_scope():
        inner_file = first_input_file(scratch.materialise(spark.range(3)))
        assert inner_file.is_relative_to(urlparse(scratch.shared_folder(spark)).path)
    assert outer_file.exists() and not inner_file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={scratch.CHECKPOINT_DIR: "hdfs:///shared"}
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///shared"


def test_stored_embeddings_are_compressed_losslessly(spark, tmp_path):
    embedding_expr = "transform(sequence(1, 64), place -> float(hash(id, place) % 100 / 7)) AS embedding"
    points_df = spark.range(2_000, numPartitions=1).selectExpr("id", embedding_expr)
    (stored_df,) = CommitLog(spark, str(tmp_path)).store(points=points_df)
    assert stored_df.collect() == points_df.collect()
    (file,) = tmp_path.glob("points/*/*.parquet")
    column_chunk = pq.read_metadata(file).row_group(0).column(1)
    assert (
        column_chunk.compression == "ZSTD"
        and column_chunk.total_compressed_size < 1.2 * 2_000 * 64
    )
