"""Test that jobs avoid unnecessary shuffles, sorts and writes."""

import gzip
import re
import sys

import numpy as np
import pyarrow.parquet as pq

from perivox.functions.vectors import mean_vector
from perivox.operators import nearest, skew
from perivox.operators.node_labels import prefilter_nodes_by_root
from perivox.operators.placement import TargetIndex
from perivox.plans.box_job import BoxJob
from perivox.plans.ingest import merge_uploaded_points
from perivox.scratch import materialise
from perivox.sources import named_files
from perivox.sources.box_store import aggregate_by_box, join_by_box


def count_shuffles(df, column, capsys):
    """Count the shuffles in the executed plan whose input includes the column."""
    df.explain("formatted")
    plan = capsys.readouterr().out
    exchange_ids = re.findall(
        r"- Exchange \((\d+)\)", plan.split("== Initial Plan ==")[0]
    )
    inputs = dict(re.findall(r"\((\d+)\) Exchange\nInput(.*)", plan))
    return sum(f"{column}#" in inputs[exchange_id] for exchange_id in exchange_ids)


def test_boxes_in_same_region_are_stored_contiguously(spark):
    wide = spark.range(2_000).selectExpr("int(id % 100) AS _region", "id AS point_id")
    narrow = wide.selectExpr("*", "explode(array(_region, _region + 100)) AS box_id")
    joined = join_by_box(wide, narrow, narrow.drop("box_id")).toArrow()
    assert len(joined) == 4_000
    assert np.count_nonzero(np.diff(joined["_region"])) == 99
    assert np.count_nonzero(np.diff(joined["box_id"])) == 199


def test_large_target_list_still_prefilters_roots_before_shuffle(
    spark, crowded, monkeypatch
):
    monkeypatch.setattr(skew, "KEY_LIST_BYTES", 2_000)
    bounds = [
        f"{value}D AS {a}_{bound}"
        for bound, value in (("min", 0), ("max", 80))
        for a in "xyz"
    ]
    boxes = spark.range(1).selectExpr("id AS box_id", *bounds)
    index = TargetIndex(
        boxes, spark.range(200).selectExpr("0L AS box_id", "id AS root_id")
    )
    df = spark.range(4_000).selectExpr("id AS root_id", "1D AS x", "1D AS y", "1D AS z")
    candidate_roots = {row.root_id for row in index.candidates(df).collect()}
    assert candidate_roots >= set(range(200)) and len(candidate_roots) < 250
    assert sorted(row.root_id for row in index.place(df).collect()) == list(range(200))


def test_small_and_large_boxes_reuse_join_before_aggregation(spark, crowded, capsys):
    nodes = materialise(spark.range(100).selectExpr("id", "least(id, 10) AS box_id"))
    parents = materialise(spark.range(100).selectExpr("id", "id % 2 AS parent"))
    joined = nodes.join(parents, "id", "left").selectExpr(
        "box_id", "parent + 1 AS segment"
    )
    summary = aggregate_by_box(
        joined, lambda df: df.groupBy("box_id", "segment").count(), nodes
    )
    assert sorted(row["count"] for row in summary.collect()) == [1] * 10 + [45, 45]
    assert count_shuffles(summary, "parent", capsys) == 1


def test_joining_upload_counts_does_not_shuffle_stored_nodes(
    spark, awkward_dir, capsys
):
    nodes = merge_uploaded_points(spark, awkward_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert nodes.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert count_shuffles(nodes, "pred_label", capsys) == 0


def test_only_matches_from_split_groups_are_reshuffled(spark, crowded, monkeypatch):
    merged_roots = set()
    original_keep_nearest = nearest.keep_nearest

    def spy_keep_nearest(matches, *args):
        merged_roots.update(row.root_id for row in matches.collect())
        return original_keep_nearest(matches, *args)

    monkeypatch.setattr(nearest, "keep_nearest", spy_keep_nearest)
    common_exprs = ["if(id < 200, 0, id) AS root_id", "10D * id AS x", "0D AS y"]
    points = spark.range(300).selectExpr("id AS point_id", *common_exprs, "3D AS z")
    nodes = spark.range(299).selectExpr("id AS level2_id", *common_exprs, "0D AS z")
    joined = nearest.nearest_join(points, nodes, "point_id", "level2_id", ["root_id"])
    matches = sorted(joined.select("point_id", "level2_id", "distance_nm").collect())
    assert matches == [(n, n, 3.0) for n in range(299)] + [(299, None, None)]
    assert merged_roots == {0}


def test_prefiltering_nodes_by_root_does_not_shuffle_nodes(
    spark, crowded, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "KEY_LIST_BYTES", 2_000)
    nodes = spark.range(4_000).selectExpr("id AS level2_id", "id DIV 2 AS root_id")
    filtered = prefilter_nodes_by_root(
        nodes, spark.range(600).selectExpr("id % 200 AS root_id")
    )
    ids = [row.level2_id for row in filtered.collect()]
    assert set(ids) >= set(range(400)) and len(ids) < 450
    assert count_shuffles(filtered, "level2_id", capsys) == 0


def test_write_named_files_avoids_sort_that_could_spill(
    spark, tmp_path, monkeypatch, capsys
):
    original_map_batches = named_files.map_batches

    def spy_map_batches(df, *args):
        if "text" in df.columns:
            df.explain()
        return original_map_batches(df, *args)

    monkeypatch.setattr(named_files, "map_batches", spy_map_batches)
    lines = spark.range(300).selectExpr(
        "string(id % 3) AS file_name", "concat(id, ' ') AS text"
    )
    named_files.write_named_files(lines, f"{tmp_path}/out", f"{tmp_path}/report")
    for file_index in range(3):
        numbers = (tmp_path / "out" / str(file_index)).read_text().split()
        assert sorted(map(int, numbers)) == list(range(file_index, 300, 3))
    plan = capsys.readouterr().out
    assert "Range" in plan and "Sort" not in plan


def test_points_and_nodes_assigned_to_boxes_are_stored_compressed(spark, awkward_dir):
    files = BoxJob.over(spark, awkward_dir).scored_points().inputFiles()
    non_empty = [meta for meta in map(pq.read_metadata, files) if meta.num_rows]
    box_metadata = [
        meta for meta in non_empty if {"box_id", "x"} <= set(meta.schema.names)
    ]
    assert {meta.row_group(0).column(0).compression for meta in box_metadata} == {
        "ZSTD"
    }


def test_mean_vector_shuffles_one_count_for_all_dimensions(spark, capsys):
    vector_expr = "if(id < 6, array(float(id), 1F, float(-id)), NULL) AS vector"
    df = spark.range(9).selectExpr("id DIV 4 AS owner", vector_expr)
    means = df.groupBy("owner").agg(mean_vector("vector", 3))
    means.explain("formatted")
    (shuffle_input,) = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_input.count("count#") == 1
    assert dict(means.collect()) == {
        0: [1.5, 1, -1.5],
        1: [4.5, 1, -4.5],
        2: [None] * 3,
    }


def test_write_named_files_does_not_accumulate_parts_in_memory(
    spark, tmp_path, monkeypatch
):
    original_map_batches = named_files.map_batches
    memory_growth = spark.sparkContext.accumulator(0)

    def spy_map_batches(df, func, schema):
        def track_allocations(batches):
            allocated_blocks = []
            for batch in batches:
                yield batch
                allocated_blocks.append(sys.getallocatedblocks())
            memory_growth.add(allocated_blocks[-1] - allocated_blocks[0])

        if schema != named_files.PART_SCHEMA:
            return original_map_batches(df, func, schema)
        return original_map_batches(
            df, lambda batches: func(track_allocations(batches)), schema
        )

    monkeypatch.setattr(named_files, "map_batches", spy_map_batches)
    n_rows = 1_000_000
    n_files = 200
    out_dir = tmp_path / "files"
    lines = spark.range(n_rows, numPartitions=1).selectExpr(
        f"string(id % {n_files}) AS file_name", "concat(id, ' ') AS text"
    )
    assert named_files.write_named_files(
        lines, str(out_dir), str(tmp_path / "report")
    ).isEmpty()
    for file_index in range(n_files):
        written = (out_dir / str(file_index)).read_text().split()
        assert sorted(map(int, written)) == list(range(file_index, n_rows, n_files))
    assert memory_growth.value < 5_000
