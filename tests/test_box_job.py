"""Test the box job against a hand-computed example and check its query plans."""

import math
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from perivox.operators import scoring
from perivox.plans import box_job, steps
from perivox.plans.box_job import BoxJob
from perivox.plans.volume import label_volume
from perivox.settings import DEFAULTS
from tests.compare import run_reference_query, collect_rows
from tests.datasets import write_tables

SETTINGS_1D = replace(DEFAULTS, embedding_width=1)


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    """Write a two-class dataset whose 1-D embedding is the log odds of the axon class."""
    points = [
        (1, 0, 100, 0.9),
        (1, 1_000, 0, 0.7),
        (1, 2_000, 300, 0.1),
        (1, 13_000, 14_000, 0.5),
        (1, 10_000, 15_001, 0.1),
        (1, 0, 100, 0.8),
        (2, 500, 500, 0.6),
        (4, 500, 500, 0.6),
        (1, 30_000, 0, 0.6),
    ]
    nodes = [
        (21, 1, 41, 61, 0, 0, 100),
        (22, 1, 41, 61, 2_000, 0, 200),
        (23, 1, 42, 61, 10_000, 10_000, 400),
        (24, 1, 43, 62, 19_000, 0, 800),
        (25, 1, 43, 62, 20_000, 0, 1_600),
        (26, 3, 44, 63, 0, 100, 50),
        (27, 4, 45, 64, 500, 500, 70),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        boxes=[
            (0, "a", 3, 3, 25, 20_005, 20_005, 4_010),
            (1, "b", 1e5, 1e5, 0, 11e4, 11e4, 4e3),
        ],
        box_targets=[(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 1, 1)],
        embedding_points=[
            (point_id, 943, root_id, x, y, 0, [math.log(p_axon / (1 - p_axon))])
            for point_id, (root_id, x, y, p_axon) in enumerate(points, 1)
        ],
        level2_nodes=[
            (n, 1078, r, x, y, 0, size, size // 10) for n, r, _, _, x, y, size in nodes
        ],
        node_ancestors=[
            (node_id, level4, level6) for node_id, _, level4, level6, *_ in nodes
        ],
        classifiers=[
            ("base", 0, "axon", 0.0, [1.0]),
            ("base", 1, "dendrite", 0.0, [0.0]),
        ],
    )


@pytest.fixture(scope="module")
def worked(spark, worked_dir):
    return BoxJob.over(spark, worked_dir, SETTINGS_1D)


def test_points_match_nearest_node_with_same_root(worked):
    points = worked.scored_points().collect()
    assert {p.point_id: (p.level2_id, p.distance_to_level2) for p in points} == {
        1: (21, 100),
        2: (21, 1_000),
        3: (22, 300),
        4: (23, 5_000),
        5: (23, 5_001),
        6: (21, 100),
        7: (None, None),
    }


def test_nodes_average_points_within_distance_threshold(worked):
    nodes = worked.labelled_nodes().collect()
    assert {
        n.level2_id: (n.n_points, n.axon_posterior, n.pred_label) for n in nodes
    } == {
        21: (3, pytest.approx(0.8), "axon"),
        22: (1, pytest.approx(0.1), "dendrite"),
        23: (1, 0.5, "axon"),
        24: (None, None, None),
    }


def test_segments_use_unweighted_node_mean_not_majority_vote(worked):
    segments = {
        s.node_id: (
            s.size_nm3,
            s.n_points,
            s.n_level2,
            s.n_level2_axon,
            s.axon_posterior,
            s.label,
        )
        for s in worked.label_summary().collect()
    }
    assert segments == {
        1: (1_500, 5, 4, 2, pytest.approx(1.4 / 3), "dendrite"),
        61: (700, 5, 3, 2, pytest.approx(1.4 / 3), "dendrite"),
        62: (800, 0, 1, 0, None, None),
        41: (300, 4, 2, 1, pytest.approx(0.45), "dendrite"),
        42: (400, 1, 1, 1, 0.5, "axon"),
        43: (800, 0, 1, 0, None, None),
    }


def test_larger_distance_threshold_keeps_more_points(spark, worked_dir):
    job = BoxJob.over(spark, worked_dir, replace(SETTINGS_1D, max_distance_nm=5_001))
    node = job.labelled_nodes().filter("level2_id = 23").first()
    assert (node.n_points, node.pred_label) == (2, "dendrite")


def test_point_features_expand_embedding_into_columns(spark, small_dir):
    points = collect_rows(run_reference_query("points_in_box", small_dir))
    points = {(point["box_id"], point["point_id"]): point for point in points}
    features = collect_rows(steps.point_features(spark, small_dir))
    assert len(features) == len(points)
    for row in features:
        values = [row[str(dim)] for dim in range(64)]
        assert values == points[row["box_id"], row["point_id"]]["embedding"]


def test_shuffle_keys_are_uniform(spark, awkward_dir):
    keys = steps.shuffle_keys(spark, awkward_dir)
    bucket_counts = dict(keys.groupBy(floor(col("random") * 4)).count().collect())
    assert sorted(bucket_counts) == [0, 1, 2, 3]
    assert max(bucket_counts.values()) < 1.25 * min(bucket_counts.values())


def test_matching_prunes_embedding_column_and_pushes_down_filters(worked, capsys):
    worked.match(worked.tables.points()).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(version,943)" in plan and "LessThan(x,110000.0)" in plan
    assert not any(
        "embedding" in schema for schema in re.findall("ReadSchema: (.*)", plan)
    )


def test_job_has_no_cartesian_join_or_row_wise_python_udf(worked, capsys):
    worked.scored_points().explain()
    worked.label_summary().explain()
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", capsys.readouterr().out
    )


def test_each_plan_evaluates_scoring_udf_once(worked, capsys):
    for df in (worked.evidence(), worked.scored_points(), label_volume(worked.tables)):
        df.explain()
        assert capsys.readouterr().out.count("ArrowEvalPython [posteriors(") == 1


def test_only_targeted_points_of_two_distant_boxes_are_scored(
    spark, each_layout, worked_dir, monkeypatch
):
    scored_ids = set()
    original_with_posteriors = scoring.with_posteriors

    def spy_with_posteriors(points, *args):
        scored_ids.update(row.point_id for row in points.collect())
        return original_with_posteriors(points, *args)

    for module in (scoring, box_job):
        monkeypatch.setattr(module, "with_posteriors", spy_with_posteriors)
    job = BoxJob.over(spark, worked_dir, SETTINGS_1D)
    assert job.evidence().agg(F.sum("n_points")).first()[0] == 5
    assert (
        scored_ids
        == {row.point_id for row in job.scored_points().collect()}
        == set(range(1, 8))
    )


def test_embedding_join_needs_no_extra_shuffle(worked, capsys):
    worked.scored_points().explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum("embedding" in columns for columns in shuffle_inputs) == 1


def test_embeddings_are_shuffled_once_before_scoring_for_any_target_count(
    spark, each_layout, worked_dir, capsys
):
    BoxJob.over(spark, worked_dir, SETTINGS_1D).scored_points().explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum("embedding" in columns for columns in shuffle_inputs) == 1
    assert not any("posterior" in columns for columns in shuffle_inputs)
