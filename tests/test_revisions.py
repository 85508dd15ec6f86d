"""Tests for existing stores: coexisting outputs, model and level changes, and selective reruns."""

import json
import shutil
from dataclasses import replace

import pyarrow.compute as pc
import pytest
from perivox.plans import ingest, revisions, runs
from perivox.plans.runs import NODES, POINTS, SUMMARY
from perivox.settings import DEFAULTS, SettingsError
from perivox.sources.box_store import BoxStore
from perivox.sources.commits import NothingStored
from perivox.sources.review_files import read_review
from tests.compare import assert_results_equal, run_reference_query, collect_rows


@pytest.fixture(scope="module")
def filled_dir(spark, small_dir, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("filled")
    runs.scored_points(spark, small_dir, str(store_dir))
    runs.labelled_nodes(spark, small_dir, str(store_dir))
    return store_dir


@pytest.fixture
def store(spark, filled_dir, tmp_path):
    """Return a store whose points and nodes were written by separate runs."""
    return BoxStore(spark, shutil.copytree(filled_dir, f"{tmp_path}/store"))


def test_compaction_preserves_rows_and_supersedes_previous_runs(
    spark, small_dir, store
):
    runs.review_package(spark, small_dir, store.log.folder)
    previous_runs = store.log.names()
    expected_review = read_review(store).toArrow()
    expected_tables = {
        output: store.read(output).toArrow() for output in (POINTS, NODES, SUMMARY)
    }
    for _ in range(2):
        superseded_df = revisions.compact_store(spark, small_dir, store.log.folder)
        assert (
            sorted(row.run for row in superseded_df.collect())
            == previous_runs
            == store.log.names()[:-1]
        )
    for output, expected in expected_tables.items():
        assert_results_equal(store.read(output), expected)
    assert_results_equal(
        read_review(store).drop("document"), expected_review.drop_columns("document")
    )
    assert all(
        store.log.names()[-1] in row.document for row in read_review(store).collect()
    )


def test_rescoring_preserves_stored_distance_threshold(spark, small_dir, store):
    settings = replace(DEFAULTS, max_distance_nm=1_000)
    columns = ["box_id", "level2_id", "n_points"]
    original_df = runs.labelled_nodes(
        spark, small_dir, store.log.folder, settings
    ).select(*columns)
    rescored_df = revisions.rescore_with_new_model(spark, small_dir, store.log.folder)
    assert_results_equal(rescored_df.select(*columns), original_df)


def test_model_change_invalidates_points_and_prevents_rescoring(
    spark, small_dir, store
):
    runs.labelled_nodes(
        spark, small_dir, store.log.folder, replace(DEFAULTS, model_name="layered")
    )
    assert store.read(POINTS).isEmpty()
    with pytest.raises(NothingStored, match="has no scored_points"):
        revisions.rescore_with_new_model(spark, small_dir, store.log.folder)


def test_reruns_only_boxes_with_changed_definitions(spark, small_dir, store):
    boxes = collect_rows(run_reference_query("upsert_boxes", small_dir))
    targets = collect_rows(run_reference_query("merge_targets", small_dir))
    changed_box_ids = {box["box_id"] for box in boxes if box["action"] != "unchanged"}
    changed_box_ids |= {target["box_id"] for target in targets if target["is_new"]}
    box_ids_with_points = {row.box_id for row in store.runs_of(POINTS).collect()}
    rows = ingest.rerun_changed_boxes(spark, small_dir, store.log.folder).collect()
    assert all(row.rerun == (row.box_id in changed_box_ids) for row in rows)
    assert {row.rerun for row in rows} == {True, False}
    assert {
        row.box_id for row in store.runs_of(POINTS).collect()
    } == box_ids_with_points


@pytest.mark.parametrize(
    "levels", [["level3", "level4"], ["root"], ["level4", "level4"]]
)
def test_rejects_invalid_review_levels(spark, small_dir, levels):
    with pytest.raises(SettingsError):
        revisions.review_at_levels(
            spark, small_dir, levels=levels, sample_level="level4"
        )
