"""Tests for persisted runs: stored predictions, numerical stability and input validation."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from perivox.plans import predictions, quality, runs
from perivox.plans.runs import NODES, POINTS
from perivox.settings import DEFAULTS
from perivox.sources.commits import CommitLog
from perivox.sources.models import ModelError
from perivox.sources.tables import SchemaError, Tables
from tests import datasets
from tests.compare import run_reference_query, collect_rows


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_points_with_invalid_embeddings_are_stored_as_unscored(
    spark, awkward_dir, tmp_path
):
    predictions.predict_posteriors(spark, awkward_dir, str(tmp_path))
    stored_df = CommitLog(spark, str(tmp_path)).read("predictions")
    assert {
        row.point_id for row in stored_df.filter("status <> 'scored'").collect()
    } == {
        point["point_id"]
        for point in collect_rows(run_reference_query("checked_points", awkward_dir))
        if point["version"] == 943 and not point["is_embedded"]
    }


@pytest.mark.parametrize(
    "change, complaint",
    [({"model_name": "missing"}, "no model"), ({"embedding_width": 32}, "wrong width")],
)
def test_rejects_missing_or_incompatible_model(
    spark, small_dir, tmp_path, change, complaint
):
    with pytest.raises(ModelError, match=complaint):
        runs.batch_run(spark, small_dir, str(tmp_path), replace(DEFAULTS, **change))
    assert not get_file_mtimes(tmp_path)


def test_rejects_mismatched_layer_dimensions(spark, tmp_path):
    model_tables = datasets.make_model_tables()
    model_tables["hidden_units"].pop()
    with pytest.raises(ModelError, match="output layer"):
        Tables(spark, datasets.write_tables(tmp_path, **model_tables)).classifier(
            "layered"
        )


def test_posteriors_sum_to_one_for_extreme_logits(spark, tmp_path):
    points = [
        (1, 943, 1, 0, 0, 0, [3e38] + [0] * 63),
        (2, 943, 1, 0, 0, 0, [-3e38] * 64),
    ]
    data_dir = datasets.write_tables(
        tmp_path, embedding_points=points, **datasets.make_model_tables()
    )
    posterior_sums = [
        sum(row[3:])
        for row in predictions.predict_posteriors(spark, data_dir).collect()
    ]
    assert posterior_sums == pytest.approx([1, 1])


@pytest.mark.parametrize("names", [["line_no", "root", "box_id"], None])
def test_rejects_missing_column_or_wrong_data_type(spark, tmp_path, names):
    datasets.write_tables(tmp_path, box_targets=[(1, 2, 3)])
    path = tmp_path / "box_targets.parquet" / "part-0.parquet"
    table = pq.read_table(path)
    wrong_type_table = table.set_column(1, "root_id", table["root_id"].cast("double"))
    pq.write_table(table.rename_columns(names) if names else wrong_type_table, path)
    with pytest.raises(SchemaError, match="box_targets.root_id"):
        quality.validate_inputs(spark, str(tmp_path))
