"""Tests for segment sampling, property documents and review records."""

import json
import re
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr
from perivox.operators.review import sample_segments
from perivox.plans import runs
from perivox.settings import DEFAULTS
from perivox.sources.box_store import BoxStore
from perivox.sources.review_files import (
    FAILED_DOCUMENTS,
    REVIEW,
    read_review,
    write_review,
)
from perivox.sources.tables import Tables
from tests.compare import run_reference_query, collect_rows
from tests.datasets import LABELS

SMALL_REVIEW_SETTINGS = replace(DEFAULTS, list_size=6, sample_size=3)


def group_by_box_and_label(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["box_id"], row["label"]].append(row)
    return groups


@pytest.fixture(scope="module")
def populations(awkward_dir):
    groups = group_by_box_and_label(
        collect_rows(run_reference_query("sample_population", awkward_dir))
    )
    return defaultdict(
        set, {key: {row["node_id"] for row in rows} for key, rows in groups.items()}
    )


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("review")
    runs.review_package(spark, awkward_dir, str(output_dir), SMALL_REVIEW_SETTINGS)
    return output_dir


def test_segment_sampling_is_uniform(spark):
    summary_df = spark.range(20_000).selectExpr(
        "id DIV 10 AS box_id",
        "'level6' AS level",
        "id % 10 AS node_id",
        "'axon' AS label",
    )
    sample_counts = dict(
        sample_segments(summary_df, 3, seed=1).groupBy("node_id").count().collect()
    )
    assert len(sample_counts) == 10 and all(
        520 < count < 680 for count in sample_counts.values()
    )


def test_reports_failed_document_write_and_publishes_the_rest(
    spark, awkward_dir, published, tmp_path
):
    label_over_filename_limit = expr("replace(label, 'glia', repeat('glia', 100))")
    summary_df = BoxStore(spark, str(published)).read(runs.SUMMARY).filter("box_id = 0")
    boxes_df = Tables(spark, awkward_dir).read("boxes")
    store = BoxStore(spark, str(tmp_path))
    run = store.begin()
    write_review(
        run,
        summary_df.withColumn("label", label_over_filename_limit),
        boxes_df,
        LABELS,
        SMALL_REVIEW_SETTINGS,
    )
    store.finish(run, boxes_df, [REVIEW])
    assert store.log.read(FAILED_DOCUMENTS).count() == 1
    documents = {row.label[:4]: row.document for row in read_review(store).collect()}
    assert documents.pop("glia") is None
    assert len(documents) == 5 and all(
        (tmp_path / path).exists() for path in documents.values()
    )
