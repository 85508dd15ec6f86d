"""Tests that similarity search achieves high recall without replicating rows per probed cell."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from perivox.functions.vectors import from_matrix, squared_distances
from perivox.operators import similarity
from perivox.operators.layout import with_map_position
from perivox.operators.similarity import similarity_join
from perivox.plans.embeddings import approx_similar_objects
from perivox.scratch import materialise

VECTORS = np.random.default_rng(3).normal(size=(3_000, 12))


def make_vectors_df(spark, vectors):
    columns = {"id": np.arange(len(vectors)), "embedding": from_matrix(vectors)}
    return materialise(spark.createDataFrame(pa.table(columns)))


@pytest.fixture
def n_embeddings(spark, monkeypatch):
    """Record the row count of each mapInArrow input that has an embedding column."""
    dataframe_cls, counts = type(spark.range(0)), []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, *args):
        if "embedding" in df.columns:
            counts.append(df.count())
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return counts


def test_map_layout_does_not_replicate_embeddings_per_neighbour(spark, n_embeddings):
    result = with_map_position(make_vectors_df(spark, VECTORS), 12, seed=0).toArrow()
    assert (
        len(result) == len(VECTORS)
        and np.isfinite([result["map_x"], result["map_y"]]).all()
    )
    assert max(n_embeddings) == 2 * len(VECTORS)


def test_high_recall_does_not_replicate_embeddings(spark, n_embeddings):
    queries = np.random.default_rng(4).normal(size=(4_000, 12))
    result_df = similarity_join(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, VECTORS),
        12,
        k=1,
        recall=0.97,
    )
    neighbour_ids = result_df.toArrow().sort_by("id")["neighbour_id"].to_numpy()
    assert (
        np.mean(neighbour_ids == squared_distances(queries, VECTORS).argmin(axis=1))
        > 0.94
    )
    assert max(n_embeddings) == len(queries) + len(VECTORS)


def test_merges_results_across_shards(spark, n_embeddings, monkeypatch):
    monkeypatch.setattr("perivox.operators.similarity.task_rows", lambda spark: 200)
    vectors = np.vstack([VECTORS, VECTORS[:1].repeat(200, axis=0)])
    vectors_df = make_vectors_df(spark, vectors)
    result = similarity_join(vectors_df, vectors_df, 12, k=5, recall=0.93).toArrow()
    result = result.sort_by([("id", "ascending"), ("neighbour_no", "ascending")])
    ids, _, neighbour_ids, distances = (
        column.to_numpy().reshape(-1, 5) for column in result.columns
    )
    exact_distances = np.sqrt(squared_distances(vectors, vectors)) + np.diag(
        np.full(len(vectors), np.inf)
    )
    assert (ids == np.arange(len(vectors))[:, None]).all()
    assert all(len(set(row)) == 5 for row in neighbour_ids)
    assert np.allclose(
        distances, np.take_along_axis(exact_distances, neighbour_ids, 1), atol=1e-6
    )
    assert np.mean(distances <= np.sort(exact_distances)[:, 4:5] + 1e-6) >= 0.9
    assert max(n_embeddings) < 6 * len(vectors)


def test_query_probes_one_shard_when_recall_target_is_met(spark, monkeypatch):
    probe_counts = []
    original_search = similarity._search

    def spy_search(queries_df, *args):
        probe_counts.append(queries_df.count())
        return original_search(queries_df, *args)

    monkeypatch.setattr(similarity, "_search", spy_search)
    monkeypatch.setattr(similarity, "task_rows", lambda spark: 300)
    queries = np.random.default_rng(4).normal(size=(4_000, 12))
    join_inputs = make_vectors_df(spark, queries), make_vectors_df(spark, VECTORS)
    result = (
        similarity_join(*join_inputs, 12, k=1, recall=0.93, slack=1.25)
        .toArrow()
        .sort_by("id")
    )
    nearest_distances = np.sqrt(squared_distances(queries, VECTORS).min(axis=1))
    assert np.mean(result["distance"].to_numpy() <= 1.25 * nearest_distances) > 0.9
    assert probe_counts == [len(queries)]


def test_object_vectors_use_zstd_compression(spark, awkward_dir, monkeypatch):
    input_files = []
    original_search = similarity._search

    def spy_search(queries_df, index_df, *args):
        input_files.extend(queries_df.inputFiles() + index_df.inputFiles())
        return original_search(queries_df, index_df, *args)

    monkeypatch.setattr(similarity, "_search", spy_search)
    approx_similar_objects(spark, awkward_dir)
    nonempty_metadata = [
        metadata for metadata in map(pq.read_metadata, input_files) if metadata.num_rows
    ]
    assert {
        metadata.row_group(0).column(1).compression for metadata in nonempty_metadata
    } == {"ZSTD"}
