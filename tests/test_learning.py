"""Test model fits and estimates against NumPy reference solutions."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from perivox.functions.vectors import from_matrix, squared_distances, to_matrix
from perivox.operators import similarity
from perivox.operators.layout import with_map_position
from perivox.plans import embeddings, learning
from perivox.scratch import materialise
from perivox.settings import Settings
from perivox.sources.tables import Tables
from tests import datasets
from tests.compare import run_reference_query
from tests.datasets import LABELS, WIDTH


@pytest.fixture(scope="module")
def points(medium_dir):
    """Return the ids, embeddings and predicted labels of all valid points, sorted by id."""
    table = run_reference_query("embedded_points", medium_dir).sort_by("point_id")
    labels = (
        run_reference_query("predict_label", medium_dir)
        .sort_by("point_id")["pred_label"]
        .to_numpy()
    )
    return table["point_id"].to_numpy(), to_matrix(table["embedding"], WIDTH), labels


@pytest.fixture(scope="module")
def examples(medium_dir):
    """Return the ids, embeddings and hand labels of all training examples, sorted by id."""
    table = run_reference_query("hand_labelled_points", medium_dir).sort_by("point_id")
    vectors = to_matrix(table["embedding"], WIDTH)
    return table["point_id"].to_numpy(), vectors, table["hand_label"].to_numpy()


@pytest.fixture
def small_cells(monkeypatch):
    """Force the similarity search to use multiple levels, even on small inputs."""
    monkeypatch.setattr(similarity, "CELL_ROWS", 6)
    monkeypatch.setattr(similarity, "TOP_ROWS", 70)


def log_posteriors(logits):
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def log_loss(logits, one_hot):
    return -log_posteriors(logits)[one_hot].mean()


def test_trained_model_is_near_optimal_and_loadable(
    spark, medium_dir, examples, tmp_path
):
    _, vectors, labels = examples
    one_hot = labels[:, None] == np.array(LABELS)
    rows = learning.train_point_classifier(spark, medium_dir, str(tmp_path)).collect()
    assert {(row.class_idx, row.label, row.n_examples) for row in rows} == {
        (class_idx, label, Counter(labels)[label])
        for class_idx, label in enumerate(LABELS)
    }

    def loss(weights, biases):
        return (
            log_loss(vectors @ weights.T + biases, one_hot) + 0.005 * (weights**2).sum()
        )

    weights, biases = np.zeros((6, WIDTH)), np.zeros(6)
    for _ in range(10_000):
        errors = (np.exp(log_posteriors(vectors @ weights.T + biases)) - one_hot) / len(
            vectors
        )
        weights -= 0.2 * (errors.T @ vectors + 0.01 * weights)
        biases -= errors.sum(axis=0)
    settings = Settings(model_name="retrained", model_dir=str(tmp_path))
    fitted = Tables(spark, medium_dir, settings).classifier().output
    assert loss(fitted.weights, fitted.offsets) <= 1.005 * loss(weights, biases)


def test_cross_validation_has_no_leakage_between_folds(spark, tmp_path):
    # Each object has a unique class and embedding direction, so a correct prediction implies leakage.
    roots = [n % 6 for n in range(60)]
    data_dir = datasets.write_tables(
        tmp_path,
        embedding_points=[
            (n, 943, r, 0, 0, 0, 9 * np.eye(WIDTH)[r]) for n, r in enumerate(roots)
        ],
        point_labels=[
            (n, n, LABELS[r], None, datasets.START_TIME) for n, r in enumerate(roots)
        ],
        **datasets.make_model_tables(),
    )
    rows = learning.cross_validate_classifier(spark, data_dir).collect()
    for row in rows:
        train_labels = {other.hand_label for other in rows if other.fold != row.fold}
        assert row.pred_label in train_labels and row.confidence == pytest.approx(
            1 / len(train_labels), abs=0.01
        )
    assert len(rows) == 60


def test_fitted_temperature_minimises_log_loss(spark, medium_dir, examples):
    fits = learning.calibrate_posteriors(spark, medium_dir).collect()
    assert [fit.model_name for fit in fits] == ["base", "revised"]
    for fit in fits:
        model = Tables(spark, medium_dir).classifier(fit.model_name)
        logits, one_hot = model.scores(examples[1]), examples[2][:, None] == np.array(
            model.labels
        )
        assert fit.n_examples == len(logits)
        assert fit.loss_before == pytest.approx(log_loss(logits, one_hot))
        assert fit.loss_after == pytest.approx(
            log_loss(logits / fit.temperature, one_hot)
        )
        grid_losses = [
            log_loss(logits / t, one_hot) for t in np.geomspace(0.05, 20, 2_000)
        ]
        assert fit.loss_after <= min(grid_losses) + 1e-9


def test_approx_similar_objects_has_high_recall(spark, small_cells, medium_dir):
    table = run_reference_query("embedded_points", medium_dir)
    roots, root_indices = np.unique(table["root_id"], return_inverse=True)
    vectors = to_matrix(table["embedding"], WIDTH)
    means = np.array(
        [vectors[root_indices == i].mean(axis=0) for i in range(len(roots))]
    )
    distances = np.sqrt(squared_distances(means, means)) + np.diag(
        np.full(len(roots), np.inf)
    )

    result = embeddings.approx_similar_objects(spark, medium_dir).orderBy(
        "root_id", "neighbour_no"
    )
    result = {
        name: column.to_numpy().reshape(-1, 5)
        for name, column in result.toPandas().items()
    }
    assert (result["root_id"] == roots[:, None]).all() and (
        np.diff(result["distance"]) >= 0
    ).all()
    neighbours = np.searchsorted(roots, result["neighbour_root_id"])
    assert all(len(set(row)) == 5 for row in neighbours)
    assert np.allclose(
        result["distance"], np.take_along_axis(distances, neighbours, 1), atol=1e-5
    )
    assert np.mean(result["distance"] <= np.sort(distances)[:, 4:5] + 1e-6) >= 0.85


def test_map_projection_preserves_rare_cluster_in_large_dataset(spark):
    rng = np.random.default_rng(0)
    n_rows = 200_000
    n_rare = 30
    vectors = rng.normal(size=(n_rows, 6)) * [3, 2, 1, 1, 0.2, 0.2]
    # The cluster differs only in a direction that the top principal components do not capture.
    vectors[:n_rare] = 0.2 * vectors[:n_rare] + [0, 0, 0, 0, 0, 8]
    df = spark.createDataFrame(
        pa.table({"id": range(n_rows), "embedding": from_matrix(vectors)})
    )
    result = with_map_position(materialise(df), 6, seed=0).toArrow().sort_by("id")
    coords = np.column_stack([result["map_x"], result["map_y"]])
    nearest = squared_distances(coords[:n_rare], coords).argsort()[:, 1:11]
    assert len(result) == n_rows and np.mean(nearest < n_rare) > 0.9


def test_handles_identical_embeddings_and_single_class_examples(spark, tmp_path):
    identical_points = [(n, 943, n % 3, 0, 0, 0, [0.1] * WIDTH) for n in range(40)]
    annotations = [(n, n, "glia", None, datasets.START_TIME) for n in range(4)]
    data_dir = datasets.write_tables(
        tmp_path,
        embedding_points=identical_points,
        point_labels=annotations,
        **datasets.make_model_tables(),
    )

    def collect_column(job, column):
        return [row[column] for row in job(spark, data_dir).collect()]

    assert collect_column(embeddings.embedding_components, "variance") == []
    assert collect_column(embeddings.embedding_outliers, "outlier_score") == [0] * 40
    assert collect_column(embeddings.embedding_clusters, "distance") == [0] * 40
    assert sorted(
        collect_column(embeddings.approx_similar_objects, "neighbour_no")
    ) == [1, 1, 1, 2, 2, 2]
    assert collect_column(learning.train_point_classifier, "label") == []
    assert (
        collect_column(learning.cross_validate_classifier, "pred_label") == [None] * 4
    )
    assert collect_column(learning.approx_label_transfer, "hand_label") == ["glia"] * 36


def test_handles_no_training_examples(spark, tmp_path):
    data_dir = datasets.write_tables(
        tmp_path,
        embedding_points=[(1, 943, 1, 0, 0, 0, [0.1] * WIDTH)],
        **datasets.make_model_tables(),
    )
    assert learning.nearest_class_mean(spark, data_dir).collect() == [(1, None, None)]
    assert learning.approx_label_transfer(spark, data_dir).isEmpty()
    assert learning.calibrate_posteriors(spark, data_dir).isEmpty()
