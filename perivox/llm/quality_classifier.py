"""Score text quality with random-indexing word vectors and a small neural network.

Each word has a sparse random index vector derived from its hash. A word's embedding is the sum of
its neighbours' index vectors over the whole corpus (Sahlgren, "An Introduction to Random
Indexing", 2005). A document's word vectors are pooled and fed to a network with one hidden layer.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from perivox.functions.batched import map_batches
from perivox.llm.calibration import CALIBRATE_EVERY, fit_temperature, softmax
from perivox.llm.corpus import select_id_and_text, labelled_sample
from perivox.llm.hashing import word_hashes
from perivox.llm.tallies import aggregate_counts

# Runs of ASCII punctuation count as words and case is preserved, because both are quality signals.
WORD_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
# Words are hashed into 2**SLOT_BITS shared vectors, so model size is independent of the vocabulary.
SLOT_BITS = 16
DIMENSIONS = 64
INDEX_ENTRIES = 4
CONTEXT_WORDS = 2
N_FEATURES = 2 * DIMENSIONS + 3

HIDDEN_UNITS = 32
STEPS = 1500
BATCH_ROWS = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.003


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and one output logit per label."""

    centre: np.ndarray
    spread: np.ndarray
    # The weights and biases of the hidden layer, then those of the output layer.
    layers: list[np.ndarray]

    def activations(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = ((features - self.centre) / self.spread).clip(-5, 5)
        hidden = np.maximum(inputs @ self.layers[0] + self.layers[1], 0)
        return inputs, hidden, hidden @ self.layers[2] + self.layers[3]

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.activations(features)[-1]


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    network: Network
    temperature: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        logits = self.network.logits(_build_feature_matrix(texts, self.word_vectors))
        return softmax(logits / self.temperature)[:, 1]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 10_000
) -> QualityModel:
    """Train word vectors on all `docs` and the network on at most `sample_size` labelled documents.

    `labels` assigns a `label` of 1 (good) or 0 to some `doc_id` values. Null, unknown and
    conflicting labels are ignored, and duplicates count once. With no labels, all scores are 0.5.
    """
    word_vectors = learn_word_vectors(docs)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row.tobytes()
                for row in _build_feature_matrix(batch["text"], word_vectors)
            ]
            yield batch.drop_columns("text").append_column(
                "features", pa.array(rows, pa.binary())
            )

    sample = labelled_sample(docs, labels, sample_size)
    rows = sorted(
        map_batches(
            sample, featurise, "doc_id long, label int, features binary"
        ).collect()
    )
    features = np.frombuffer(b"".join(row.features for row in rows)).reshape(
        -1, N_FEATURES
    )
    targets = np.array([row.label for row in rows], np.int64)
    is_train = np.arange(1, len(rows) + 1) % CALIBRATE_EVERY > 0
    network = fit_network(features[is_train], targets[is_train])
    temperature = fit_temperature(
        network.logits(features[~is_train]), targets[~is_train]
    )
    return QualityModel(word_vectors, network, temperature)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the predicted probability that its label is 1.

    Texts are never truncated. Null, empty and blank texts are all scored as texts with no words.
    Rows with a null or duplicate id are scored normally.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    return map_batches(select_id_and_text(docs), score, "doc_id long, score double")


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Return a unit vector per hash slot, or a zero vector if its words never have a neighbour."""

    def update_counts(counters: np.ndarray, text: str) -> None:
        hashes = word_hashes(WORD_PATTERN.findall(text.encode()))
        row_offsets = _hashes_to_slots(hashes)[:, None] * DIMENSIONS
        entries = (
            hashes.view(np.int8).reshape(-1, 8)[:, :INDEX_ENTRIES].astype(np.int32)
        )
        dims = entries & (DIMENSIONS - 1)
        signs = entries >> 7 | 1
        for lag in range(1, CONTEXT_WORDS + 1):
            np.add.at(
                counters,
                (row_offsets[lag:] + dims[:-lag]).ravel(),
                signs[:-lag].ravel(),
            )
            np.add.at(
                counters, (row_offsets[:-lag] + dims[lag:]).ravel(), signs[lag:].ravel()
            )

    sums = aggregate_counts(
        select_id_and_text(docs), DIMENSIONS << SLOT_BITS, update_counts
    )
    sums = sums.reshape(-1, DIMENSIONS).astype(np.float32)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)


def word_slots(text: str) -> np.ndarray:
    """Return each word's row index in the word vector table."""
    return _hashes_to_slots(word_hashes(WORD_PATTERN.findall(text.encode())))


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train the network by minimising the L2-regularised log loss with Adam."""
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    layers = [
        rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros((HIDDEN_UNITS, 2)),
        np.zeros(2),
    ]
    if len(labels) == 0:
        return Network(np.zeros(n_features), np.ones(n_features), layers)
    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-6, layers)
    moments = [np.zeros((2, *layer.shape)) for layer in layers]
    for step in range(1, STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
        inputs, hidden, logits = network.activations(features[batch_indices])
        output_grad = (softmax(logits) - np.eye(2)[labels[batch_indices]]) / BATCH_ROWS
        hidden_grad = output_grad @ layers[2].T * (hidden > 0)
        gradients = [
            inputs.T @ hidden_grad + WEIGHT_DECAY * layers[0],
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad + WEIGHT_DECAY * layers[2],
            output_grad.sum(axis=0),
        ]
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for layer, gradient, (first_moment, second_moment) in zip(
            layers, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.intp)


def _build_feature_matrix(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    features = np.zeros((len(texts), N_FEATURES))
    for row, text in zip(features, texts):
        slots = word_slots(text.as_py())
        if len(slots):
            row[:] = _pool_word_vectors(slots, word_vectors)
    return features


def _pool_word_vectors(slots: np.ndarray, word_vectors: np.ndarray) -> np.ndarray:
    """Return the word vector mean and standard deviation, log word count and lexical diversity."""
    unique_slots, counts = np.unique(slots, return_counts=True)
    vectors = word_vectors.take(unique_slots, axis=0)
    weights = counts.astype(np.float32) / len(slots)
    mean = weights @ vectors
    std = np.sqrt(np.maximum(weights @ vectors**2 - mean**2, 0))
    lexical_stats = [
        np.log(len(slots)),
        len(unique_slots) / len(slots),
        (counts == 1).mean(),
    ]
    return np.concatenate([mean, std, lexical_stats])
