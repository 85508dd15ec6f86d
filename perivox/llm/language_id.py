"""Language identification using logistic regression on TF-IDF weighted character n-grams.

Document frequencies are computed over all training texts. The weights are fitted on a bounded
sample with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013),
whose elastic-net penalty leaves most of them at exactly zero.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from perivox.functions.batched import map_batches
from perivox.llm.calibration import CALIBRATE_EVERY, fit_temperature, softmax
from perivox.llm.corpus import bounded_sample, select_id_and_text
from perivox.llm.hashing import GOLDEN_RATIO_64, ngram_hashes
from perivox.llm.tallies import aggregate_counts

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
FEATURE_BITS = 18
# Longer texts are processed in chunks to bound the size of temporary arrays.
CHARACTERS_AT_ONCE = 1 << 18
# Long texts alone are too easy to classify, so augment each with excerpts of these word counts.
EXCERPT_WORDS = (1, 2, 4, 12)
EPOCHS = 2
LEARNING_RATE = 2.0

# A sparse vector, stored as (feature indices, values).
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    # Maps each feature to its row in `weights`. Features pruned by L1 share the all-zero row 0.
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, vector: SparseVector) -> np.ndarray:
        features, values = vector
        return (values @ self.weights.take(self.rows[features], axis=0)).astype(
            np.float64
        )

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probs = softmax(self.logits(_tf_idf(text, self.idf)) / self.temperature)
        return self.languages[probs.argmax()], float(probs.max())


def fit_language_model(
    docs: DataFrame, per_language: int = 600, l1: float = 0.02, l2: float = 0.01
) -> LanguageModel:
    """Train on `text` and `lang`, fitting weights on at most `per_language` texts per language.

    Rows with a null language or no letters are ignored. A duplicate `doc_id` is sampled at most
    once, and null ids are never sampled. With no training data, the model has no languages.
    """
    valid_docs = docs.selectExpr(
        "doc_id", "string(text) AS text", "string(lang) AS lang"
    ).filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
    idf = _compute_idf(valid_docs)
    sample = _sample_vectors(bounded_sample(valid_docs, per_language, by="lang"), idf)
    languages = tuple(sorted(sample))
    training, calibration = [], []
    for label, language in enumerate(languages):
        for position, vectors in enumerate(sample[language], start=1):
            split = training if position % CALIBRATE_EVERY else calibration
            split += [(vector, label) for vector in vectors]

    weights = fit_ftrl(training, len(idf), len(languages), l1, l2)
    is_nonzero = weights.any(axis=1)
    rows = (np.cumsum(is_nonzero) * is_nonzero).astype(np.int32)
    model = LanguageModel(
        languages, idf, rows, np.pad(weights[is_nonzero], ((1, 0), (0, 0)))
    )
    logits = np.array([model.logits(vector) for vector, _ in calibration])
    labels = np.array([label for _, label in calibration])
    return replace(model, temperature=fit_temperature(logits, labels))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, predicted language (`lang_pred`) and probability (`score`).

    Texts are never truncated. A text that is null or has no letters returns `und` and 0, as does
    every text if the model has no languages. Ties are broken alphabetically by language. Rows
    with a null or duplicate id are processed normally.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = [model.predict(text.as_py()) for text in batch["text"]]
            languages = pa.array([language for language, _ in predictions], pa.string())
            scores = pa.array([score for _, score in predictions], pa.float64())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    return map_batches(
        select_id_and_text(docs), predict, "doc_id long, lang_pred string, score double"
    )


def fit_ftrl(
    examples: Sequence[tuple[SparseVector, int]],
    n_features: int,
    n_classes: int,
    l1: float,
    l2: float,
) -> np.ndarray:
    """Fit softmax weights per feature and class. Each step updates only the example's features."""
    linear_accum = np.zeros((n_features, n_classes), np.float32)
    gradient_norm = np.zeros_like(linear_accum)

    def compute_weights(linear: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (linear.clip(-l1, l1) - linear) / ((0.1 + norms) / LEARNING_RATE + l2)

    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for idx in rng.permutation(len(examples)):
            (features, values), label = examples[idx]
            linear, norms = linear_accum.take(features, axis=0), gradient_norm.take(
                features, axis=0
            )
            weights = compute_weights(linear, norms)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            new_norms = np.sqrt(norms**2 + gradient**2)
            linear_accum[features] = (
                linear + gradient - (new_norms - norms) / LEARNING_RATE * weights
            )
            gradient_norm[features] = new_norms
    return compute_weights(linear_accum, gradient_norm)


def _ngram_counts(text: str) -> SparseVector:
    normalised = f" {' '.join(text.lower().split())} "
    if len(normalised) <= CHARACTERS_AT_ONCE:
        return np.unique(_ngram_features(normalised, 0), return_counts=True)
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for start in range(0, len(normalised), CHARACTERS_AT_ONCE):
        counts += np.bincount(_ngram_features(normalised, start), minlength=len(counts))
    return np.flatnonzero(counts).astype(np.int32), counts[counts > 0]


def _ngram_features(text: str, first: int) -> np.ndarray:
    """Return the feature index of each n-gram starting in `[first, first + CHARACTERS_AT_ONCE)`."""
    chunk = text[first : first + CHARACTERS_AT_ONCE + max(NGRAM_LENGTHS)]
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashes = np.concatenate(
        [ngram_hashes(code_points, n)[:CHARACTERS_AT_ONCE] for n in NGRAM_LENGTHS]
    )
    return (hashes * GOLDEN_RATIO_64 >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _tf_idf(text: str, idf: np.ndarray) -> SparseVector:
    features, counts = _ngram_counts(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.linalg.norm(values)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def update_counts(counters: np.ndarray, text: str) -> None:
        counters[_ngram_counts(text)[0]] += 1
        counters[-1] += 1

    counters = aggregate_counts(texts, (1 << FEATURE_BITS) + 1, update_counts)
    return 1 + np.log((1 + counters[-1]) / (1 + counters[:-1])).astype(np.float32)


def _sample_vectors(
    sample: DataFrame, idf: np.ndarray
) -> dict[str, list[list[SparseVector]]]:
    """Collect TF-IDF vectors for each text and its excerpts, grouped by language, in id order."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (_with_excerpts(text.as_py()) for text in batch["text"])
            vectors = [[_tf_idf(part, idf) for part in parts] for parts in texts]
            result = batch.drop_columns("text")
            for field_idx, name in enumerate(["features", "values"]):
                serialised = [
                    [vector[field_idx].tobytes() for vector in row] for row in vectors
                ]
                result = result.append_column(
                    name, pa.array(serialised, pa.list_(pa.binary()))
                )
            yield result

    schema = "doc_id long, lang string, features array<binary>, values array<binary>"
    texts = sample.selectExpr("bigint(doc_id) AS doc_id", "lang", "text")
    by_language: dict[str, list[list[SparseVector]]] = {}
    for _, language, features, values in sorted(
        map_batches(texts, vectorise, schema).collect()
    ):
        features = [np.frombuffer(buffer, np.int32) for buffer in features]
        values = [np.frombuffer(buffer, np.float32) for buffer in values]
        by_language.setdefault(language, []).append(list(zip(features, values)))
    return by_language


def _with_excerpts(text: str) -> Iterator[str]:
    yield text
    words = text.split()
    rng = np.random.default_rng(len(text))
    for length in EXCERPT_WORDS:
        if length < len(words):
            start = rng.integers(len(words) - length + 1)
            yield " ".join(words[start : start + length])
