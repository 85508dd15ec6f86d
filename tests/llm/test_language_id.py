import numpy as np
import pytest

from perivox.llm import language_id
from perivox.llm.calibration import fit_temperature, softmax
from perivox.llm.corpus import bounded_sample, is_held_out, read_table
from perivox.llm.language_id import (
    fit_language_model,
    fit_ftrl,
    identify_languages,
)
from perivox.llm.queries import document_languages
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_edge_case_documents,
    collect_by_doc_id,
    documents,
    id_counts,
    prose,
    with_conflicting_columns,
)

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, prose(i, 80, LANGUAGES[i % 3]), LANGUAGES[i % 3]) for i in range(150)]
    rows += [
        (200, None, "north"),
        (201, "123", "digits"),
        (202, prose(0, 9), None),
        rows[0],
    ]
    return fit_language_model(with_conflicting_columns(documents(spark, rows)))


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [(i, prose(1000 + i, 3 + i % 20, LANGUAGES[i % 3])) for i in range(90)]
    predictions = collect_by_doc_id(identify_languages(documents(spark, rows), model))
    assert model.languages == ("east", "north", "south")
    assert all(predictions[i].lang_pred == LANGUAGES[i % 3] for i in range(90))


def test_prediction_uses_full_text(model):
    assert (
        model.predict(f"{prose(1, 300, 'south')} {prose(2, 30_000, 'east')}")[0]
        == "east"
    )


def test_handles_edge_case_rows(spark, model):
    rows = identify_languages(make_edge_case_documents(spark), model).collect()
    assert id_counts(rows) == id_counts(EDGE_CASE_ROWS)
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {1, 2, 3, 4, None}
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.33 < row.score <= 1
        for row in rows
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    assert fit_language_model(documents(spark, [])).predict("some words") == ("und", 0)


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    examples = [
        ((np.array([label, 2 + rng.integers(200)]), np.ones(2, np.float32)), label)
        for label in rng.integers(2, size=600)
    ]
    weights = fit_ftrl(examples, 202, 2, l1=1.0, l2=0.1)
    assert weights[0, 0] > 1 and weights[1, 1] > 1 and not weights[2:].any()
    assert fit_ftrl(examples, 202, 2, l1=0.0, l2=0.1)[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    classes = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(4 * logits, classes) == pytest.approx(4, rel=0.1)


def test_sample_is_bounded_per_stratum_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id % 2000 AS doc_id", "if(id < 7, 'rare', 'usual') lang"
    )
    samples = [bounded_sample(df.repartition(n), 20, "lang").collect() for n in (1, 5)]
    assert sorted(samples[0]) == sorted(samples[1])
    assert sorted(row.lang for row in samples[0]) == ["rare"] * 7 + ["usual"] * 20


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = read_table(spark, medium_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    mislabelled_df = docs.selectExpr(
        "doc_id", "text", "if(held_out, 'wrong', lang) AS lang"
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    ground_truth = collect_by_doc_id(docs)
    held_out = document_languages(spark, str(tmp_path)).filter("held_out").collect()
    accuracy = np.mean(
        [row.lang_pred == ground_truth[row.doc_id].lang for row in held_out]
    )
    assert accuracy >= 0.98 and "wrong" not in {row.lang_pred for row in held_out}
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    text = prose(0, 500, "south")
    unchunked = language_id._ngram_counts(text)
    monkeypatch.setattr(language_id, "CHARACTERS_AT_ONCE", 97)
    for actual, expected in zip(language_id._ngram_counts(text), unchunked):
        assert actual.dtype == expected.dtype and actual.tolist() == expected.tolist()
