import numpy as np
import pytest

from perivox.llm.corpus import read_table
from perivox.llm.decision_list import (
    Condition,
    first_matching_rule,
    learn_rules,
    rule_text,
)
from perivox.llm.quality_classifier import (
    fit_quality_model,
    learn_word_vectors,
    score_quality,
    word_slots,
)
from perivox.llm.quality_rules import (
    fit_quality_rules,
    evaluate_quality_rules,
    drop_low_quality,
)
from perivox.llm.queries import quality_scores, quality_verdicts
from perivox.sources.small_tables import create_local_df
from tests.compare import assert_results_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    collect_by_doc_id,
    documents,
    id_counts,
    make_labelled_corpus,
    prose,
    uses_python_workers,
    run_reference_query,
    with_conflicting_columns,
)

BASE_FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# A null label, a null ID, an unknown document, a conflicting label and a duplicate label.
EDGE_CASE_LABELS = [(1, None), (None, 0), (10**9, 0), (2, 0), (3, 1)]


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


def test_words_with_same_context_have_similar_vectors(spark):
    texts = [f"the {pet} sleeps" for pet in ("cat", "dog")] + ["buy stocks now"]
    vectors = learn_word_vectors(documents(spark, enumerate(texts)))
    cat, dog, stocks, unseen = vectors[word_slots("cat dog stocks unseen")]
    assert (
        cat @ dog == pytest.approx(1) and abs(cat @ stocks) < 0.5 and not unseen.any()
    )


def test_classifies_unlabelled_texts_and_handles_edge_case_rows(spark):
    docs, labels = make_labelled_corpus(spark, 400)
    labels = labels.union(make_labels_df(spark, EDGE_CASE_LABELS))
    model = fit_quality_model(with_conflicting_columns(docs), labels)
    scores = score_quality(docs.filter("doc_id >= 200"), model).collect()
    assert all((score > 0.5) == (doc_id % 4 > 0) for doc_id, score in scores)

    rows = score_quality(make_edge_case_documents(spark), model).collect()
    assert id_counts(rows) == id_counts(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({round(row.score, 9) for row in rows if row.doc_id in (1, 2, 3)}) == 1
    assert score_quality(documents(spark, []), model).isEmpty()


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert {
        row.score
        for row in score_quality(make_edge_case_documents(spark), model).collect()
    } == {0.5}


def test_held_out_scores_agree_with_labels(spark, medium_dir):
    labels = read_table(spark, medium_dir, "labels")
    rows = (
        quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.95
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.04


def test_base_features_match_hand_computed_values(spark):
    cases = {
        "a b c d a b c": (7, 7, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        "a a a": (3, 3, 0, 0, 0),
        "<é😀> #1\n\n \n \nx\nx\nx \nx": (6, 10, 3, 2, 4),
        "no break\x0bhere": (2, 12, 0, 0, 0),
    }
    verdicts = collect_by_doc_id(
        evaluate_quality_rules(documents(spark, enumerate(cases)), [])
    )
    assert [
        tuple(verdicts[i][name] for name in BASE_FEATURES) for i in range(5)
    ] == list(cases.values())


def test_base_rules_at_boundary_values(spark):
    def make_repetitive_text(n_repeated, n_unique):
        return f"{prose(1, n_repeated)} {prose(2, n_unique)} {prose(1, n_repeated)}"

    texts = [
        prose(0, 49),
        prose(0, 50),
        make_repetitive_text(15, 30),
        make_repetitive_text(15, 29),
    ]
    verdicts = collect_by_doc_id(
        evaluate_quality_rules(documents(spark, enumerate(texts)), [])
    )
    assert [verdicts[i].kept for i in range(4)] == [False, True, True, False]


def test_sequential_covering_learns_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 4000))))
    ground_truth = (features["a"] > 0.8) | (
        (features["b"] > 0.6) & (features["c"] <= 0.3)
    )
    rules = learn_rules(features, ground_truth ^ (rng.random(4000) < 0.03))
    covered = [
        np.all([condition.holds(features) for condition in rule], axis=0)
        for rule in rules
    ]
    assert np.mean(np.any(covered, axis=0) == ground_truth) > 0.99 and len(rules) <= 6
    assert any(
        {"b", "c"} <= {condition.statistic for condition in rule} for rule in rules
    )
    assert learn_rules(features, rng.random(4000) < 0.1) == []


def test_reports_first_matching_rule(spark):
    rules = [
        (Condition("a", True, 1.5), Condition("b", False, 0.0)),
        (Condition("a", True, 0.5),),
    ]
    df = create_local_df(spark, [(2, 0), (2, 1), (0, 0)], "a int, b int").select(
        first_matching_rule(rules)
    )
    assert [row[0] for row in df.collect()] == ["a > 1.5 AND b <= 0.0", "a > 0.5", None]


def test_learned_rules_drop_unlabelled_low_quality_docs_without_python_workers(spark):
    docs, labels = make_labelled_corpus(spark, 400)
    docs = with_conflicting_columns(docs)
    rules = fit_quality_rules(
        docs, labels.union(make_labels_df(spark, EDGE_CASE_LABELS))
    )
    verdicts_df = evaluate_quality_rules(docs, rules)
    filtered_df = drop_low_quality(docs, rules)
    assert {row.rule for row in verdicts_df.collect()} == {None, *map(rule_text, rules)}
    assert_results_equal(filtered_df, docs.filter("doc_id % 4 > 0"))
    assert not uses_python_workers(verdicts_df) and not uses_python_workers(filtered_df)


def test_rules_handle_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    empty_df = documents(spark, [])
    assert fit_quality_rules(docs, make_labels_df(spark, EDGE_CASE_LABELS)) == []
    assert fit_quality_rules(empty_df, make_labels_df(spark, [])) == []
    rows = evaluate_quality_rules(docs, []).collect()
    assert id_counts(rows) == id_counts(EDGE_CASE_ROWS)
    assert all(
        row[name] == 0
        for row in rows
        if row.doc_id in (1, 2, 3)
        for name in BASE_FEATURES
    )
    retained_counts = id_counts(drop_low_quality(docs, []).select("doc_id").collect())
    assert retained_counts == {-(2**63): 1, 7: 1, 9: 2, None: 1, 2**63 - 1: 1}
    assert evaluate_quality_rules(empty_df, []).isEmpty()


def test_verdicts_match_reference_sql_and_labels(spark, medium_dir):
    verdicts = quality_verdicts(spark, medium_dir).toArrow()
    assert_results_equal(
        verdicts,
        run_reference_query("base_statistics", medium_dir),
        ignoring=["kept", "rule"],
    )
    labels = collect_by_doc_id(read_table(spark, medium_dir, "labels"))
    passed = [row for row in verdicts.to_pylist() if not row["base_failed"]]
    labelled = [row for row in passed if row["doc_id"] in labels]
    is_correct = [row["kept"] == labels[row["doc_id"]].quality for row in labelled]
    assert np.mean(is_correct) >= 0.99
