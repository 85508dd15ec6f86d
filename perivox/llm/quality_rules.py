"""Filter low-quality texts with interpretable rules: two fixed rules, then a learned decision list.

Statistics and rules are evaluated per row with built-in Spark expressions, so there is no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, regexp_extract_all, split, struct

from perivox.llm.corpus import (
    select_id_and_text,
    labelled_sample,
    prevent_inlining,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from perivox.llm.decision_list import Rule, first_matching_rule, learn_rules

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BASE_FAILED_SQL = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Pack each word trigram into a long, with its hash in the high 32 bits and position in the low 32.
_TRIGRAM_HASHES_SQL = """sort_array(transform(
    slice(words, 1, greatest(size(words) - 2, 0)),
    (word, at) -> shiftleft(xxhash64(word, words[at + 1], words[at + 2]), 32) + at))"""
# Expand trigrams that share a hash back into text and sort them so that duplicates are adjacent.
_WINDOWS_SQL = """sort_array(transform(
    transform(
        filter(hashed, (it, at) ->
            it >> 32 = get(hashed, at - 1) >> 32 OR it >> 32 = get(hashed, at + 1) >> 32),
        it -> int(it & 2147483647)),
    at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS words, at AS at)))"""

COUNTS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "length(text) - length(regexp_replace(text, '[#*$%&|<>]+', ''))",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": """size(array_distinct(flatten(transform(
        filter(windows, (it, at) ->
            it.words = get(windows, at - 1).words OR it.words = get(windows, at + 1).words),
        it -> array(it.at, it.at + 1, it.at + 2)))))""",
    "n_distinct_words": "size(array_distinct(words))",
    "n_capitals": r"length(text) - length(regexp_replace(text, r'\p{Lu}+', ''))",
    "n_punctuation": r"length(text) - length(regexp_replace(text, r'\p{Punct}+', ''))",
}

# Features available to learned rules, each defined as a (numerator, denominator) pair of counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_size: int = 10_000
) -> list[Rule]:
    """Learn rules to reject the low-quality texts that pass the fixed rules.

    Rules are fitted on the statistics of at most `sample_size` documents whose `doc_id` has a
    `label` of 1 (good) or 0 in `labels`. Null, unknown and conflicting labels are ignored, and
    duplicates count once. No rules are returned unless both classes are present.
    """
    sample_stats = _with_statistics(labelled_sample(docs, labels, sample_size))
    rows = sorted(
        sample_stats.filter("NOT base_failed")
        .select("doc_id", "label", *RATIOS)
        .collect()
    )
    statistics = {name: np.array([row[name] for row in rows]) for name in RATIOS}
    return learn_rules(statistics, np.array([row.label == 0 for row in rows], bool))


def evaluate_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's `doc_id`, `COUNTS` and `RATIOS` columns, `base_failed`, `rule` and `kept`.

    `rule` is the text of the first learned rule that rejects the row, if any. `kept` is true if no
    learned or fixed rule rejects it. Texts are never truncated. A null text is treated as empty:
    its statistics are 0 and it fails. Rows with a null or duplicate id are evaluated normally.
    """
    return _apply_rules(select_id_and_text(docs), rules)


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the original rows that `evaluate_quality_rules` marks as `kept`."""
    return restore_columns(
        _apply_rules(stash_columns(docs, text=text_or_empty()), rules).filter("kept"),
        docs,
    )


def _apply_rules(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    evaluated = _with_statistics(texts).withColumn("rule", first_matching_rule(rules))
    return evaluated.selectExpr("*", "NOT base_failed AND rule IS NULL AS kept")


def _with_statistics(texts: DataFrame) -> DataFrame:
    """Replace the `text` column, which must be non-null, with its statistics and `base_failed`."""
    passthrough_cols = [name for name in texts.columns if name != "text"]
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = [F.expr(expr).cast("long").alias(name) for name, expr in COUNTS.items()]
    ratios = [
        f"{num} / greatest({denom}, 1) AS {name}"
        for name, (num, denom) in RATIOS.items()
    ]
    return (
        texts.withColumn("lines", prevent_inlining(lines))
        .withColumn(
            "words", prevent_inlining(regexp_extract_all("text", lit(WORD_PATTERN), 0))
        )
        .withColumn("hashed", prevent_inlining(F.expr(_TRIGRAM_HASHES_SQL)))
        .withColumn("windows", prevent_inlining(F.expr(_WINDOWS_SQL)))
        .select(*passthrough_cols, inline(array(struct(*counts))))
        .selectExpr("*", *ratios, f"{BASE_FAILED_SQL} AS base_failed")
    )
