"""Deduplicate passages across the corpus by hashing the text units they consist of.

Units are normalised and hashed, and the digests are grouped across all documents. The first
occurrence of a unit, in the document with the smallest id, is kept and all others are removed.

A unit is a paragraph, a line or a phrase. Phrases detect passages that start or end mid-line. A
line of up to 12 words is a single phrase. A longer line is covered by 12-word phrases: the first,
the last, and the one with the minimum digest in each window of 12 consecutive phrases (Schleimer
et al., "Winnowing", 2003). A duplicate line is therefore still matched in full, and any other
duplicate passage is matched except for at most 11 words at each end.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr

from perivox.functions.batched import map_batches
from perivox.llm.corpus import select_id_and_text
from perivox.llm.hashing import ngram_hashes, word_hashes
from perivox.operators.skew import salted_join
from perivox.scratch import materialise
from perivox.settings import task_rows

Unit = Literal["paragraph", "line", "phrase"]

PHRASE_WORDS = 12
SEPARATORS = {"paragraph": rb"\n\s*\n", "line": rb"\n", "phrase": rb"\n"}
WORD_PATTERN = re.compile(r"\S+", re.ASCII)
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class Units(NamedTuple):
    """The units of one text, in order: digests and start and end (exclusive) word indices."""

    digests: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, unit: Unit = "phrase", min_words: int = 28
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `removed` spans and `n_removed_chars`.

    A contiguous run of duplicate units is removed if it covers at least `min_words` words. The
    defaults detect every duplicate passage of 50 words or more and leave short expressions intact.
    Comparison ignores case and spacing. Each span is a [`start`, `end`) range of zero-based code
    point offsets into the original text, and includes trailing whitespace.

    Texts are never truncated, and duplicates within a text are also removed. Null and empty texts
    are returned unchanged. Rows with the same id are not deduplicated against each other. A row
    with a null id is deduplicated only against itself.
    """
    if unit not in SEPARATORS:
        raise ValueError(f"unit must be one of {', '.join(SEPARATORS)}")

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [
                np.unique(split_into_units(text.as_py(), unit).digests)
                for text in batch["text"]
            ]
            digests = pa.array(digests, pa.list_(pa.int64()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "digests": digests})

    def deduplicate_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch["text"].to_pylist(), []
            for i, (text, seen_digests) in enumerate(zip(texts, batch["taken"])):
                spans = _find_repeated_spans(
                    text or "", unit, seen_digests.values.to_numpy(), min_words
                )
                texts[i] = _remove_spans(text, spans) if spans else text
                removed.append(spans)
            texts = pa.array(texts, pa.string())
            removed = pa.array(removed, SPANS_TYPE)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": texts, "removed": removed}
            )

    docs_with_id = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    doc_digests = materialise(
        map_batches(docs_with_id, compute_digests, "doc_id long, digests array<long>")
    )
    occurrences = doc_digests.select("doc_id", explode("digests").alias("digest"))
    owners = occurrences.groupBy("digest").agg(
        expr("min(doc_id) owner"), expr("max(doc_id) last")
    )
    # Both sides of both joins grow with the corpus, so neither is ever broadcast.
    join = partial(salted_join, rows_per_copy=task_rows(docs.sparkSession))
    duplicate_digests = (
        join(
            occurrences, owners.filter("owner < last").drop("last"), ["digest"], "inner"
        )
        .filter("doc_id > owner")
        .groupBy("doc_id")
        .agg(collect_set("digest").alias("taken"))
    )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    joined = join(texts, materialise(duplicate_digests), ["doc_id"], "left")
    joined = joined.withColumn("taken", expr("ifnull(taken, array())"))
    schema = "doc_id long, text string, removed array<struct<start: long, end: long>>"
    return map_batches(joined, deduplicate_texts, schema).selectExpr(
        "*",
        "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed_chars",
    )


def split_into_units(text: str, unit: Unit) -> Units:
    segments = re.split(SEPARATORS[unit], text.lower().encode())
    segments = [words for segment in segments if (words := segment.split())]
    sizes = np.array([len(words) for words in segments], np.int64)
    ends = np.cumsum(sizes)
    is_unsplit = (sizes <= PHRASE_WORDS) | (unit != "phrase")
    digests = word_hashes(
        [b" ".join(words) for words, unsplit in zip(segments, is_unsplit) if unsplit]
    )
    unsplit_units = Units(
        digests.view(np.int64), (ends - sizes)[is_unsplit], ends[is_unsplit]
    )
    if is_unsplit.all():
        return unsplit_units
    hashes = word_hashes(list(chain.from_iterable(segments)))
    phrases = _split_into_phrases(
        hashes, (ends - sizes)[~is_unsplit], ends[~is_unsplit]
    )
    all_units = np.concatenate([unsplit_units, phrases], axis=1)
    return Units(*all_units[:, np.argsort(all_units[1])])


def _split_into_phrases(
    hashes: np.ndarray, line_starts: np.ndarray, line_ends: np.ndarray
) -> Units:
    """Select phrases covering the given lines by winnowing. Lines must exceed `PHRASE_WORDS`."""
    digests = ngram_hashes(hashes, PHRASE_WORDS).view(np.int64)
    is_selected = np.zeros(len(digests), bool)
    is_selected[line_starts] = is_selected[line_ends - PHRASE_WORDS] = True
    # Only consider windows of phrases that lie entirely within one line.
    window_counts = np.maximum(line_ends - line_starts - 2 * (PHRASE_WORDS - 1), 0)
    if window_counts.any():
        window_starts = np.repeat(
            line_starts + window_counts - np.cumsum(window_counts), window_counts
        )
        window_starts += np.arange(len(window_starts))
        min_offsets = sliding_window_view(digests, PHRASE_WORDS)[window_starts].argmin(
            axis=1
        )
        is_selected[window_starts + min_offsets] = True
    starts = np.flatnonzero(is_selected)
    return Units(digests[starts], starts, starts + PHRASE_WORDS)


def _find_repeated_spans(
    text: str, unit: Unit, seen_digests: np.ndarray, min_words: int
) -> list[tuple[int, int]]:
    """Return the spans to remove, given the `seen_digests` that occur in earlier documents."""
    units = split_into_units(text, unit)
    digests, first_indices = np.unique(units.digests, return_index=True)
    is_duplicate = np.ones(len(units.digests), bool)
    is_duplicate[first_indices] = np.isin(digests, seen_digests, assume_unique=True)
    if not is_duplicate.any():
        return []
    starts = units.firsts[is_duplicate]
    ends = units.ends[is_duplicate]
    gaps = starts[1:] > ends[:-1]
    runs = zip(starts[np.append(True, gaps)], ends[np.append(gaps, True)])
    runs = [(start, end) for start, end in runs if end - start >= min_words]
    if not runs:
        return []
    offsets = [word.start() for word in WORD_PATTERN.finditer(text)] + [len(text)]
    return [(offsets[start], offsets[end]) for start, end in runs]


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    bounds = [0, *chain.from_iterable(spans), len(text)]
    return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
