import random

from perivox.llm.corpus import read_table
from perivox.llm.queries import texts_without_repeats
from perivox.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    collect_by_doc_id,
    documents,
    id_counts,
    prose,
)


def test_line_deduplication_matches_brute_force(spark, each_layout):
    rng = random.Random(0)
    lines = [prose(i, 1 + i % 30) for i in range(60)]
    rows = [
        (i, "".join(f"{line}\n" for line in rng.choices(lines, k=6))) for i in range(30)
    ]
    seen, expected = set(), {}
    for doc_id, text in rows:
        expected[doc_id] = ""
        for line in text.splitlines(keepends=True):
            expected[doc_id] += "" if line in seen else line
            seen.add(line)
    for unit in ("line", "phrase"):
        cleaned = collect_by_doc_id(
            remove_repeated_passages(documents(spark, rows[::-1]), unit, min_words=1)
        )
        assert {doc_id: row.text for doc_id, row in cleaned.items()} == expected


def test_paragraphs_are_normalised_and_spans_use_code_point_offsets(spark):
    rows = [
        (1, "Été is\nhere\n\nfirst"),
        (2, "😀 new\n \nété  IS here\n\nlast"),
        (3, "here"),
    ]
    cleaned = collect_by_doc_id(
        remove_repeated_passages(documents(spark, rows), "paragraph", min_words=1)
    )
    assert cleaned[2][1:] == ("😀 new\n \nlast", [(8, 22)], 14)
    assert cleaned[1].removed == cleaned[3].removed == []


def test_removes_inline_duplicate_passages_and_keeps_short_phrases(spark):
    rows = []
    for case in range(60):
        passage = prose(case, 50).replace(" ", "\n", case % 3)
        short_phrase = prose(100 + case, 27)
        for doc_id in (2 * case, 2 * case + 1):
            filler = [
                f"w{doc_id} {prose(1000 * part + doc_id, 30)} e{doc_id}"
                for part in (1, 2, 3)
            ]
            rows.append(
                (
                    doc_id,
                    f"{filler[0]} {passage} {filler[1]} {short_phrase} {filler[2]}",
                    passage,
                )
            )
    cleaned = collect_by_doc_id(
        remove_repeated_passages(documents(spark, [row[:2] for row in rows]))
    )
    assert all(cleaned[doc_id].text == text for doc_id, text, _ in rows[::2])
    for doc_id, text, passage in rows[1::2]:
        ((start, end),) = cleaned[doc_id].removed
        assert text[start:end].strip() in passage and len(text[start:end].split()) >= 28
        assert cleaned[doc_id].text == text[:start] + text[end:]


def test_removes_duplicate_passage_at_end_of_same_long_document(spark):
    unique_text = f"{prose(0, 60)}\n{prose(1, 50_000)}\n"
    docs = documents(spark, [(1, unique_text + prose(0, 60))])
    assert remove_repeated_passages(docs).first().text == unique_text


def test_edge_case_rows_are_unchanged(spark):
    rows = remove_repeated_passages(make_edge_case_documents(spark)).collect()
    assert id_counts(rows) == id_counts(EDGE_CASE_ROWS)
    assert {row[:2] for row in rows} == set(EDGE_CASE_ROWS)
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_detects_all_long_duplicate_passages_without_false_positives(spark, medium_dir):
    cleaned = collect_by_doc_id(texts_without_repeats(spark, medium_dir))
    seen = set()
    for doc in sorted(read_table(spark, medium_dir, "documents").collect()):
        words = doc.text.lower().split()
        duplicate_lengths = set()
        for length in (50, 5):
            for pos in range(len(words) - length + 1):
                ngram_hash = hash(tuple(words[pos : pos + length]))
                duplicate_lengths |= {length} if ngram_hash in seen else set()
                seen.add(ngram_hash)
        assert (
            (50 in duplicate_lengths)
            <= bool(cleaned[doc.doc_id].removed)
            <= (5 in duplicate_lengths)
        )
