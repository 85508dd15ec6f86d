"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit, xxhash64

from perivox.llm.corpus import read_table
from perivox.llm.decontamination import (
    SearchConfig,
    flag_contamination,
    drop_contaminated,
)
from perivox.llm.queries import benchmark_leaks
from perivox.llm.simhash import hamming_join, window_fingerprints
from perivox.sources.small_tables import create_local_df
from tests.compare import assert_results_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    collect_by_doc_id,
    documents,
    replace_words,
    id_counts,
    prose,
    uses_python_workers,
)

UINT64_MASK = 2**64 - 1


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def test_window_fingerprints_match_reference_simhash(spark):
    sizes = (1, 3, 9, 13, 55)
    words = [
        word if pos % 5 else "the" for pos, word in enumerate(prose(0, 70).split())
    ]
    words_df = create_local_df(spark, [[words]], "words array<string>")
    features = [words[pos : pos + 1 + (pos % 5 == 0)] for pos in range(70)]
    hashes = words_df.select(*[xxhash64(lit(feature)) for feature in features]).first()

    def simhash(window):
        bit_counts = [sum(value >> bit & 1 for value in window) for bit in range(64)]
        return sum(
            1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(window)
        )

    fingerprints_df = window_fingerprints(words_df, sizes, stride=3)
    assert not uses_python_workers(fingerprints_df)
    assert {
        (pos, size): value & UINT64_MASK
        for pos, size, value in fingerprints_df.collect()
    } == {
        (pos, size): simhash(hashes[pos : pos + size])
        for size in sizes
        for pos in range(0, 71 - size, 3)
    }


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, radius):
    rng = random.Random(radius)
    targets = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 11)) for i in range(900)
    ]
    probes = [targets[i % 20] ^ mask for i, mask in enumerate(flip_masks)]

    def make_fingerprints_df(id_col, values):
        rows = [(i, 9, value - (value >> 63 << 64)) for i, value in enumerate(values)]
        return create_local_df(spark, rows, f"{id_col} int, size int, fingerprint long")

    pairs = hamming_join(
        make_fingerprints_df("probe", probes),
        make_fingerprints_df("item", targets),
        radius,
    )
    assert set(pairs.select("probe", "item").collect()) == {
        (i, j)
        for i, probe in enumerate(probes)
        for j, value in enumerate(targets)
        if (probe ^ value).bit_count() <= radius
    }


@pytest.mark.parametrize("shortest", [5, 12])
def test_detects_items_of_any_length_at_any_offset(spark, shortest):
    lengths = [*range(shortest, 62), 300]
    items = [(n, f"{prose(n, n - 2)} of it") for n in lengths]
    rows = [
        (
            10 * n + offset,
            f"{prose(5000 + n, offset)} {text} {prose(6000 + n, n % 2 * 20)}",
        )
        for n, text in items
        for offset in range(5)
    ]
    docs = documents(spark, rows)
    benchmark = make_benchmark_df(spark, items)
    actual = collect_by_doc_id(
        flag_contamination(docs, benchmark, SearchConfig(radius=0))
    )
    assert all(actual[i].leaks == [(i // 10, 1.0, i % 10)] for i, _ in rows)


def test_edited_copy_detection_matches_brute_force(spark):
    def shingles(text):
        words = text.split()
        return {tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)}

    rng = random.Random(0)
    items = [(n, prose(n, n)) for n in range(16, 130)]
    rows, expected = [], {}
    for n, item in items:
        for doc_id in range(10 * n, 10 * n + 10):
            edited = replace_words(
                item, rng.sample(range(n), rng.randint(1, 1 + n // 25))
            )
            rows.append(
                (doc_id, f"{prose(5000 + n, doc_id % 7)} {edited} {prose(6000 + n, 9)}")
            )
            containment = len(shingles(edited) & shingles(item)) / len(shingles(item))
            if containment >= 0.8:
                expected[doc_id] = pytest.approx(containment)
    actual = flag_contamination(documents(spark, rows), make_benchmark_df(spark, items))
    actual = dict(
        actual.filter("contaminated").select("doc_id", "similarity").collect()
    )
    assert len(actual) == len(expected) and actual == expected
    assert len(rows) / 2 < len(expected) < len(rows)


def test_candidates_are_verified_on_weighted_shingles(spark, each_layout):
    item, template = prose(1, 120), prose(2, 100)
    items = [
        (0, item),
        *[(10 + i, f"{template} {prose(10 + i, 12)}") for i in range(8)],
    ]
    words = item.split()
    texts = [
        ",\n".join(words).upper(),
        replace_words(item, [60]),
        " ".join(words[10:]),
        " ".join(words[:70]),
        " ".join(words[i ^ 1] for i in range(120)),
        f"{template} {prose(99, 12)}",
    ]
    # Limit the index rows per pass to force multiple passes.
    config = SearchConfig(index_rows=15_000)
    docs = documents(spark, enumerate(texts))
    actual = collect_by_doc_id(
        flag_contamination(docs, make_benchmark_df(spark, items), config)
    )
    expected = [1, 111 / 116, 106 / 116, 0, 0, 0]
    assert [actual[i].similarity for i in range(6)] == pytest.approx(expected)
    assert [actual[i].contaminated for i in range(6)] == [True] * 3 + [False] * 3


def test_handles_edge_case_rows(spark):
    suffix = " ".join(EDGE_CASE_ROWS[7][1].split()[-20:])
    null_id_text = EDGE_CASE_ROWS[11][1]
    items = [
        (1, suffix),
        (1, suffix),
        (None, null_id_text),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    docs = make_edge_case_documents(spark)
    benchmark = make_benchmark_df(spark, items)
    rows = flag_contamination(docs, benchmark).collect()
    assert (
        id_counts(rows) == id_counts(EDGE_CASE_ROWS)
        and sum(row.contaminated for row in rows) == 2
    )
    leaks = {row.doc_id: row.leaks for row in rows if row.contaminated}
    assert leaks == {7: [(1, 1.0, 59_980)], None: [(None, 1.0, 0)]}
    clean_df = docs.filter(
        ~docs.doc_id.eqNullSafe(7) & ~docs.text.eqNullSafe(null_id_text)
    )
    assert_results_equal(drop_contaminated(docs, benchmark), clean_df)
    assert_results_equal(drop_contaminated(docs, make_benchmark_df(spark, [])), docs)
    assert flag_contamination(documents(spark, []), benchmark).isEmpty()


def test_benchmark_leaks_match_substring_search(spark, medium_dir):
    items = read_table(spark, medium_dir, "benchmark").collect()
    expected = {
        doc.doc_id: sorted(
            item.item_id for item in items if item.text.upper() in doc.text.upper()
        )
        for doc in read_table(spark, medium_dir, "documents").collect()
    }
    actual = benchmark_leaks(spark, medium_dir).collect()
    assert {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in actual
    } == expected
    assert any(expected.values())
