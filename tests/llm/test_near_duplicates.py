import random
from itertools import combinations

import pytest

from perivox.llm import near_duplicates
from perivox.llm.near_duplicates import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from perivox.llm.queries import duplicate_groups
from perivox.llm.shingle_sets import MinMaxHasher, shingle_set
from tests.compare import assert_results_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    replace_words,
    id_counts,
    prose,
    run_reference_query,
    with_conflicting_columns,
)


def brute_force_components(rows, threshold_pct) -> dict[int, int]:
    shingles = {}
    for doc_id, text in rows:
        words = text.lower().split()
        shingles[doc_id] = {
            tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if 100 * len(shingles[left] & shingles[right]) >= threshold_pct * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted([components[left], components[right]])
            components = {
                key: low if value == high else value
                for key, value in components.items()
            }
    return components


def collect_components(groups) -> dict[int, int]:
    return {
        doc_id: row.component_id for doc_id, row in collect_by_doc_id(groups).items()
    }


def test_min_and_max_hashes_each_estimate_jaccard_similarity():
    text = prose(0, 404)
    left = shingle_set(text, 5)
    right = shingle_set(replace_words(text, range(10, 400, 20)), 5)
    hasher = MinMaxHasher.with_bands(1000)
    agreement = (hasher.signature(left) == hasher.signature(right)).mean(axis=0)
    assert agreement == pytest.approx([300 / 500] * 2, abs=0.03)
    assert (hasher.buckets(left) == hasher.buckets(right)).mean() == pytest.approx(
        0.6**8, abs=0.015
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = prose(0, 104).split()
    sizes = {5: 100, 4: 85, 3: 73, 2: 62}
    rows = [(doc_id, " ".join(words[: size + 4])) for doc_id, size in sizes.items()]
    rows += [
        (6, "Few\tWORDS"),
        (7, "few words "),
        (8, "few words É"),
        (9, "few words é"),
    ]
    groups = find_near_duplicate_groups(documents(spark, rows), percent=85)
    assert collect_components(groups) == {
        2: 2,
        3: 3,
        4: 3,
        5: 3,
        6: 6,
        7: 6,
        8: 8,
        9: 9,
    }


def test_clusters_near_threshold_match_brute_force(spark, each_layout):
    rng, texts = random.Random(0), []
    for cluster_id, n_copies in enumerate([120, 30, 5, 2]):
        base = prose(cluster_id, 200)
        for copy_idx in range(n_copies):
            positions = rng.sample(range(5, 200, 12), rng.randint(1, 6))
            texts.append(replace_words(base, positions, mark=copy_idx % 2))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups = find_near_duplicate_groups(
        documents(spark, rows), percent=85, cell_weight=8_000
    )
    expected = brute_force_components(rows, 85)
    assert (
        collect_components(groups) == expected
        and 10 < len(set(expected.values())) < 120
    )


@pytest.fixture
def dealt(monkeypatch):
    """Record the number of shingle sets in each cell passed to `_links` for comparison."""
    cell_sizes = []
    original_links = near_duplicates._links

    def links_spy(cells, percent):
        cell_sizes.extend(
            row["count"] for row in cells.groupBy("cell").count().collect()
        )
        return original_links(cells, percent)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    return cell_sizes


def test_work_is_linear_when_shared_passage_skews_buckets(spark, dealt):
    texts = [f"{prose(0, 200)} {prose(i, 45)}" for i in range(1, 2001)]
    texts += [replace_words(text, [220]) for text in texts[:50]]
    groups = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), 85, cell_weight=50_000
    )
    assert collect_components(groups) == {i: i % 2000 for i in range(len(texts))}
    assert sum(dealt) < 4 * len(texts)


def test_work_is_linear_for_large_near_duplicate_group(spark, dealt):
    base = prose(0, 150)
    rows = [(i, replace_words(base, [i % 150], mark=i)) for i in range(3000)]
    groups = find_near_duplicate_groups(documents(spark, rows), cell_weight=65_000)
    assert set(collect_components(groups).values()) == {0}
    assert sum(dealt) < 4 * len(rows) and max(dealt) < len(rows) / 5


def test_handles_edge_case_rows(spark):
    long_near_duplicate = (20, replace_words(EDGE_CASE_ROWS[7][1], [59_000]))
    rows = [*EDGE_CASE_ROWS, long_near_duplicate, (21, ""), (22, EDGE_CASE_ROWS[11][1])]
    docs = with_conflicting_columns(documents(spark, rows))
    groups = find_near_duplicate_groups(docs).collect()
    assert id_counts(groups) == id_counts(rows)
    assert [(row.doc_id, row.component_id) for row in groups if not row.kept] == [
        (20, 7)
    ]
    assert {row.doc_id for row in groups if row.n_shingles == 0} == {1, 2, 3, 21, None}
    assert_results_equal(
        remove_near_duplicates(docs), docs.filter("NOT doc_id <=> 20").distinct()
    )
    assert remove_near_duplicates(documents(spark, [])).isEmpty()


def test_duplicate_groups_match_reference_sql(spark, medium_dir):
    assert_results_equal(
        duplicate_groups(spark, medium_dir),
        run_reference_query("duplicate_groups", medium_dir),
    )


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    rows = [(1, prose(1, 60), lang) for lang in "abc"] + [
        (2, prose(2, 60), lang) for lang in "cba"
    ]
    deduplicated_df = remove_near_duplicates(documents(spark, rows)).select(
        "doc_id", "lang"
    )
    assert sorted(deduplicated_df.collect()) == [(1, "a"), (2, "a")]
