from collections import Counter

from pyspark.sql.functions import col, split

from perivox.llm.boilerplate import BOILERPLATE_RATIO, MIN_PAGES, remove_boilerplate
from perivox.llm.corpus import read_table
from perivox.llm.queries import pages_without_boilerplate
from perivox.llm.web_pages import extract_host, extract_visible_text
from perivox.sources.small_tables import create_local_df
from tests.compare import assert_results_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)


def test_removes_only_lines_above_per_site_ratio(spark, each_layout):
    site_texts = [
        "menu\nhalf\n\nown\n menu\r",
        "half\nmenu\n\nx\nx\nx\nx",
        "menu\nhalf\n",
        "menu",
    ]
    site_texts += [None, ""]
    rows = [(i, text, None, "big") for i, text in enumerate(site_texts)]
    rows += [
        (10 + i, "menu", None, site)
        for i, site in enumerate(["small"] * 2 + [None] * 3)
    ]
    cleaned = collect_by_doc_id(
        remove_boilerplate(documents(spark, rows), "source", 0.5, count_as="n")
    )
    assert [(cleaned[i].text, cleaned[i].n) for i in range(6)] == [
        ("half\n\nown", 2),
        ("half\n\nx\nx\nx\nx", 1),
        ("half\n", 1),
        ("", 1),
        (None, 0),
        ("", 0),
    ]
    assert {cleaned[i].text for i in range(10, 15)} == {"menu"}


def test_removes_only_boilerplate_from_edge_case_rows(spark):
    def make_docs_df(footer):
        rows = [(i, text and text + footer, None, "site") for i, text in EDGE_CASE_ROWS]
        return with_conflicting_columns(documents(spark, rows)).drop("n_chars")

    assert_results_equal(
        remove_boilerplate(make_docs_df("\nAll rights reserved"), "source"),
        make_docs_df(""),
    )
    assert remove_boilerplate(documents(spark, []), "source").isEmpty()


def test_extracts_host_and_visible_text(spark):
    # Synthetic pages.
    pages = [
        (
            "HTTPS://me@WWW.Example.org:80/a?b",
            "<P>a <b>b</b></p><script>'</p>'</script>1 < 2",
        ),
        ("no url", "<!-- <p>x</p> -->&amp;lt;<br/>y<style>never closed"),
        (None, None),
    ]
    pages_df = create_local_df(spark, pages, "url string, html string")
    assert pages_df.select(
        extract_host(pages_df.url), extract_visible_text(pages_df.html)
    ).collect() == [
        ("www.example.org", "a b\n1 < 2"),
        (None, "&lt;\ny"),
        (None, None),
    ]


def test_cleaned_pages_match_brute_force(spark, medium_dir):
    columns = (
        "page_id",
        extract_host(col("url")),
        split(extract_visible_text(col("html")), "\n"),
    )
    pages = read_table(spark, medium_dir, "pages").select(*columns).collect()
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_with_line = Counter(
        (host, line) for _, host, text in pages for line in set(map(str.strip, text))
    )

    def should_keep(host, line):
        count = pages_with_line[host, line.strip()]
        return (
            not line.strip()
            or count < MIN_PAGES
            or count / pages_per_host[host] <= BOILERPLATE_RATIO
        )

    expected = []
    for page_id, host, lines in pages:
        content_lines = [line for line in lines if should_keep(host, line)]
        expected.append(
            (page_id, host, "\n".join(content_lines), len(lines) - len(content_lines))
        )
    assert sorted(pages_without_boilerplate(spark, medium_dir).collect()) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)
