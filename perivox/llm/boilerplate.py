"""Remove boilerplate lines repeated across a site's pages, such as menus, banners and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    split,
    transform,
    when,
    xxhash64,
)

from perivox.llm.corpus import prevent_inlining, restore_columns, stash_columns
from perivox.operators.skew import Lookup

BOILERPLATE_RATIO = 0.05
MIN_PAGES = 3


def find_boilerplate_lines(
    pages: DataFrame,
    site: str,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return each (`site`, `line_hash`) pair where `n_pages / site_pages` exceeds `ratio`.

    A line must also appear on at least `min_pages` pages, or small sites would lose all their text.
    Map-side partial aggregation prevents skew from very large sites or very common lines.
    """
    pages = pages.select(col(site).cast("string").alias("site"), "text").dropna(
        subset="site"
    )
    hashes = array_distinct(_line_hashes(split("text", "\n")))
    counts = (
        pages.select("site", explode(hashes).alias("line_hash"))
        .filter("line_hash IS NOT NULL")
        .groupBy("site", "line_hash")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    totals = Lookup.computed(pages.groupBy("site").agg(count("*").alias("site_pages")))
    return totals.join(counts, ["site"]).filter(
        col("n_pages") / col("site_pages") > ratio
    )


def remove_boilerplate(
    pages: DataFrame,
    site: str,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the lines that `find_boilerplate_lines` detects for each `site` from `text`.

    Text is split on line feeds, and lines are compared after trimming whitespace. Blank lines and
    lines whose frequency equals `ratio` are always kept. If `count_as` is set, a column with that
    name holds the number of lines removed. All input rows and columns are retained.

    Every row counts as a page of its site, including duplicates and rows with null or empty text.
    Null text stays null, rows with a null site are unchanged, and text that is all boilerplate
    becomes empty. The full text is processed regardless of length.
    """
    # The collected list is bounded by the site's mean number of lines per page divided by `ratio`.
    boilerplate = find_boilerplate_lines(pages, site, ratio, min_pages)
    by_site = boilerplate.groupBy("site").agg(
        collect_list("line_hash").alias("boilerplate")
    )
    df = stash_columns(
        pages, site=col(site).cast("string"), text=col("text").cast("string")
    )
    line_filter = (
        "(line, at) -> hashes[at] IS NULL OR NOT array_contains(hits, hashes[at])"
    )
    cleaned = (
        Lookup.computed(by_site)
        .join(df, ["site"], "left")
        .withColumn("lines", prevent_inlining(split("text", "\n")))
        .withColumn("hashes", prevent_inlining(_line_hashes(col("lines"))))
        .withColumn(
            "hits",
            prevent_inlining(
                expr("array_intersect(hashes, ifnull(boilerplate, array()))")
            ),
        )
        .withColumn("kept", prevent_inlining(expr(f"filter(lines, {line_filter})")))
    )
    updates = {"text": array_join("kept", "\n")}
    if count_as:
        updates[count_as] = expr(
            "bigint(ifnull(array_size(lines) - array_size(kept), 0))"
        )
    return restore_columns(cleaned, pages, **updates)


def _line_hashes(lines: Column) -> Column:
    """Hash each trimmed line, returning null for blank lines."""
    trimmed = transform(lines, lambda line: btrim(line, lit(" \t\r\f\v")))
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))
