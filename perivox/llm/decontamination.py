"""Detect benchmark contamination in documents using only built-in Spark functions.

Each document is split into sliding windows of roughly the item length, and their SimHash
fingerprints are looked up in an index of benchmark item windows. Each match gives a candidate
position for the item, which is then verified by an exact comparison of weighted shingles.

Window sizes come from a small fixed set, and document windows use a stride of a few words. Each
item is indexed at every offset, using the largest size for which size + stride fits in the item.
A copy at any position therefore contains a complete document window that is in the index.

With such short windows, one changed word can push a fingerprint outside the Hamming radius.
However, a copy that passes verification has few edits, so it contains a long run of unedited words.
Windows that fit in that run are also indexed, and are matched on exact fingerprint equality.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    log1p,
    sort_array,
    struct,
)

from perivox.llm.corpus import ROW_KEY, with_row_key, prevent_inlining, restore_columns
from perivox.llm.simhash import (
    entries_per_fingerprint,
    hamming_join,
    window_fingerprints,
)
from perivox.operators.skew import Lookup
from perivox.scratch import materialise, materialise_with_metrics

# Odd sizes avoid tied SimHash votes. Longer items are indexed by all windows of the largest size.
WINDOW_SIZES = (1, 3, 5, 9, 13, 19, 27, 39, 55)
MAX_STRIDE = 4
# Uppercasing normalises more variants than lowercasing, such as sharp s (U+00DF) and SS.
WORDS_SQL = r"array_remove(split(upper(text), r'[^\p{L}\p{M}\p{N}]+'), '')"


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and search parameters for contamination detection."""

    # Minimum weighted fraction of an item's shingles that a window must contain. Shingles are
    # IDF-weighted across items, so shared template text contributes little.
    similarity: float = 0.8
    shingle_words: int = 5
    # Maximum Hamming distance between the fingerprints of a document window and an item window.
    radius: int = 7
    # Number of index rows to broadcast per pass. Larger benchmarks require multiple passes.
    index_rows: int = 2_000_000


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, the maximum `similarity` and `leaks` for each row.

    `benchmark` must have `item_id` and `text` columns. `leaks` lists the matched items sorted by
    id, each with its best `similarity` and that window's start offset, `first_word` (earliest on
    ties). Words are case-insensitive runs of letters and digits. Word-for-word copies are always
    detected, as are copies with substituted words or truncated ends that retain enough shingles
    by both weight and count. Other copies are detected if a window is within the Hamming radius.

    The full text is searched regardless of length. Null and empty texts are never flagged. Empty
    items and items shorter than one shingle never match, and duplicate items count once. Documents
    and items with null or duplicate ids are each evaluated on their own text.
    """
    keyed_docs = with_row_key(docs)
    return (
        _find_leaks(keyed_docs, benchmark, config)
        .join(keyed_docs.select("doc_id", *ROW_KEY), ROW_KEY, "left")
        .selectExpr(
            "doc_id",
            "leaks IS NOT NULL AS contaminated",
            "ifnull(array_max(leaks.similarity), 0D) AS similarity",
            "ifnull(leaks, array()) AS leaks",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag and return the rest unchanged."""
    keyed_docs = with_row_key(docs)
    return restore_columns(
        _find_leaks(keyed_docs, benchmark, config).join(
            keyed_docs, ROW_KEY, "left_anti"
        ),
        docs,
    )


def _find_leaks(
    keyed_docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> Lookup:
    """Return a lookup of `leaks` for each contaminated row, keyed by `ROW_KEY`."""
    texts = keyed_docs.select(*ROW_KEY, "text")
    items, (n_items, min_words) = materialise_with_metrics(
        benchmark.selectExpr("item_id", "string(text) AS text")
        .selectExpr("item_id", f"{WORDS_SQL} AS words")
        .filter(f"size(words) >= {config.shingle_words}")
        .distinct()
        .selectExpr("*", "xxhash64(item_id, words) AS item", "size(words) AS n_words"),
        "count(1)",
        "ifnull(min(n_words), 0)",
    )
    stride = min(max(min_words // 3, 1), MAX_STRIDE)
    spans = collect_set(struct("item", "n_words", "at")).alias("places")
    candidates = (
        _find_candidates(texts, items, stride, config).groupBy(*ROW_KEY).agg(spans)
    )

    # A span's offset can be negative if the start of the item was truncated.
    extract_windows_sql = """inline(transform(places, place -> struct(
        place.item AS item,
        greatest(place.at, 0) AS first_word,
        slice(words, greatest(place.at, 0) + 1, place.n_words + least(place.at, 0)) AS words)))"""
    windows = (
        Lookup.computed(candidates)
        .join(texts, ROW_KEY)
        .select(*ROW_KEY, "places", prevent_inlining(expr(WORDS_SQL)).alias("words"))
        .selectExpr(*ROW_KEY, extract_windows_sql)
        .withColumn(
            "found", prevent_inlining(expr(_shingles_sql(config.shingle_words)))
        )
        .drop("words")
    )
    overlap = "filter(shingles, it -> array_contains(found, it.shingle))"
    similarity = expr(
        f"aggregate({overlap}, 0L, (sum, it) -> sum + it.weight) / total_weight"
    )
    best = F.max(struct("similarity", (-col("first_word")).alias("earliness"))).alias(
        "best"
    )
    leak = expr(
        "struct(item_id, best.similarity AS similarity, -best.earliness AS first_word)"
    )
    return Lookup.computed(
        _weighted_shingles(items, n_items, config.shingle_words)
        .join(windows, ["item"])
        .select(
            *ROW_KEY,
            "item_id",
            "first_word",
            prevent_inlining(similarity).alias("similarity"),
        )
        .filter(col("similarity") >= config.similarity)
        .groupBy(*ROW_KEY, "item_id")
        .agg(best)
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, stride: int, config: SearchConfig
) -> DataFrame:
    """Match fingerprints to find candidate word offsets (`at`) of each `item` in each text."""

    def max_size_sql(n_words: str) -> str:
        return f"array_max(filter(array{WINDOW_SIZES}, size -> size + {stride} <= {n_words}))"

    full_size = max_size_sql("n_words")
    run_size = max_size_sql(_min_intact_run_sql(config))
    items = items.selectExpr(
        "item",
        "n_words",
        "words",
        f"explode(array_distinct(array({full_size}, {run_size}))) AS own_size",
    ).selectExpr("*", f"own_size < {full_size} AS is_part")
    entries = f"(n_words - own_size + 1) * if(is_part, 1, {entries_per_fingerprint(config.radius)})"
    counts = (
        items.dropna(subset="own_size").groupBy("own_size").agg(F.sum(expr(entries)))
    )
    n_entries = dict(counts.collect()) or {1: 0}
    sizes = sorted(n_entries)
    index = materialise(
        window_fingerprints(items, sizes, stride=1)
        .filter("size = own_size")
        .selectExpr(
            "item", "n_words", "is_part", "first AS offset", "size", "fingerprint"
        )
    )
    probes = window_fingerprints(
        texts.selectExpr(*ROW_KEY, f"{WORDS_SQL} AS words"), sizes, stride
    )

    n_passes = max(math.ceil(sum(n_entries.values()) / config.index_rows), 1)
    matches = []
    for shard_id in range(n_passes):
        shard = index.filter(f"pmod(xxhash64(item, offset), {n_passes}) = {shard_id}")
        pairs = hamming_join(probes, shard, config.radius, only_equal="is_part")
        matches.append(
            materialise(
                pairs.selectExpr(*ROW_KEY, "item", "n_words", "first - offset at")
            )
        )
    return reduce(lambda acc, df: acc.union(df), matches)


def _min_intact_run_sql(config: SearchConfig) -> str:
    """Build SQL for the number of consecutive unedited words guaranteed in a matching copy.

    Each edit between two runs removes `shingle_words` shingles.
    """
    n_shingles = f"(n_words - {config.shingle_words - 1})"
    n_required = f"ceil({config.similarity} * {n_shingles})"
    n_runs = f"(1 + ({n_shingles} - {n_required}) DIV {config.shingle_words})"
    return f"ceil({n_required} / {n_runs}) + {config.shingle_words - 1}"


def _weighted_shingles(items: DataFrame, n_items: int, shingle_words: int) -> Lookup:
    """Return each item's distinct `shingles` with IDF weights, as integers so sums are exact."""
    shingles = items.selectExpr(
        "item", "item_id", f"explode({_shingles_sql(shingle_words)}) AS shingle"
    )
    weight = F.round(1000 * log1p(n_items / count("*"))).cast("long")
    weights = Lookup.computed(shingles.groupBy("shingle").agg(weight.alias("weight")))
    return Lookup.computed(
        weights.join(shingles, ["shingle"])
        .groupBy("item", "item_id")
        .agg(collect_list(struct("shingle", "weight")), F.sum("weight"))
        .toDF("item", "item_id", "shingles", "total_weight")
    )


def _shingles_sql(length: int) -> str:
    """Build SQL for the distinct shingles of the `words` column."""
    return f"""array_distinct(transform(
        slice(words, 1, greatest(size(words) - {length - 1}, 0)),
        (word, at) -> array_join(slice(words, at + 1, {length}), ' ')))"""
