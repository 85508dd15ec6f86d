"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

Identical sets are deduplicated first. Each remaining set is assigned to one LSH bucket per band of
its min-max hash signature, and sets that share a bucket are compared exactly. Candidate pairs are
never materialised: candidates are partitioned into cells of bounded size, and each cell emits at
most one edge per member.

1. Compare every candidate with the pivot (smallest id) of each of its buckets. This connects a
   group of duplicates in linear time, regardless of its size.
2. A bucket is unresolved if it still has members of different components that have not been
   compared. All such pairs are then compared, so no edge within a bucket is missed. If there are
   many, as when a passage is very common, sets that cannot match anything are pruned first and
   step 1 is repeated.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_min,
    bool_or,
    ceil,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    ifnull,
    least,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh3_128_hexdigest

from perivox.functions.batched import batch_udf, map_batches
from perivox.llm.corpus import select_id_and_text, with_row_key, restore_columns
from perivox.llm.shingle_sets import (
    MinMaxHasher,
    find_group_representatives,
    shingle_set,
)
from perivox.operators.graphs import connected_components
from perivox.operators.skew import Lookup, lookup_join
from perivox.scratch import (
    materialise,
    materialise_with_cleanup,
    materialise_with_metrics,
)

# A set's weight is its shingle count plus this overhead, which also bounds the sets per cell.
SET_WEIGHT = 500
# Repeat step 1 if step 2 would replicate each set to more than this many cells on average.
CELL_BUDGET = 16


def find_near_duplicate_groups(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    cell_weight: int = 400_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for every row.

    Two documents match if the Jaccard similarity of their shingle sets is at least `percent` / 100.
    `component_id` is the smallest id in the connected component, and that document is kept. Every
    match is verified on the full sets. The false negative rate is about `miss_rate` at the
    threshold and far lower above it. `cell_weight` controls task size and does not affect results.

    Texts are never truncated. A text that is null or has no words never matches. Neither does a
    row with a null id, which is kept and has a null component. Duplicate rows get identical
    results, and different texts with the same id share their matches.
    """
    texts = select_id_and_text(docs)
    hasher = MinMaxHasher.finding(percent / 100, miss_rate)

    def build_groups() -> DataFrame:
        signatures = materialise(_compute_signatures(texts, hasher, shingle_words))
        representative = F.min(struct("doc_id", "n_shingles", "buckets")).alias("first")
        distinct_sets = materialise(
            signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("digest")
            .agg(representative, count("*").alias("n_copies"))
            .select("digest", "n_copies", "first.*")
            .withColumnRenamed("doc_id", "id")
        )
        bucketed = distinct_sets.selectExpr(
            "id", f"n_shingles + {SET_WEIGHT} AS weight", "explode(buckets) AS bucket"
        )
        members = _filter_buckets(bucketed, "count(1) > 1")
        shingles = materialise(
            _compute_candidate_shingles(members, texts, shingle_words)
        )
        components = _find_components(members, shingles, percent, cell_weight)

        duplicate_sets = distinct_sets.filter("n_copies > 1").select("digest", "id")
        rows = lookup_join(
            signatures.drop("buckets"), duplicate_sets, ["digest"], "left"
        )
        rows = rows.withColumn(
            "id", expr("if(doc_id IS NULL, NULL, ifnull(id, doc_id))")
        )
        return (
            lookup_join(rows, components, ["id"], "left")
            .selectExpr("doc_id", "n_shingles", "ifnull(component, id) AS component_id")
            .selectExpr("*", "doc_id <=> component_id AS kept")
        )

    return materialise_with_cleanup(docs.sparkSession, build_groups)


def remove_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the original rows that `find_near_duplicate_groups` keeps with these options.

    Among rows with the same id and text, the one whose JSON representation sorts first is kept.
    All rows with a null id are kept.
    """
    doc_status = (
        find_near_duplicate_groups(docs, **options)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
    )
    affected_ids = Lookup.computed(doc_status.filter("NOT kept OR n_rows > 1"))
    keyed_docs = with_row_key(docs)
    deduplicated = affected_ids.join(keyed_docs, ["doc_id"], "left_anti")
    duplicate_ids = Lookup.measured(affected_ids.table.filter("kept"))
    if duplicate_ids.n_bytes:
        groups = duplicate_ids.join(keyed_docs, ["doc_id"], "left_semi").groupBy(
            "doc_id", "text_key"
        )
        row_struct = struct(*keyed_docs.columns)
        first_rows = groups.agg(min_by(row_struct, to_json(row_struct)).alias("first"))
        deduplicated = deduplicated.unionByName(first_rows.select("first.*"))
    return restore_columns(deduplicated, docs)


def _compute_signatures(
    texts: DataFrame, hasher: MinMaxHasher, shingle_words: int
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, buckets = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                digests.append(xxh3_128_hexdigest(shingles))
                buckets.append(hasher.buckets(shingles))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.string()),
                    "buckets": pa.array(buckets, pa.list_(pa.int64())),
                }
            )

    schema = "doc_id long, n_shingles long, digest string, buckets array<long>"
    return map_batches(texts, hash_batches, schema)


def _compute_candidate_shingles(
    members: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the shingle set of each `id` sharing a bucket. No other set is stored or shuffled."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                shingle_set(text.as_py(), shingle_words).tobytes()
                for text in batch["text"]
            ]
            yield pa.record_batch(
                {"id": batch["id"], "shingles": pa.array(sets, pa.binary())}
            )

    candidate_ids = Lookup.computed(members.select("id").distinct())
    candidates = candidate_ids.join(
        texts.toDF("id", "text"), ["id"], "left_semi"
    ).distinct()
    return map_batches(candidates, shingle_batches, "id long, shingles binary")


def _filter_buckets(members: DataFrame, condition: str, *extra_aggs: str) -> DataFrame:
    """Keep members of buckets matching a SQL aggregate condition; add `pivot` and `extra_aggs`."""
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("pivot"),
        expr(condition).alias("holds"),
        *map(expr, extra_aggs),
    )
    pivots = Lookup.computed(buckets.filter("holds").drop("holds"))
    return materialise(pivots.join(members, ["bucket"]))


def _find_components(
    members: DataFrame, shingles: DataFrame, percent: int, cell_weight: int
) -> DataFrame:
    """Map each matched `id` to its group's smallest id (`component`), which has no row itself."""

    def update_components(cells: DataFrame, existing: DataFrame | None) -> DataFrame:
        edges = _links(lookup_join(shingles, materialise(cells), ["id"]), percent)
        if existing is not None:
            edges = _merge_links(edges, existing)
        return connected_components(edges)

    components, prev_cells_per_set = None, math.inf
    for attempt in itertools.count():
        home_cells = materialise(_assign_home_cells(members, cell_weight, attempt))
        with_pivots = home_cells.selectExpr(
            "cell", "explode(array_append(pivots, id)) AS id"
        )
        components = update_components(with_pivots.distinct(), components)

        assignments = home_cells.join(components, "id", "left").selectExpr(
            "id", "anchor", "cell", "ifnull(component, id) AS component"
        )
        non_pivots = members.filter("id != pivot").select("bucket", "id", "weight")
        members = _filter_buckets(
            Lookup.computed(assignments).join(non_pivots, ["id"]),
            "min(component) < max(component) AND min(cell) < max(cell)",
            "min(anchor) AS venue",
        )
        n_unresolved = members.agg(approx_count_distinct("id")).first()[0]
        if not n_unresolved:
            return components
        cells, n_cell_rows = _build_all_pairs_cells(members, cell_weight)
        cells_per_set = n_cell_rows / n_unresolved
        if not CELL_BUDGET < cells_per_set < prev_cells_per_set / 2:
            return update_components(cells, components)
        prev_cells_per_set = cells_per_set
        linkable = _find_linkable_ids(members, shingles, percent).join(
            members, ["id"], "left_semi"
        )
        members = _filter_buckets(linkable.drop("pivot"), "count(1) > 1")


def _find_linkable_ids(members: DataFrame, shingles: DataFrame, percent: int) -> Lookup:
    """Return ids of members for which at least `percent`% of shingles occur in other members."""

    @batch_udf("array<long>")
    def unpack_shingles(sets: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(buf.as_py(), np.int64) for buf in sets], pa.list_(pa.int64())
        )

    sets = lookup_join(shingles, members.select("id").distinct(), ["id"], "left_semi")
    sets = sets.selectExpr(
        "*", "xxhash64(id, shingles) AS set", "length(shingles) DIV 8 AS size"
    )
    unshared_counts = (
        sets.select("set", explode(unpack_shingles("shingles")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set").alias("set"), count("*").alias("n_sets"))
        .filter("n_sets = 1")
        .groupBy("set")
        .count()
    )
    is_linkable = f"100 * (size - ifnull(count, 0)) >= {percent} * size"
    return Lookup.computed(
        sets.join(unshared_counts, "set", "left").filter(is_linkable).select("id")
    )


def _merge_links(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Union the edges of existing `components` with new `edges` remapped to component ids."""
    component_lookup = Lookup.measured(components)
    for endpoint in ("low", "high"):
        joined = component_lookup.renamed(endpoint, "first").join(
            edges, [endpoint], "left"
        )
        edges = joined.withColumn(endpoint, ifnull("first", endpoint)).drop("first")
    cross_edges = edges.filter("low != high").select(
        least("low", "high"), greatest("low", "high")
    )
    return components.selectExpr("component AS low", "id AS high").union(cross_edges)


def _assign_home_cells(members: DataFrame, cell_weight: int, attempt: int) -> DataFrame:
    """Return each `id` with its `pivots` and a `cell` keyed by smallest pivot, salted if large."""
    sets = materialise(
        members.groupBy("id")
        .agg(F.max("weight").alias("weight"), collect_set("pivot").alias("pivots"))
        .withColumn("anchor", array_min("pivots"))
    )
    slice_counts = sets.groupBy("anchor").agg(
        ceil(F.sum("weight") / cell_weight).alias("n_slices")
    )
    salt = pmod(xxhash64("id", lit(attempt)), ifnull("n_slices", lit(1)))
    joined = Lookup.computed(slice_counts.filter("n_slices > 1")).join(
        sets, ["anchor"], "left"
    )
    return joined.select(
        "id", "pivots", "anchor", xxhash64("anchor", salt).alias("cell")
    )


def _build_all_pairs_cells(
    members: DataFrame, cell_weight: int
) -> tuple[DataFrame, int]:
    """Return cells for all-pairs comparison within each bucket, and their total row count.

    Sets are grouped into blocks (`team`). A component that fills a cell by itself forms its own
    block, which needs no self-comparison. The remaining sets form one block across all buckets
    with the same `venue`, since those buckets overlap. Each pair of blocks is compared once, slice
    by slice, regardless of how many buckets they share, using only the members of those buckets.
    """
    components = members.groupBy("bucket", "component").agg(
        (F.sum("weight") > cell_weight).alias("joined")
    )
    with_blocks = (
        Lookup.computed(components.filter("joined"))
        .join(members, ["bucket", "component"], "left")
        .withColumn(
            "team", expr("if(joined, xxhash64(component, 1), xxhash64(venue, 0))")
        )
    )
    bucket_blocks = Lookup.computed(
        with_blocks.selectExpr("bucket", "team AS rival").distinct()
    )
    block_members = materialise(
        bucket_blocks.join(with_blocks, ["bucket"])
        .filter("team != rival OR joined IS NULL")
        .select("id", "weight", "team", "rival")
        .distinct()
    )
    sizes = block_members.groupBy("team", "rival").agg(
        count("*").alias("n_players"),
        ceil(F.sum("weight") / cell_weight).alias("n_own"),
    )
    pair_sizes = sizes.join(
        sizes.toDF("rival", "team", "n_rivals", "n_other"), ["team", "rival"]
    )
    block_pairs, (n_cell_rows,) = materialise_with_metrics(
        pair_sizes, "sum(n_players * n_other)"
    )
    cells = (
        lookup_join(block_members, block_pairs, ["team", "rival"])
        .selectExpr("*", "explode(sequence(0L, n_other - 1)) AS other")
        .selectExpr(
            "id",
            "xxhash64(team, pmod(xxhash64(id), n_own)) a",
            "xxhash64(rival, other) b",
        )
        .selectExpr("xxhash64(least(a, b), greatest(a, b)) AS cell", "id")
    )
    return cells, n_cell_rows


def _links(cells: DataFrame, percent: int) -> DataFrame:
    """Return edges from each group's smallest id (`low`) to its other ids (`high`), per `cell`."""

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        ids = cell["id"].to_numpy()
        sets = [
            np.frombuffer(shingles.as_buffer(), np.uint64)
            for shingles in cell["shingles"]
        ]
        root_ids = ids[find_group_representatives(sets, percent)]
        return pa.table({"low": root_ids[root_ids < ids], "high": ids[root_ids < ids]})

    return cells.groupBy("cell").applyInArrow(find_cell_edges, "low long, high long")
