"""SimHash fingerprints of sliding word windows, and a Hamming-distance join, in Spark SQL.

Each fingerprint bit is the majority value of that bit across the window's word hashes (Charikar,
"Similarity Estimation Techniques from Rounding Algorithms", 2002). All 64 bit positions are counted
in parallel with bit-sliced counters: each long column holds one binary digit of all 64 counters.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit

from perivox.llm.corpus import prevent_inlining

N_BLOCKS, BLOCK_BITS = 4, 16

# Short words are frequent enough to dominate the majority vote, so hash them with the next word.
_HASHES_SQL = """transform(words, (word, at) ->
    if(octet_length(word) > 3, xxhash64(word), xxhash64(word, get(words, at + 1))))"""

# Join key: one fingerprint block, prefixed with the window size and the block index.
_BLOCK_KEY_SQL = f"""shiftleft(bigint(size * {N_BLOCKS} + block), {BLOCK_BITS})
    | (shiftright(fingerprint, block * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1})"""


def window_fingerprints(
    texts: DataFrame, sizes: Sequence[int], stride: int
) -> DataFrame:
    """Explode `words` into windows, each with its `first` word index, `size` and `fingerprint`.

    A window of each of the given odd `sizes` starts every `stride` words, from index 0. Windows
    with the same start share counters, as each size is computed incrementally from the previous
    one. A fingerprint may depend on the word following its window.
    """
    passthrough_cols = [name for name in texts.columns if name != "words"]
    df = (
        texts.select(
            *passthrough_cols, prevent_inlining(F.expr(_HASHES_SQL)).alias("hashes")
        )
        # With codegen the exploded rows share the array, so it is not copied for each window.
        .selectExpr(
            "*", f"explode(sequence(0, size(hashes), {stride})) AS first"
        ).selectExpr(
            *passthrough_cols,
            "first",
            f"slice(hashes, first + 1, {max(sizes)}) AS hashes",
        )
    )
    passthrough_cols = [*passthrough_cols, "first", "hashes"]
    df = df.selectExpr(*passthrough_cols, f"{_hash_at(0)} AS count0")
    n_counted, majority_cols = 1, []
    for size in sorted(sizes):
        while n_counted < size:
            df = df.selectExpr(
                *passthrough_cols, *majority_cols, *_add_next_two_hashes(n_counted)
            )
            n_counted += 2
        df = df.selectExpr("*", f"{_majority_bits_sql(size)} AS majority{size}")
        majority_cols.append(f"majority{size}")
    structs_sql = ", ".join(
        f"struct({size} AS size, majority{size} AS fingerprint)" for size in sizes
    )
    windows = df.selectExpr(*passthrough_cols, f"inline(array({structs_sql}))")
    return windows.filter("size <= size(hashes)").drop("hashes")


def entries_per_fingerprint(radius: int) -> int:
    """Return the number of rows that `hamming_join` broadcasts per indexed fingerprint."""
    return N_BLOCKS * len(_bit_flip_masks(radius))


def hamming_join(
    probes: DataFrame, indexed: DataFrame, radius: int, only_equal: str = "false"
) -> DataFrame:
    """Join rows of equal `size` whose `fingerprint`s are within Hamming distance `radius`.

    A matching pair differs by at most `radius // 4` bits in at least one of its four blocks. Every
    value within that distance of an `indexed` block becomes a join key, so no match is missed
    (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012). A pair may
    appear up to four times, and includes the remaining columns of both sides.

    `indexed` is broadcast, so the caller must limit its size. Indexed rows that satisfy the SQL
    predicate `only_equal` require an exact match and produce a single join key.
    """
    flip_masks = explode(lit(_bit_flip_masks(radius)))
    index = (
        _explode_blocks(indexed)
        .withColumn("error", flip_masks)
        .filter(f"NOT ({only_equal}) OR (block = 0 AND error = 0)")
        .withColumn("radius", F.expr(f"if({only_equal}, 0, {radius})"))
        .withColumn("key", F.expr("key ^ error"))
        .withColumnRenamed("fingerprint", "sought")
        .drop("size", "block", "error")
    )
    candidates = (
        _explode_blocks(probes).drop("size", "block").join(broadcast(index), "key")
    )
    matches = candidates.filter("bit_count(fingerprint ^ sought) <= radius")
    return matches.drop("key", "fingerprint", "sought", "radius")


def _explode_blocks(fingerprints: DataFrame) -> DataFrame:
    blocks = fingerprints.withColumn("block", explode(lit(list(range(N_BLOCKS)))))
    return blocks.withColumn("key", F.expr(_BLOCK_KEY_SQL))


def _bit_flip_masks(radius: int) -> list[int]:
    return [
        sum(1 << bit for bit in bits)
        for n_bits in range(radius // N_BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), n_bits)
    ]


def _hash_at(index: int) -> str:
    return f"coalesce(get(hashes, {index}), 0L)"


def _add_next_two_hashes(n_counted: int) -> list[str]:
    """Build SQL expressions that add the two hashes after the first `n_counted` to the counters."""
    hash_a = _hash_at(n_counted)
    hash_b = _hash_at(n_counted + 1)
    exprs = [f"count0 ^ ({hash_a} ^ {hash_b}) AS count0"]
    carry = f"(({hash_a} & {hash_b}) | (count0 & ({hash_a} ^ {hash_b})))"
    for digit in range(1, (n_counted + 2).bit_length()):
        previous = f"count{digit}" if digit < n_counted.bit_length() else "0L"
        exprs.append(f"{previous} ^ {carry} AS count{digit}")
        carry = f"({previous} & {carry})"
    return exprs


def _majority_bits_sql(size: int) -> str:
    """Build SQL that sets each bit whose counter exceeds `size / 2`, comparing low digits first."""
    threshold, expr = size // 2 + 1, "-1L"
    for digit in range(size.bit_length()):
        expr = f"(count{digit} {'&' if threshold >> digit & 1 else '|'} {expr})"
    return expr
