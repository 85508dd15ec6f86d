"""Joins that handle skewed keys using broadcasting, salting and Bloom filters."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from perivox.scratch import materialise, materialise_with_metrics
from perivox.settings import broadcast_bytes, task_rows

# Key lists up to this size are broadcast regardless of the session's broadcast threshold.
KEY_LIST_BYTES = 1 << 20
SAMPLES_PER_COPY = 64
# 64-bit words per Bloom filter row, and keys per row when the filter is below its size limit.
FILTER_WORDS, KEYS_PER_FILTER_ROW = 8, 32


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key, and a size estimate for choosing a skew-safe join."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def measured(cls, table: DataFrame) -> "Lookup":
        """Estimate the table's size without materialising it. Use if it is cheap to read twice."""
        return cls(table, table.selectExpr(size_in_bytes(table)).first()[0])

    @classmethod
    def computed(cls, table: DataFrame) -> "Lookup":
        """Materialise the table and estimate its size, so that it is computed only once."""
        materialised, (n_bytes,) = materialise_with_metrics(table, size_in_bytes(table))
        return cls(materialised, n_bytes)

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= broadcast_bytes(self.table.sparkSession)

    @property
    def is_short_list(self) -> bool:
        return self.is_small or self.n_bytes <= KEY_LIST_BYTES

    def renamed(self, *names: str) -> "Lookup":
        return Lookup(self.table.toDF(*names), self.n_bytes)

    def join(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to the table, broadcasting it if small and salting hot keys otherwise.

        `how` is inner, left, left_semi or left_anti.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), list(keys), how)
        return salted_join(
            rows, self.table, list(keys), how, task_rows(rows.sparkSession)
        )

    def join_sparsely(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Like `join`, but use a Bloom filter to keep most unmatched rows out of the shuffle.

        Use when `rows` is cheap to read and most rows have no match.
        """
        if self.is_small:
            return self.join(rows, keys, how)
        n_keys = self.n_bytes // fixed_row_bytes(self.table)
        candidates, unmatched = split_by_bloom_filter(
            rows, self.table.select(*keys), n_keys
        )
        joined = self.join(candidates, keys, how)
        return (
            joined.unionByName(unmatched, True)
            if how in ("left", "left_anti")
            else joined
        )

    def narrow(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter `rows` to matching keys without shuffling them. May keep false positives."""
        if self.is_short_list:
            return rows.join(broadcast(self.table), list(keys), "left_semi").select(
                *rows.columns
            )
        return split_by_bloom_filter(
            rows, self.table.select(*keys), self.n_bytes // fixed_row_bytes(self.table)
        )[0]

    def join_as_hot_list(
        self, rows: DataFrame, keys: Sequence[str], threshold: int
    ) -> DataFrame:
        """Left join `rows` to a table of their hot keys, those with more than `threshold` rows.

        If the table is too large to broadcast, this join is itself salted, using a much higher
        threshold that far fewer keys exceed.
        """
        if self.is_short_list:
            return rows.join(broadcast(self.table), list(keys), "left")
        return salted_join(
            rows, self.table, list(keys), "left", SAMPLES_PER_COPY * threshold
        )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows whose keys may be skewed to a lookup table that is cheap to read twice."""
    return Lookup.measured(table).join(rows, keys, how)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys` and definite non-matches.

    `n_keys` is the approximate key count. `rows` is not shuffled: the keys are broadcast as a Bloom
    filter of bounded size. An undersized filter only increases the false positive rate.
    """
    dtypes = dict(rows.dtypes)
    words = [f"_word_{n}" for n in range(FILTER_WORDS)]
    key_hash = xxhash64(*[col(name).try_cast(dtypes[name]) for name in keys.columns])
    bits = [
        f"shiftleft(1L, int(shiftright(_hash, {58 - 6 * n}) & 63))"
        for n in range(len(words))
    ]
    row_bytes = fixed_row_bytes(keys.select(key_hash)) + 8 * len(words)
    max_slots = max(broadcast_bytes(rows.sparkSession), KEY_LIST_BYTES) // row_bytes
    slot = pmod("_hash", lit(min(n_keys // KEYS_PER_FILTER_ROW, max_slots) or 1))
    # Repartition before aggregating: hashes are smaller to shuffle than partially aggregated words.
    slots = (
        keys.select(key_hash.alias("_hash"))
        .withColumn("_slot", slot)
        .repartition("_slot")
    )
    word_aggs = [expr(f"bit_or({bit}) AS {word}") for word, bit in zip(words, bits)]
    bloom = broadcast(materialise(slots.groupBy("_slot").agg(*word_aggs)))
    probes = (
        rows.withColumn("_hash", key_hash)
        .withColumn("_slot", slot)
        .join(bloom, "_slot", "left")
    )
    may_match = " AND ".join(
        f"ifnull({word}, 0) & {bit} <> 0" for word, bit in zip(words, bits)
    )
    candidates = probes.filter(may_match)
    unmatched = probes.filter(f"NOT ({may_match})")
    return candidates.select(*rows.columns), unmatched.select(*rows.columns)


def fixed_row_bytes(table: DataFrame) -> int:
    """Estimate the bytes per row on a hash join's build side, excluding variable-length data."""
    return 32 + 8 * len(table.columns)


def size_in_bytes(table: DataFrame) -> str:
    """Return a SQL aggregate estimating the table's memory use as the build side of a hash join."""
    terms = [f"{fixed_row_bytes(table)}L"]
    for name, dtype in table.dtypes:
        if dtype.startswith("array<struct"):
            terms.append(f"coalesce(octet_length(to_json({name})), 0)")
        elif dtype in ("string", "binary"):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.startswith("array"):
            terms.append(f"8L * coalesce(array_size({name}), 0)")
    return f"coalesce(sum({' + '.join(terms)}), 0)"


def salt(rows: DataFrame, n_salts: Column) -> Column:
    """Return an evenly distributed salt below `n_salts` that is deterministic across task retries.

    Only bigint and string columns are hashed, as computed floats may vary slightly between attempts.
    """
    stable_cols = [
        f"`{name}`" for name, dtype in rows.dtypes if dtype in ("bigint", "string")
    ]
    return pmod(xxhash64(*stable_cols), n_salts)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, rows_per_copy: int
) -> DataFrame:
    """Run a sort-merge join, salting hot keys in `rows` and replicating their `table` rows."""
    sample_rate = min(1.0, SAMPLES_PER_COPY / rows_per_copy)
    copies_needed = ceil(count("*") / (rows_per_copy * sample_rate)).alias("n_copies")
    estimates = (
        rows.select(*keys).sample(sample_rate, seed=0).groupBy(*keys).agg(copies_needed)
    )
    copies_col = f"_copies_of_{rows_per_copy}"
    hot_keys = Lookup.computed(estimates.filter("n_copies > 1")).renamed(
        *keys, copies_col
    )

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined = hot_keys.join_as_hot_list(df, keys, rows_per_copy)
        return joined.withColumn("_salt", salt_expr).drop(copies_col)

    n_copies = coalesce(copies_col, lit(1))
    salted = with_salt(rows, salt(rows, n_copies))
    replicated = with_salt(table, explode(sequence(lit(0), n_copies - 1)))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")
