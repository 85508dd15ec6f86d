"""Shared helpers for reading, projecting and sampling text tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    col,
    collect_set,
    create_map,
    explode,
    expr,
    ifnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from perivox.operators.skew import Lookup

ROW_KEY = ["id_key", "text_key"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return expr("ifnull(string(text), '')")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty()).toDF(
        "doc_id", "text"
    )


def stash_columns(docs: DataFrame, **temp_cols: Column) -> DataFrame:
    """Add `temp_cols`, renaming the original columns to avoid name collisions."""
    return docs.select("*", *temp_cols.values()).toDF(
        *_stashed_column_names(docs), *temp_cols
    )


def restore_columns(df: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """Restore the `docs` columns stashed in `df`, replacing or adding the `changed` columns."""
    name_pairs = zip(docs.columns, _stashed_column_names(docs))
    restored = [
        changed.get(name, col(stashed)).alias(name) for name, stashed in name_pairs
    ]
    added = [
        value.alias(name) for name, value in changed.items() if name not in docs.columns
    ]
    return df.select(*restored, *added)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Stash the original columns, then add the `select_id_and_text` and `ROW_KEY` columns.

    The key is never null and distinguishes different texts that have duplicate or null ids.
    """
    doc_id = col("doc_id").cast("long")
    text = text_or_empty()
    keys = ifnull(doc_id, lit(0)), xxhash64(doc_id, text)
    return stash_columns(docs, doc_id=doc_id, text=text, **dict(zip(ROW_KEY, keys)))


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` so that Catalyst cannot inline it into downstream lambdas or filters."""
    return explode(array(value))


def is_held_out() -> Column:
    """Check whether a row's id is null or in the 20% holdout set excluded from all training."""
    return expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")


def bounded_sample(df: DataFrame, size: int, by: str | None = None) -> DataFrame:
    """Sample up to `size` rows with distinct `doc_id` values, per stratum if `by` is given.

    The ids with the lowest hashes are selected, so the sample does not depend on partitioning.
    """
    hashed = df.filter("doc_id IS NOT NULL").select(
        struct("*").alias("row"),
        (col(by) if by else lit("")).alias("stratum"),
        (xxhash64("doc_id") / 2.0**64 + 0.5).alias("draw"),
    )
    counts = hashed.groupBy("stratum").agg(approx_count_distinct("draw")).collect()
    oversample_rates = {stratum: (2 * size + 50) / count for stratum, count in counts}
    bottom_k = F.slice(sort_array(collect_set("draw")), 1, size)
    cutoffs = (
        _filter_by_stratum_limit(hashed, oversample_rates)
        .groupBy("stratum")
        .agg(array_max(bottom_k))
        .collect()
    )
    sampled = _filter_by_stratum_limit(hashed, dict(cutoffs)).groupBy("stratum", "draw")
    return sampled.agg(F.min("row").alias("row")).select("row.*")


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `size` documents labelled 0 or 1.

    Other label values, labels for unknown documents and conflicting labels are ignored.
    """
    docs = select_id_and_text(docs)
    valid_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(label) AS label")
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs, "doc_id", "left_semi")
    )
    sample = Lookup.computed(bounded_sample(valid_labels.drop("highest"), size))
    return (
        sample.join(docs, ["doc_id"])
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def _stashed_column_names(docs: DataFrame) -> list[str]:
    return [f"aside{index}" for index in range(len(docs.columns))]


def _filter_by_stratum_limit(df: DataFrame, limits: dict[str, float]) -> DataFrame:
    if not limits:
        return df.limit(0)
    limit_map = create_map(*[lit(part) for entry in limits.items() for part in entry])
    return df.filter(col("draw") <= limit_map[col("stratum")])
