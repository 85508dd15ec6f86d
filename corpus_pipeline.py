"""Turn raw documents into packed training sequences using five `perivox.llm` stages.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, regardless of name. Every stage handles nulls,
duplicate rows and empty input; see the individual operators for details.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from perivox.llm.boilerplate import remove_boilerplate
from perivox.llm.corpus import read_table
from perivox.llm.decontamination import drop_contaminated
from perivox.llm.near_duplicates import remove_near_duplicates
from perivox.llm.packing import pack_documents
from perivox.llm.quality_rules import fit_quality_rules, drop_low_quality
from perivox.llm.queries import (
    PACKED_END_ID,
    piece_checksums,
    quality_labels,
    load_word_encoder,
)
from perivox.scratch import materialise_with_cleanup


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including null or empty text."""
    return drop_low_quality(
        docs, fit_quality_rules(docs, quality_labels(spark, sf_dir))
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines and recompute `n_chars`. No rows are dropped."""
    cleaned = remove_boilerplate(docs, site="source")
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 similarity, keeping a single row with the smallest id in each cluster."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences. Null text is treated as empty."""
    return piece_checksums(
        pack_documents(docs, load_word_encoder(spark, PACKED_END_ID))
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
