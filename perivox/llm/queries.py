"""Queries that run each operator on a full input table with production settings.

The data directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
quality), `benchmark` (item_id, text) and `pages` (page_id, url, html), each as `<name>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from perivox.llm.boilerplate import remove_boilerplate
from perivox.llm.corpus import is_held_out, read_table
from perivox.llm.decontamination import flag_contamination
from perivox.llm.language_id import fit_language_model, identify_languages
from perivox.llm.near_duplicates import find_near_duplicate_groups
from perivox.llm.packing import pack_documents
from perivox.llm.quality_classifier import fit_quality_model, score_quality
from perivox.llm.quality_rules import fit_quality_rules, evaluate_quality_rules
from perivox.llm.repeated_passages import remove_repeated_passages
from perivox.llm.token_files import read_token_files, write_token_files
from perivox.llm.tokens import Encoder, resolve_tokenizer_path
from perivox.llm.warc import read_archives, resolve_revisits, write_archives
from perivox.llm.web_pages import extract_host, extract_visible_text
from perivox.scratch import materialise, new_scratch_path

TOKENIZER = "word_bpe_49k.json"
# End-of-document token ids for packed sequences and token files, respectively.
PACKED_END_ID, STORED_END_ID = 2, 1
MIN_GOOD_SCORE = 0.3


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `label` of each labelled document: 1 for high quality, 0 for low quality."""
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )


def load_word_encoder(
    spark: SparkSession, end_id: int, tokenizer_dir: str | None = None
) -> Encoder:
    return Encoder(
        spark, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), end_id, by_word=True
    )


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC-32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on the documents that are not `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on non-`held_out` labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, quality_labels(spark, data_dir).filter(~is_held_out())
    )
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    scores = score_quality(docs, model)
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token training sequences and return each piece's position."""
    encoder = load_word_encoder(spark, PACKED_END_ID, tokenizer_dir)
    return piece_checksums(
        pack_documents(read_table(spark, data_dir, "documents"), encoder)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, `kept` flag and any learned `rule` that rejects it."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = evaluate_quality_rules(
        docs, fit_quality_rules(docs, quality_labels(spark, data_dir))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), percent=85
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long passages and return each document's remaining text and removed spans."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    folder = out_dir or new_scratch_path(spark)
    encoder = load_word_encoder(spark, STORED_END_ID, tokenizer_dir)
    write_token_files(read_table(spark, data_dir, "documents"), folder, encoder)
    stored = read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, dropping lines repeated on many pages of the same host."""
    texts = read_table(spark, data_dir, "pages").select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_visible_text(col("html")).alias("text"),
    )
    return remove_boilerplate(materialise(texts), "host", count_as="n_removed_lines")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record metadata."""
    folder = out_dir or new_scratch_path(spark)
    write_archives(read_table(spark, data_dir, "pages"), folder)
    records = resolve_revisits(read_archives(spark, folder))
    if corrupt := records.filter("error IS NOT NULL").first():
        raise OSError(
            f"{corrupt.file} is damaged at byte {corrupt.offset}: {corrupt.error}"
        )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)
