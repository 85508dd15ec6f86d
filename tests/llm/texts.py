"""Synthetic text generators and edge-case rows. All text here is made up for the tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from perivox.llm.plain_sql import build_query
from perivox.llm.queries import TOKENIZER
from perivox.llm.tokens import resolve_tokenizer_path
from perivox.sources.small_tables import create_local_df
from tests.compare import run_sql

SYLLABLES = {
    "north": "th an er on in st ly ble ing wh ed re".split(),
    "south": "ña ción os ra do mente ll que as ue ga re".split(),
    "east": "sch ung keit ü ä ver ge ach tz ein er in".split(),
}
# Column names that the operators also use for intermediate results.
CONFLICTING_COLUMNS = (
    "row words lines hashes hits kept rule score label site digest id bucket component item size "
    "first n_words text_key aside0 stratum draw ids payload original leaks taken"
).split()


def prose(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, indices: Iterable[int], mark: object = "") -> str:
    """Replace the words at the given indices with unique placeholder words."""
    words = text.split()
    for index in indices:
        words[index] = f"x{mark}y{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-(2**63), prose(901, 70)),
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "1234 !? 56"),
    (5, "one"),
    (6, "Ünï cöde 😀 é \x00 \x1c ß İ 漢字 it's <|endoftext|>"),
    (7, prose(902, 60_000)),
    (8, "z" * 5_000),
    (9, prose(903, 80)),
    (9, prose(903, 80)),
    (None, prose(904, 60)),
    (None, None),
    (2**63 - 1, prose(905, 55)),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from rows of `doc_id`, `text` and optional `lang` and `source`."""
    padded = [[*row, None, None][:4] for row in rows]
    df = create_local_df(
        spark, padded, "doc_id long, text string, lang string, source string"
    )
    return df.withColumn("n_chars", length("text").cast("long")).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def id_counts(rows: Iterable[Sequence]) -> Counter:
    return Counter(row[0] for row in rows)


def spoilt(seed: int, n_words: int) -> str:
    """Generate text with one of three kinds of corruption, selected by the seed."""
    words = prose(seed, n_words).split()
    variants = (
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
    )
    return variants[seed % 3]


def make_labelled_corpus(
    spark: SparkSession, n_docs: int
) -> tuple[DataFrame, DataFrame]:
    """Return documents, every fourth one corrupted, and quality labels for the first half."""
    rows = [(i, (prose if i % 4 else spoilt)(i, 60 + i % 90)) for i in range(n_docs)]
    labels = [(i, int(i % 4 > 0)) for i in range(n_docs // 2)]
    return documents(spark, rows), create_local_df(
        spark, labels, "doc_id long, label int"
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def token_ids(text: str | None, eos_id: int, name: str = TOKENIZER) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return run_sql(build_query(name), data_dir)


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
