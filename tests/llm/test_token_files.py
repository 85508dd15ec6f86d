import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perivox import cli
from perivox.llm import queries
from perivox.llm.corpus import read_table
from perivox.llm.elias_fano import EliasFano
from perivox.llm.queries import load_word_encoder
from perivox.llm.token_files import TokenFile, read_token_files, write_token_files
from perivox.llm.tokens import ID_TYPE, Encoder, resolve_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    documents,
    prose,
    token_ids,
)


def read_token_ids(spark, token_dir) -> list[tuple]:
    rows = sorted(
        read_token_files(spark, str(token_dir)).collect(), key=lambda row: row.start
    )
    starts = accumulate((row.n_tokens for row in rows), initial=0)
    assert all(row.start == start for row, start in zip(rows, starts))
    return [(row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in rows]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 20)).map(sorted))
def test_elias_fano_round_trips_sorted_values(values):
    encoded = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
    assert (
        encoded.values().tolist()
        == [encoded.select(i) for i in range(len(values))]
        == values
    )


def test_elias_fano_encoded_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 20_000))
    encoded = EliasFano.of(offsets)
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < math.log2(offsets[-1] / len(offsets)) + 2.3
    )
    assert all(
        encoded.select(i) == offsets[i] for i in (0, 255, 256, 257, 12_345, 19_999)
    )
    with pytest.raises(IndexError):
        encoded.select(20_000)
    with pytest.raises(ValueError):
        EliasFano.of([2, 1])


@pytest.fixture(scope="module")
def encoder(spark):
    return load_word_encoder(spark, 1)


@settings(deadline=None, max_examples=500)
@given(
    st.text(st.characters(max_codepoint=0x17F) | st.sampled_from("Ss'.,! \u0301\u2003"))
)
def test_per_word_encoding_matches_full_text_encoding(encoder, text):
    (ids,) = encoder.encode(pa.array([text]))
    assert np.frombuffer(ids, encoder.id_type).tolist() == token_ids(text, 1)


def test_edge_case_rows_round_trip_in_sorted_order(spark, tmp_path):
    write_token_files(
        make_edge_case_documents(spark), str(tmp_path), load_word_encoder(spark, 1)
    )
    rows_by_checksum = sorted(
        EDGE_CASE_ROWS, key=lambda row: zlib.crc32((row[1] or "").encode())
    )
    sorted_rows = sorted(rows_by_checksum, key=lambda row: (row[0] is not None, row[0]))
    assert read_token_ids(spark, tmp_path) == [
        (i, token_ids(text, 1)) for i, text in sorted_rows
    ]


def test_files_from_multiple_tasks_form_contiguous_token_array(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(i * 7919 % 601, prose(i, i % 30)) for i in range(601)]
    write_token_files(
        documents(session, rows), str(tmp_path), load_word_encoder(session, 1), 1000
    )
    expected = [(doc_id, token_ids(text, 1)) for doc_id, text in sorted(rows)]
    assert read_token_ids(spark, tmp_path) == expected

    paths = sorted(tmp_path.glob("*.tokens"))
    assert 1 < len({path.name[:7] for path in paths}) < len(paths)
    files = [TokenFile(pa.BufferReader(path.read_bytes())) for path in paths]
    actual = [
        (i, file[pos].tolist())
        for file in files
        for pos, i in enumerate(file.doc_ids())
    ]
    assert actual == expected
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(paths[0].read_bytes()[:-3]))


def test_whitespace_preserving_tokenizer_requires_full_text_and_supports_large_ids(
    spark, tmp_path
):
    name = "byte_bpe_50k.json"
    text = "two  spaces\n\nand lines "
    with pytest.raises(ValueError, match="white space"):
        Encoder(spark, resolve_tokenizer_path(name), 0, by_word=True)
    encoder = Encoder(spark, resolve_tokenizer_path(name), 70_000)
    write_token_files(documents(spark, [(1, text)]), str(tmp_path), encoder)
    assert read_token_ids(spark, tmp_path) == [(1, token_ids(text, 70_000, name))]


def test_empty_input_writes_no_tokens_and_existing_output_is_rejected(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), load_word_encoder(spark, 1))
    assert read_token_ids(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), str(tmp_path), load_word_encoder(spark, 1)
        )


def test_checksums_match_tokenizer_output(spark, small_dir, tmp_path):
    expected, start = [], 0
    for doc in sorted(read_table(spark, small_dir, "documents").collect()):
        ids = np.array(token_ids(doc.text, 1), ID_TYPE)
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    options = ["--out-dir", f"{tmp_path}/tokens", "--save", f"{tmp_path}/result"]
    cli.main(["stored_tokens", small_dir, *options], [queries])
    assert sorted(spark.read.parquet(f"{tmp_path}/result").collect()) == expected
