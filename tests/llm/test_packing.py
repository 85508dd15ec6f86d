import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from perivox.llm.corpus import read_table
from perivox.llm.packing import (
    K1,
    SHARDS_PER_TASK,
    B,
    Bm25Index,
    assemble_sequences,
    fill_windows,
    pack_documents,
)
from perivox.llm.queries import packed_pieces, load_word_encoder
from perivox.llm.tokens import ID_TYPE
from perivox.sources.small_tables import create_local_df
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_edge_case_documents,
    documents,
    prose,
    token_ids,
)


def sequence_lengths(pieces) -> list[int]:
    """Return the sorted sequence lengths, asserting each sequence is contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


def test_scores_match_bm25_formula():
    rng = np.random.default_rng(0)
    docs = [
        rng.integers(30, size=rng.integers(1, 40)).astype(np.uint16) for _ in range(25)
    ]
    mean_length = np.mean([len(doc) for doc in docs])

    def score_term(term, doc):
        doc_freq = sum(term in other for other in docs)
        term_freq = (doc == term).sum()
        idf = np.log(1 + (len(docs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * len(doc) / mean_length))
        )

    expected = [sum(score_term(term, doc) for term in set(docs[3])) for doc in docs]
    assert Bm25Index(docs).scores(3) == pytest.approx(expected)


def test_packs_nearest_neighbours_after_seed_and_breaks_ties_by_input_order():
    docs = [
        np.array(ids, np.uint16)
        for ids in ([1, 2], [7, 8], [1, 3], [1, 2], [7, 8], [7, 8])
    ]
    assert [doc_idx for doc_idx, _, _ in fill_windows(docs, window=6)] == [
        0,
        3,
        2,
        1,
        4,
        5,
    ]


def test_packs_sequences_by_topic_across_shards_and_tasks(spark):
    topics = list(SYLLABLES)
    docs = documents(spark, [(i, prose(i, 20, topics[i % 3])) for i in range(1500)])
    pieces, repartitioned_pieces = (
        sorted(
            pack_documents(
                df, load_word_encoder(spark, 2), 256, shard_tokens=4000
            ).collect()
        )
        for df in (docs, docs.repartition(7))
    )
    sequence_topics = defaultdict(set)
    for piece in pieces:
        sequence_topics[piece.sequence_id].add(piece.doc_id % 3)
    assert pieces == repartitioned_pieces and sorted(sequence_topics) == list(
        range(len(sequence_topics))
    )
    assert (
        set(sequence_lengths(pieces)[1:]) == {256}
        and 256 * len(sequence_topics) > 8000 * SHARDS_PER_TASK
    )
    assert (
        np.mean([len(topic_ids) == 1 for topic_ids in sequence_topics.values()]) > 0.9
    )


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    pieces = pack_documents(
        make_edge_case_documents(spark), load_word_encoder(spark, 2), window=500
    ).collect()
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, ID_TYPE).tolist(), piece.start
        )
    )
    encoded = [(doc_id, token_ids(text, 2)) for doc_id, text in EDGE_CASE_ROWS]
    expected = (
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )
    assert actual == Counter(expected)
    assert set(sequence_lengths(pieces)[1:]) == {500}
    assert pack_documents(documents(spark, []), load_word_encoder(spark, 2)).isEmpty()


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (*location, len(ids), np.array(ids, ID_TYPE).tobytes())
        for *location, ids in pieces
    ]
    pieces_df = create_local_df(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = sorted(assemble_sequences(pieces_df, window=8, pad_id=9).collect())
    assert [np.frombuffer(row.ids, ID_TYPE).tolist() for row in sequences] == [
        [5, 6, 7, 9, 9, 9, 9, 9],
        [1, 2, 3, 4],
    ]


def test_checksums_match_tokenizer_output(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").collect()
    ids = {doc.doc_id: np.array(token_ids(doc.text, 2), ID_TYPE) for doc in docs}
    pieces = packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, ids.values())) and set(lengths[1:]) == {4096}
