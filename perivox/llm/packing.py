"""Pack documents into training sequences, grouping related documents together.

Documents are sorted by a few terms, sampled so that similar documents tend to get the same ones,
and split into shards of bounded size. Within a shard, a BM25 index retrieves each seed document's
unused neighbours to fill its context window (Zhao et al., "Analysing the Impact of Sequence
Composition on Language Model Pre-Training", 2024). Token ids are used directly as terms.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from perivox.functions.batched import batch_udf, map_batches
from perivox.llm.corpus import select_id_and_text
from perivox.llm.tokens import ID_TYPE, Encoder
from perivox.operators.ranking import with_running_totals
from perivox.scratch import materialise, scratch_scope

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
# Standard BM25 parameters for term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75
QUERY_TERMS = 32
SHARDS_PER_TASK = 4
# A route is a sort key of ROUTE_TERMS terms of TERM_BITS each, followed by ID_BITS of the id's hash.
# The hash is a salt that lets duplicates and other large groups with the same terms span tasks.
ROUTE_TERMS, TERM_BITS, ID_BITS = 3, 13, 24


class Bm25Index:
    """An inverted index over one shard. Documents are identified by their position in the shard."""

    def __init__(self, documents: Sequence[np.ndarray]):
        lengths = np.array([len(ids) for ids in documents])
        n_terms = max(int(ids.max()) for ids in documents) + 1
        pair_type = np.min_scalar_type(len(documents) * n_terms)
        pairs = np.repeat(np.arange(len(documents), dtype=pair_type) * n_terms, lengths)
        pairs, counts = np.unique(pairs + np.concatenate(documents), return_counts=True)
        doc_indices, terms = np.divmod(pairs, n_terms)

        doc_freqs = np.bincount(terms)
        idf = np.log1p((len(documents) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * lengths / lengths.mean())
        self._terms = terms.astype(documents[0].dtype)
        self._weights = (
            idf[terms] * counts * (K1 + 1) / (counts + length_norm[doc_indices])
        )
        self._document_starts = np.searchsorted(
            doc_indices, np.arange(len(documents) + 1)
        )

        by_term = np.argsort(self._terms, kind="stable")
        self._posted_documents, self._posted_weights = (
            doc_indices[by_term],
            self._weights[by_term],
        )
        self._frequencies = doc_freqs
        self._posting_ends = np.cumsum(doc_freqs)

    def scores(self, seed_idx: int) -> np.ndarray:
        """Score every document against the seed document's highest-weighted terms."""
        span = slice(*self._document_starts[seed_idx : seed_idx + 2])
        query = self._terms[span][
            np.argsort(-self._weights[span], kind="stable")[:QUERY_TERMS]
        ]
        sizes = self._frequencies[query]
        postings = np.repeat(self._posting_ends[query] - np.cumsum(sizes), sizes)
        postings += np.arange(len(postings))
        return np.bincount(
            self._posted_documents[postings],
            self._posted_weights[postings],
            minlength=len(self._document_starts) - 1,
        )


def pack_documents(
    docs: DataFrame, encoder: Encoder, window: int = 4096, shard_tokens: int = 2_000_000
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most `window` tokens.

    Each piece holds `length` token `ids` from position `start` of document `doc_id`, which has
    `doc_tokens` tokens in total, and is placed at `offset` in `sequence_id`. Every token belongs to
    exactly one piece. Sequences are numbered from 0, and all but the last are full. The result is
    independent of input partitioning.

    A null or empty text encodes to just the end token, and a long text spans multiple sequences.
    Score ties go to the earlier document in the shard. Every row is packed, even if its id is null
    or duplicated. Empty input produces empty output.
    """
    encoded = materialise(_encode_documents(select_id_and_text(docs), encoder))
    id_type = encoder.id_type
    start_routes, token_offsets = _compute_task_boundaries(
        encoded, shard_tokens * SHARDS_PER_TASK
    )

    @batch_udf("int")
    def assign_task(routes: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(start_routes, routes, "right") - 1, pa.int32())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        n_packed = int(token_offsets[first_batch["task"][0].as_py()])
        for doc_ids, documents in _iter_shards(
            chain([first_batch], batches), id_type, shard_tokens
        ):
            pieces = list(fill_windows(documents, window, n_packed % window))
            doc_indices, starts, lengths = np.array(pieces).T
            sequence_ids, offsets = np.divmod(
                n_packed + np.cumsum(lengths) - lengths, window
            )
            n_packed += int(lengths.sum())
            ids = (
                documents[idx][start : start + n].astype(ID_TYPE)
                for idx, start, n in pieces
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": [len(documents[idx]) for idx in doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                    "ids": pa.array(
                        [piece_ids.tobytes() for piece_ids in ids], pa.binary()
                    ),
                }
            )

    partitioned = encoded.withColumn("task", assign_task("route")).repartitionById(
        len(start_routes), "task"
    )
    return map_batches(
        partitioned.sortWithinPartitions("route", "doc_id", "ids"),
        pack_partition,
        PIECE_SCHEMA,
    )


def fill_windows(
    documents: Sequence[np.ndarray], window: int, offset: int = 0
) -> Iterator[tuple[int, int, int]]:
    """Yield (document index, start, length) for each piece of a shard, in packing order.

    Each window starts with a seed document, followed by its highest-scoring unused neighbours. A
    document that overflows is split and seeds the next window. The first window already holds
    `offset` tokens.
    """
    index = Bm25Index(documents)
    is_used = np.zeros(len(documents), bool)
    scores = np.zeros(len(documents))
    for step in range(len(documents)):
        doc_idx = int(scores.argmax())
        size, start = len(documents[doc_idx]), 0
        is_used[doc_idx], scores[doc_idx] = True, -1
        if step == 0 or offset == 0 or offset + size > window:
            scores = np.where(is_used, -1, index.scores(doc_idx))
        while start < size:
            length = min(size - start, window - offset)
            yield doc_idx, start, length
            start = start + length
            offset = (offset + length) % window


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training sequences with `sequence_id`, `n_tokens` and `ids`.

    Each sequence is padded to `window` tokens unless its length is a power of two.
    """
    ordered_pieces = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(
        ordered_pieces, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated.alias("ids")
    )
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    padded = rpad("ids", window * ID_TYPE.itemsize, padding)
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )


def _encode_documents(texts: DataFrame, encoder: Encoder) -> DataFrame:
    """Tokenise documents into `ids`, with `n_tokens` and a weighted MinHash sort key, `route`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exp_samples = np.random.default_rng(0).exponential(size=(ROUTE_TERMS, 1 << 16))
        multipliers = 1 << ID_BITS + TERM_BITS * np.arange(ROUTE_TERMS)

        def compute_route(ids: bytes) -> int:
            terms = np.frombuffer(ids, encoder.id_type).astype(np.int32) & 0xFFFF
            terms, counts = np.unique(terms, return_counts=True)
            sampled = terms[
                (exp_samples.take(terms, axis=1) / np.log1p(counts)).argmin(axis=1)
            ]
            return sampled % (1 << TERM_BITS) @ multipliers

        for batch in batches:
            ids = list(encoder.encode(batch["text"]))
            routes = pa.array(map(compute_route, ids), pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "route": routes,
                    "ids": pa.array(ids, pa.binary()),
                }
            )

    return map_batches(texts, encode, "doc_id long, route long, ids binary").selectExpr(
        "doc_id",
        f"route + pmod(xxhash64(doc_id), {1 << ID_BITS}) AS route",
        f"length(ids) DIV {encoder.id_type.itemsize} AS n_tokens",
        "ids",
    )


def _compute_task_boundaries(
    encoded: DataFrame, task_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition routes by token count; return each range's first route and token offset."""
    with scratch_scope():
        route_sizes = encoded.groupBy("route").agg(F.sum("n_tokens").alias("n_tokens"))
        boundaries = (
            with_running_totals(route_sizes, [], ["route"], "n_tokens")
            .withColumn("before", expr("running_total - n_tokens"))
            .groupBy(expr(f"before DIV {task_tokens}"))
            .agg(F.min("route"), F.min("before"))
            .collect()
        )
    _, start_routes, token_offsets = np.array(
        sorted(boundaries) or [(0, 0, 0)]
    ).T.copy()
    return start_routes, token_offsets


def _iter_shards(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, shard_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    # Count each document as at least this many tokens, to bound the documents ranked per query.
    min_doc_tokens = shard_tokens // 20_000
    doc_ids, documents, n_tokens = [], [], 0
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
            doc_ids.append(doc_id)
            documents.append(np.frombuffer(ids.as_py(), id_type))
            n_tokens += max(len(documents[-1]), min_doc_tokens)
            if n_tokens >= shard_tokens:
                yield doc_ids, documents
                doc_ids, documents, n_tokens = [], [], 0
    if documents:
        yield doc_ids, documents
