"""Store a corpus as one token id array, sharded into files a trainer can memory-map or seek in.

Each file has the following layout, with all numbers little-endian:

    ids         the concatenated token ids of its documents, 2 or 4 bytes each
    boundaries  Elias-Fano: 0, then the cumulative token count at the end of each document
    doc ids     Elias-Fano: each `doc_id` minus the minimum; documents with a null id come first
    footer      see `FOOTER_FORMAT`

A Parquet table, `manifest`, is written last to the same folder. It lists each `file_name` with its
`n_documents`, `n_tokens` and `first_token`, the total number of tokens in all preceding files.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from perivox.functions.batched import map_batches, map_entries
from perivox.llm.corpus import select_id_and_text
from perivox.llm.elias_fano import EliasFano
from perivox.llm.parts import chunk_by_size
from perivox.llm.tokens import ID_TYPE, Encoder
from perivox.scratch import materialise
from perivox.sources.filesystem import FileSystemPath
from perivox.sources.small_tables import create_local_df
from perivox.sources.task_files import create_empty_folder, new_file, open_file

MAGIC = b"PVXTOK01"
# Byte offsets of the boundaries and the doc ids, minimum doc id, bytes per token id, and `MAGIC`.
FOOTER_FORMAT = "<QQqB8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
MANIFEST_SCHEMA = "file_name string, n_documents long, n_tokens long, first_token long"


class TokenFile:
    """Random-access reader for an open token file, with documents indexed by position."""

    def __init__(self, stream: pa.NativeFile):
        footer_offset = stream.size() - FOOTER_BYTES
        footer = stream.read_at(FOOTER_BYTES, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        boundaries_offset, doc_ids_offset, self._least_doc_id, id_bytes, _ = (
            struct.unpack(FOOTER_FORMAT, footer)
        )
        self._stream = stream
        self._id_type = np.dtype(f"<u{id_bytes}")
        self.boundaries = EliasFano.from_bytes(
            self._read(boundaries_offset, doc_ids_offset)
        )
        self._doc_ids = EliasFano.from_bytes(self._read(doc_ids_offset, footer_offset))
        if self.boundaries.select(len(self)) * id_bytes != boundaries_offset:
            raise ValueError("the boundaries do not match the ids")

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, place: int) -> np.ndarray:
        """Return one document's token ids, using two Elias-Fano selects and one read."""
        return self.ids(
            self.boundaries.select(place), self.boundaries.select(place + 1)
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        id_bytes = self._id_type.itemsize
        return np.frombuffer(
            self._read(start * id_bytes, end * id_bytes), self._id_type
        )

    def doc_ids(self) -> list[int | None]:
        non_null_ids = [
            self._least_doc_id + delta for delta in self._doc_ids.values().tolist()
        ]
        return [None] * (len(self) - len(non_null_ids)) + non_null_ids

    def _read(self, start: int, end: int) -> bytes:
        return self._stream.read_at(end - start, start)


def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder, tokens_per_file: int = 1 << 24
) -> None:
    """Write all documents in ascending `doc_id` order, to files of about `tokens_per_file` tokens.

    A null or empty text is encoded as just the end-of-document id, and a document is never split
    across files. Every row is written: null ids sort first, and rows with the same id are ordered
    by the CRC-32 of their text. Empty input produces an empty manifest. The output folder must be
    new or empty.
    """
    spark = docs.sparkSession
    uri = create_empty_folder(spark, folder)
    id_bytes = encoder.id_type.itemsize

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        documents = (
            (len(ids), (doc_id, ids))
            for batch in batches
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            )
        )
        for file_index, chunk in enumerate(
            chunk_by_size(documents, tokens_per_file * id_bytes)
        ):
            name = f"{partition_id:07d}-{file_index:05d}.tokens"
            with new_file(uri, name) as stream:
                n_documents, n_tokens = _write_file(stream, chunk, id_bytes)
            entry = {
                "file_name": name,
                "n_documents": n_documents,
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist(
                [entry | {"first_token": token_offset, "task": partition_id}]
            )
            token_offset += n_tokens

    sort_keys = ["doc_id", crc32("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "text")
    )
    files = materialise(
        map_batches(sorted_docs, write_partition, f"{MANIFEST_SCHEMA}, task long")
    )
    # Token offsets are partition-local. A prefix sum of the partition totals makes them global.
    totals = dict(sorted(files.groupBy("task").sum("n_tokens").collect()))
    partition_offsets = zip(totals, accumulate(totals.values(), initial=0))
    joined = files.join(
        create_local_df(spark, partition_offsets, "task long, shift long"), "task"
    )
    manifest = joined.withColumn("first_token", joined.first_token + joined.shift)
    manifest.drop("task", "shift").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, corpus-wide `start` offset, `n_tokens` and token `ids`."""
    uri = FileSystemPath(spark, folder).uri

    def read_file(
        file_name: str, n_documents: int, n_tokens: int, first_token: int
    ) -> Iterator[pa.RecordBatch]:
        with open_file(uri, file_name) as stream:
            token_file = TokenFile(stream)
            bounds = token_file.boundaries.values().astype(np.int64)
            if (len(token_file), bounds[-1]) != (n_documents, n_tokens):
                raise ValueError(f"{file_name} does not match the manifest")
            yield from _iter_document_batches(token_file, bounds, first_token)

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "first_token")
    return map_entries(
        partitioned, read_file, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_file(
    stream: pa.NativeFile, documents: Iterable[tuple[int | None, bytes]], id_bytes: int
) -> tuple[int, int]:
    """Write one token file and return its document and token counts."""
    bounds, doc_ids = [0], []
    for doc_id, ids in documents:
        stream.write(ids)
        bounds.append(bounds[-1] + len(ids) // id_bytes)
        if doc_id is not None:
            doc_ids.append(doc_id)
    min_doc_id = min(doc_ids, default=0)
    boundaries = EliasFano.of(bounds).to_bytes()
    boundaries_offset = bounds[-1] * id_bytes
    stream.write(boundaries)
    stream.write(EliasFano.of([doc_id - min_doc_id for doc_id in doc_ids]).to_bytes())
    stream.write(
        struct.pack(
            FOOTER_FORMAT,
            boundaries_offset,
            boundaries_offset + len(boundaries),
            min_doc_id,
            id_bytes,
            MAGIC,
        )
    )
    return len(bounds) - 1, bounds[-1]


def _iter_document_batches(
    token_file: TokenFile, bounds: np.ndarray, first_token: int, batch_size: int = 1000
) -> Iterator[pa.RecordBatch]:
    doc_ids = pa.array(token_file.doc_ids(), pa.int64())
    for start in range(0, len(token_file), batch_size):
        offsets = bounds[start : start + batch_size + 1]
        ids = np.split(
            token_file.ids(offsets[0], offsets[-1]).astype(ID_TYPE),
            offsets[1:-1] - offsets[0],
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start : start + batch_size],
                "start": first_token + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.array(
                    [doc_tokens.tobytes() for doc_tokens in ids], pa.binary()
                ),
            }
        )
