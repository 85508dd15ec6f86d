"""Write web pages to Zstandard-compressed WARC archives, and read such archives in parallel."""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perivox.functions.batched import map_batches, map_entries
from perivox.llm.parts import chunk_by_size
from perivox.llm.warc_records import (
    Archive,
    Frame,
    WarcError,
    build_dictionary_frame,
    format_record,
    labelled_digest,
    parse_record,
)
from perivox.operators.skew import Lookup
from perivox.scratch import materialise
from perivox.sources.filesystem import FileSystemPath
from perivox.sources.task_files import (
    create_empty_folder,
    list_files,
    new_file,
    open_file,
)

RECORD_SCHEMA = (
    "file string, offset long, error string, record_type string, record_id string, date string, "
    "url string, page_id long, refers_to_record string, payload_digest string, "
    "payload_bytes long, payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a missing URL, since response records require a target URI.
NO_URL = "about:blank"
DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLE_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write each row's `page_id`, `url` and `html` as a WARC record, and return the files written.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records that refer to it. Each
    archive holds about `archive_bytes` before compression, and has a compression dictionary
    trained on its first records unless there are too few.

    Null html is written as an empty payload, and long html is never truncated. A null or empty URL
    is written as `about:blank`, and spaces and control characters in URLs are percent-encoded. A
    null id ranks below all others. Duplicate rows are all written, as identical records. Empty
    input produces no files. The output folder must be new or empty.
    """
    uri = create_empty_folder(pages.sparkSession, folder)
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        records = (
            _format_page_record(*(value.as_py() for value in row), date) for row in rows
        )
        sized_records = ((len(record), record) for record in records)
        for file_index, chunk in enumerate(chunk_by_size(sized_records, archive_bytes)):
            name = f"{TaskContext.get().partitionId():07d}-{file_index:05d}.warc.zst"
            with new_file(uri, name) as stream:
                n_records = _write_archive(stream, chunk)
            yield pa.record_batch({"file_name": [name], "n_records": [n_records]})

    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(ifnull(string(html), '')) AS payload",
    ).withColumn("digest", sha2("payload", 256))
    originals = (
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    joined = Lookup.computed(originals).join(payloads, ["digest"], "left")
    rows = joined.select("page_id", "url", "payload", "original")
    return materialise(
        map_batches(rows, write_partition, "file_name string, n_records long")
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int = 16 << 20,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read all `.warc.zst` files under the folder into one `RECORD_SCHEMA` row per record.

    Corrupt data does not fail the job. A frame or record that fails validation produces a row with
    only `file`, `offset` and `error`, and reading resumes at the next valid frame. `payload` is the
    record's own payload, so it is empty for a revisit. `payload_digest` omits the algorithm prefix.

    Each task reads a `split_bytes` split of one file and probes for its first frame. If payloads
    may themselves be `.warc.zst` archives, set `split_bytes` above the largest file size, or their
    nested records could be returned too.
    """
    uri = FileSystemPath(spark, folder).uri
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def iter_frames(file: str, start: int) -> Iterator[Frame]:
        with io.BufferedReader(open_file(uri, file), 1 << 20) as stream:
            try:
                yield from Archive(stream, max_record_bytes).frames(
                    start, start + split_bytes
                )
            except WarcError as error:
                if start == 0:
                    yield Frame(0, None, str(error))

    def read_split(file: str, start: int) -> Iterator[pa.RecordBatch]:
        rows = (
            {"file": file, "offset": frame.offset} | _parse_record_fields(frame)
            for frame in iter_frames(file, start)
        )
        for batch in batched(rows, 500):
            yield pa.RecordBatch.from_pylist(list(batch), schema)

    splits = (
        list_files(spark, folder)
        .where("endswith(file_path, '.warc.zst') AND n_bytes > 0")
        .withColumnRenamed("file_path", "file")
        .selectExpr(
            "file", f"explode(sequence(0L, n_bytes - 1, {split_bytes}L)) AS start"
        )
    )
    partitioned = splits.repartitionByRange(max(splits.count(), 1), "file", "start")
    return map_entries(partitioned, read_split, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop `payload` and set each revisit's `payload_bytes` from the response it refers to.

    `refers_to` is that response's `page_id`. Both are null if the response is not in `records`.
    """
    records = materialise(records.drop("payload"))
    referenced_ids = (
        records.selectExpr("refers_to_record AS record_id").dropna().distinct()
    )
    responses = (
        records.where("record_type = 'response'")
        .join(referenced_ids, "record_id", "left_semi")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("whole_bytes"),
        )
    )
    resolved = Lookup.computed(responses).join(records, ["refers_to_record"], "left")
    n_bytes = expr("if(record_type = 'revisit', whole_bytes, payload_bytes)")
    return resolved.withColumn("payload_bytes", n_bytes).select(
        *records.columns, "refers_to"
    )


def _format_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    digest = labelled_digest(payload)
    is_revisit = original_id is not None and original_id != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(url if page_id is None else page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", _percent_encode, url or NO_URL),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["Page-ID"] = str(page_id)
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, digest),
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    return format_record(
        headers, http_headers if is_revisit else http_headers + payload
    )


def _record_id(page_key: int | str | None, digest: str) -> str:
    """Build a deterministic record id, so a revisit can refer to a record from another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_key!r} {digest}').urn}>"


def _percent_encode(character: re.Match) -> str:
    return f"%{ord(character[0]):02X}"


def _write_archive(stream: pa.NativeFile, records: Iterator[bytes]) -> int:
    """Write one compressed archive and return its record count."""
    sample, n_bytes = [], 0
    while n_bytes < DICTIONARY_SAMPLE_BYTES and (record := next(records, None)):
        sample.append(record)
        n_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8)
    except zstandard.ZstdError:
        dictionary = None
    else:
        stream.write(build_dictionary_frame(dictionary))
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    n_records = 0
    for record in chain(sample, records):
        stream.write(compressor.compress(record))
        n_records += 1
    return n_records


def _parse_record_fields(frame: Frame) -> dict:
    if frame.content is None:
        return {"error": frame.error}
    try:
        headers, payload = parse_record(frame.content)
    except WarcError as error:
        return {"error": str(error)}
    page_id = headers.get("page-id", "")
    is_int64 = (
        re.fullmatch(r"-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    digest = headers.get("warc-payload-digest") or labelled_digest(payload)
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "date": headers["warc-date"],
        "url": headers.get("warc-target-uri"),
        "page_id": int(page_id) if is_int64 else None,
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": digest.rpartition(":")[2].upper(),
        "payload_bytes": len(payload),
        "payload": payload,
    }
