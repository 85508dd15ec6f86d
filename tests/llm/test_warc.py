"""Tests for WARC I/O. All pages and records are synthetic, and any corruption is intentional."""

import io
import struct
from collections import Counter

import pytest
import zstandard

from perivox.llm.queries import archived_pages
from perivox.llm.warc import read_archives, resolve_revisits, write_archives
from perivox.llm.warc_records import Archive, WarcError, format_record, parse_record
from perivox.sources.small_tables import create_local_df
from tests.compare import assert_results_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    prose,
    run_reference_query,
    with_conflicting_columns,
)

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2020-01-01T00:00:00Z",
    "WARC-Target-URI": "http://example.org/",
}


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def compress_record(block: bytes, **options) -> bytes:
    compressor = zstandard.ZstdCompressor(write_checksum=True, **options)
    return compressor.compress(format_record(HEADERS, block))


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.1", b"HTTP/1.1", "unknown version"),
        (b"WARC-Date", b"Other", "missing warc-date"),
        (b"WARC-Target-URI", b"Other", "missing warc-target-uri"),
        (b"WARC-Type:", b"WARC-Type", "malformed header"),
        (b"Content-Length: 5", b"Content-Length: 4", "wrong content-length"),
        (b"hello\r\n\r\n", b"hello", "wrong content-length"),
        (b"hello", b"jello", "wrong warc-block-digest"),
        (
            b"Content-Length",
            b"WARC-Payload-Digest: md5:00\r\nContent-Length",
            "payload-digest",
        ),
    ],
)
def test_rejects_malformed_record(old, new, error):
    record = format_record(HEADERS, b"hello")
    assert parse_record(record).payload == b"hello"
    with pytest.raises(WarcError, match=error):
        parse_record(record.replace(old, new))


@pytest.mark.parametrize("split_bytes", [1, 7, 200, 10**6])
def test_splits_of_corrupt_file_yield_each_frame_once(split_bytes):
    dict_bytes = prose(0, 300).encode()
    dictionary = zstandard.ZstdCompressionDict(dict_bytes)
    valid_frames = [
        compress_record(prose(i, 40).encode(), dict_data=dictionary) for i in range(5)
    ]
    parts = [
        (struct.pack("<II", 0x184D2A5D, len(dict_bytes)) + dict_bytes, None),
        (valid_frames[0], "good"),
        (struct.pack("<II", 0x184D2A50, 3) + b"abc", None),
        (valid_frames[1], "good"),
        (valid_frames[2][:-1] + b"?", "bad frame"),
        (valid_frames[3], "good"),
        (b"noise" * 50, "not a frame"),
        (valid_frames[4], "good"),
        (valid_frames[4][:30], "truncated frame"),
    ]
    data = b"".join(part for part, _ in parts)
    archive = Archive(io.BytesIO(data), max_bytes=10**6)
    starts = range(0, len(data), split_bytes)
    frames = [
        frame
        for start in starts
        for frame in archive.frames(start, start + split_bytes)
    ]
    outcomes = [(frame.error or "good").split(":")[0] for frame in frames]
    assert outcomes == [outcome for _, outcome in parts if outcome]
    assert data[frames[3].offset :].startswith(valid_frames[3])


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    parts = (
        compress_record(b"one"),
        zstandard.compress(b"no record"),
        compress_record(b"x" * 9000),
        compress_record(b"two"),
    )
    (tmp_path / "a b" / "100%.warc.zst").write_bytes(b"".join(parts))
    (tmp_path / "cut.warc.zst").write_bytes(struct.pack("<II", 0x184D2A5D, 99))
    (tmp_path / "other.txt").write_text("not an archive")
    records = read_archives(spark, str(tmp_path), max_record_bytes=5000).collect()
    assert [row.error or row.payload for row in sorted(records)] == [
        b"one",
        "unknown version",
        "record too large",
        b"two",
        "bad dictionary length",
    ]


def test_archives_start_with_dictionary_and_are_splittable(spark, tmp_path):
    rows = [
        (i, f"http://example.org/{i}", f"<p>{prose(i, 100)}</p>") for i in range(600)
    ]
    files = write_archives(
        make_pages_df(spark, rows).coalesce(1), str(tmp_path), archive_bytes=400_000
    )
    assert files.count() > 1 and sum(row.n_records for row in files.collect()) == 600
    assert min(tmp_path.glob("*.warc.zst")).read_bytes()[:4] == struct.pack(
        "<I", 0x184D2A5D
    )
    records = read_archives(spark, str(tmp_path), split_bytes=30_000).collect()
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in records) == rows
    )


def test_duplicate_payloads_become_revisits_of_max_id_unless_below_min_size(
    spark, tmp_path, each_layout
):
    rows = [
        (3, "u", "long"),
        (9, "u", "long"),
        (None, "u", "long"),
        (1, "u", "é"),
        (2, "u", "é"),
    ]
    write_archives(make_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=3)
    records = resolve_revisits(read_archives(spark, str(tmp_path)))
    actual = records.select("page_id", "record_type", "refers_to", "payload_bytes")
    assert set(actual.collect()) == {
        (9, "response", None, 4),
        (3, "revisit", 9, 4),
        (None, "revisit", 9, 4),
        (1, "response", None, 2),
        (2, "response", None, 2),
    }


def test_edge_case_rows_round_trip(spark, tmp_path):
    rows = [(page_id, None, html) for page_id, html in EDGE_CASE_ROWS]
    rows.append(
        (20, "http://é.example/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n")
    )
    write_archives(make_pages_df(spark, rows), f"{tmp_path}/full")
    records = read_archives(spark, f"{tmp_path}/full").collect()
    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in rows)
    assert Counter((row.page_id, row.payload) for row in records) == expected
    assert {row.page_id for row in records if row.record_type == "revisit"} == {1, None}
    expected_urls = {"about:blank", "http://é.example/a%20b%0D%0AWARC-Type:%20x"}
    assert {row.url for row in records} == expected_urls

    assert write_archives(make_pages_df(spark, []), f"{tmp_path}/none").isEmpty()
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/none")).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, rows), f"{tmp_path}/full")


def test_archived_pages_match_reference_sql(spark, medium_dir):
    assert_results_equal(
        archived_pages(spark, medium_dir),
        run_reference_query("archived_pages", medium_dir),
    )
