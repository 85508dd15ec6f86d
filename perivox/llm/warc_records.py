"""Read and write individual WARC records (ISO 28500) and their Zstandard frames.

A `.warc.zst` file contains one frame per record. It may begin with a skippable frame that stores
the optionally compressed dictionary shared by all other frames.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

FRAME_MAGIC = zstandard.FRAME_HEADER
# The first of the 16 skippable-frame magic numbers, and the one that marks a dictionary frame.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_HEADER = "<II"
SKIPPABLE_HEADER_BYTES = 8
READ_BYTES = 4096

VERSIONS = ("WARC/1.0", "WARC/1.1")
BLANK_LINE = b"\r\n\r\n"
# Headers required on every record, and additional headers required by specific record types.
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
MANDATORY_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}


class WarcError(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    # Keyed by lowercase header name.
    headers: dict[str, str]
    payload: bytes


class Frame(NamedTuple):
    """The `content` of a valid frame, or the `error` for a corrupt byte range."""

    offset: int
    content: bytes | None
    error: str | None = None


def labelled_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record, appending the block digest and content length to its headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def parse_record(content: bytes) -> Record:
    """Parse the single record in a frame, validating its headers, length and digests."""
    head, _, body = content.partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS:
        raise WarcError("unknown version")
    headers = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if not name or not colon:
            raise WarcError("malformed header line")
        headers[name.lower()] = value.strip(" \t")
    for name in MANDATORY_HEADERS + MANDATORY_HEADERS_BY_TYPE.get(
        headers.get("warc-type"), ()
    ):
        if not headers.get(name):
            raise WarcError(f"missing {name}")

    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body) or (headers["content-length"].lstrip("0") or "0") != str(
        len(block)
    ):
        raise WarcError("wrong content-length")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _check_digest(headers, "warc-block-digest", block)
    # For partial and revisit records, the digest covers a full payload that is not in the record.
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers["warc-type"] != "revisit" and not is_partial:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, payload)


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    compressed = zstandard.compress(dictionary.as_bytes())
    return struct.pack(SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed)) + compressed


class Archive:
    """Reader for an open `.warc.zst` file. `max_bytes` limits each frame's decompressed size."""

    def __init__(self, stream: BinaryIO, max_bytes: int):
        self._stream, self._max_bytes = stream, max_bytes
        self._size = stream.seek(0, 2)
        self._decoder = zstandard.ZstdDecompressor()
        self._first_record = 0
        magic, length = self._skippable(0)
        if magic == DICTIONARY_MAGIC:
            self._first_record = SKIPPABLE_HEADER_BYTES + length
            self._decoder = self._decoder_with_dictionary(length)

    def frames(self, start: int, end: int) -> Iterator[Frame]:
        """Yield each valid frame starting in a byte range, and any corruption that follows it.

        Frames are located by magic number, so a file can be split into independently read ranges.
        """
        offset = max(start, self._first_record)
        # A decoding failure only counts as corruption at a known frame boundary.
        at_boundary = start == 0
        while offset < self._size and (at_boundary or offset < end):
            try:
                content, next_offset = self._frame(offset, may_skip=at_boundary)
            except WarcError as error:
                if at_boundary:
                    yield Frame(offset, None, str(error))
                offset, at_boundary = self._next_magic(offset + 1, end), False
                continue
            if content is not None:
                if offset >= end:
                    return
                yield Frame(offset, content)
            offset, at_boundary = next_offset, True

    def _decoder_with_dictionary(self, length: int) -> zstandard.ZstdDecompressor:
        if self._first_record > self._size or length > self._max_bytes:
            raise WarcError("bad dictionary length")
        data = self._stream.read(length)
        if data.startswith(FRAME_MAGIC):
            data, _ = self._frame(SKIPPABLE_HEADER_BYTES, may_skip=False)
        try:
            return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(data))
        except zstandard.ZstdError as error:
            raise WarcError(f"bad dictionary: {error}") from error

    def _frame(self, offset: int, may_skip: bool) -> tuple[bytes | None, int]:
        """Return the content (None if skippable) and end offset of the frame at `offset`."""
        magic, length = self._skippable(offset)
        next_offset = offset + SKIPPABLE_HEADER_BYTES + length
        if may_skip and magic & ~0xF == SKIPPABLE_MAGIC and next_offset <= self._size:
            return None, next_offset
        if magic != zstandard.MAGIC_NUMBER:
            raise WarcError("not a frame")
        self._stream.seek(offset)
        decoder = self._decoder.decompressobj()
        content = bytearray()
        while not decoder.eof:
            data = self._stream.read(READ_BYTES)
            if not data:
                raise WarcError("truncated frame")
            try:
                content += decoder.decompress(data)
            except zstandard.ZstdError as error:
                raise WarcError(f"bad frame: {error}") from error
            if len(content) > self._max_bytes:
                raise WarcError("record too large")
        return bytes(content), self._stream.tell() - len(decoder.unused_data)

    def _skippable(self, offset: int) -> tuple[int, int]:
        """Parse the bytes at `offset` as a skippable frame header: (magic number, length)."""
        self._stream.seek(offset)
        size = SKIPPABLE_HEADER_BYTES
        return struct.unpack(
            SKIPPABLE_HEADER, self._stream.read(size).ljust(size, b"\xff")
        )

    def _next_magic(self, offset: int, end: int) -> int:
        while offset < min(end, self._size):
            self._stream.seek(offset)
            index = self._stream.read(READ_BYTES + len(FRAME_MAGIC)).find(FRAME_MAGIC)
            if index >= 0:
                return offset + index
            offset += READ_BYTES
        return self._size


def _check_digest(headers: Mapping[str, str], field: str, data: bytes) -> None:
    """Validate a base32 or hex digest. Digests with an unknown algorithm are skipped."""
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (base32_digest, digest.hex()):
            raise WarcError(f"wrong {field}")
