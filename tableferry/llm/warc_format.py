"""Serialize and parse compressed WARC files (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

CHUNK_BYTES = 16 * 2**10

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(Exception):
    """Raised when a record is truncated, is malformed, or fails digest verification."""


@dataclass(frozen=True)
class Record:
    """A record and its offset in the compressed file. If corrupt, it holds only an ``error``."""

    offset: int
    headers: Mapping[str, str] = field(default_factory=dict)
    http_head: str | None = None
    payload: bytes | None = None
    error: str | None = None


def compute_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, adding length and block digest and omitting None values."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Stream and verify records, keeping only one in memory at a time.

    A byte range that fails to decompress is reported once, and reading resumes at the next member.
    """
    pending, resyncing = b"", False
    while pending := pending or stream.read(CHUNK_BYTES):
        offset = stream.tell() - len(pending)
        try:
            content, pending = _decompress_member(stream, pending, max_record_bytes)
        except CorruptRecordError as error:
            if not resyncing:
                yield Record(offset, error=str(error))
            pending, resyncing = _find_member(stream, offset + 1), True
            continue
        resyncing = False
        try:
            yield _parse_record(offset, content)
        except CorruptRecordError as error:
            yield Record(offset, error=str(error))


def _decompress_member(
    stream: BinaryIO, chunk: bytes, max_bytes: int
) -> tuple[bytes, bytes]:
    """Decompress the member starting with ``chunk``; return its content and any unused bytes."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while chunk:
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError(f"the gzip member is corrupt: {error}") from error
        if len(content) > max_bytes:
            raise CorruptRecordError(f"the record is larger than {max_bytes} bytes")
        if decompressor.eof:
            return bytes(content), decompressor.unused_data
        chunk = stream.read(CHUNK_BYTES)
    raise CorruptRecordError("the gzip member is cut off")


def _find_member(stream: BinaryIO, position: int) -> bytes:
    """Scan from ``position`` for a gzip header; return the bytes read from it onward, if found."""
    stream.seek(position)
    window = b""
    while chunk := stream.read(CHUNK_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (start := window.find(_GZIP_MAGIC)) >= 0:
            return window[start:]
    return b""


def _parse_record(offset: int, content: bytes) -> Record:
    header_bytes, _, body = content.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if not version.startswith("WARC/"):
        raise CorruptRecordError("the member holds no WARC record")
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip(" \t") for name, _, value in fields}

    content_length = headers.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", content_length)
        or body[int(content_length) :] != _BLANK_LINE
    ):
        raise CorruptRecordError(
            "the record does not end where its Content-Length says"
        )
    http_head = None
    payload = body[: int(content_length)]
    _verify_digest(headers, "warc-block-digest", payload)
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head_bytes, payload = [
            *re.split(rb"\r?\n\r?\n", payload, maxsplit=1),
            b"",
        ][:2]
        http_head = http_head_bytes.decode("latin-1")
    # Truncated, segmented and revisit records lack the full payload that their digest covers.
    partial_markers = {"warc-truncated", "warc-segment-number"} & headers.keys()
    if headers.get("warc-type") != "revisit" and not partial_markers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return Record(offset, headers, http_head, payload)


def _verify_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    if name not in headers:
        return
    label, _, expected = headers[name].partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        raise CorruptRecordError(f"{name} uses the unknown algorithm {label}")
    digest = hashlib.new(algorithm, content).digest()
    expected = expected.upper().rstrip("=")
    if expected not in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    ):
        raise CorruptRecordError(f"{name} does not match the content")
