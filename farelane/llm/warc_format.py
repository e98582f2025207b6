"""Encode and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")

# Spark's size limit for a single value.
_MAX_BLOCK_BYTES = 2**31 - 1


class FramingError(ValueError):
    """Raised when WARC, HTTP or gzip data is malformed."""


def encode_gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a separate gzip member, so that readers can seek to any record."""
    field_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{field_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(header + block + b"\r\n\r\n", level=1, wbits=31)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(fields, block)` for each record in a plain or gzipped archive. Field names are lowercased."""
    stream = (
        gzip.open(io.BytesIO(archive))
        if archive.startswith(_GZIP_MAGIC)
        else io.BytesIO(archive)
    )
    try:
        for line in stream:
            if line.strip():
                if not line.startswith(b"WARC/"):
                    raise FramingError("A record does not start with its version.")
                yield _read_record(stream)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise FramingError("The compression is damaged.") from error


def number(text: str | None) -> int | None:
    """Parse a field value as a 64-bit integer, returning None if it is missing, invalid or out of range."""
    is_integer = text is not None and re.fullmatch(r"-?[0-9]{1,19}", text)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def build_http_header(content_type: str) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nTransfer-Encoding: chunked\r\n\r\n".encode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    return b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, without chunked framing, chunk extensions or trailers."""
    separator = _BLANK_LINE_PATTERN.search(message)
    if not separator:
        raise FramingError("The HTTP head does not end.")
    if not _CHUNKED_HEADER_PATTERN.search(message, 0, separator.start()):
        return message[separator.end() :]
    chunks, offset = [], separator.end()
    while size_line := _CHUNK_SIZE_PATTERN.match(message, offset):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if message[end : end + 2] != b"\r\n":
            break
        chunks.append(message[size_line.end() : end])
        offset = end + 2
    raise FramingError("The chunks do not end with an empty one.")


def _read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name is not None:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    length = number(fields.get("content-length"))
    if (
        length is None
        or not 0 <= length <= _MAX_BLOCK_BYTES
        or len(block := stream.read(length)) < length
    ):
        raise FramingError("A record is not as long as it says.")
    return fields, block
