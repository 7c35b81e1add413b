"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"

_MAX_LINE_BYTES = 16 * 1024**2
_READ_BYTES = 16 * 1024**2
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class WarcFormatError(ValueError):
    """Raised when WARC or HTTP data is malformed."""


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the blank line, keyed by lowercase name. Indented lines continue the previous field."""
    fields, name = {}, None
    while (line := stream.readline(_MAX_LINE_BYTES)) not in (CRLF, b"\n"):
        if not line.endswith(b"\n"):
            raise WarcFormatError("header cut short")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
        else:
            raw_name, _, value = text.partition(":")
            fields[name := raw_name.strip().lower()] = value.strip()
    return fields


def serialize_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting null fields and escaping line breaks in values."""
    field_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    lines = [
        "WARC/1.1",
        *(line.replace("\r", "%0D").replace("\n", "%0A") for line in field_lines),
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return zlib.compress(
        header + block + CRLF + CRLF, compression_level, wbits=16 + zlib.MAX_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and block of each record in an uncompressed stream."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcFormatError("not a WARC record")
        fields = _read_fields(stream)
        if not fields.get("content-length", "").isdecimal():
            raise WarcFormatError("no content length")
        # Content-Length may be corrupt, so read in bounded chunks instead of allocating it all up front.
        chunks = []
        remaining_bytes = int(fields["content-length"])
        while remaining_bytes:
            chunks.append(stream.read(min(remaining_bytes, _READ_BYTES)))
            if not chunks[-1]:
                raise WarcFormatError("block cut short")
            remaining_bytes -= len(chunks[-1])
        yield fields, b"".join(chunks)


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload using chunked transfer encoding."""
    lines = [
        b"HTTP/1.1 200 OK",
        b"Content-Type: text/html; charset=utf-8",
        b"Transfer-Encoding: chunked",
        b"",
    ]
    for start in range(0, len(payload), chunk_bytes):
        chunk = payload[start : start + chunk_bytes]
        lines += [b"%x" % len(chunk), chunk]
    return CRLF.join([*lines, b"0", b"", b""])


def extract_response_payload(response: bytes) -> bytes:
    """Return the HTTP response body, stripping any chunk sizes, chunk extensions and trailers."""
    stream = io.BytesIO(response)
    if not stream.readline().startswith(b"HTTP/"):
        raise WarcFormatError("no HTTP status line")
    if (
        not _read_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks, offset = [], stream.tell()
    while size_match := _CHUNK_SIZE_PATTERN.match(response, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if end > len(response) or not (terminator := _LINE_END.match(response, end)):
            break
        chunks.append(response[size_match.end() : end])
        offset = terminator.end()
    raise WarcFormatError("broken chunk framing")
