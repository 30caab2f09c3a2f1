"""Encode and decode WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1

RECORD_END = b"\r\n\r\n"
HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_READ_BYTES = 2**20

_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, dropping extensions and trailers; return None on invalid framing."""
    chunks, offset = [], 0
    while header := _CHUNK_SIZE_PATTERN.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            return None
        chunks.append(body[header.end() : end])
        offset = end + 2
    return None


def extract_http_payload(message: bytes) -> bytes | None:
    """Return an HTTP message's body with any chunked encoding removed, or None if malformed."""
    header_end = _HEADER_END_PATTERN.search(message)
    if not header_end:
        return None
    body = message[header_end.end() :]
    return (
        decode_chunked(body)
        if _CHUNKED_ENCODING_PATTERN.search(message, 0, header_end.start())
        else body
    )


def measure_payload(blocks: Iterator[bytes], is_http: bool) -> tuple[int, str] | None:
    """Stream a payload and return its length and Base32 SHA-1, or None if it is malformed."""
    stream = io.BufferedReader(_ChainedStream(blocks))
    n_bytes, digest = 0, sha1()
    try:
        is_chunked = is_http and _skip_http_headers(stream)
        for data in (
            _iter_chunks(stream)
            if is_chunked
            else iter(lambda: stream.read(_READ_BYTES), b"")
        ):
            n_bytes += len(data)
            digest.update(data)
    except _FramingError:
        return None
    return n_bytes, b32encode(digest.digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record without the trailing ``RECORD_END``.

    Null fields are omitted, and control characters in field values are percent-encoded.
    """
    lines = (
        f"{name}: {_CONTROL_CHAR_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', str(value))}\r\n"
        for name, value in fields.items()
        if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
    )


def encode_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and continuation records if the block is too long."""
    if len(block) <= segment_bytes:
        yield encode_record(fields, block)
        return
    yield encode_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = fields["WARC-Record-ID"]
    for segment_number, offset in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}#{segment_number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if offset + segment_bytes >= len(block) else None
            ),
        }
        yield encode_record(continuation, block[offset : offset + segment_bytes])


def decode_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the header fields and block of each record in a plain or gzipped archive.

    Field names are lowercased. A corrupt section yields one entry with a None block, and parsing
    resumes at the next record, if any.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 2**18)
    in_sync = True
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                fields = _read_fields(stream)
                length = parse_int64(fields.get("content-length"))
                block = (
                    stream.read(length)
                    if length is not None and 0 <= length < 2**31
                    else None
                )
                in_sync = block is not None and len(block) == length
                yield fields, block if in_sync else None
            elif in_sync and line.strip():
                in_sync = False
                yield {}, None
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, None


def parse_int64(value: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer; return None if it is missing or invalid."""
    if (
        value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    ):
        return int(value)
    return None


class _FramingError(Exception):
    """Raised when an HTTP message is truncated or has a malformed chunk."""


class _ChainedStream(io.RawIOBase):
    """A readable stream over an iterator of byte blocks."""

    def __init__(self, blocks: Iterator[bytes]):
        self._blocks = filter(None, blocks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._blocks, b""))
        n_bytes = min(len(buffer), len(remaining))
        buffer[:n_bytes], self._rest = remaining[:n_bytes], remaining[n_bytes:]
        return n_bytes


def _skip_http_headers(stream: io.BufferedIOBase) -> bool:
    """Consume the HTTP headers and return whether the body uses chunked transfer encoding."""
    is_chunked, previous_line = False, b""
    while line := stream.readline(_READ_BYTES):
        if previous_line.endswith(b"\n") and line in (b"\n", b"\r\n"):
            return is_chunked
        is_chunked = is_chunked or bool(_CHUNKED_ENCODING_PATTERN.match(line))
        previous_line = line
    raise _FramingError


def _iter_chunks(stream: io.BufferedIOBase) -> Iterator[bytes]:
    while header := _CHUNK_SIZE_PATTERN.match(stream.readline(_READ_BYTES)):
        if not (remaining_bytes := int(header[1], 16)):
            return
        while data := stream.read(min(remaining_bytes, _READ_BYTES)):
            remaining_bytes -= len(data)
            yield data
        if stream.read(2) != b"\r\n":
            break
    raise _FramingError


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields
