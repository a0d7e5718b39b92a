"""Read and write WARC 1.1 records, either uncompressed or with one gzip member per record."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

Headers = dict[str, str]
HTTP_CONTENT_TYPE = "application/http"
# HTTP headers are merged into the record's WARC headers under this prefix.
HTTP_HEADER_PREFIX = "http:"
HTTP_STATUS = HTTP_HEADER_PREFIX + ":status"
MAX_DECOMPRESSED_BYTES = 64 << 20

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose "sl" extra field stores the member's compressed and uncompressed lengths.
_MEMBER_HEADER_PREFIX = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_LENGTHS = struct.Struct("<II")
_MEMBER_HEADER_BYTES = len(_MEMBER_HEADER_PREFIX) + _LENGTHS.size
_INFLATE_BYTES = 512
_MAX_LINE_BYTES = 1 << 24
_STATUS_LINE = re.compile(rb"HTTP/\S+ +([0-9]{3})\b")
_CHUNK_START = re.compile(rb"(?:\A|\r\n)([0-9A-Fa-f]+) *(?:;[^\r\n]*)?\r\n")


def encode_record(headers: Mapping[str, object], payload: bytes) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding line breaks in headers."""
    fields = {**headers, "Content-Length": len(payload)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped_lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return (
        "\r\n".join(["WARC/1.1", *escaped_lines, "", ""]).encode()
        + payload
        + b"\r\n\r\n"
    )


def gzip_member(record: bytes, level: int = 1) -> bytes:
    """Compress a record into a gzip member that stores its length, so readers can seek past it."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    lengths = _LENGTHS.pack(
        _MEMBER_HEADER_BYTES + len(compressed) + _LENGTHS.size, len(record)
    )
    return (
        _MEMBER_HEADER_PREFIX
        + lengths
        + compressed
        + _LENGTHS.pack(zlib.crc32(record), len(record))
    )


def read_records(
    file: BinaryIO,
    end: int,
    predicate: Callable[[Headers], bool],
    read_payloads: bool = True,
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield ``(headers, payload)`` for records before offset ``end`` that match ``predicate``.

    WARC and HTTP headers are parsed first, with lowercased names, and the payload is read only on
    a match. Other payloads are skipped by seeking, or decompressed and discarded if the gzip
    members don't store their length. A corrupt archive raises an error.
    """
    while (start := file.tell()) < end:
        member_header = file.read(_MEMBER_HEADER_BYTES)
        if not member_header.startswith(_MEMBER_HEADER_PREFIX):
            file.seek(start)
            if member_header.startswith(_GZIP_MAGIC):
                gzip_stream = gzip.GzipFile(
                    fileobj=_BoundedReader(file, end), mode="rb"
                )
                yield from _read_plain_records(
                    gzip_stream, None, predicate, read_payloads
                )
            else:
                yield from _read_plain_records(file, end, predicate, read_payloads)
            return
        member_end = (
            start + _LENGTHS.unpack_from(member_header, len(_MEMBER_HEADER_PREFIX))[0]
        )
        if not start < member_end <= end:
            raise ValueError(f"the gzip member at byte {start} is cut off")
        headers, length, body_offset = _read_member_headers(file)
        if predicate(headers):
            payload = None
            if read_payloads:
                file.seek(start)
                record = zlib.decompress(
                    file.read(member_end - start), 16 + zlib.MAX_WBITS
                )
                payload = _read_payload(
                    io.BytesIO(record[body_offset:]), headers, length
                )
            yield headers, payload
        file.seek(member_end)


def find_split_offsets(file: BinaryIO, split_bytes: int) -> list[int]:
    """Find split offsets at least ``split_bytes`` apart in an archive written by any tool.

    Records are scanned sequentially, so payload bytes can't be mistaken for a record boundary. A
    compressed archive can only be split where a record and a gzip member start at the same point.
    """
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(0)
    member_offsets = dict(_iter_member_offsets(file, split_bytes)) if is_gzip else {}
    file.seek(0)
    stream = gzip.GzipFile(fileobj=file, mode="rb") if is_gzip else file
    offsets = [0]
    for line in _iter_version_lines(stream, None):
        start = stream.tell() - len(line)
        offset = member_offsets.get(start, 0) if is_gzip else start
        if offset - offsets[-1] >= split_bytes:
            offsets.append(offset)
        _skip(stream, _read_headers(line, stream)[1])
    return offsets[1:]


def decompress_payload(payload: bytes, headers: Headers) -> bytes:
    """Decompress a gzip- or deflate-encoded body. Return it unchanged if corrupt or too large."""
    if headers.get(HTTP_HEADER_PREFIX + "content-encoding", "").lower() not in (
        "gzip",
        "x-gzip",
        "deflate",
    ):
        return payload
    decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)
    try:
        content = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
    except zlib.error:
        return payload
    return content if decompressor.eof and not decompressor.unused_data else payload


@dataclass(frozen=True)
class _BoundedReader:
    """A file wrapper that reports EOF at offset ``end``."""

    file: BinaryIO
    end: int

    def read(self, size: int) -> bytes:
        return self.file.read(min(size, self.end - self.file.tell()))


def _iter_member_offsets(file: BinaryIO, split_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield (uncompressed, compressed) offsets of gzip members at least ``split_bytes`` apart."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    uncompressed_offset = 0
    last_offset = 0
    while chunk := file.read(1 << 14):
        uncompressed_offset += len(decompressor.decompress(chunk))
        if decompressor.eof:
            offset = file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            if offset - last_offset >= split_bytes:
                last_offset = offset
                yield uncompressed_offset, offset


def _iter_version_lines(stream: BinaryIO, end: int | None) -> Iterator[bytes]:
    """Yield the version line of each record. The caller must read or skip the rest of it."""
    while (end is None or stream.tell() < end) and (
        line := stream.readline(_MAX_LINE_BYTES)
    ):
        if not line.isspace():
            yield line


def _read_plain_records(
    stream: BinaryIO,
    end: int | None,
    predicate: Callable[[Headers], bool],
    read_payloads: bool,
) -> Iterator[tuple[Headers, bytes | None]]:
    for line in _iter_version_lines(stream, end):
        headers, length = _read_headers(line, stream)
        matches = predicate(headers)
        payload = (
            _read_payload(stream, headers, length)
            if matches and read_payloads
            else _skip(stream, length)
        )
        if matches:
            yield headers, payload


def _read_member_headers(file: BinaryIO) -> tuple[Headers, int, int]:
    """Decompress just enough for :func:`_read_headers`; return its result and the body offset."""
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    buffer = b""
    while not decompressor.eof and (chunk := file.read(_INFLATE_BYTES)):
        buffer += decompressor.decompress(chunk)
        warc_headers, blank_line, block = buffer.partition(b"\r\n\r\n")
        if blank_line and (
            HTTP_CONTENT_TYPE.encode() not in warc_headers or blank_line in block
        ):
            break
    stream = io.BytesIO(buffer)
    return *_read_headers(stream.readline(), stream), stream.tell()


def _read_headers(version: bytes, stream: BinaryIO) -> tuple[Headers, int]:
    """Read a record's WARC headers and any HTTP headers, and return them with the body length."""
    if not version.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {version[:40]!r}")
    headers = _parse_header_fields(iter(lambda: stream.readline(_MAX_LINE_BYTES), b""))
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a WARC record lacks a valid Content-Length")
    if not headers.get("content-type", "").startswith(HTTP_CONTENT_TYPE):
        return headers, int(headers["content-length"])
    end = stream.tell() + int(headers["content-length"])
    lines = iter(
        lambda: stream.readline(min(end - stream.tell(), _MAX_LINE_BYTES)), b""
    )
    if status_match := _STATUS_LINE.match(next(lines, b"")):
        headers[HTTP_STATUS] = status_match[1].decode()
    headers |= {
        HTTP_HEADER_PREFIX + name: value
        for name, value in _parse_header_fields(lines).items()
    }
    return headers, end - stream.tell()


def _parse_header_fields(lines: Iterable[bytes]) -> Headers:
    """Parse header fields up to the first empty line."""
    headers, name = {}, None
    for raw_line in lines:
        if not (line := raw_line.decode(errors="replace").rstrip("\r\n")):
            break
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers


def _read_payload(stream: BinaryIO, headers: Headers, length: int) -> bytes:
    body = _read_exactly(stream, length)
    is_chunked = (
        "chunked" in headers.get(HTTP_HEADER_PREFIX + "transfer-encoding", "").lower()
    )
    return _decode_chunked(body) if is_chunked else body


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers decode the body but keep the header. Such bodies are returned unchanged.
    """
    chunks, position = [], 0
    while chunk_header := _CHUNK_START.match(body, position):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        position = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : position])
    return body


def _skip(stream: BinaryIO, length: int) -> None:
    if length:
        stream.seek(length - 1, io.SEEK_CUR)
        _read_exactly(stream, 1)


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    if len(content := stream.read(length)) < length:
        raise ValueError("a WARC record is cut off")
    return content
