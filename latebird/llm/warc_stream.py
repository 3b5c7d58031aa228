"""Streaming WARC serialization and parsing, one chunk at a time to avoid buffering whole records in memory."""

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO

_VERSION = "WARC/1.1"
_RECORD_END = b"\r\n\r\n"
_MAX_HEAD_BYTES = 16 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_DIGEST_LABEL = "sha256:"


class CorruptArchiveError(ValueError):
    """Raised when an archive or chunk table contains malformed, incomplete or inconsistent records."""


def _get_header(headers: dict[str, str], name: str) -> str:
    return next((value for key, value in headers.items() if key.lower() == name), "")


def _serialize_record_head(chunk: dict) -> bytes:
    fields = [
        (name, value)
        for name, value in chunk["headers"]
        if name.lower() != "content-length"
    ]
    fields.append(("Content-Length", len(chunk["http_head"]) + chunk["payload_bytes"]))
    lines = [_VERSION, *(f"{name}: {value}" for name, value in fields)]
    if any("\r" in line or "\n" in line for line in lines):
        raise CorruptArchiveError(
            f"A header of {chunk['record_id']} holds a line break"
        )
    return "\r\n".join(lines).encode() + _RECORD_END + chunk["http_head"]


def compress_records(
    chunks: Iterable[dict], level: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield compressed bytes and an end-of-record flag for each chunk. Each record is a separate gzip member."""
    expected_key, n_bytes, compressor = None, 0, None
    for chunk in chunks:
        if (chunk["record_id"], chunk["chunk_no"]) != (
            expected_key or (chunk["record_id"], 0)
        ):
            raise CorruptArchiveError(
                f"Chunk {chunk['chunk_no']} of {chunk['record_id']} is out of order"
            )
        data = chunk["data"]
        if not expected_key:
            n_bytes = 0
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            data = _serialize_record_head(chunk) + data
        n_bytes += len(chunk["data"])
        if not chunk["is_last"]:
            expected_key = chunk["record_id"], chunk["chunk_no"] + 1
            yield compressor.compress(data), False
        elif n_bytes == chunk["payload_bytes"]:
            expected_key = None
            yield compressor.compress(data + _RECORD_END) + compressor.flush(), True
        else:
            raise CorruptArchiveError(
                f"The chunks of {chunk['record_id']} do not add up to its payload"
            )
    if expected_key:
        raise CorruptArchiveError(f"The last chunk of {expected_key[0]} is missing")


def _read_head(stream: BinaryIO, limit: int) -> list[bytes]:
    """Read lines up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if not line.rstrip(b"\r\n"):
            break
    return lines


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    if not lines[0].startswith(b"WARC/") or lines[-1].rstrip(b"\r\n"):
        raise CorruptArchiveError(
            f"Expected the header of a record, found {lines[0][:40]!r}"
        )
    headers, name = {}, ""
    for line in (line.decode(errors="replace") for line in lines[1:-1]):
        if name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = map(str.strip, line.partition(":"))
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not _get_header(headers, "content-length").isdecimal():
        raise CorruptArchiveError("A record has no Content-Length")
    return headers


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of an uncompressed WARC stream, each with the running SHA-256 of its record's payload.

    Raises if a record is truncated, or if a payload does not match the hexadecimal SHA-256 in its header.
    """
    while lines := _read_head(stream, _MAX_HEAD_BYTES):
        headers = _parse_headers(lines)
        record_id = _get_header(headers, "warc-record-id")
        n_left = int(_get_header(headers, "content-length"))
        is_http = (
            _get_header(headers, "content-type").lower().startswith("application/http")
        )
        http_head = (
            b"".join(_read_head(stream, min(n_left, _MAX_HEAD_BYTES)))
            if is_http
            else b""
        )
        n_left -= len(http_head)
        meta = {
            "record_id": record_id,
            "headers": [*headers.items()],
            "http_head": http_head,
            "payload_bytes": n_left,
        }
        digest = hashlib.sha256()
        for index in count():
            read_size = min(n_left, chunk_bytes)
            data = stream.read(read_size)
            n_left -= read_size
            if len(data) < read_size or (
                not n_left and stream.read(len(_RECORD_END)) != _RECORD_END
            ):
                raise CorruptArchiveError(
                    f"{record_id} does not have the length that it states"
                )
            digest.update(data)
            if not n_left and _has_digest_mismatch(headers, digest.hexdigest()):
                raise CorruptArchiveError(
                    f"{record_id} does not have the digest that it states"
                )
            yield meta | {
                "chunk_no": index,
                "is_last": not n_left,
                "data": data,
                "sha256_so_far": digest.hexdigest(),
            }
            if not n_left:
                break


def _has_digest_mismatch(headers: dict[str, str], digest: str) -> bool:
    expected = _get_header(headers, "warc-payload-digest").lower()
    actual = _DIGEST_LABEL + digest
    is_comparable = expected.startswith(_DIGEST_LABEL) and len(expected) == len(actual)
    return (
        is_comparable
        and expected != actual
        and _get_header(headers, "warc-type") != "revisit"
    )
