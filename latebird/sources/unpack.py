"""Decompress delivered files into line-aligned text blocks. This is the only load step that requires Python."""

import bz2
import codecs
import io
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCKS_IN_MEMORY = 32

BLOCK_SCHEMA = (
    "file_name string, refusal string, header string, first_line bigint, text string"
)

_BLOCK_TYPES = pa.schema(
    {
        "file_name": pa.string(),
        "refusal": pa.string(),
        "header": pa.string(),
        "first_line": pa.int64(),
        "text": pa.string(),
    }
)


class _StrictBzip2Reader(io.RawIOBase):
    """Reader that accepts only complete bzip2 streams. ``bz2.open`` ignores a later stream with a corrupt start."""

    def __init__(self, content: bytes):
        self._source = io.BytesIO(content)
        self._stream = bz2.BZ2Decompressor()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data:
            chunk = b""
            if self._stream.eof:
                chunk = self._stream.unused_data or self._source.read(
                    io.DEFAULT_BUFFER_SIZE
                )
                if not chunk:
                    return 0
                self._stream = bz2.BZ2Decompressor()
            elif self._stream.needs_input and not (
                chunk := self._source.read(io.DEFAULT_BUFFER_SIZE)
            ):
                raise EOFError("The file ends inside a bzip2 stream")
            data = self._stream.decompress(chunk, len(buffer))
        buffer[: len(data)] = data
        return len(data)


def _decode_text(data: bytes) -> str:
    return data.replace(b"\r\n", b"\n").decode(errors="replace")


def _split_into_blocks(content: bytes, compressed: bool) -> Iterator[dict]:
    """Split the text after the header into line-aligned blocks. Always yields at least one block."""
    stream = (
        io.BufferedReader(_StrictBzip2Reader(content))
        if compressed
        else io.BytesIO(content)
    )
    header = _decode_text(stream.readline().removeprefix(codecs.BOM_UTF8))
    next_line = 2
    while header == "\n":
        header = _decode_text(stream.readline())
        next_line = next_line + 1
    while True:
        data = stream.read(BLOCK_BYTES) + stream.readline()
        yield {
            "header": header.removesuffix("\n"),
            "first_line": next_line,
            "text": _decode_text(data),
        }
        if len(data) < BLOCK_BYTES:
            return
        next_line += data.count(b"\n")


def _file_blocks(content: bytes, compressed: bool) -> Iterable[dict]:
    """Return a file's blocks, or one rejection block if it is corrupt. Large files are read twice to limit memory."""
    if not compressed:
        return _split_into_blocks(content, compressed)
    try:
        blocks = _split_into_blocks(content, compressed)
        buffered_blocks = list(islice(blocks, BLOCKS_IN_MEMORY))
        n_remaining = sum(1 for _ in blocks)
    except (OSError, EOFError):
        return [{"refusal": "unreadable", "text": ""}]
    return _split_into_blocks(content, compressed) if n_remaining else buffered_blocks


def unpack_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert ``(file_name, refusal, compressed, content)`` rows to blocks. A rejected file yields one empty block."""
    for batch in batches:
        rows, buffered_size = [], 0
        for name, rejection, compressed, content in zip(*batch.to_pydict().values()):
            for block in (
                [{"refusal": rejection, "text": ""}]
                if rejection
                else _file_blocks(content, compressed)
            ):
                if buffered_size >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _BLOCK_TYPES)
                    rows, buffered_size = [], 0
                rows.append({"file_name": name, **block})
                buffered_size += len(block["text"])
        yield pa.RecordBatch.from_pylist(rows, _BLOCK_TYPES)
