"""Read and write individual WARC records. Headers are parsed eagerly and blocks are read lazily.

Unread blocks are skipped without decoding. Skipping is a seek for uncompressed files and for gzip
members that declare their length in the ``sl`` extra field, as those written here do. Any other
member must be decompressed to find its end, but the output is discarded chunk by chunk.
"""

import base64
import hashlib
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with an "sl" extra field. The member's compressed and uncompressed sizes follow it.
_GZIP_WITH_LENGTHS = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_LENGTHS = struct.Struct("<II")
_RECORD_END = b"\r\n\r\n"
_MAX_LINE_BYTES = 16 * 1024 * 1024
_READ_BYTES = 1024 * 1024
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(;[^\r\n]*)?\r\n")
_RECORD_START_PATTERN = re.compile(rb"\x1f\x8b\x08|(?<=\n)WARC/\d\.\d+\r\n")
_SEARCH_BYTES, _PROBE_BYTES = 256 * 1024, 4_096


class CorruptRecordError(ValueError):
    """Raised when the record or gzip member at ``offset`` cannot be read."""

    def __init__(self, offset: int, reason: str):
        super().__init__(reason)
        self.offset = offset


@contextmanager
def damage_at(offset: int) -> Iterator[None]:
    """Re-raise decoding errors as a ``CorruptRecordError`` at ``offset``."""
    try:
        yield
    except (ValueError, zlib.error) as error:
        raise CorruptRecordError(offset, str(error)) from error


class Record:
    """A record with parsed headers. Its block is only readable until the iterator advances."""

    def __init__(self, offset: int, stream: BinaryIO):
        self.offset = offset
        self.headers = read_header_fields(stream)
        self._stream = stream
        if not self.headers.get("content-length", "").isdecimal():
            raise ValueError("the record has no length")
        self.unread = int(self.headers["content-length"])

    def readline(self, limit: int = _MAX_LINE_BYTES) -> bytes:
        """Read the next line of the block."""
        line = self._stream.readline(min(limit, self.unread))
        self.unread -= len(line)
        return line

    def read(self) -> bytes:
        """Read the rest of the block."""
        # Read in chunks: a corrupt header can declare any length, so it must not size a buffer.
        chunks = []
        while chunk := self._stream.read(min(self.unread, _READ_BYTES)):
            chunks.append(chunk)
            self.unread -= len(chunk)
        if self.unread:
            raise ValueError("the record is cut off")
        return b"".join(chunks)


def read_records(file: io.BufferedReader, start: int, end: int) -> Iterator[Record]:
    """Yield the records that begin in ``[start, end)`` of an uncompressed or gzipped file."""
    file.seek(start)
    while (offset := file.tell()) < end:
        prefix = file.read(len(_GZIP_WITH_LENGTHS) + _LENGTHS.size)
        file.seek(offset)
        with damage_at(offset):
            if not prefix:
                raise ValueError("the file is cut off")
            if prefix.startswith(_GZIP_MAGIC):
                yield from _read_member_records(file, offset, prefix)
            elif _starts_record(file.readline(_MAX_LINE_BYTES)):
                record = Record(offset, file)
                if file.tell() + record.unread > end:
                    raise ValueError("the record is cut off")
                yield record
                file.seek(record.unread, io.SEEK_CUR)


def find_next_record_offset(file: io.BufferedReader, offset: int, end: int) -> int:
    """Return the next likely record start after ``offset``, or ``end`` if none comes before it."""
    for window_start in range(offset, end, _SEARCH_BYTES):
        file.seek(window_start)
        data = file.read(_SEARCH_BYTES + _PROBE_BYTES)
        for match in _RECORD_START_PATTERN.finditer(data, 1):
            if _is_gzipped_warc(data[match.start() : match.start() + _PROBE_BYTES]):
                return min(window_start + match.start(), end)
        if len(data) <= _SEARCH_BYTES:
            break
    return end


def read_header_fields(stream: BinaryIO | Record) -> dict[str, str]:
    """Parse headers up to a blank line, lower-casing names and comma-joining repeated fields."""
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name is not None:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def decode_chunked_body(body: bytes) -> bytes:
    """Decode an HTTP body that uses chunked transfer encoding.

    Some crawlers decode the body but keep the Transfer-Encoding header, so a body that is not a
    complete chunk sequence is returned unchanged.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        start = size_match.end()
        end = size_match.end() + int(size_match[1], 16)
        if start == end:
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[start:end])
        position = end + 2
    return body


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a header: the first line, the non-None fields and a terminating blank line."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return "\r\n".join([first_line, *escaped]).encode() + _RECORD_END


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record."""
    return (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _RECORD_END
    )


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record into its own gzip member, with its sizes in the ``sl`` extra field."""
    body = zlib.compress(record, level, wbits=-15) + _LENGTHS.pack(
        zlib.crc32(record), len(record)
    )
    size = len(_GZIP_WITH_LENGTHS) + _LENGTHS.size + len(body)
    return _GZIP_WITH_LENGTHS + _LENGTHS.pack(size, len(record)) + body


def payload_digest(payload: bytes) -> str:
    """Return the payload's digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _is_gzipped_warc(data: bytes) -> bool:
    if not data.startswith(_GZIP_MAGIC):
        return data.startswith(b"WARC/")
    try:
        return zlib.decompressobj(wbits=31).decompress(data, len(b"WARC/")) == b"WARC/"
    except zlib.error:
        return False


def _starts_record(line: bytes) -> bool:
    if line.strip() and not line.startswith(b"WARC/"):
        raise ValueError("no record starts here")
    return bool(line.strip())


def _read_member_records(
    file: io.BufferedReader, offset: int, header: bytes
) -> Iterator[Record]:
    """Yield the records in the gzip member at ``offset``, leaving the file at the member's end."""
    has_sizes = header[3:4] == b"\x04" and header[10:16] == _GZIP_WITH_LENGTHS[10:]
    compressed_size, uncompressed_size = (
        _LENGTHS.unpack(header[-_LENGTHS.size :]) if has_sizes else (0, 0)
    )
    member = io.BufferedReader(_GzipMemberReader(file), buffer_size=1_024)
    while line := member.readline(_MAX_LINE_BYTES):
        if _starts_record(line):
            yield (record := Record(offset, member))
            is_last = (
                member.tell() + record.unread + len(_RECORD_END) == uncompressed_size
            )
            if record.unread and is_last and compressed_size > len(header):
                file.seek(offset + compressed_size)
                return
            while skipped := member.read(min(record.unread, _READ_BYTES)):
                record.unread -= len(skipped)
            if record.unread:
                raise ValueError("the record is cut off")


class _GzipMemberReader(io.RawIOBase):
    """A raw stream that lazily decompresses a single gzip member."""

    def __init__(self, file: io.BufferedReader):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(4_096)
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise ValueError("a gzip member is cut off")
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
