"""Low-level WARC record I/O. Headers are parsed first so that unneeded blocks can be skipped."""

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_START_OF_RECORD = b"WARC/"
_END_OF_RECORD = b"\r\n\r\n"
_READ_BYTES = 2**16
_MAX_HEADER_BYTES = 2**24

# A stored (uncompressed) deflate block holds fewer bytes than this, so an archive nested in a
# record's payload never appears as a run of intact gzip members this long.
_PROBE_BYTES = 2**16

# A gzip header with a single extra field, "sl", holding the member's compressed and uncompressed
# sizes. Crawlers write it so that readers can seek to the next record.
_GZIP_HEADER_FORMAT = "<4s6s6sII"
_GZIP_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_GZIP_FEXTRA_PREFIX = b"\x1f\x8b\x08\x04"
_GZIP_DEFAULT_METADATA = b"\0\0\0\0\0\xff"
_SKIP_LENGTHS_FIELD = b"\x0c\0sl\x08\0"


class PlainStream:
    """A stream over an uncompressed archive."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self.read = file.read
        self.readline = file.readline

    def skip(self, size: int) -> None:
        if size:
            self._file.seek(size - 1, io.SEEK_CUR)
            if not self._file.read(1):
                raise ValueError("the file ends inside a record")


class GzipStream:
    """A stream that lazily decompresses the gzip members starting before offset ``end``."""

    # Large enough for the headers of most records.
    _STEP = 1024

    def __init__(self, file: BinaryIO, end: int):
        self._file, self._end = file, end
        self._inflater = None
        self._input = self._output = b""
        self._member_end = self._uninflated = 0

    def readline(self, limit: int) -> bytes:
        while not (line_end := self._output.find(b"\n", 0, limit) + 1):
            if len(self._output) >= limit or not self._inflate(
                self._STEP + len(self._output)
            ):
                return self._take(limit)
        return self._take(line_end)

    def read(self, size: int) -> bytes:
        chunks = []
        while size and (self._output or self._inflate(size)):
            chunks.append(self._take(size))
            size -= len(chunks[-1])
        return b"".join(chunks)

    def skip(self, size: int) -> None:
        remaining_bytes = len(self._output) + self._uninflated
        if (
            self._inflater
            and self._member_end
            and remaining_bytes == size + len(_END_OF_RECORD)
        ):
            self._file.seek(self._member_end - 1)
            self._inflater, self._input, self._output = None, b"", b""
            size = 0 if self._file.read(1) else remaining_bytes
        while size:
            if not (skipped_bytes := len(self.read(min(size, _READ_BYTES)))):
                raise ValueError("the file ends inside a record")
            size -= skipped_bytes

    def _take(self, size: int) -> bytes:
        data, self._output = self._output[:size], self._output[size:]
        return data

    def _inflate(self, size: int) -> bool:
        """Decompress up to ``size`` bytes into the output buffer. Return False at end of input."""
        while self._inflater or self._open_member():
            self._input = self._input or self._file.read(_READ_BYTES)
            if not self._input:
                raise ValueError("the file ends inside a gzip member")
            data = self._inflater.decompress(self._input, size)
            self._input = self._inflater.unconsumed_tail
            self._uninflated -= len(data)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
                self._inflater = None
            if data:
                self._output += data
                return True
        return False

    def _open_member(self) -> bool:
        start = self._file.tell()
        self._input = self._file.read(4 * self._STEP) if start < self._end else b""
        header = self._input[:_GZIP_HEADER_BYTES].ljust(_GZIP_HEADER_BYTES)
        prefix, _, field, compressed_size, self._uninflated = struct.unpack(
            _GZIP_HEADER_FORMAT, header
        )
        has_sizes = (prefix, field) == (
            _GZIP_FEXTRA_PREFIX,
            _SKIP_LENGTHS_FIELD,
        ) and compressed_size > len(header)
        self._member_end = start + compressed_size if has_sizes else 0
        self._inflater = (
            zlib.decompressobj(16 + zlib.MAX_WBITS) if self._input else None
        )
        return bool(self._input)


class Block:
    """A record's content block, read on demand."""

    def __init__(self, stream: PlainStream | GzipStream, length: int):
        self._stream = stream
        self.unread = length

    def readline(self, limit: int) -> bytes:
        line = self._stream.readline(min(limit, self.unread))
        self.unread -= len(line)
        return line

    def read(self) -> bytes:
        data = self._stream.read(self.unread)
        if len(data) < self.unread:
            raise ValueError("the file ends inside a record")
        self.unread = 0
        return data


Record = tuple[dict[str, str], Block]


def read_records(
    file: BinaryIO, start: int = 0, stop: int | None = None
) -> Iterator[Record]:
    """Yield each record's headers, keyed by lowercase name, and its block.

    A block is only valid until the next record is read. Adjacent byte ranges yield each record
    exactly once, because both ends of a range advance to the next gzip member that starts a record.
    Uncompressed and single-member files are not splittable, and are read in full by the range that
    starts at 0.
    """
    file_size = file.seek(0, io.SEEK_END)
    stop = file_size if stop is None else min(stop, file_size)
    file.seek(0)
    if file.read(len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        if start == 0:
            file.seek(0)
            yield from _parse_records(PlainStream(file))
        return
    split_start = _find_split_offset(file, start, stop) if start else 0
    if split_start < stop:
        end = _find_split_offset(file, stop, file_size)
        file.seek(split_start)
        yield from _parse_records(GzipStream(file, end))
        if file.tell() != end:
            raise ValueError(f"a gzip member holds another at byte {end}")


def _find_split_offset(file: BinaryIO, start: int, stop: int) -> int:
    """Return the first offset in the range where a gzip member starts a record, else ``stop``."""
    for offset in range(start, stop, _READ_BYTES):
        file.seek(offset)
        window = file.read(min(_READ_BYTES, stop - offset) + len(_GZIP_MAGIC) - 1)
        for match in re.finditer(_GZIP_MAGIC, window):
            if _is_record_start(file, offset + match.start()):
                return offset + match.start()
    return stop


def _is_record_start(file: BinaryIO, offset: int) -> bool:
    file.seek(offset)
    stream = GzipStream(file, offset + _PROBE_BYTES)
    try:
        is_record = stream.read(len(_START_OF_RECORD)) == _START_OF_RECORD
        while is_record and stream.read(_READ_BYTES):
            pass
    except (ValueError, zlib.error):
        return False
    return is_record


def _parse_records(stream: PlainStream | GzipStream) -> Iterator[Record]:
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(_START_OF_RECORD):
            raise ValueError(f"a record starts with {line[:40]!r}")
        headers = _read_fields(stream)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        block = Block(stream, int(headers["content-length"]))
        yield headers, block
        if block.unread:
            stream.skip(block.unread)


def read_http_head(block: Block) -> tuple[int | None, dict[str, str]]:
    """Read the HTTP status code (None unless it is a response) and headers from a block."""
    tokens = block.readline(_MAX_HEADER_BYTES).split()
    has_status = len(tokens) > 1 and len(tokens[1]) == 3 and tokens[1].isdigit()
    return int(tokens[1]) if has_status else None, _read_fields(block)


def decode_body(body: bytes, http_headers: Mapping[str, str]) -> bytes:
    """Dechunk and decompress an HTTP body, skipping any declared encoding that fails to decode."""
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    if http_headers.get("content-encoding", "").lower() not in (
        "gzip",
        "x-gzip",
        "deflate",
    ):
        return body
    try:
        return zlib.decompress(body, 32 + zlib.MAX_WBITS)
    except zlib.error:
        return body


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    try:
        while chunk_size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(chunk_size))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)


def _read_fields(stream: PlainStream | GzipStream | Block) -> dict[str, str]:
    """Parse header fields up to an empty line, unfolding lines and joining repeated fields."""
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_HEADER_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name in fields:
            fields[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding line breaks in values."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    lines = [field.replace("\r", "%0D").replace("\n", "%0A") for field in fields]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    return b"".join([header_text.encode(), block, _END_OF_RECORD])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into its own gzip member, with its sizes in the "sl" extra field."""
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    body_and_trailer = zlib.compress(record, level, -zlib.MAX_WBITS) + trailer
    sizes = _GZIP_HEADER_BYTES + len(body_and_trailer), len(record)
    header = struct.pack(
        _GZIP_HEADER_FORMAT,
        _GZIP_FEXTRA_PREFIX,
        _GZIP_DEFAULT_METADATA,
        _SKIP_LENGTHS_FIELD,
        *sizes,
    )
    return header + body_and_trailer
