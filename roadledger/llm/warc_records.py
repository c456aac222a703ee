"""Parse and serialise WARC records (ISO 28500): a header followed by a skippable content block."""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

# A gzip header (RFC 1952) with one extra field, "ML", that holds the member length.
_MEMBER_HEADER_PREFIX = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack(
    "<H2sH", 12, b"ML", 8
)
_MEMBER_HEADER_BYTES = len(_MEMBER_HEADER_PREFIX) + 8
_GZIP_MAGIC = _MEMBER_HEADER_PREFIX[:2]
_MAX_HEADER_BYTES = 1 << 20
_BUFFER_BYTES = 256 << 10

# Maps column names to WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record, omitting null fields and percent-encoding line breaks in the others."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def gzip_member(record: bytes, level: int) -> bytes:
    """Build a standard gzip member with a length field, so skipping it needs no decompression."""
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    body = compressor.compress(record) + compressor.flush()
    body += struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    return (
        _MEMBER_HEADER_PREFIX
        + struct.pack("<Q", _MEMBER_HEADER_BYTES + len(body))
        + body
    )


def read_records(
    file: BinaryIO,
    predicate: Callable[[dict], bool],
    include_blocks: bool,
    stop: int | None = None,
) -> Iterator[dict]:
    """Yield the records of a plain or gzipped file whose header columns match ``predicate``.

    Blocks are read only for matching records, and only if ``include_blocks`` is set. Other blocks
    are skipped, which still requires decompressing them in gzip members of unknown length. Reads
    from the current position until EOF, or until the record that starts at byte offset ``stop``.
    """
    if stop is not None:
        file = io.BufferedReader(_FileSlice(file, file.tell(), stop), _BUFFER_BYTES)
    for stream, is_single_record in _iter_streams(file):
        while record := _read_header(stream):
            is_match = predicate(record)
            if is_match and include_blocks:
                record |= _read_block(stream, record)
            elif not is_single_record:
                _skip(stream, record["content_length"])
            if is_match:
                yield record
            if is_single_record:
                break


class _FileSlice(io.RawIOBase):
    """Unbuffered view of a file, positioned at ``start``, that reports EOF at ``stop``."""

    def __init__(self, file: BinaryIO, start: int, stop: int):
        self._file = file
        self._place = file.seek(start)
        self._stop = stop

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = {io.SEEK_SET: 0, io.SEEK_CUR: self._place, io.SEEK_END: self._stop}[
            whence
        ]
        self._place = self._file.seek(min(origin + offset, self._stop))
        return self._place

    def readinto(self, buffer) -> int:
        data = self._file.read(min(len(buffer), self._stop - self._place))
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)


def _iter_streams(file: BinaryIO) -> Iterator[tuple[BinaryIO, bool]]:
    """Yield ``(stream, is_single_record)`` pairs covering the file's uncompressed content."""
    while (header := file.read(_MEMBER_HEADER_BYTES))[:-8] == _MEMBER_HEADER_PREFIX:
        start = file.tell() - len(header)
        size = int.from_bytes(header[-8:], "little")
        if size <= len(header):
            raise ValueError("a gzip member states an impossible length")
        yield gzip.GzipFile(
            fileobj=_FileSlice(file, start, start + size), mode="rb"
        ), True
        _skip(file, start + size - file.tell())
    file.seek(-len(header), io.SEEK_CUR)
    yield (
        gzip.GzipFile(fileobj=file, mode="rb")
        if header.startswith(_GZIP_MAGIC)
        else file
    ), False


def _read_header(stream: BinaryIO) -> dict | None:
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:40]!r}")
    fields = {}
    name = ""
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        if not line:
            raise EOFError("a header does not end")
        remaining_bytes = remaining_bytes - len(line)
        text = line.decode(errors="replace")
        if text[0] in " \t":
            value = f"{fields.get(name, '')} {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
        fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    record = {
        column: fields.get(field.lower()) for column, field in HEADER_FIELDS.items()
    }
    return record | {"content_length": int(fields["content-length"]), "headers": fields}


def _read_block(stream: BinaryIO, record: dict) -> dict:
    block = _read_exactly(stream, record["content_length"])
    if not (record["content_type"] or "").lower().startswith("application/http"):
        return {"payload": block}
    http_head, _, payload = block.partition(b"\r\n\r\n")
    return {"http_head": http_head.decode("latin-1"), "payload": payload}


def _skip(stream: BinaryIO, size: int) -> None:
    if size:
        stream.seek(size - 1, io.SEEK_CUR)
        _read_exactly(stream, 1)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size:
        raise EOFError("the file ends inside a record")
    return data
