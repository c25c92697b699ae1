"""Read and write individual WARC records (ISO 28500), uncompressed or gzip-compressed."""

import base64
import gzip
import hashlib
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Header prefix of a gzip member whose "sl" (skip lengths) extra field stores the compressed and
# uncompressed sizes, so that a reader can skip the member without decompressing it.
_SIZED_GZIP_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_MEMBER_HEADER_BYTES = len(_SIZED_GZIP_HEADER) + 8
_MEMBER_TRAILER_BYTES = 8
_INFLATE_CHUNK_BYTES = 512
_MAX_HEADER_LINE_BYTES = 2**24
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block if requested."""

    headers: dict[str, str]
    block: bytes | None


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format: ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialise_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record, omitting null fields and percent-encoding line breaks in fields."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_text = "\r\n".join(
        ["WARC/1.1", *(line.translate(_LINE_BREAK_ESCAPES) for line in lines), "", ""]
    )
    return header_text.encode() + block + b"\r\n\r\n"


def gzip_member(record: bytes) -> bytes:
    """Compress a record into a standalone gzip member with its size in the header."""
    deflated = zlib.compress(record, wbits=-zlib.MAX_WBITS)
    sizes = _MEMBER_HEADER_BYTES + len(deflated) + _MEMBER_TRAILER_BYTES, len(record)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    return _SIZED_GZIP_HEADER + struct.pack("<II", *sizes) + deflated + trailer


def read_records(
    file: BinaryIO,
    predicate: Callable[[dict[str, str]], bool],
    with_blocks: bool = True,
) -> Iterator[Record]:
    """Yield the records of a seekable file whose header fields satisfy ``predicate``.

    A block is read only if its header matches. Other blocks are skipped with a seek in uncompressed
    files and sized gzip members; in any other gzip stream they must be decompressed to find the
    next record, and are then discarded. A corrupt or truncated record raises an error.
    """
    for headers, read_block in _iter_headers(file):
        if predicate(headers):
            length = int(headers["content-length"])
            block = read_block(length) if with_blocks else None
            if with_blocks and len(block) < length:
                raise EOFError("the archive ends inside a record")
            yield Record(headers, block)


def _iter_headers(
    file: BinaryIO,
) -> Iterator[tuple[dict[str, str], Callable[[int], bytes]]]:
    """Yield each record's header fields, with a function that reads its block."""
    offset, file_size = 0, file.seek(0, io.SEEK_END)
    while offset < file_size:
        file.seek(offset)
        prefix = file.read(_MEMBER_HEADER_BYTES)
        if (
            prefix[:4] != _SIZED_GZIP_HEADER[:4]
            or prefix[10:16] != _SIZED_GZIP_HEADER[10:]
        ):
            file.seek(offset)
            is_gzip = prefix[:2] == _SIZED_GZIP_HEADER[:2]
            yield from _iter_stream_headers(
                gzip.GzipFile(fileobj=file, mode="rb") if is_gzip else file
            )
            return
        member_size = int.from_bytes(prefix[16:20], "little")
        if not _MEMBER_HEADER_BYTES < member_size <= file_size - offset:
            raise EOFError("the archive ends inside a record")
        member = io.BufferedReader(_LazyGzipReader(file), _INFLATE_CHUNK_BYTES)
        # Reading a member to its end verifies its checksum.
        yield _read_header(member), lambda block_bytes: member.read()[:block_bytes]
        offset += member_size


def _iter_stream_headers(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], Callable[[int], bytes]]]:
    while headers := _read_header(stream):
        block_end = stream.tell() + int(headers["content-length"])
        yield headers, stream.read
        stream.seek(block_end)
        if stream.readline(2) not in (b"\r\n", b"\n"):
            raise EOFError("a record is not as long as it says")


def _read_header(stream: BinaryIO) -> dict[str, str]:
    """Parse the next header, stopping at the start of its block. Return an empty dict at EOF."""
    while (line := stream.readline(_MAX_HEADER_LINE_BYTES)).isspace():
        pass
    if not line:
        return {}
    if not line.startswith(b"WARC/"):
        raise ValueError(f"expected the start of a WARC record, found {line[:20]!r}")
    headers, name = {}, ""
    while (
        line := stream.readline(_MAX_HEADER_LINE_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a WARC record has no valid Content-Length")
    return headers


class _LazyGzipReader(io.RawIOBase):
    """Decompresses the body of a gzip member on demand, only as far as it is read."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._state = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self._state.decompress(_SIZED_GZIP_HEADER.ljust(_MEMBER_HEADER_BYTES))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflated = b""
        while not inflated and not self._state.eof:
            deflated = self._state.unconsumed_tail or self._source.read(len(buffer))
            if not deflated:
                raise EOFError("the archive ends inside a record")
            inflated = self._state.decompress(deflated, len(buffer))
        buffer[: len(inflated)] = inflated
        return len(inflated)
