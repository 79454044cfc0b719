"""Streaming, chunked reader and writer for WARC 1.1 records (ISO 28500)."""

import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_MAX_HEADER_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def head(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def write_record(
    archive: BinaryIO, fields: Mapping[str, object], block: Iterable[bytes], level: int
) -> None:
    """Append a record as a separate gzip member, compressing ``block`` one chunk at a time."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    archive.write(compressor.compress(head("WARC/1.1", fields)))
    for chunk in block:
        archive.write(compressor.compress(chunk))
    archive.write(compressor.compress(2 * _LINE_END) + compressor.flush())


def read_records(
    archive: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[dict[str, str], int, Iterator[bytes]]]:
    """Yield each record's header fields (keyed by lowercase name), payload size and payload chunks.

    The chunks must be consumed before reading the next record. The payload of an HTTP message is
    its body. An empty payload yields one empty chunk. A corrupt archive raises an error.
    """
    while line := archive.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, but found {line[:40]!r}")
        fields, _ = _read_header(archive, _MAX_HEADER_BYTES)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError(
                f"record {fields.get('warc-record-id')} has no valid length"
            )
        size = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            size -= _read_header(archive, min(size, _MAX_HEADER_BYTES))[1]
        yield fields, size, _iter_chunks(archive, size, chunk_bytes)


def _read_header(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse header fields up to the next empty line, and return them with the number of bytes read."""
    fields, name, bytes_read = {}, None, 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if not text.strip("\r\n"):
            break
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields, bytes_read


def _iter_chunks(stream: BinaryIO, size: int, chunk_bytes: int) -> Iterator[bytes]:
    for start in range(0, max(size, 1), chunk_bytes):
        expected_bytes = min(chunk_bytes, size - start)
        chunk = stream.read(expected_bytes)
        if len(chunk) < expected_bytes:
            raise EOFError("the archive ends inside a record")
        yield chunk
