"""Encode and parse WARC records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_COMPRESSION_LEVEL = 4
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 16 << 10
_HEADER_CHUNK_BYTES = 1 << 10


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one valid record."""


@dataclass(frozen=True)
class Record:
    """A parsed record with lowercase field names, or the error that prevented parsing it."""

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_digest: str | None = None
    error: str | None = None


def encode_record(fields: dict[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding block digest and length and omitting null fields."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP_WBITS
    )


def read_records(stream: io.BufferedReader) -> Iterator[Record]:
    """Yield an archive's records in order, one in memory at a time, resuming after corrupt data."""
    while stream.peek(1):
        offset = stream.tell()
        try:
            yield _verify_digests(offset, *_read_member(stream))
        except (zlib.error, ValueError) as error:
            yield Record(offset, error=str(error))
            _seek_next_record(stream, offset + 1)


def _read_member(stream: io.BufferedReader) -> tuple[dict[str, str], bytes]:
    """Decompress the header and Content-Length bytes, leaving the stream at the next member."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()

    def decompress_to(size: int) -> None:
        while len(content) < size and not decompressor.eof:
            chunk = decompressor.unconsumed_tail or stream.read(_CHUNK_BYTES)
            if not chunk:
                raise CorruptRecordError("the archive ends inside a record")
            content.extend(
                decompressor.decompress(
                    chunk, min(size - len(content), 64 * _CHUNK_BYTES)
                )
            )

    while (
        header_end := content.find(_BLANK_LINE, -_HEADER_CHUNK_BYTES - len(_BLANK_LINE))
    ) < 0:
        if decompressor.eof or not b"WARC/".startswith(content[:5]):
            raise CorruptRecordError("no WARC header")
        decompress_to(len(content) + _HEADER_CHUNK_BYTES)
    fields = _parse_header(content[:header_end].decode(errors="replace"))
    start = header_end + len(_BLANK_LINE)
    end = start + int(fields["content-length"])
    decompress_to(end + len(_BLANK_LINE) + 1)
    if content[end:] != _BLANK_LINE:
        raise CorruptRecordError("Content-Length does not frame the record")
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return fields, bytes(content[start:end])


def _parse_header(header: str) -> dict[str, str]:
    version, *lines = header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise CorruptRecordError("no WARC header")
    return fields


def _verify_digests(offset: int, fields: dict[str, str], block: bytes) -> Record:
    """Verify the declared digests, skipping the payload check for revisit and truncated records."""
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    has_full_payload = (
        fields.get("warc-type") != "revisit" and "warc-truncated" not in fields
    )
    _digest(fields, "warc-block-digest", block)
    digest = _digest(
        fields, "warc-payload-digest", payload if has_full_payload else None
    )
    return Record(offset, fields, payload, digest)


def _digest(fields: dict[str, str], name: str, content: bytes | None) -> str | None:
    """Return a hex or Base32 digest field as hex, verifying it against ``content`` if provided."""
    if name not in fields:
        return None
    algorithm, _, encoded = fields[name].partition(":")
    actual = hashlib.new(algorithm.lower().replace("-", ""), content or b"")
    digits = encoded.rstrip("=")
    if len(digits) == 2 * actual.digest_size:
        expected = bytes.fromhex(digits)
    else:
        expected = base64.b32decode(digits + "=" * (-len(digits) % 8), casefold=True)
    if not actual.digest_size or content is not None and expected != actual.digest():
        raise CorruptRecordError(f"{name} does not match")
    return expected.hex()


def _seek_next_record(stream: io.BufferedReader, offset: int) -> None:
    """Seek to the first gzip member at or after ``offset`` that starts with ``WARC/``, or to EOF."""
    while True:
        stream.seek(offset)
        chunk = stream.read(_CHUNK_BYTES)
        if len(chunk) <= len(_GZIP_MAGIC):
            return
        if _is_record_start(chunk):
            stream.seek(offset)
            return
        magic_index = chunk.find(_GZIP_MAGIC, 1)
        offset += magic_index if magic_index > 0 else len(chunk) - len(_GZIP_MAGIC) + 1


def _is_record_start(compressed: bytes) -> bool:
    try:
        return zlib.decompressobj(_GZIP_WBITS).decompress(compressed, 5) == b"WARC/"
    except zlib.error:
        return False
