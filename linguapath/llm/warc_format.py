"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

READ_BYTES = 16 * 1024
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcError(ValueError):
    """Raised when a WARC record is corrupt or malformed."""


class WarcRecord(NamedTuple):
    """A record's header fields keyed by lower-case name, and its block without any HTTP header."""

    fields: dict[str, str]
    payload: bytes


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode the non-null ``fields``, block digest, content length and block as a gzip member."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        [b"WARC/1.1", header_lines.encode(), BLANK_LINE, block, BLANK_LINE]
    )
    return zlib.compress(record, level, GZIP_WBITS)


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(sha1).decode()


def parse_digest(labelled_digest: str) -> tuple[str, bytes]:
    """Parse ``ALGORITHM:VALUE`` into the algorithm and digest bytes. Accepts base32 or hex values."""
    algorithm, _, value = labelled_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in DIGEST_ALGORITHMS:
        raise WarcError(f"unknown digest algorithm in {labelled_digest!r}")
    try:
        if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise WarcError(f"unreadable digest {labelled_digest!r}") from error


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """Yield the offset and content of each gzip member, decompressing the stream incrementally.

    The content of a corrupt or truncated member is None; reading resumes at the next gzip header.
    """
    offset, pending = 0, stream.read(READ_BYTES)
    while pending:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        bytes_consumed = 0
        while pending and not decompressor.eof:
            try:
                chunks.append(decompressor.decompress(pending))
            except zlib.error:
                break
            bytes_consumed += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data or stream.read(READ_BYTES)
        if decompressor.eof:
            yield offset, b"".join(chunks)
            offset += bytes_consumed
        else:
            yield offset, None
            offset, pending = _find_next_gzip_header(stream, offset + 1)


def parse_record(member: bytes | None) -> WarcRecord:
    """Frame a member's one record by its Content-Length and verify the digests that it states."""
    if member is None:
        raise WarcError("damaged or cut-off gzip member")
    header, _, body = member.partition(BLANK_LINE)
    version, *header_lines = header.decode(errors="replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise WarcError("no WARC version line")
    pairs = (line.partition(":") for line in header_lines)
    fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
    length = fields.get("content-length", "")
    if not length.isdecimal() or body[int(length) :] != BLANK_LINE:
        raise WarcError("Content-Length does not lead to the end of the member")

    block = payload = body[: int(length)]
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(BLANK_LINE)[2]
    _verify(fields, "warc-block-digest", block)
    # Skip revisit and truncated records: their payload digest covers bytes they do not contain.
    if fields.get("warc-type") != "revisit" and "warc-truncated" not in fields:
        _verify(fields, "warc-payload-digest", payload)
    return WarcRecord(fields, payload)


def _verify(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    if field_name in fields:
        algorithm, expected_digest = parse_digest(fields[field_name])
        if hashlib.new(algorithm, content).digest() != expected_digest:
            raise WarcError(f"{field_name} does not match")


def _find_next_gzip_header(stream: BinaryIO, offset: int) -> tuple[int, bytes]:
    while True:
        stream.seek(offset)
        chunk = stream.read(READ_BYTES)
        if (header_index := chunk.find(GZIP_MAGIC)) >= 0:
            return offset + header_index, chunk[header_index:]
        if len(chunk) < len(GZIP_MAGIC):
            return offset, b""
        offset += len(chunk) - len(GZIP_MAGIC) + 1
