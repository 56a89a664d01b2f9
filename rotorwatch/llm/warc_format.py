"""WARC (ISO 28500) record serialization and a reader that recovers from corrupt records."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_RECORD_START = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_MAX_HEADER_BYTES = 1 << 22
_READ_BYTES = 1 << 13


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The message identifies the failed check."""


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, excluding any HTTP header."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


@dataclass(frozen=True)
class Span:
    """A byte range in a file, with either a parsed `record` or an error message in `damage`."""

    offset: int
    length: int
    record: Record | None = None
    damage: str | None = None


def sha1_base32(content: bytes) -> str:
    """Return the Base32 SHA-1 digest conventional in WARC files, without the `sha1:` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null `fields` and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [_VERSION_LINES[1], header.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def gzip_member(content: bytes) -> bytes:
    """Compress a record as its own gzip member, so corruption does not affect other records."""
    return zlib.compress(content, wbits=_GZIP_FORMAT)


def scan_archive(
    stream: BinaryIO, max_record_bytes: int, nested: bool = False
) -> Iterator[Span]:
    """Yield a span for each valid record and corrupt byte range in a plain or gzipped archive.

    After a validation failure, the reader scans from the next byte for a gzip member or version
    line, and accepts it only if it passes all checks. The skipped bytes form one corrupt span that
    reports the first error, so every byte of the file is covered by a span. All spans inside a
    gzip member use the member's offset and length.
    """
    size = stream.seek(0, io.SEEK_END)
    position, corrupt_span = 0, None
    while position < size:
        try:
            spans = _read_at(stream, position, max_record_bytes, nested)
        except CorruptRecordError as error:
            corrupt_span = corrupt_span or Span(position, 0, damage=str(error))
            position = _find_next_record_start(stream, position + 1, size)
            continue
        if corrupt_span:
            yield replace(corrupt_span, length=position - corrupt_span.offset)
        position, corrupt_span = stream.tell(), None
        yield from spans
    if corrupt_span:
        yield replace(corrupt_span, length=size - corrupt_span.offset)


def _read_at(
    stream: BinaryIO, position: int, max_bytes: int, nested: bool
) -> list[Span]:
    stream.seek(position)
    is_gzip_member = not nested and stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(position)
    if not is_gzip_member:
        record = _read_record(stream, max_bytes)
        return [Span(position, stream.tell() - position, record)]

    spans = list(
        scan_archive(
            io.BytesIO(_decompress_member(stream, max_bytes)), max_bytes, nested=True
        )
    )
    if not any(span.record for span in spans):
        raise CorruptRecordError(spans[0].damage if spans else "empty gzip member")
    return [
        Span(position, stream.tell() - position, span.record, span.damage)
        for span in spans
    ]


def _decompress_member(stream: BinaryIO, max_bytes: int) -> bytes:
    """Decompress one gzip member and seek to its end. zlib verifies the checksum and length."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    content = bytearray()
    while not decompressor.eof:
        compressed = stream.read(_READ_BYTES)
        if not compressed:
            raise CorruptRecordError("truncated gzip member")
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        if len(content) > max_bytes:
            raise CorruptRecordError("oversized record")
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return bytes(content)


def _read_record(stream: BinaryIO, max_bytes: int) -> Record:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise CorruptRecordError("no version line")
    fields = _read_fields(stream)
    if not all(name in fields for name in _MANDATORY_FIELDS):
        raise CorruptRecordError("missing mandatory field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("invalid content length")
    length = int(fields["content-length"])
    if length > max_bytes:
        raise CorruptRecordError("oversized record")
    block = stream.read(length)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("block does not end at its content length")
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise CorruptRecordError("block digest mismatch")
    return Record(fields, block)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (raw_line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(raw_line)
        line = raw_line.decode(errors="replace")
        # A truncated header runs into the version line of the next record.
        if not raw_line.endswith(b"\r\n") or raw_line.endswith(_VERSION_LINES):
            raise CorruptRecordError("malformed header")
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.lower()
            # A missing byte range can merge the headers of two records.
            if name in fields and name in (*_MANDATORY_FIELDS, "warc-block-digest"):
                raise CorruptRecordError("repeated field")
            fields[name] = value.strip()
        else:
            raise CorruptRecordError("malformed header")
    return fields


def _digest_matches(digest_header: str, content: bytes) -> bool:
    """Verify a Base32 or hex digest. Missing digests and unknown algorithms always pass."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (base32_digest.rstrip("="), digest.hex())


def _find_next_record_start(stream: BinaryIO, position: int, size: int) -> int:
    while position < size:
        stream.seek(position)
        if match := _RECORD_START.search(
            stream.read(_READ_BYTES + len(_VERSION_LINES[0]))
        ):
            return position + match.start()
        position += _READ_BYTES
    return size
