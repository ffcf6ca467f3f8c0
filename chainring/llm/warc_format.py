"""Serialization and parsing of Zstandard-compressed WARC files.

A file may start with a skippable frame containing a raw or compressed dictionary. Each record is
stored in its own frame, so one corrupt record does not make the others unreadable.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from zstandard import (
    ZstdCompressionDict,
    ZstdCompressor,
    ZstdDecompressor,
    ZstdError,
    train_dictionary,
)

# Magic numbers for compressed frames, dictionary frames and skippable frames in general.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"
_SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
EMPTY_SKIPPABLE_FRAME = b"\x50\x2a\x4d\x18\0\0\0\0"

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_FIELD = re.compile(r"([!#-'*+\-.0-9A-Z^-z|~]+):(.*)")
_CONTROL = re.compile(r"[\0-\x1f\x7f]")
_BLANK_LINE = b"\r\n\r\n"

MAX_RECORD_BYTES = 256 << 20
_MAX_DICTIONARY_BYTES = 32 << 20
_DICTIONARY_BYTES = 64 << 10
_TRAINING_RECORDS = 500
_TRAINING_BYTES_PER_RECORD = 8 << 10
# Bytes fed to the decoder per call. Bounds how far a decompression bomb can exceed the size limit.
_INPUT_CHUNK_BYTES = 4 << 10


class WarcError(ValueError):
    """Raised when a frame or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A parsed record with lowercase field names, or the parse ``error`` at that offset."""

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    http_head: bytes | None = None
    payload: bytes | None = None
    error: str | None = None


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None fields and percent-encoding header control characters."""
    block_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (fields | block_fields).items()
        if value is not None
    ]
    escaped = [
        _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", line) for line in lines
    ]
    return (
        "\r\n".join([_VERSIONS[-1], *escaped]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def serialize_archive(records: Sequence[bytes], level: int) -> bytes:
    """Compress records into an archive, with a dictionary if there are enough to train one."""
    sampled_records = records[:: len(records) // _TRAINING_RECORDS + 1]
    samples = [record[:_TRAINING_BYTES_PER_RECORD] for record in sampled_records]
    try:
        dictionary = train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, level=level
        )
    except ZstdError:
        dictionary, header = None, b""
    else:
        compressed = ZstdCompressor(level, write_checksum=True).compress(
            dictionary.as_bytes()
        )
        header = (
            _DICTIONARY_FRAME_MAGIC + len(compressed).to_bytes(4, "little") + compressed
        )
    compressor = ZstdCompressor(level, dictionary, write_checksum=True)
    return b"".join([header, *map(compressor.compress, records)])


class _Cursor:
    """A forward-only cursor over a chunked stream of ``size`` bytes. Discards consumed bytes."""

    def __init__(self, chunks: Iterable[bytes], size: int):
        self.offset, self._size = 0, size
        self._chunks = iter(chunks)
        self._held = bytearray()

    @property
    def remaining(self) -> int:
        return self._size - self.offset

    def peek(self, count: int, ahead: int = 0) -> bytes:
        """Return up to ``count`` bytes from ``ahead`` bytes past the cursor, without advancing."""
        end = min(ahead + count, self.remaining)
        while len(self._held) < end:
            self._held += self._next_chunk()
        return bytes(self._held[ahead:end])

    def skip(self, count: int) -> None:
        self.offset += count
        while count > len(self._held):
            count -= len(self._held)
            self._held = bytearray(self._next_chunk())
        del self._held[:count]

    def skip_to_next(self, marker: bytes) -> None:
        """Advance at least one byte, to the next ``marker`` or the end of the stream."""
        self.skip(1)
        while (lookahead := self.peek(_INPUT_CHUNK_BYTES)) and not lookahead.startswith(
            marker
        ):
            index = lookahead.find(marker)
            self.skip(index if index > 0 else max(len(lookahead) - len(marker), 1))

    def _next_chunk(self) -> bytes:
        if (chunk := next(self._chunks, None)) is None:
            raise OSError(
                f"an archive ended before its listed size of {self._size} bytes"
            )
        return chunk


def _skippable_size(cursor: _Cursor) -> int:
    size = 8 + int.from_bytes(cursor.peek(4, ahead=4), "little")
    if size > cursor.remaining:
        raise WarcError("a skippable frame is cut short")
    return size


def _decompress_frame(
    codec: ZstdDecompressor, cursor: _Cursor, limit: int
) -> tuple[bytes, int]:
    """Return the current frame's content and compressed size. The decoder verifies its checksum."""
    decoder = codec.decompressobj()
    content = bytearray()
    bytes_read = 0
    while not decoder.eof:
        if not (chunk := cursor.peek(_INPUT_CHUNK_BYTES, ahead=bytes_read)):
            raise WarcError("the frame is cut short")
        content += decoder.decompress(chunk)
        bytes_read += len(chunk)
        if len(content) > limit:
            raise WarcError(f"the frame holds more than {limit} bytes")
    return bytes(content), bytes_read - len(decoder.unused_data)


def _build_decompressor(cursor: _Cursor) -> ZstdDecompressor:
    if cursor.peek(4) != _DICTIONARY_FRAME_MAGIC:
        return ZstdDecompressor()
    if (size := _skippable_size(cursor) - 8) > _MAX_DICTIONARY_BYTES:
        raise WarcError(f"it takes more than {_MAX_DICTIONARY_BYTES} bytes")
    dictionary = cursor.peek(size, ahead=8)
    if dictionary.startswith(FRAME_MAGIC):
        dict_cursor = _Cursor([dictionary], size)
        dictionary, _ = _decompress_frame(
            ZstdDecompressor(), dict_cursor, _MAX_DICTIONARY_BYTES
        )
    return ZstdDecompressor(ZstdCompressionDict(dictionary))


def _parse_fields(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _VERSIONS:
        raise WarcError("the version line is not that of WARC 1.0 or 1.1")
    matches = list(map(_FIELD.fullmatch, lines))
    if not all(matches):
        raise WarcError("a header line is not a named field")
    fields = {match[1].lower(): match[2].strip() for match in matches}
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise WarcError(f"the header lacks {', '.join(missing)}")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (base32_digest, digest.hex()):
            raise WarcError(f"{name} does not match")


def _parse_record(offset: int, content: bytes) -> Record:
    header, _, body = content.partition(_BLANK_LINE)
    fields = _parse_fields(header)
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body):
        raise WarcError("the record does not end with two line breaks")
    if (fields["content-length"].lstrip("0") or "0") != str(len(block)):
        raise WarcError(
            f"content-length is {fields['content-length']}, the block {len(block)}"
        )
    http_head, payload = None, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] != "revisit" and "warc-segment-number" not in fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(offset, fields, http_head, payload)


def parse_stream(
    chunks: Iterable[bytes], size: int, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Yield records from the first ``size`` bytes of ``chunks``, regardless of chunk boundaries.

    Buffers one frame at a time. After a corrupt frame, parsing resumes at the next magic number.
    """
    cursor = _Cursor(chunks, size)
    try:
        codec = _build_decompressor(cursor)
    except (WarcError, ZstdError) as error:
        yield Record(0, error=f"the dictionary is unreadable: {error}")
        return
    while cursor.remaining:
        frame_size = None
        try:
            if _SKIPPABLE_MAGIC.match(cursor.peek(4)):
                frame_size = _skippable_size(cursor)
            else:
                content, frame_size = _decompress_frame(codec, cursor, max_record_bytes)
                yield _parse_record(cursor.offset, content)
        except (WarcError, ZstdError) as error:
            yield Record(cursor.offset, error=str(error))
        if frame_size:
            cursor.skip(frame_size)
        else:
            cursor.skip_to_next(FRAME_MAGIC)


def parse_archive(
    data: bytes, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Parse the records of an in-memory archive."""
    return parse_stream([data], len(data), max_record_bytes)
