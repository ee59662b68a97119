"""Serialize WARC records (ISO 28500) and recover them from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple

MAX_RECORD_BYTES = 256 << 20
MAX_HEADER_BYTES = 1 << 20
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 31
CHECKED_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "content-length"}
_BUFFER_BYTES = 4 << 20
_STEP_BYTES = 8 << 10


class Record(NamedTuple):
    """A validated WARC record. If compressed, its offset and length are those of its gzip member.

    A record recovered from a corrupt member has length 0, because the member's bytes are reported
    as a gap. Field names are lowercase.
    """

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one."""
        if self.fields.get("content-type", "").lower().startswith("application/http"):
            return self.block.partition(BLANK_LINE)[2]
        return self.block


class Gap(NamedTuple):
    """A byte range with no valid record, and the reason validation failed at its start."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, the conventional format in WARC files."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None fields and adding the block digest and content length."""
    computed_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    all_fields = {**fields, **computed_fields}.items()
    lines = [f"{name}: {value}" for name, value in all_fields if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


class _RewindableStream:
    """A chunked byte stream that supports reads by offset, rewinding up to `max_rewind_bytes`."""

    def __init__(self, chunks: Iterator[bytes], max_rewind_bytes: int):
        self._pieces = chunks
        self._history = max_rewind_bytes
        self._held, self._start = bytearray(), 0

    def read_at(self, count: int, offset: int) -> bytes:
        while self._start + len(self._held) < offset + count:
            self._held += next(self._pieces)
        bytes_to_evict = max(0, offset - self._history - self._start)
        del self._held[:bytes_to_evict]
        self._start += bytes_to_evict
        return bytes(self._held[offset - self._start : offset - self._start + count])


class WarcRecoveryReader:
    """A bounded-memory reader for a file of uncompressed records, gzip members or both.

    A valid record has a version line, the required fields, its declared length and a closing blank
    line, and matches its block digest; a member must also pass its CRC. After a failure, the reader
    scans from the next byte for a gzip magic number or version line that starts a valid record. An
    incorrect length therefore cannot skip later records, and every byte belongs to a record or gap.

    A member may contain many records and be of any size, as when a whole file is gzipped at once.
    If it is truncated or corrupt, records before the corruption are recovered, provided their
    block digests can be verified.
    """

    def __init__(
        self,
        read_at: Callable[[int, int], bytes],
        size: int,
        max_bytes: int = MAX_RECORD_BYTES,
    ):
        self._read_at = read_at
        self._size = size
        self._max_bytes = max_bytes
        self._buffer, self._buffer_start = b"", 0
        self._rescued: set[str] = set()

    def entries(self, inflate: bool = True) -> Iterator[Record | Gap]:
        """Yield records and gaps in file order."""
        offset, gap = 0, None
        while offset < self._size:
            try:
                is_gzip_member = (
                    inflate and self._peek(offset, len(GZIP_MAGIC)) == GZIP_MAGIC
                )
                for entry in (
                    self._member(offset) if is_gzip_member else [self._record(offset)]
                ):
                    if gap:
                        yield gap._replace(length=offset - gap.offset)
                        gap = None
                    yield entry
                offset += entry.length
            except _CorruptRecordError as exc:
                gap = gap or Gap(offset, 0, str(exc))
                offset = self._next_start(offset + 1)
        if gap:
            yield gap._replace(length=offset - gap.offset)

    def _peek(self, offset: int, count: int) -> bytes:
        count = min(count, self._size - offset)
        start = offset - self._buffer_start
        if start < 0 or start + count > len(self._buffer):
            self._buffer = self._read_at(
                min(max(count, _BUFFER_BYTES), self._size - offset), offset
            )
            self._buffer_start, start = offset, 0
        return self._buffer[start : start + count]

    def _next_start(self, offset: int) -> int:
        for start in range(offset, self._size, _STEP_BYTES):
            if match := _RECORD_START.search(
                self._peek(start, _STEP_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return start + match.start()
        return self._size

    def _inflate(self, offset: int) -> Iterator[tuple[bytes, int]]:
        """Decompress a gzip member, yielding each chunk with its compressed end offset."""
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        while not decompressor.eof:
            if offset == self._size:
                raise _CorruptRecordError("truncated gzip member")
            compressed = self._peek(offset, _STEP_BYTES)
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error:
                raise _CorruptRecordError("corrupt gzip member") from None
            offset += len(compressed) - len(decompressor.unused_data)
            yield chunk, offset

    def _member(self, offset: int) -> Iterator[Record | Gap]:
        """Yield a member's entries. Large members are decompressed twice: to validate and parse."""
        buffered, size, end, error = [], 0, offset, None
        try:
            for chunk, end in self._inflate(offset):
                size += len(chunk)
                if size <= _BUFFER_BYTES:
                    buffered.append(chunk)
        except _CorruptRecordError as exc:
            error = exc
        chunks = (
            iter(buffered)
            if size <= _BUFFER_BYTES
            else (chunk for chunk, _ in self._inflate(offset))
        )
        stream = _RewindableStream(chunks, self._max_bytes)
        entries = WarcRecoveryReader(stream.read_at, size, self._max_bytes).entries(
            inflate=False
        )
        if error:
            yield from (
                record._replace(offset=offset, length=0)
                for record in self._rescue(entries, size)
            )
            raise error

        # Gaps are never consecutive, so the first two entries show whether any record exists.
        first_entries = list(islice(entries, 2))
        if not any(isinstance(entry, Record) for entry in first_entries):
            reason = first_entries[0].reason if first_entries else "empty gzip member"
            raise _CorruptRecordError(
                "gzip member too large" if size > self._max_bytes else reason
            )
        yield from (
            entry._replace(offset=offset, length=end - offset)
            for entry in chain(first_entries, entries)
        )

    def _rescue(self, entries: Iterator[Record | Gap], size: int) -> Iterator[Record]:
        """Recover digest-verified records that end before a corrupt member's readable data does."""
        for entry in entries:
            if isinstance(entry, Record) and entry.offset + entry.length < size:
                if _parse_block_digest(entry.fields)[0] in CHECKED_ALGORITHMS:
                    self._rescued.add(entry.fields["warc-record-id"])
                    yield entry

    def _record(self, offset: int) -> Record:
        fields, block_start = self._header(offset)
        # Avoid duplicates: the scan also finds records inside members stored without compression.
        if fields["warc-record-id"] in self._rescued:
            raise _CorruptRecordError("record already rescued")
        content_length = fields["content-length"]
        if not (
            content_length.isascii()
            and content_length.isdigit()
            and len(content_length) < 20
        ):
            raise _CorruptRecordError("bad content length")
        block_end = block_start + int(content_length)
        if block_end + len(BLANK_LINE) > self._size:
            raise _CorruptRecordError("truncated record")
        if block_end - offset > self._max_bytes:
            raise _CorruptRecordError("record too large")
        block = self._peek(block_start, int(content_length))
        if self._peek(block_end, len(BLANK_LINE)) != BLANK_LINE:
            raise _CorruptRecordError("wrong content length")
        if not _matches_digest(block, *_parse_block_digest(fields)):
            raise _CorruptRecordError("wrong block digest")
        return Record(offset, block_end + len(BLANK_LINE) - offset, fields, block)

    def _header(self, offset: int) -> tuple[dict[str, str], int]:
        header = self._peek(offset, _STEP_BYTES)
        if not _VERSION_LINE.match(header):
            raise _CorruptRecordError("no version line")
        if BLANK_LINE not in header:
            header = self._peek(offset, MAX_HEADER_BYTES)
        header, terminator, _ = header.partition(BLANK_LINE)
        # A truncated header runs into the version line of the next record.
        if not terminator or (
            _VERSION_LINE.search(header, 1) and header.lower().count(b"warc-type:") > 1
        ):
            raise _CorruptRecordError("truncated header")
        fields = {}
        for line in _HEADER_CONTINUATION.sub(
            " ", header.decode(errors="replace")
        ).split("\r\n")[1:]:
            name, colon, value = line.partition(":")
            if not colon:
                raise _CorruptRecordError("malformed header line")
            fields[name.lower()] = value.strip(" \t")
        if not _REQUIRED_FIELDS <= fields.keys():
            raise _CorruptRecordError("missing header field")
        return fields, offset + len(header) + len(BLANK_LINE)


def _parse_block_digest(fields: Mapping[str, str]) -> tuple[str, str]:
    """Return the block digest's lowercase algorithm and value, or empty strings if it is absent."""
    algorithm, _, value = fields.get("warc-block-digest", "").lower().partition(":")
    return algorithm, value


def _matches_digest(data: bytes, algorithm: str, expected_digest: str) -> bool:
    """Check data against a base32 or hex digest. Unknown algorithms pass without verification."""
    if algorithm not in CHECKED_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected_digest.rstrip("=") in (base32_digest.rstrip("="), digest.hex())
