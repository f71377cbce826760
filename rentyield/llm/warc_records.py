"""Encode WARC records (ISO 28500) and recover all valid records from a byte stream."""

import base64
import hashlib
import io
import re
from collections.abc import Generator, Iterator, Mapping
from typing import BinaryIO, NamedTuple

from rentyield.llm.gzip_members import GzipMember

VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = b"\x1f\x8b\x08"
MEMBER_OR_VERSION_LINE = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
FIELD = re.compile(r"([\w.-]+):[ \t]*(.*)")
# Header fields required in every record, and those allowed to repeat.
MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
REPEATABLE_FIELDS = {"warc-concurrent-to", "warc-protocol"}
CHECKED_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
BLANK_LINE = b"\r\n\r\n"
HEAD_END = re.compile(BLANK_LINE)
VERSION_BYTES = len(b"WARC/1.1\r\n")
CHUNK_BYTES = 2**13
# Up to this many bytes following a truncated gzip member can coincidentally complete its last record.
CHANCE_BYTES = 8


class WarcRecord(NamedTuple):
    """A valid record with lowercase field names. ``start`` and ``end`` delimit the record or its gzip member.

    ``payload_bytes`` and ``payload_sha1`` are computed from the bytes read, even if ``payload`` is not retained.
    """

    start: int
    end: int
    fields: dict[str, str]
    payload_bytes: int
    payload_sha1: bytes
    payload: bytes | None


class CorruptRange(NamedTuple):
    """A byte range that failed validation, with the reason for the first failure."""

    start: int
    end: int
    reason: str


class CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``None`` fields and adding the block digest and content length."""
    headers = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def scan_records(
    stream: BinaryIO, with_payloads: bool = True, unzip: bool = True
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield records and corrupt ranges, in order, covering a seekable stream of plain records and gzip members.

    After a validation failure, scanning resumes at the next byte and looks for a gzip header or version line that
    passes validation, so an archive nested in a corrupt record is also read. A damaged member is reported as a
    corrupt range, but any records within it that have a valid block digest are still recovered.

    Members and blocks of any size are streamed. Only headers and validated payloads are fully loaded into memory.
    """
    size = stream.seek(0, io.SEEK_END)
    position = 0
    corrupt_range = None
    while position < size:
        stream.seek(position)
        member = (
            GzipMember(stream, position)
            if unzip and stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
            else None
        )
        try:
            if member and member.damage:
                raise CorruptRecordError(member.damage)
            parsed = member or _read_record(stream, position, size, with_payloads)
        except CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(position, size, str(error))
            resume_position = (
                (yield from _recover_records(member, with_payloads))
                if member
                else position + 1
            )
            position = _find_pattern(
                stream, MEMBER_OR_VERSION_LINE, resume_position, size
            )
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=position)
        entries = (
            scan_records(member.open(), with_payloads, unzip=False)
            if member
            else [parsed]
        )
        yield from (
            entry._replace(start=parsed.start, end=parsed.end) for entry in entries
        )
        position, corrupt_range = parsed.end, None
    if corrupt_range:
        yield corrupt_range


def _find_pattern(
    stream: BinaryIO, pattern: re.Pattern, position: int, limit: int
) -> int:
    """Return the offset of the next match before ``limit``, or ``limit``. Matches must fit in ``VERSION_BYTES``."""
    for start in range(position, limit, CHUNK_BYTES):
        stream.seek(start)
        if match := pattern.search(
            stream.read(min(CHUNK_BYTES + VERSION_BYTES, limit - start))
        ):
            return start + match.start()
    return limit


def _recover_records(
    member: GzipMember, with_payloads: bool
) -> Generator[WarcRecord, None, int]:
    """Yield a damaged member's records that have a valid block digest, and return the offset to resume from."""

    def iter_verified_records(keep_payloads: bool) -> Iterator[WarcRecord]:
        entries = scan_records(member.open(), keep_payloads, unzip=False)
        return (
            entry
            for entry in entries
            if isinstance(entry, WarcRecord)
            and _parse_digest_field(entry.fields, "block")
        )

    end = member.start + 1
    if last_record_end := max(
        (record.end for record in iter_verified_records(False)), default=0
    ):
        end = max(member.position_after(last_record_end) - CHANCE_BYTES, end)
        yield from (
            record._replace(start=member.start, end=end)
            for record in iter_verified_records(with_payloads)
        )
    return end


def _read_record(
    stream: BinaryIO, start: int, size: int, with_payload: bool
) -> WarcRecord:
    stream.seek(start)
    if not VERSION_LINE.fullmatch(stream.read(VERSION_BYTES)):
        raise CorruptRecordError("no version line")
    fields = _read_fields(stream)
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("malformed length")
    block = range(stream.tell(), stream.tell() + int(fields["content-length"]))
    if block.stop > size:
        raise CorruptRecordError("truncated block")
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        payload = block[
            _find_pattern(stream, HEAD_END, block.start, block.stop)
            + len(BLANK_LINE)
            - block.start :
        ]

    has_full_payload = (
        fields["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    )
    expected_digests = {
        "block": _parse_digest_field(fields, "block"),
        "payload": has_full_payload and _parse_digest_field(fields, "payload"),
    }
    required_hashes = {
        ("payload", "sha1"),
        *((part, digest[0]) for part, digest in expected_digests.items() if digest),
    }
    hashers = {
        (part, algorithm): hashlib.new(algorithm) for part, algorithm in required_hashes
    }
    stream.seek(block.start)
    for offset in block[::CHUNK_BYTES]:
        chunk = stream.read(min(CHUNK_BYTES, block.stop - offset))
        for (part, _), digest in hashers.items():
            digest.update(
                chunk if part == "block" else chunk[max(payload.start - offset, 0) :]
            )
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("no record end after the block")
    for part, digest in expected_digests.items():
        if digest and digest[1] not in _digest_encodings(
            hashers[part, digest[0]].digest()
        ):
            raise CorruptRecordError(f"wrong {part} digest")

    content = None
    if with_payload:
        stream.seek(payload.start)
        content = stream.read(len(payload))
    end = block.stop + len(BLANK_LINE)
    sha1 = hashers["payload", "sha1"].digest()
    return WarcRecord(start, end, fields, len(payload), sha1, content)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := _read_line(stream):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
            continue
        field = FIELD.fullmatch(line)
        if not field or (
            (name := field[1].lower()) in fields and name not in REPEATABLE_FIELDS
        ):
            raise CorruptRecordError("malformed header")
        fields[name] = field[2].rstrip(" \t")
    if not MANDATORY_FIELDS <= fields.keys():
        raise CorruptRecordError("missing mandatory field")
    return fields


def _read_line(stream: BinaryIO) -> str:
    """Read a header line of any length. NUL bytes are invalid, so a line that runs into binary data fails fast."""
    line = bytearray()
    while (
        not line.endswith(b"\n")
        and (part := stream.readline(CHUNK_BYTES))
        and 0 not in part
    ):
        line += part
    if not line.endswith(b"\r\n"):
        raise CorruptRecordError("malformed header")
    return line[:-2].decode(errors="replace")


def _parse_digest_field(fields: Mapping[str, str], part: str) -> tuple[str, str] | None:
    """Return a digest field's algorithm and value, or ``None`` if it is missing or the algorithm is unsupported."""
    algorithm, _, value = fields.get(f"warc-{part}-digest", "").lower().partition(":")
    return (algorithm, value.rstrip("=")) if algorithm in CHECKED_ALGORITHMS else None


def _digest_encodings(digest: bytes) -> tuple[str, str]:
    return base64.b32encode(digest).decode().lower().rstrip("="), digest.hex()
