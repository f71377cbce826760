"""Read a single gzip member of any size in bounded memory, up to the first corruption or truncation."""

import io
import zlib
from collections import deque
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 2**13
# Content up to this size is cached on the first pass. Larger content is decompressed again on read.
HELD_BYTES = 2**24
# Checkpoint count and spacing. A backward seek resumes from a recent checkpoint, or from the start if none applies.
MARKS, MARK_BYTES = 256, 2**20


class _Cursor(NamedTuple):
    """Decompression state after reading the stream up to ``position`` and producing ``offset`` bytes."""

    position: int
    offset: int
    inflater: "zlib._Decompress"

    def advanced(self, stream: BinaryIO, count: int) -> tuple["_Cursor", bytes]:
        stream.seek(self.position)
        chunk = stream.read(count)
        inflater = self.inflater.copy()
        if not chunk:
            raise EOFError
        content = inflater.decompress(chunk)
        bytes_consumed = len(chunk) - len(inflater.unused_data)
        return (
            _Cursor(
                self.position + bytes_consumed, self.offset + len(content), inflater
            ),
            content,
        )


class GzipMember:
    """A gzip member at a given position in a seekable stream.

    ``size`` is the number of bytes decompressed before the member's ``end`` or the error recorded in ``damage``.
    """

    def __init__(self, stream: BinaryIO, start: int) -> None:
        self.start = start
        self.damage = None
        self._stream = stream
        self._held = []
        self._origin = cursor = _Cursor(start, 0, zlib.decompressobj(wbits=31))
        step = CHUNK_BYTES
        while not (cursor.inflater.eof or self.damage):
            try:
                cursor, content = cursor.advanced(stream, step)
                self._held += [content] * (cursor.offset <= HELD_BYTES)
            except EOFError:
                self.damage = "truncated gzip member"
            except zlib.error:
                # An error discards the chunk's partial output, so retry the chunk byte by byte to recover it.
                self.damage, step = "corrupt gzip member" if step == 1 else None, 1
        self.end = cursor.position
        self.size = cursor.offset
        self.damage = self.damage or (None if self.size else "empty gzip member")

    def open(self) -> BinaryIO:
        """Return the decompressed content as a seekable stream. Reading it moves the underlying stream's position."""
        return (
            io.BytesIO(b"".join(self._held))
            if self.size <= HELD_BYTES
            else io.BufferedReader(_MemberReader(self))
        )

    def position_after(self, offset: int) -> int:
        """Return the smallest stream position needed to decompress the first ``offset`` bytes of content."""
        cursor = self._origin
        for step in (CHUNK_BYTES, 64, 1):
            while (next_cursor := self._advance(cursor, step)[0]).offset < offset:
                cursor = next_cursor
        return next_cursor.position

    def _advance(self, cursor: _Cursor, step: int) -> tuple[_Cursor, bytes]:
        return cursor.advanced(self._stream, min(step, self.end - cursor.position))


class _MemberReader(io.RawIOBase):
    def __init__(self, member: GzipMember) -> None:
        self._member = member
        self._marks = deque([member._origin], MARKS)
        self._cursor = member._origin
        self._page = b""
        self._offset = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._offset = offset + (0, self._offset, self._member.size)[whence]
        return self._offset

    def readinto(self, buffer: memoryview) -> int:
        if self._offset >= self._member.size:
            return 0
        if self._offset < self._cursor.offset - len(self._page):
            checkpoints = [
                cursor for cursor in self._marks if cursor.offset <= self._offset
            ] or [self._member._origin]
            self._marks, self._cursor = deque(checkpoints, MARKS), checkpoints[-1]
        while self._cursor.offset <= self._offset:
            if self._cursor.offset - self._marks[-1].offset >= MARK_BYTES:
                self._marks.append(self._cursor)
            self._cursor, self._page = self._member._advance(self._cursor, CHUNK_BYTES)
        data = memoryview(self._page)[self._offset - self._cursor.offset :][
            : len(buffer)
        ]
        buffer[: len(data)] = data
        self._offset += len(data)
        return len(data)
