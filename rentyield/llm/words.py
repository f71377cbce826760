"""Vectorized word tokenization of text batches within a task, without creating a Python object per word."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Separator bytes for the two tokenization rules. Non-ASCII characters always count as word characters.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Approximate amount of text a task processes at a time, to keep its arrays small.
PIECE_BYTES = 2**20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` consists of the words ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    ids: np.ndarray
    vocabulary: pa.LargeBinaryArray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def split_words(texts: Sequence[bytes], separators: bytes) -> TokenizedTexts:
    """Split texts on ``separators``, which must include the space character, and lowercase ASCII letters."""
    joined = b" ".join([b"", *texts, b""])
    is_word_byte = np.frombuffer(
        joined.translate(bytes(code not in separators for code in range(256))), bool
    )
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[0::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(ends - starts)),
        pa.py_buffer(joined.translate(None, separators).lower()),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_starts = counts_to_offsets([len(text) + 1 for text in texts])
    return TokenizedTexts(
        words.indices.to_numpy(), words.dictionary, np.searchsorted(starts, text_starts)
    )


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Return each text as a string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def pieces(
    batches: Iterable[pa.RecordBatch], target_bytes: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks with about ``target_bytes`` of ``text`` each. Individual texts are never split."""
    for batch in batches:
        for start, end in runs(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1, target_bytes
        ):
            yield batch.slice(start, end - start)


def runs(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into consecutive index ranges, each within ``target_size`` excluding its last element."""
    bucket_ids = counts_to_offsets(sizes)[:-1] // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist(), len(sizes)]
    )


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. A plain sort is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
