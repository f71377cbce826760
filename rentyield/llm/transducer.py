"""Compute statistics for a batch of texts in one finite-state transducer pass over their UTF-8 bytes.

A transition table maps each state and byte to the next state and the emitted events. The state depends only on the
last three bytes, so the batch is split into lanes that advance in lockstep, each after a three-byte warm-up.
Word spans are deduplicated in a hash table that compares bytes to rule out hash collisions.
"""

from collections.abc import Sequence
from string import ascii_uppercase
from typing import NamedTuple

import numpy as np

from rentyield.llm.words import WHITESPACE, counts_to_offsets, concat_ranges

# States: GAP is between words; WORD + n is inside a word, expecting n (0 to 3) UTF-8 continuation bytes.
GAP, WORD = 4, 0
WORD_START = 1
WORD_END = 2
CODE_POINT = 4
CAPITAL = 8
SYMBOL = 16
RUN_UP = 3
LANE_BYTES = 128
LIMB_BYTES = 8
# Odd 64-bit constant for multiplicative hashing; mixes every input bit into the high bits of the product.
MIXER = np.uint64(0x9E3779B97F4A7C15)


class TextCounts(NamedTuple):
    """Per-text counts. Words are delimited by ASCII whitespace and compared case-sensitively."""

    words: np.ndarray
    distinct_words: np.ndarray
    capitals: np.ndarray
    code_points: np.ndarray
    symbols: np.ndarray


def build_transition_table(symbols: str) -> np.ndarray:
    """Map ``state << 8 | byte`` to ``next_state << 8 | events``. Unexpected continuation bytes count as characters."""
    if not symbols.isascii():
        raise ValueError("the symbols to count must be ASCII characters")

    def compute_transition(state: int, byte: int) -> int:
        if WORD < state < GAP and 0x80 <= byte < 0xC0:
            return (state - 1) << 8
        events = (
            CODE_POINT
            | CAPITAL * (chr(byte) in ascii_uppercase)
            | SYMBOL * (chr(byte) in symbols)
        )
        if byte in WHITESPACE:
            return GAP << 8 | events | WORD_END * (state != GAP)
        remaining_bytes = sum(byte >= lead for lead in (0xC0, 0xE0, 0xF0))
        return (WORD + remaining_bytes) << 8 | events | WORD_START * (state == GAP)

    return np.array(
        [
            compute_transition(state, byte)
            for state in range(GAP + 1)
            for byte in range(256)
        ],
        np.uint16,
    )


def compute_text_counts(
    texts: Sequence[bytes], table: np.ndarray, hash_bits: int = 64
) -> TextCounts:
    """Compute counts for one or more texts. Fewer ``hash_bits`` cause more collisions, which affects only speed."""
    content = b" ".join([*texts, b" " * LIMB_BYTES])
    offsets = counts_to_offsets([len(text) + 1 for text in texts])
    events = _transduce(content, table)[: offsets[-1]]
    events[offsets[1:] - 1] &= WORD_END
    boundaries = np.flatnonzero((events & (WORD_START | WORD_END)).astype(bool))
    starts, ends = boundaries[0::2], boundaries[1::2]
    word_counts = np.diff(np.searchsorted(starts, offsets))
    text_indices = np.repeat(np.arange(len(texts)), word_counts)
    distinct_spans = _insert_spans(
        content, starts, ends - starts, text_indices, hash_bits
    )
    totals = (
        np.add.reduceat(events & event != 0, offsets[:-1], dtype=int)
        for event in (CAPITAL, CODE_POINT, SYMBOL)
    )
    return TextCounts(
        word_counts,
        np.bincount(text_indices[distinct_spans], minlength=len(texts)),
        *totals
    )


def _transduce(content: bytes, table: np.ndarray) -> np.ndarray:
    """Return the event flags for every byte, treating the input as if preceded by a space."""
    num_lanes = -(-len(content) // LANE_BYTES)
    padded = np.frombuffer(
        b" " * RUN_UP + content.ljust(num_lanes * LANE_BYTES), np.uint8
    )
    steps = np.lib.stride_tricks.sliding_window_view(padded, RUN_UP + LANE_BYTES)[
        ::LANE_BYTES
    ].T.copy()
    transitions = np.full(num_lanes, WORD << 8, np.uint16)
    for step in steps:
        transitions = table.take(transitions & 0xFF00 | step)
        step[:] = transitions & 0xFF
    return steps[RUN_UP:].T.ravel()


def _insert_spans(
    content: bytes,
    starts: np.ndarray,
    sizes: np.ndarray,
    text_indices: np.ndarray,
    hash_bits: int,
) -> np.ndarray:
    """Deduplicate words in an open-addressing table keyed by text index and bytes; return the inserted span indices.

    Duplicates probe the same slots in the same iterations, so one is inserted and the others match it.
    """
    limbs, limb_starts, limb_counts = _pack_spans(content, starts, sizes)
    mixed = (
        limbs
        + (np.arange(len(limbs)) - np.repeat(limb_starts, limb_counts)).view(np.uint64)
        * MIXER
    ) * MIXER
    sums = np.add.reduceat(
        mixed ^ mixed >> np.uint64(32), limb_starts
    ) + text_indices.view(np.uint64)
    hashes = sums * MIXER >> np.uint64(64 - hash_bits) << np.uint64(64 - hash_bits)
    slot_bits = (2 * len(starts) + 1).bit_length()
    slots = (hashes >> np.uint64(64 - slot_bits)).view(np.int64)
    hash_table = np.full(2**slot_bits, -1, np.int32)
    pending = np.arange(len(starts))
    text_size_keys = text_indices << 32 | sizes
    while len(pending):
        is_empty = hash_table[slots] < 0
        hash_table[slots[is_empty]] = pending[is_empty]
        stored = hash_table[slots]
        is_resolved = stored == pending
        candidates = np.flatnonzero(
            ~is_resolved
            & (hashes[stored] == hashes[pending])
            & (text_size_keys[stored] == text_size_keys[pending])
        )
        left = pending[candidates]
        right = stored[candidates]
        limbs_equal = (
            limbs[concat_ranges(limb_starts[left], limb_counts[left])]
            == limbs[concat_ranges(limb_starts[right], limb_counts[left])]
        )
        is_resolved[candidates] = np.logical_and.reduceat(
            limbs_equal, counts_to_offsets(limb_counts[left])[:-1]
        )
        pending = pending[~is_resolved]
        slots = (slots[~is_resolved] + 1) % len(hash_table)
    return hash_table[hash_table >= 0]


def _pack_spans(
    content: bytes, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack spans into zero-padded 64-bit limbs. Return the limbs and each span's first limb index and limb count."""
    limb_counts = (sizes + LIMB_BYTES - 1) // LIMB_BYTES
    offsets = counts_to_offsets(limb_counts)
    unaligned_view = np.ndarray(
        len(content) - LIMB_BYTES + 1, "<u8", content, strides=1
    )
    limbs = unaligned_view[
        np.repeat(starts - offsets[:-1] * LIMB_BYTES, limb_counts)
        + np.arange(offsets[-1]) * LIMB_BYTES
    ]
    limbs[offsets[1:] - 1] &= np.uint64(2**64 - 1) >> (
        -sizes % LIMB_BYTES * 8
    ).astype(np.uint64)
    return limbs, offsets[:-1], limb_counts
