"""Word shingling for text batches: hashed shingles for MinHash signatures, exact ones for verifying candidate pairs."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from rentyield.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    counts_to_offsets,
    concat_ranges,
    sorted_distinct,
    split_words,
)

# Odd 64-bit constant for multiplicative hashing; mixes every input bit into the high bits of the product.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# False negative probability of signature verification for a pair exactly at the similarity threshold.
SIGNATURE_ERROR_PROBABILITY = 1e-8


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH: texts match if their ``words``-word shingle sets reach a Jaccard similarity of ``percent``%.

    A pair with similarity s collides in no band with probability (1 - s^rows)^bands. With the defaults, that is
    5e-6 at the threshold and 5e-8 at 0.8. When lowering the threshold, also lower ``rows`` or raise ``bands``.
    """

    words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.words, self.bands, self.rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words, bands and rows are at least 1, and percent lies between 1 and 100"
            )

    def hashed_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes that are consistent across tasks."""
        tokenized = split_words(texts, WHITESPACE)
        padded_ids, starts, offsets = self._windows(tokenized)
        word_hashes = np.array(
            [*map(xxh3_64_intdigest, tokenized.vocabulary.to_pylist()), 0], np.uint64
        )[padded_ids]
        hashes = np.zeros(len(starts), np.uint64)
        for shift in range(self.words):
            hashes = (
                hashes ^ hashes >> np.uint64(29) ^ word_hashes[starts + shift]
            ) * HASH_MULTIPLIER
        return [sorted_distinct(hashes[start:end]) for start, end in pairwise(offsets)]

    def exact_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as collision-free dictionary IDs, comparable only within this call."""
        padded_ids, starts, offsets = self._windows(split_words(texts, WHITESPACE))
        windows = padded_ids[starts[:, None] + np.arange(self.words)]
        shingle_type = pa.binary(self.words * windows.itemsize)
        shingles = pa.Array.from_buffers(
            shingle_type, len(starts), [None, pa.py_buffer(windows.tobytes())]
        )
        shingle_ids = shingles.dictionary_encode().indices.to_numpy()
        return [
            sorted_distinct(shingle_ids[start:end]) for start, end in pairwise(offsets)
        ]

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> list[bytes | None]:
        """Return each set's MinHash signature (two bytes per multiply-add hash function), or None for an empty set."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        keys = np.concatenate(shingle_sets) >> np.uint64(32)
        starts = counts_to_offsets(sizes[sizes > 0])[:-1]
        hash_params = np.random.default_rng(self.seed).integers(
            2**64, size=(self.bands * self.rows, 2), dtype=np.uint64
        )
        hashes, min_hashes = np.empty_like(keys), []
        for multiplier, addend in hash_params:
            np.add(np.multiply(keys, multiplier, out=hashes), addend, out=hashes)
            min_hashes.append(np.minimum.reduceat(hashes, starts))
        signature_iter = iter(
            (np.column_stack(min_hashes) * HASH_MULTIPLIER >> np.uint64(48)).astype(
                "<u2"
            )
        )
        return [next(signature_iter).tobytes() if size else None for size in sizes]

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature values a pair needs to qualify for exact verification."""
        n = self.bands * self.rows
        match_pct = self.percent
        mismatch_pct = 100 - self.percent
        scaled_cdf = accumulate(
            comb(n, k) * match_pct**k * mismatch_pct ** (n - k) for k in range(n)
        )
        return sum(
            cumulative / 100**n <= SIGNATURE_ERROR_PROBABILITY
            for cumulative in scaled_cdf
        )

    def links(
        self,
        intersection: np.ndarray | int,
        size: np.ndarray | int,
        other_size: np.ndarray | int,
    ) -> np.ndarray:
        """Return whether sets of these sizes with ``intersection`` shingles in common meet the Jaccard threshold."""
        return 100 * intersection >= self.percent * (size + other_size - intersection)

    def _windows(
        self, tokenized: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the padded word IDs, each shingle's start index in them, and the per-text shingle offsets.

        Padding is appended to each text, so a non-empty text shorter than the window yields a single shingle.
        """
        pad_size = self.words - 1
        word_counts = tokenized.counts()
        padded_ids = np.insert(
            tokenized.ids,
            np.repeat(tokenized.offsets[1:], pad_size),
            len(tokenized.vocabulary),
        )
        shingle_counts = np.maximum(word_counts - pad_size, word_counts > 0)
        return (
            padded_ids,
            concat_ranges(
                counts_to_offsets(word_counts + pad_size)[:-1], shingle_counts
            ),
            counts_to_offsets(shingle_counts),
        )
