from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rentyield.llm.words import (
    NOT_ALPHANUMERIC,
    WHITESPACE,
    pieces,
    concat_ranges,
    sorted_distinct,
    split_words,
)
from tests.llm.support import plain_words, spaced_words

TEXTS = st.lists(st.text("aAzZ09 \t\n\v\x00\x1c\x85\xa0-_İẞé😀"), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_regex_reference(texts):
    for separators, reference_split in (
        (WHITESPACE, spaced_words),
        (NOT_ALPHANUMERIC, plain_words),
    ):
        words = split_words([text.encode() for text in texts], separators)
        decoded = [
            word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
        ]
        assert [decoded[start:end] for start, end in pairwise(words.offsets)] == list(
            map(reference_split, texts)
        )


def test_batch_splitting_preserves_rows_and_order():
    texts = ["abc", None, "x" * 50, "", "de", "fgh", "i"]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.string())})
        for values in (texts, [])
    ]
    chunks = [chunk["text"].to_pylist() for chunk in pieces(batches, 8)]
    assert sum(chunks, []) == texts
    assert len(chunks) > 1 and all(chunks)


def test_array_helpers():
    assert concat_ranges(np.array([5, 9, 0]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        0,
        1,
        2,
    ]
    assert sorted_distinct(np.array([3, 1, 3, 2, 1])).tolist() == [1, 2, 3]
    assert sorted_distinct(np.array([], int)).tolist() == []
