import os
from collections import Counter
from random import Random

import pytest

from rentyield.llm import token_counts
from rentyield.llm.token_counts import (
    compute_token_lengths,
    length_histogram,
    length_quantiles,
    load_tokenizer,
    truncation_totals,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus
from tests.support import assert_same_rows

TEXTS = ["Hello world", "it's  naïve\n\n\t😀 1234", "<|endoftext|> </s>", "", "   "]


def _tokenizer(name="byte_bpe_50k.tiktoken"):
    return load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_tiktoken_and_json_vocabularies_give_same_counts():
    count_tiktoken = _tokenizer().counter()
    count_json = _tokenizer("byte_bpe_50k.json").counter()
    assert list(map(count_tiktoken, TEXTS)) == list(map(count_json, TEXTS))
    assert count_tiktoken("Hello world") == 2
    assert count_tiktoken("<|endoftext|>") > 1
    assert _tokenizer("piece_bpe_32k.model").counter()("Hello world") == 2


def test_long_and_short_text_paths_give_same_counts(monkeypatch):
    count_tokens = _tokenizer().counter()
    assert count_tokens(" " * 1_500_000 + "x") == 1_500_000
    expected = list(map(count_tokens, TEXTS))
    monkeypatch.setattr(token_counts, "SAFE_CHARACTERS", 0)
    assert list(map(count_tokens, TEXTS)) == expected


def test_unicode_and_whitespace_counts_match_reference_tokenizer(monkeypatch):
    count_json = _tokenizer("byte_bpe_50k.json").counter()
    unicode_text = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x40000)]))
    assert len(unicode_text) > token_counts.SAFE_CHARACTERS
    assert _tokenizer().counter()(unicode_text) == count_json(unicode_text)

    monkeypatch.setattr(token_counts, "SAFE_CHARACTERS", 1)
    count_tiktoken = _tokenizer().counter()
    rng = Random(2)
    texts = [
        "".join(rng.choices("  \n\n\xa0\xa0　\x1ca's.", k=12)) for _ in range(3000)
    ]
    assert list(map(count_tiktoken, texts)) == list(map(count_json, texts))


def test_computes_token_lengths_for_edge_case_rows(spark):
    count_tokens = _tokenizer("byte_bpe_50k.json").counter()
    expected = [(doc_id, count_tokens(text or "")) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(
        compute_token_lengths(make_corpus(spark, EDGE_CASE_ROWS), _tokenizer()),
        expected,
    )


def test_histogram_gives_exact_truncation_totals_and_quantiles(spark):
    rng = Random(1)
    lengths = sorted(
        [7] * 33 + [rng.randint(3, 40) for _ in range(66)] + [3_000_000_000]
    )
    histogram_df = length_histogram(
        spark.createDataFrame([(length,) for length in lengths], "n_tokens long")
    )

    def count_retained(limit):
        return sum(min(length, limit) for length in lengths)

    assert_same_rows(
        histogram_df.select(
            "n_tokens",
            "documents",
            "truncated_tokens",
            "cumulative_share",
            "total_tokens",
        ),
        [
            (
                size,
                count,
                count_retained(size),
                sum(length <= size for length in lengths) / 100,
                sum(lengths),
            )
            for size, count in Counter(lengths).items()
        ],
    )
    limits = [*range(45), 2**40]
    assert_same_rows(
        truncation_totals(histogram_df, limits),
        [
            (
                limit,
                sum(size > limit for size in lengths),
                count_retained(limit),
                sum(lengths) - count_retained(limit),
            )
            for limit in limits
        ],
    )
    assert_same_rows(
        length_quantiles(histogram_df, [percent / 100 for percent in range(101)]),
        [(percent / 100, lengths[max(percent, 1) - 1]) for percent in range(101)],
    )


def test_empty_corpus_has_empty_histogram(spark):
    histogram_df = length_histogram(
        compute_token_lengths(make_corpus(spark, []), _tokenizer())
    )
    assert histogram_df.isEmpty() and truncation_totals(histogram_df, [5]).isEmpty()


def test_rejects_unknown_vocabulary_format():
    with pytest.raises(ValueError, match="vocabulary file"):
        load_tokenizer("vocab.txt")
