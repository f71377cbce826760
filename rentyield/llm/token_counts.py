"""Token count statistics from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Suffix sums over those rows give
totals, quantiles and the effect of any context limit without rescanning the texts.
"""

import base64
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentyield.functions.expressions import aliased_columns
from rentyield.llm.corpus import DOC_ID, TEXT
from rentyield.llm.words import as_strings, pieces
from rentyield.operators.lookup import join_lookup
from rentyield.operators.ordered import RunningAggregate, with_running_aggregates
from rentyield.sources.workspace import materialize

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
MAX_VOCABULARY_BYTES = 64 * 2**20
# Characters with the Unicode White_Space property.
WHITE_SPACE = r"[\t-\r \x85\xa0  -     　]"
# tiktoken's regex engine overflows its stack on a run of about a million whitespace characters.
SAFE_CHARACTERS = 250_000


class Tokenizer(NamedTuple):
    """A vocabulary file's content. It travels with the tasks, so executors need no copy of the file."""

    suffix: str
    content: bytes
    split_pattern: str

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function. It adds no special tokens and treats any in the input as plain text."""
        return _COUNTERS[self.suffix](self)


def load_tokenizer(path: str, split_pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """Load a ``.tiktoken`` rank file, a ``tokenizers`` ``.json`` file or a SentencePiece ``.model``."""
    vocab_path = Path(path)
    if vocab_path.suffix not in _COUNTERS:
        raise ValueError(
            f"a vocabulary file ends in one of {sorted(_COUNTERS)}, got {vocab_path.name}"
        )
    if vocab_path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{vocab_path.name} is too large to send to every executor")
    return Tokenizer(vocab_path.suffix, vocab_path.read_bytes(), split_pattern)


def compute_token_lengths(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, including duplicates. Empty texts have zero tokens."""

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_tokens = tokenizer.counter()
        for chunk in pieces(batches):
            lengths = pa.array(map(count_tokens, as_strings(chunk["text"])), pa.int64())
            yield pa.record_batch({"doc_id": chunk["doc_id"], "n_tokens": lengths})

    return docs.selectExpr(DOC_ID, TEXT).mapInArrow(
        count_batch_tokens, "doc_id long, n_tokens long"
    )


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens`` value, with the number of ``documents`` of that length.

    - ``longer_documents``, ``longer_tokens`` and ``next_length`` summarize the rows with greater lengths.
    - ``truncated_tokens`` is the corpus size when every document is truncated to this length.
    - ``cumulative_share`` is the fraction of documents at or below this length.
    - ``total_documents`` and ``total_tokens`` are the same in every row.
    """
    counts = materialize(
        lengths.groupBy("n_tokens").agg(*aliased_columns(documents="count(*)"))
    )
    totals = counts.agg(
        *aliased_columns(
            total_documents="sum(documents)", total_tokens="sum(documents * n_tokens)"
        )
    )
    suffix_sums = with_running_aggregates(
        counts,
        by=[],
        order=["-n_tokens"],
        longer_documents=RunningAggregate("sum", "documents"),
        longer_tokens=RunningAggregate("sum", "documents * n_tokens"),
        next_length=RunningAggregate("last", "n_tokens"),
    )
    return join_lookup(suffix_sums, totals, on=[]).selectExpr(
        "*",
        "total_tokens - longer_tokens + n_tokens * longer_documents AS truncated_tokens",
        "(total_documents - longer_documents) / total_documents AS cumulative_share",
    )


def truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents, retained tokens and dropped tokens for each ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    below_min_length = (
        "context_limit < n_tokens AND documents + longer_documents = total_documents"
    )
    in_bucket = "context_limit >= n_tokens AND (next_length IS NULL OR context_limit < next_length)"
    return exploded.where(f"({below_min_length}) OR ({in_bucket})").selectExpr(
        "context_limit",
        f"if({below_min_length}, total_documents, longer_documents) AS cut_documents",
        f"if({below_min_length}, 0, total_tokens - longer_tokens) + context_limit * cut_documents AS kept_tokens",
        "total_tokens - kept_tokens AS lost_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` whose cumulative share of documents reaches each ``probability``."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("a probability lies between 0 and 1")
    exploded = histogram.withColumn(
        "probability", F.explode(F.lit(list(probabilities)).cast("array<double>"))
    )
    rank = "greatest(1, ceil(CAST(probability AS DECIMAL(16, 15)) * total_documents))"
    cumulative_docs = "total_documents - longer_documents"
    return exploded.where(
        f"{rank} BETWEEN {cumulative_docs} - documents + 1 AND {cumulative_docs}"
    ).select("probability", "n_tokens")


def build_rank_encoder(
    ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN
) -> Callable[[str], np.ndarray]:
    """Return a function that encodes a text to token IDs using BPE merge ranks.

    The default pattern treats a whitespace run as one pre-token, excluding its last character if more text follows.
    Runs too long for the regex engine are encoded directly as that same pre-token, so the result is unchanged.
    """
    import tiktoken

    @cache
    def get_encoder(pattern: str) -> Callable[[str], np.ndarray]:
        encoding = tiktoken.Encoding(
            "texts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda text: encoding.encode_to_numpy(text, disallowed_special=())

    encode_split = get_encoder(split_pattern)
    long_run_re = re.compile(
        rf"(?<!{WHITE_SPACE})({WHITE_SPACE}{{{SAFE_CHARACTERS + 1},}})(?={WHITE_SPACE}|\Z)"
    )

    def encode(text: str) -> np.ndarray:
        if (
            len(text) <= SAFE_CHARACTERS
            or split_pattern != SPLIT_PATTERN
            or len(parts := long_run_re.split(text)) == 1
        ):
            return encode_split(text)
        encode_unsplit = get_encoder(r"(?s).+")
        return np.concatenate(
            [
                (encode_unsplit if i % 2 else encode_split)(part)
                for i, part in enumerate(parts)
            ]
        )

    return encode


def _rank_file_counter(tokenizer: Tokenizer) -> Callable[[str], int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, tokenizer.content.splitlines())
    }
    encode = build_rank_encoder(ranks, tokenizer.split_pattern)
    return lambda text: len(encode(text))


def _json_counter(tokenizer: Tokenizer) -> Callable[[str], int]:
    import tokenizers

    encoder = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    encoder.encode_special_tokens = True
    encoder.no_truncation()
    encoder.no_padding()
    return lambda text: len(encoder.encode(text, add_special_tokens=False))


def _sentencepiece_counter(tokenizer: Tokenizer) -> Callable[[str], int]:
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
    return lambda text: len(encoder.encode(text))


_COUNTERS = {
    ".tiktoken": _rank_file_counter,
    ".json": _json_counter,
    ".model": _sentencepiece_counter,
}
