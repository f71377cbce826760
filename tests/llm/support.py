"""Small synthetic corpora and helpers for the tests."""

import re
from collections.abc import Iterable, Sequence
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

LONG_TEXT = " ".join(f"w{i % 50_021}" for i in range(250_000))
# Column names that the operators use internally.
CLASHING_NAMES = "text_hash row key node root score kept size copy copies bucket segment _right_doc_id".split()
# Nulls, blanks, a very long text, a duplicate row, an id with two texts and rows with a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, "one row twice"),
    (5, "one row twice"),
    (6, "first text of an id"),
    (6, "Other words under it"),
    (None, "no id at all"),
    (None, "one row twice"),
]


def make_corpus(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def capture_broadcast_keys(monkeypatch: pytest.MonkeyPatch) -> set[str]:
    """Return a set that collects the first join key of each broadcast join planned for subsequent Parquet writes."""
    keys = set()
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args: object, **options: object) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        keys.update(re.findall(r"Broadcast\w+Join .*?(\w+)#", plan))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return keys


def random_words(rng: Random, length: int, vocabulary: int = 5000) -> list[str]:
    """Sample ``length`` words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def spaced_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def plain_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and tokenize on non-alphanumeric ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
