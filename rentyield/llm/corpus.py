"""Corpus row keys, and the joins and filters that apply results from narrow tables back to the corpus."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentyield.functions.expressions import column_map, aliased_columns
from rentyield.operators.ordered import top_n_per_group
from rentyield.sources.workspace import materialize

DOC_ID = "CAST(doc_id AS BIGINT) AS doc_id"
TEXT = "coalesce(text, '') AS text"
TEXT_HASH = "xxhash64(coalesce(text, '')) AS text_hash"
# Rows that match on both columns are duplicates of the same document.
ROW_KEY = ("doc_id", "text_hash")
# The Bloom filter has one 64-bit word per KEYS_PER_WORD keys, capped at MAX_FILTER_WORDS because it is broadcast.
# Above MOST_KEYS_PER_WORD keys per word it would let most rows through, so it is skipped.
KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 2**20
MOST_KEYS_PER_WORD = 24


def select_keyed_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the row key and text, followed by ``extra_exprs``."""
    return docs.selectExpr(DOC_ID, TEXT_HASH, TEXT, *extra_exprs)


def select_keyed_rows(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the row key and the full row, nested in a ``row`` struct to avoid column name collisions."""
    return docs.selectExpr(DOC_ID, TEXT_HASH, "struct(*) AS row", *extra_exprs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two corpus-scale tables, treating null keys as equal.

    Also use this to join an aggregate back to its source rows. A plain join would reuse the aggregate's
    partitioning, where adaptive query execution cannot split a skewed key; this join shuffles both sides.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint to one side of a join between corpus-scale tables, so neither side is broadcast.

    Spark estimates sizes from compressed files and ignores the rows that ``explode`` adds, so a table estimated
    at a few megabytes can exhaust the driver's heap. A sort-merge join stays on the executors and can spill.
    """
    return df.hint("merge")


def fetch_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join ``wanted`` to the document texts on the row key, pruning most unmatched rows before the shuffle."""
    wanted = materialize(wanted)
    return null_safe_join(
        _flag_bloom_candidates(select_keyed_texts(docs), wanted)
        .where("suspect")
        .drop("suspect"),
        with_shuffle_hint(wanted),
        ROW_KEY,
    )


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to the materialized table ``excluded_keys`` on the row key. Most rows skip the shuffle."""
    flagged_rows = _flag_bloom_candidates(select_keyed_rows(docs), excluded_keys)
    false_positives = null_safe_join(
        flagged_rows.where("suspect"),
        with_shuffle_hint(excluded_keys.select(*ROW_KEY)),
        ROW_KEY,
        "left_anti",
    )
    return flagged_rows.where("NOT suspect").union(false_positives).select("row.*")


def select_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents that ``keep_flags`` marks as ``kept``, deduplicated by row key."""
    flags_by_key = keep_flags.groupBy(*ROW_KEY).agg(
        *aliased_columns(kept="bool_or(kept)", repeated="count(*) > 1")
    )
    affected_keys = materialize(flags_by_key.where("repeated OR NOT kept"))
    unaffected_docs = exclude_rows(docs, affected_keys)
    duplicate_keys = affected_keys.where("kept")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicate_rows = null_safe_join(
        _flag_bloom_candidates(select_keyed_rows(docs), duplicate_keys).where(
            "suspect"
        ),
        with_shuffle_hint(duplicate_keys),
        ROW_KEY,
        "left_semi",
    )
    return unaffected_docs.union(
        top_n_per_group(duplicate_rows, ROW_KEY, ["xxhash64(to_json(row))"], 1).select(
            "row.*"
        )
    )


def with_counts(
    df: DataFrame, counts: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add the small count column ``name`` from ``counts``, matching on ``keys``, which must include the row key.

    ``counts`` must contain each row's keys exactly once. A Bloom filter stores (row key, count) pairs, so the true
    count always matches. Rows with only one matching count are resolved without a shuffle; the rest are joined.
    """
    counts = materialize(counts.select(*keys, name))
    count, max_count = counts.selectExpr("count(*)", f"nvl(max({name}), 0)").first()
    if not _fits_bloom_filter(count):
        return null_safe_join(df, counts, keys)
    candidates_expr = f"filter(sequence(0L, {max_count}L), tally -> {_might_contain(_bloom_mask('tally'))})"
    probed_rows = _with_bloom_words(
        df, counts, count, _bloom_mask(f"bigint({name})")
    ).withColumns(column_map(admitted=candidates_expr))
    resolved_rows = probed_rows.where("size(admitted) = 1").selectExpr(
        *df.columns, f"admitted[0] AS {name}"
    )
    return resolved_rows.union(
        null_safe_join(
            probed_rows.where("size(admitted) != 1").select(df.columns), counts, keys
        )
    )


def _flag_bloom_candidates(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Flag rows whose key may be in ``keys`` as ``suspect``, using a blocked Bloom filter (no false negatives)."""
    count = keys.count()
    if not _fits_bloom_filter(count):
        return df.selectExpr("*", "true AS suspect")
    return _with_bloom_words(df, keys, count, _bloom_mask()).selectExpr(
        *df.columns, f"{_might_contain(_bloom_mask())} AS suspect"
    )


def _fits_bloom_filter(count: int) -> bool:
    return count <= MAX_FILTER_WORDS * MOST_KEYS_PER_WORD


def _with_bloom_words(
    df: DataFrame, keys: DataFrame, count: int, mask_expr: str
) -> DataFrame:
    """Build a Bloom filter from ``mask_expr`` over ``keys`` (``count`` rows) and add each row's word as ``marks``."""
    word_index = aliased_columns(
        word=f"pmod({_digest()} >> 18, {min(count // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)})"
    )
    bloom_words = keys.groupBy(*word_index).agg(
        *aliased_columns(marks=f"bit_or({mask_expr})")
    )
    return df.select("*", *word_index).join(F.broadcast(bloom_words), "word", "left")


def _digest(*extra_exprs: str) -> str:
    return f"xxhash64({', '.join([*ROW_KEY, *extra_exprs])})"


def _bloom_mask(*extra_exprs: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int(({_digest(*extra_exprs)} >> {shift}) & 63))"
        for shift in (0, 6, 12)
    )


def _might_contain(mask_expr: str) -> str:
    return f"({mask_expr}) & ~nvl(marks, 0) = 0"
