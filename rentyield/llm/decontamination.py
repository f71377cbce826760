"""Detect benchmark contamination by searching a positional index for word n-grams from benchmark items."""

from pyspark.sql import DataFrame

from rentyield.functions.expressions import (
    PRECEDING_ROWS,
    aliased_columns,
    window_clause,
)
from rentyield.llm.corpus import ROW_KEY, null_safe_join, exclude_rows
from rentyield.llm.phrase_index import build_index, get_indexed_documents, search
from rentyield.sources.workspace import materialize_with_cleanup, new_scratch_path

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Measure each indexed row's overlap with ``benchmark`` (``item_id``, ``text``).

    Returns the row key, ``n_words``, ``n_hit`` (words covered by any matching window), ``item_ids`` (distinct,
    sorted as strings) and ``contaminated`` (at least one word, and at least ``percent`` percent of all words, match).
    Duplicate rows get the same result, duplicate items count once, and an empty benchmark flags nothing.
    The index can be reused across benchmarks.
    """
    prev_max_end = (
        f"max(end) {window_clause(ROW_KEY, ['start', 'end'], PRECEDING_ROWS)}"
    )
    hits = (
        search(index, benchmark, window, slop)
        .distinct()
        .selectExpr(
            "*", f"greatest(end - greatest(start, {prev_max_end}), 0) AS newly_hit"
        )
        .groupBy(*ROW_KEY)
        .agg(
            *aliased_columns(
                hit="sum(newly_hit)", items="array_sort(collect_set(item_id))"
            )
        )
    )
    return null_safe_join(
        get_indexed_documents(index), hits, ROW_KEY, "left"
    ).selectExpr(
        *ROW_KEY,
        "n_words",
        "coalesce(hit, 0) AS n_hit",
        "coalesce(items, array()) AS item_ids",
        f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words AS contaminated",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    index_dir: str | None = None,
    **match_options: int,
) -> DataFrame:
    """Index ``docs`` and run ``measure_contamination`` with ``match_options``. Set ``index_dir`` to keep the index."""
    spark = docs.sparkSession
    return materialize_with_cleanup(
        spark,
        lambda: measure_contamination(
            build_index(docs, index_dir or new_scratch_path(spark)),
            benchmark,
            **match_options,
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Return the rows of ``docs`` that are not contaminated."""
    return exclude_rows(
        docs, find_contamination(docs, benchmark, **match_options).where("contaminated")
    )
