"""Audit the overlap between document filters: removals per filter order, execution cost and Shapley attribution.

Texts are scanned once by a byte transducer. After that, only the set of filters a document fails matters, so the
corpus is aggregated to one count per failure set and every filter order is evaluated on those counts.
"""

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial, inf

import pyarrow as pa
from pyspark.sql import DataFrame

from rentyield.functions.expressions import (
    column_map,
    aliased_columns,
    number,
    window_clause,
    text,
)
from rentyield.llm.corpus import DOC_ID, TEXT, null_safe_join
from rentyield.llm.transducer import (
    TextCounts,
    compute_text_counts,
    build_transition_table,
)
from rentyield.llm.words import as_bytes, pieces
from rentyield.sources.workspace import materialize

SYMBOLS = "#$%&*|"
# Failure condition of each default filter, by letter: too short, repetitive, excessive uppercase, markup, duplicate.
FILTERS = {
    "A": "words < 100",
    "B": "100 * distinct_words < 80 * words",
    "C": "100 * capitals > 10 * code_points",
    "D": "symbols > 0",
    "E": "is_copy",
}
# Seven filters already have 5,040 permutations.
MAX_FILTERS = 7
# Chunk size small enough for the text's hash table to fit in the CPU cache.
PIECE_BYTES = 2**18


def compute_text_stats(
    docs: DataFrame, part: str = "lang", symbols: str = SYMBOLS
) -> DataFrame:
    """Return ``doc_id``, ``part``, the ``TextCounts`` fields and ``is_copy`` for every row.

    ``part`` is a SQL grouping expression; nulls become empty strings. ``is_copy`` is true if any row in the table
    with a smaller id has the same text SHA-256. Identical rows are therefore not copies of each other, and a null
    id is neither smaller nor greater than any other.
    """
    transition_table = build_transition_table(symbols)

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, PIECE_BYTES):
            passthrough_cols = {
                name: chunk[name] for name in ("doc_id", "part", "digest")
            }
            yield pa.record_batch(
                passthrough_cols
                | compute_text_counts(
                    as_bytes(chunk["text"]), transition_table
                )._asdict()
            )

    texts = docs.selectExpr(DOC_ID, f"coalesce(string({part}), '') AS part", TEXT)
    schema = ", ".join(
        [
            "doc_id long, part string, digest binary",
            *(f"{name} long" for name in TextCounts._fields),
        ]
    )
    text_stats = materialize(
        texts.selectExpr("*", "unhex(sha2(text, 256)) AS digest").mapInArrow(
            compute_batch_stats, schema
        )
    )
    digest_groups = text_stats.groupBy("digest").agg(
        *aliased_columns(first_id="min(doc_id)", copied="min(doc_id) < max(doc_id)")
    )
    return null_safe_join(
        text_stats, digest_groups.where("copied"), ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "part",
        *TextCounts._fields,
        "coalesce(doc_id > first_id, false) AS is_copy",
    )


def count_failure_sets(
    text_stats: DataFrame, labels: DataFrame, filters: Mapping[str, str] = FILTERS
) -> DataFrame:
    """Count the total, good and toxic documents per ``part`` and ``failed`` bitmask (one bit per filter).

    ``filters`` maps each letter to a failure condition over ``text_stats``; a null result counts as a pass. A
    document is ``good`` or ``toxic`` if any row of ``labels`` for its id has a ``quality`` or ``toxic`` of 1.
    """
    if not 0 < len(filters) <= MAX_FILTERS or not all(
        len(letter) == 1 and letter.isalpha() for letter in filters
    ):
        raise ValueError(
            f"there are 1 to {MAX_FILTERS} filters, each named by one letter"
        )
    label_flags = labels.selectExpr(
        DOC_ID, "quality = 1 AS good", "toxic = 1 AS toxic"
    ).where("good OR toxic")
    doc_labels = label_flags.groupBy("doc_id").agg(
        *aliased_columns(good="bool_or(good)", toxic="bool_or(toxic)")
    )
    mask_expr = " + ".join(
        f"if({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(filters.values())
    )
    failure_masks = text_stats.selectExpr("doc_id", "part", f"{mask_expr} AS failed")
    return (
        null_safe_join(
            failure_masks, doc_labels.where("doc_id IS NOT NULL"), ["doc_id"], "left"
        )
        .groupBy("part", "failed")
        .agg(
            *aliased_columns(
                documents="count(*)", good="count_if(good)", toxic="count_if(toxic)"
            )
        )
    )


def audit_filters(
    text_stats: DataFrame, labels: DataFrame, filters: Mapping[str, str] = FILTERS
) -> DataFrame:
    """Return these document counts, including zeros, for each ``part``, ``filter_order`` and 1-based ``step``:

    - ``kept`` after the step and ``removed`` by it; of those removed, ``good_lost`` are good and ``toxic_lost`` toxic;
    - ``redundant``: documents that fail the step's filter but were already removed by an earlier one;
    - ``unique_fails``: documents that fail only this filter;
    - ``shapley``: the filter's removals summed over all orders. Each filter that a document fails comes first
      in equally many orders, so this is its Shapley value times the number of orders.

    Duplicate rows are counted individually. An empty input has no parts and returns no rows.
    """

    def sum_if(value: str, condition: str) -> str:
        return f"aggregate(sets, 0L, (sum, one) -> sum + if({condition}, {value}, 0))"

    def letter_to_bit(letter: str) -> str:
        return f"shiftleft(1, instr({text(''.join(filters))}, {letter}) - 1)"

    sets_agg = aliased_columns(
        sets="collect_list(struct(failed, documents, good, toxic))"
    )
    failure_sets = (
        count_failure_sets(text_stats, labels, filters).groupBy("part").agg(*sets_agg)
    )
    orders_literal = text(" ".join(map("".join, permutations(filters))))
    fails_current = "one.failed & here != 0"
    fails_earlier = "one.failed & earlier != 0"
    metric_cols = aliased_columns(
        kept=sum_if("one.documents", f"NOT ({fails_current} OR {fails_earlier})"),
        removed=sum_if("one.documents", f"{fails_current} AND NOT {fails_earlier}"),
        redundant=sum_if("one.documents", f"{fails_current} AND {fails_earlier}"),
        unique_fails=sum_if("one.documents", "one.failed = here"),
        good_lost=sum_if("one.good", f"{fails_current} AND NOT {fails_earlier}"),
        toxic_lost=sum_if("one.toxic", f"{fails_current} AND NOT {fails_earlier}"),
        shapley=sum_if(
            f"one.documents * ({factorial(len(filters))} DIV bit_count(one.failed))",
            fails_current,
        ),
    )
    return (
        failure_sets.selectExpr(
            "*", f"explode(split({orders_literal}, ' ')) AS filter_order"
        )
        .selectExpr(
            "*",
            f"transform(split(filter_order, ''), letter -> {letter_to_bit('letter')}) AS bits",
        )
        .selectExpr("*", "posexplode(bits) AS (before, here)")
        .withColumns(
            column_map(
                step="before + 1",
                earlier="aggregate(slice(bits, 1, before), 0, (a, b) -> a | b)",
            )
        )
        .select("part", "filter_order", "step", *metric_cols)
    )


def evaluate_filter_subsets(
    text_stats: DataFrame, labels: DataFrame, filters: Mapping[str, str] = FILTERS
) -> DataFrame:
    """Evaluate every ``subset`` of the filters for each ``part``, including the empty subset.

    Each row has the document counts ``kept``, ``good_lost`` and ``toxic_kept``. A subset is ``efficient`` (Pareto
    optimal) unless another is better on one of the last two and no worse on the other; ties do not disqualify it.
    Duplicate rows are counted individually, and an empty input returns no rows.
    """
    letter_exprs = ", ".join(
        f"if(bit_get(used, {bit}) = 1, {text(letter)}, '')"
        for bit, letter in enumerate(filters)
    )
    passes_subset = "failed & used = 0"
    metric_cols = aliased_columns(
        kept=f"sum(if({passes_subset}, documents, 0))",
        good_lost=f"sum(if({passes_subset}, 0, good))",
        toxic_kept=f"sum(if({passes_subset}, toxic, 0))",
    )
    error_counts = "struct(toxic_kept, good_lost)"
    return (
        count_failure_sets(text_stats, labels, filters)
        .selectExpr("*", f"explode(sequence(0, {2 ** len(filters) - 1})) AS used")
        .groupBy("part", *aliased_columns(subset=f"concat({letter_exprs})"))
        .agg(*metric_cols)
        .withColumns(
            column_map(
                efficient=f"{error_counts} = min({error_counts}) {window_clause(['part'], ['good_lost'])}"
            )
        )
    )


def rank_filter_orders(audit: DataFrame, unit_costs: Mapping[str, float]) -> DataFrame:
    """Compute the ``cost`` of each ``filter_order`` in an audit and its rank (``place``) within the ``part``.

    All orders keep the same documents, but each filter incurs its unit cost for every document that reaches it. This
    accounts exactly for overlapping filters, unlike sorting by cost per removal. Ties are broken by ``filter_order``.
    """
    if not unit_costs or not all(0 <= cost < inf for cost in unit_costs.values()):
        raise ValueError("every filter has a finite cost that is not negative")
    letter = "substr(filter_order, step, 1)"
    assert_has_cost = f"assert_true({letter} IN ({', '.join(map(text, unit_costs))}), 'no cost for filter ' || {letter}) IS NULL"
    # Sum the integer counts before multiplying by unit cost, so the result does not depend on task completion order.
    cost_expr = " + ".join(
        f"{number(unit_cost)} * sum(if({letter} = {text(name)}, kept + removed, 0))"
        for name, unit_cost in unit_costs.items()
    )
    order_costs = (
        audit.where(assert_has_cost)
        .groupBy("part", "filter_order")
        .agg(*aliased_columns(cost=cost_expr))
    )
    return order_costs.withColumns(
        column_map(
            place=f"row_number() {window_clause(['part'], ['cost', 'filter_order'])}"
        )
    )
