"""Closed frequent itemset mining by prefix-preserving closure extension (Uno et al., 2004).

Each item is a condition, and an itemset is *closed* if adding any item would reduce its support. When 120 items always
co-occur, they have 2^120 frequent subsets but one closed itemset, and the search visits only that one. It extends a
closed itemset by one item and takes the *closure*: all items shared by the matching rows. Keeping only the closures
that add no earlier item enumerates every closed itemset exactly once.

Rows are pre-aggregated by their item pattern, so the table is scanned twice regardless of search depth.
Each level is one join of the patterns with the previous level's itemsets, and one aggregation.
"""

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import batched
from math import ceil

from pyspark.sql import DataFrame

from rentyield.functions.expressions import (
    array_expr,
    column_map,
    aliased_columns,
    text,
)
from rentyield.operators.lookup import join_lookup, pin
from rentyield.sources.workspace import materialize

WORD_BITS = 60


def mine_closed_itemsets(
    df: DataFrame, conditions: Mapping[str, str], min_support: float
) -> DataFrame:
    """Find all closed itemsets of the named ``conditions`` that match at least a ``min_support`` fraction of rows.

    Returns each itemset's sorted ``members``, its ``support`` count, its relative support as ``share``, and the
    number of rows that match ``only`` those conditions. A null condition counts as false. Conditions that hold
    for all rows belong to every itemset and also form one themselves. An empty input yields no itemsets.
    """
    if not 0 < min_support <= 1:
        raise ValueError(f"the share lies above 0 and at most at 1, got {min_support}")
    row_count, *match_counts = df.selectExpr(
        "count(*)", *(f"count_if({predicate})" for predicate in conditions.values())
    ).first()
    counts = dict(zip(conditions, match_counts, strict=True))
    min_count = max(ceil(Fraction(str(min_support)) * row_count), 1)
    # Sort rarest first so that closures mostly add later items and a chain of nested itemsets is found in one level.
    items = sorted(
        (name for name in conditions if min_count <= counts[name] < row_count),
        key=counts.get,
    )
    universal_items = [name for name in conditions if counts[name] == row_count]
    infrequent_predicates = [
        conditions[name] for name in conditions if 0 < counts[name] < min_count
    ]
    bitmask_exprs = {
        f"word_{i}": " + ".join(
            f"if({conditions[name]}, {1 << bit}L, 0L)"
            for bit, name in enumerate(item_names)
        )
        for i, item_names in enumerate(batched(items, WORD_BITS))
    } or {"word_0": "0L"}
    has_no_infrequent_items = f"array_contains({array_expr(['false', *infrequent_predicates])}, true) IS NOT TRUE"
    patterns = df.groupBy(*aliased_columns(**bitmask_exprs)).agg(
        *aliased_columns(
            support="count(*)", only=f"count_if({has_no_infrequent_items})"
        )
    )
    patterns = materialize(
        patterns.withColumns(
            column_map(items=_decode_items_expr(bitmask_exprs, len(items)))
        )
    )

    item_names, universal_names = (
        f"CAST({array_expr(map(text, item_list))} AS ARRAY<STRING>)"
        for item_list in (items, universal_items)
    )
    return reduce(
        DataFrame.union,
        _iter_itemset_levels(patterns, list(bitmask_exprs), len(items), min_count),
    ).selectExpr(
        f"sort_array(transform(items, item -> {item_names}[item]) || {universal_names}) AS members",
        "support",
        f"try_divide(support, {row_count}) AS share",
        "only",
    )


def _decode_items_expr(bitmask_columns: Sequence[str], count: int) -> str:
    is_set = f"bit_get({array_expr(bitmask_columns)}[int(item DIV {WORD_BITS})], item % {WORD_BITS}) = 1"
    return f"filter(CAST({array_expr(range(count))} AS ARRAY<INT>), item -> {is_set})"


def _iter_itemset_levels(
    patterns: DataFrame, bitmask_columns: Sequence[str], count: int, min_count: int
) -> Iterator[DataFrame]:
    """Yield the closed itemsets at each search depth. ``core`` is the item that was added to generate an itemset."""
    parent_aliases = {f"parent_{column}": column for column in bitmask_columns}
    closure_aggs = aliased_columns(
        **{column: f"bit_and({column})" for column in bitmask_columns},
        support="sum(support)",
        # If any pattern equals the closure, it is the one with the fewest items.
        fewest="min(size(items))",
        only="min_by(only, size(items))",
    )
    # Start from the empty itemset; extending it by the sentinel -1 (no item) computes its closure.
    candidates = patterns.selectExpr(
        "*",
        "CAST(array() AS ARRAY<INT>) AS parent",
        "array_append(items, -1) AS extensions",
    )
    while True:
        closed_itemsets = materialize(
            candidates.selectExpr(
                *patterns.columns, "parent", "explode(extensions) AS core"
            )
            .groupBy("parent", "core")
            .agg(*closure_aggs)
            .where(f"support >= {min_count}")
            .withColumns(column_map(items=_decode_items_expr(bitmask_columns, count)))
            .where("forall(array_except(items, parent), item -> item >= core)")
            .selectExpr(
                "core",
                "items",
                *bitmask_columns,
                "support",
                "if(fewest = size(items), only, 0) AS only",
            )
        )
        yield (level_df := pin(closed_itemsets))
        if level_df.isEmpty():
            return
        parent_itemsets = level_df.select(
            "core", *aliased_columns(parent="items", **parent_aliases)
        )
        candidates = (
            join_lookup(
                patterns.selectExpr("*", "explode(items) AS core"),
                parent_itemsets,
                ["core"],
                "inner",
            )
            .where(
                " AND ".join(
                    f"{column} & {parent} = {parent}"
                    for parent, column in parent_aliases.items()
                )
            )
            .withColumns(
                column_map(
                    extensions="filter(array_except(items, parent), item -> item > core)"
                )
            )
        )
