"""Distributed per-group quantiles that scale to groups of any size.

Spark's ``percentile`` collects all of a group's distinct values in one task's memory. This module
aggregates each group into histogram buckets instead. The bucket containing the target rank either
determines the value or is refined by another scan. Prices and day counts resolve in the first scan;
continuous measures of large groups usually take two, and no input takes more than four.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from rentyield.functions.expressions import (
    ALL_ROWS,
    PRECEDING_ROWS,
    array_expr,
    column_map,
    aliased_columns,
    number,
    window_clause,
    rows,
)
from rentyield.functions.parsing import without_nan
from rentyield.operators.lookup import (
    MAX_ROWS_PER_KEY,
    join_lookup,
    find_hot_keys,
    is_broadcastable,
    pin,
)
from rentyield.sources.workspace import materialize

BUCKETS_PER_DOUBLING = 4096
BUCKETS_PER_SPLIT = 65536
# Used both per doubling and for the first split, this reaches the default resolution in two scans.
COARSE_BUCKETS = 64
SKETCH_ACCURACY = 10_000

_BUCKET = {"_size": "sum(_weight)", "_low": "min(_value)", "_high": "max(_value)"}
# A pick identifies one of a quantile's two interpolation endpoints by its rank within a bucket.
_PICK = ["_quantile", "_is_upper", "_source", "_fraction", "_rows", "_rank"]
# These picks resolve to the bucket's minimum or maximum, so they need no further scan.
_SETTLED = "(pick._low <=> pick._high OR pick._rank IN (0, pick._size - 1))"


class Quantile(NamedTuple):
    """The quantile at probability ``at`` of the SQL expression ``of``, ignoring null and NaN.

    For exact quantiles, ``at`` may be a SQL expression over the grouping keys.
    """

    of: str
    at: float | str = 0.5


QuantileMethod = Callable[..., DataFrame]
Layout = Literal["any", "large", "gathered"]


def exact_quantiles(
    frame: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, Quantile],
    count: str | None = None,
    weight: str = "1",
    many_groups: bool = False,
    layout: Layout = "any",
) -> DataFrame:
    """Return one row per group with the named quantiles, interpolated linearly at position q * (n - 1).

    Args:
        frame: input rows. Scanned eagerly and possibly more than once, so it must be deterministic.
        count: name of an optional output column for the group's row count.
        weight: SQL expression for each row's frequency weight, for pre-aggregated input.
        many_groups: set when the group count grows with the data, to materialize the result without trying to pin it.
        layout: a hint about the groups that only affects performance. ``large`` starts from coarse buckets, which
            takes one more scan but shuffles far fewer counts. ``gathered`` means each group is bounded and already
            in a single partition, where it is sorted.
    """
    values = frame.selectExpr(
        *by,
        f"bigint({weight}) AS _weight",
        f"posexplode({array_expr(map(without_nan, _distinct_source_exprs(quantiles)))}) AS (_source, _value)",
    )
    groups = (materialize if many_groups else pin)(
        _collect_rank_buckets(_select_rank_buckets(values, by, quantiles, layout), by)
    )
    parts = COARSE_BUCKETS if layout == "large" else BUCKETS_PER_SPLIT
    while not groups.where(f"exists(_picks, pick -> NOT {_SETTLED})").isEmpty():
        rank_buckets = groups.selectExpr(*by, "explode(_picks) AS pick")
        resolved, unresolved = (
            rank_buckets.where(condition).selectExpr(*by, "pick.*")
            for condition in (_SETTLED, f"NOT {_SETTLED}")
        )
        persist = pin if is_broadcastable(groups) else materialize
        groups = persist(
            _collect_rank_buckets(
                resolved.unionByName(
                    _refine_rank_buckets(values, by, persist(unresolved), parts)
                ),
                by,
            )
        )
        parts = BUCKETS_PER_SPLIT

    count_exprs = [f"coalesce(get(_picks, 0)._rows, 0) AS {count}"] if count else []
    return groups.selectExpr(
        *by,
        *count_exprs,
        *(
            f"{_interpolation_expr(index)} AS {name}"
            for index, name in enumerate(quantiles)
        ),
    )


def expanded_quantiles(
    expand: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, Quantile],
    count: str | None = None,
) -> DataFrame:
    """Compute ``exact_quantiles`` over ``expand(frame)``, where ``expand`` turns each row into several rows.

    Rows are repartitioned before expansion by the ``by`` columns present in ``frame``; at least one is required.
    Hot keys, whose expanded rows are too many for one task, skip the repartition and are aggregated into buckets.
    ``frame`` is read more than once, so pass a materialized table.
    """
    partition_keys = [name for name in by if name in frame.columns]
    hot_keys = pin(find_hot_keys(expand(frame), partition_keys))
    non_skewed = join_lookup(frame, hot_keys, partition_keys, "left_anti")
    # AQE would size partitions by the unexpanded rows, and hash partitioning could put several large keys in one.
    num_partitions = max(
        expand(non_skewed).count() // MAX_ROWS_PER_KEY + 1,
        frame.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned = non_skewed.repartitionByRange(num_partitions, *partition_keys)
    non_skewed_quantiles = exact_quantiles(
        expand(repartitioned), by, quantiles, count, layout="gathered"
    )
    if hot_keys.isEmpty():
        return non_skewed_quantiles
    skewed_quantiles = exact_quantiles(
        expand(join_lookup(frame, hot_keys, partition_keys, "left_semi")),
        by,
        quantiles,
        count,
        layout="large",
    )
    return non_skewed_quantiles.unionByName(skewed_quantiles)


def approx_quantiles(
    frame: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, Quantile],
    count: str | None = None,
) -> DataFrame:
    """Approximate ``exact_quantiles`` in one scan, with a relative rank error of at most 1 / ``SKETCH_ACCURACY``."""
    count_exprs = {count: "count(*)"} if count else {}
    return pin(
        frame.groupBy(*by).agg(
            *aliased_columns(**count_exprs, **approx_quantile_exprs(quantiles))
        )
    )


def approx_quantile_exprs(quantiles: Mapping[str, Quantile]) -> dict[str, str]:
    """Build aggregate expressions for approximate quantiles, sharing one sketch per source expression.

    A sketch only returns observed values. Each probability is also queried at a small epsilon above it, so that
    a quantile that falls between two values, such as the median of an even-sized group, is their mean.
    """
    exprs = {}
    for name, quantile in quantiles.items():
        fractions = [
            other.at for other in quantiles.values() if other.of == quantile.of
        ]
        fractions_expr = array_expr(
            number(min(fraction + epsilon, 1))
            for fraction in fractions
            for epsilon in (0, 1e-12)
        )
        sketch = f"percentile_approx({without_nan(quantile.of)}, {fractions_expr}, {SKETCH_ACCURACY})"
        lower_index = 2 * fractions.index(quantile.at)
        exprs[name] = f"({sketch}[{lower_index}] / 2 + {sketch}[{lower_index + 1}] / 2)"
    return exprs


def summarize(
    frame: DataFrame, by: Sequence[str], **measures: str | Quantile
) -> DataFrame:
    """Aggregate each ``by`` group with a mix of SQL aggregate expressions and exact quantiles."""
    quantiles = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Quantile)
    }
    agg_exprs = {
        name: measure for name, measure in measures.items() if name not in quantiles
    }
    group_quantiles = exact_quantiles(frame, by, quantiles, many_groups=True)
    return join_lookup(
        frame.groupBy(*by).agg(*aliased_columns(**agg_exprs)), group_quantiles, by
    ).selectExpr(*by, *measures)


def _distinct_source_exprs(quantiles: Mapping[str, Quantile]) -> list[str]:
    return list(dict.fromkeys(quantile.of for quantile in quantiles.values()))


def _build_initial_buckets(
    values: DataFrame, by: Sequence[str], layout: Layout
) -> DataFrame:
    """Count values in logarithmic buckets, which need no known range. ``gathered`` uses one bucket per row."""
    if layout == "gathered":
        return values.select(
            *by,
            "_source",
            *aliased_columns(
                _bucket="_value", _size="_weight", _low="_value", _high="_value"
            ),
        )
    per_doubling = COARSE_BUCKETS if layout == "large" else BUCKETS_PER_DOUBLING
    # log2 of a double lies within -1074..1024; the offset keeps it positive and the cap handles infinity.
    magnitude = f"floor((least(log2(abs(_value)), 1025) + 1076) * {per_doubling})"
    buckets = values.groupBy(
        *by, "_source", *aliased_columns(_bucket=f"sign(_value) * {magnitude}")
    ).agg(*aliased_columns(**_BUCKET))
    return buckets.repartition(*by) if by else buckets


def _select_rank_buckets(
    values: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, Quantile],
    layout: Layout,
) -> DataFrame:
    """Select the initial buckets that contain the target ranks."""
    partition_keys = [*by, "_source"]
    order_by = ["_bucket NULLS LAST"]
    targets_by_source = array_expr(
        array_expr(
            f"struct({index}, {number(fraction)})"
            for index, (expr, fraction) in enumerate(quantiles.values())
            if expr == source
        )
        for source in _distinct_source_exprs(quantiles)
    )
    position = "(_at * greatest(_known - 1, 0))"
    endpoint_ranks = [
        ("false", f"floor({position}) - _before"),
        ("true", f"ceil({position}) - _before"),
    ]
    return (
        _build_initial_buckets(values, by, layout)
        .selectExpr(
            "*",
            f"sum(_size) {window_clause(partition_keys, order_by, ALL_ROWS)} AS _rows",
            f"sum(if(_low IS NULL, 0, _size)) {window_clause(partition_keys, order_by, ALL_ROWS)} AS _known",
            f"coalesce(sum(_size) {window_clause(partition_keys, order_by, PRECEDING_ROWS)}, 0) AS _before",
        )
        .selectExpr("*", f"inline({targets_by_source}[_source]) AS (_quantile, _at)")
        .selectExpr(
            "*",
            f"{position} % 1 AS _fraction",
            rows(endpoint_ranks, "_is_upper", "_rank"),
        )
        .where("_rank >= 0 AND _rank < _size")
    )


def _refine_rank_buckets(
    values: DataFrame, by: Sequence[str], rank_buckets: DataFrame, parts: int
) -> DataFrame:
    """Split each bucket into ``parts`` equal-width sub-buckets and keep the one containing the target rank."""
    in_bucket = join_lookup(values, rank_buckets, [*by, "_source"], "inner").where(
        "_value BETWEEN _low AND _high"
    )
    sub_bucket_expr = f"floor((_value - _low) / (_high - _low) * {parts})"
    rank_offset_expr = f"sum(_size) {window_clause([*by, '_quantile', '_is_upper'], ['_bucket'])} - _size"
    return (
        in_bucket.groupBy(*by, *_PICK, *aliased_columns(_bucket=sub_bucket_expr))
        .agg(*aliased_columns(**_BUCKET))
        .withColumns(column_map(_rank=f"_rank - ({rank_offset_expr})"))
        .where("_rank >= 0 AND _rank < _size")
        .drop("_bucket")
    )


def _collect_rank_buckets(rank_buckets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect each group's buckets into ``_picks``, sorted by quantile with the lower endpoint first."""
    struct_expr = f"struct({', '.join([*_PICK, *_BUCKET])})"
    return rank_buckets.groupBy(*by).agg(
        *aliased_columns(_picks=f"sort_array(collect_list({struct_expr}))")
    )


def _interpolation_expr(quantile_index: int) -> str:
    endpoints = [f"get(_picks, {2 * quantile_index + is_upper})" for is_upper in (0, 1)]
    lower, upper = (
        f"if({endpoint}._rank = 0, {endpoint}._low, {endpoint}._high)"
        for endpoint in endpoints
    )
    return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {endpoints[0]}._fraction)"
