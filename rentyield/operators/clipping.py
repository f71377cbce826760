"""Iterative sigma clipping on a log scale."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from rentyield.functions.expressions import column_map, aliased_columns, number
from rentyield.operators.lookup import join_lookup
from rentyield.sources.workspace import materialize

# With nine equal values, a different tenth is exactly 3 sigma from the mean; rounding error must not clip it.
_TOLERANCE = 1e-12


def sigma_clip(
    df: DataFrame, by: Sequence[str], column: str, num_stddevs: float
) -> DataFrame:
    """Iteratively remove log-scale outliers from each group's positive values until none remain.

    Returns each group's original count ``n``, the number ``kept``, the number of ``passes`` that removed
    values, and the ``lowest``, ``highest`` and ``mean`` of the remaining values.

    The remaining values always form an interval, so only its bounds are carried between passes.
    Each pass is a single aggregation over the value counts of the groups that have not converged.
    """
    value_counts = df.groupBy(*by, *aliased_columns(value=column)).agg(
        *aliased_columns(copies="count(*)")
    )
    value_counts = materialize(value_counts.selectExpr("*", "ln(value) AS level"))
    # Sum log values as offsets from the previous mean to avoid catastrophic cancellation in the variance.
    initial_aggs = aliased_columns(
        n="sum(copies)",
        centre="sum(copies * level) / sum(copies)",
        low="min(level)",
        high="max(level)",
    )
    bounds = value_counts.groupBy(*by).agg(*initial_aggs)
    converged_dfs = []
    while True:
        inliers = join_lookup(value_counts, bounds, by, "inner").where(
            "level BETWEEN low AND high"
        )
        stats_df = materialize(
            _compute_clip_stats(inliers, by, num_stddevs).selectExpr(
                "*", f"{len(converged_dfs)} AS passes"
            )
        )
        converged_dfs.append(
            stats_df.where("is_stable").selectExpr(
                *by, "n", "kept", "passes", "lowest", "highest", "mean"
            )
        )
        bounds = stats_df.where("NOT is_stable").selectExpr(
            *by, "n", "centre", "low", "high"
        )
        if bounds.isEmpty():
            return reduce(DataFrame.union, converged_dfs)


def _compute_clip_stats(
    inliers: DataFrame, by: Sequence[str], num_stddevs: float
) -> DataFrame:
    """Compute summary statistics per group and the ``low`` and ``high`` clipping bounds for the next pass."""
    aggs = aliased_columns(
        kept="sum(copies)",
        lowest="min(value)",
        highest="max(value)",
        mean="sum(copies * value) / sum(copies)",
        offset="sum(copies * (level - centre)) / sum(copies)",
        square="sum(copies * pow(level - centre, 2)) / sum(copies)",
    )
    margin = f"{number(num_stddevs)} * sqrt(greatest(square - offset * offset, 0)) + {number(_TOLERANCE)}"
    return (
        inliers.groupBy(*by, "n", "centre")
        .agg(*aggs)
        .withColumns(column_map(centre="centre + offset", margin=margin))
        .selectExpr(
            "*",
            "greatest(centre - margin, ln(lowest)) AS low",
            "least(centre + margin, ln(highest)) AS high",
            "isnan(margin) OR low = ln(lowest) AND high = ln(highest) AS is_stable",
        )
    )
