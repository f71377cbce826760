"""Rank zip codes by their median listing metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rentyield.functions.expressions import window_clause
from rentyield.operators.quantiles import Quantile, QuantileMethod, exact_quantiles

# Floating-point sums vary slightly with row order, so round them to keep ranks deterministic.
COMPARISON_DECIMALS = 6


def round_for_comparison(expr: str) -> str:
    """Build a SQL expression that rounds a computed value for sorting and tie detection."""
    return f"round({expr}, {COMPARISON_DECIMALS})"


def rank_zipcodes(
    metrics: DataFrame,
    median_columns: Sequence[str],
    *,
    ascending: bool = True,
    top: int | None = None,
    by: Sequence[str] = (),
    quantiles: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Return each zip's rank (``place``), its ``listings`` count and the medians of ``median_columns``.

    Zips are ranked by the first median, with nulls last and ties broken by ascending zip. Each ``by``
    group is ranked separately; five-digit zips limit a window partition to 100,000 rows.
    """
    zip_medians = quantiles(
        metrics.where("zip IS NOT NULL"),
        [*by, "zip"],
        {name: Quantile(name) for name in median_columns},
        count="listings",
    )
    order_by = [
        f"{round_for_comparison(median_columns[0])} {'ASC' if ascending else 'DESC'} NULLS LAST",
        "zip",
    ]
    ranked = zip_medians.selectExpr(
        *by,
        "zip",
        f"row_number() {window_clause(by, order_by)} AS place",
        "listings",
        *median_columns,
    )
    return ranked if top is None else ranked.where(f"place <= {top:d}")
