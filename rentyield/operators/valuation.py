"""Estimate purchase cost and return, assuming that cost per square foot is constant within a borough."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rentyield.functions.expressions import column_map, aliased_columns
from rentyield.operators.lookup import join_lookup

COST_PER_SQFT_EXPR = "try_divide(sum(current_value), sum(square_feet))"


def deduplicate_projections(projections: DataFrame) -> DataFrame:
    """Return one projection per ``zip``. A zip with multiple series is ambiguous, so its values are set to null."""
    agg_exprs = {
        column: f"if(count(*) = 1, max({column}), NULL)"
        for column in projections.columns
        if column != "zip"
    }
    return (
        projections.where("zip IS NOT NULL")
        .groupBy("zip")
        .agg(*aliased_columns(**agg_exprs))
    )


def cost_rates(valued_listings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``avg_cost_per_square_feet`` per borough. A zip's home value is counted once per listing."""
    matched = valued_listings.where("borough IS NOT NULL AND current_value IS NOT NULL")
    return matched.groupBy(*by, "borough").agg(
        *aliased_columns(avg_cost_per_square_feet=COST_PER_SQFT_EXPR)
    )


def with_cost(
    listings: DataFrame, rates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the borough's cost rate and ``est_cost``, dropping listings in boroughs where no zip has a home value."""
    listings_with_rates = join_lookup(listings, rates, [*by, "borough"], "inner")
    return listings_with_rates.withColumns(
        column_map(est_cost="avg_cost_per_square_feet * square_feet")
    )


def with_returns(listings: DataFrame) -> DataFrame:
    """Add ``break_even_year`` and ``annual_roi`` (in percent), gross of expenses; null on division by zero."""
    return listings.withColumns(
        column_map(
            break_even_year="try_divide(est_cost, est_yearly_revenue)",
            annual_roi="try_divide(est_yearly_revenue, est_cost) * 100",
        )
    )
