"""Estimate yearly revenue as blended price times available days times occupancy rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rentyield.functions.expressions import column_map, number
from rentyield.functions.pricing import blended_price


def with_revenue(
    listings: DataFrame,
    guest_ratios: Sequence[float | str],
    occupancy_rate: float | str,
    nightly_prices: bool = False,
) -> DataFrame:
    """Add ``blended_price`` and ``est_yearly_revenue``; both are null if no price tier is valid.

    The guest ratios and the occupancy rate can be numeric literals or column names.
    """
    priced = listings.withColumns(
        column_map(blended_price=blended_price(guest_ratios, nightly_prices))
    )
    return priced.withColumns(
        column_map(
            est_yearly_revenue=f"blended_price * annual_days * {number(occupancy_rate)}"
        )
    )
