"""Annual availability, imputed from shorter horizons when the 365-day value is implausible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rentyield.assumptions import DEFAULTS, Band
from rentyield.functions.expressions import column_map, once
from rentyield.operators.bands import compute_band_bounds, in_band
from rentyield.operators.lookup import join_lookup
from rentyield.operators.quantiles import QuantileMethod, exact_quantiles
from rentyield.schema import HORIZONS

DAYS_PER_YEAR = 365


def scale_to_year(column: str) -> str:
    """Return a SQL expression that scales an availability column to available days per year."""
    days = HORIZONS[column]
    return column if days == DAYS_PER_YEAR else f"{column} / {days} * {DAYS_PER_YEAR}"


def annualize(
    listings: DataFrame, bands: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``annual_days`` from the longest in-band horizon, and that horizon's length as ``source_days``.

    If no horizon is within its band, ``source_days`` is null and ``annual_days`` falls back to ``availability_365``.
    """
    longest_first = sorted(HORIZONS, key=HORIZONS.get, reverse=True)
    source_cases = " ".join(
        f"WHEN {in_band(column)} THEN {HORIZONS[column]}" for column in longest_first
    )
    annual_cases = " ".join(
        f"WHEN {in_band(column)} THEN {scale_to_year(column)}"
        for column in longest_first
    )
    return (
        join_lookup(listings, bands, by)
        .withColumns(column_map(source_days=f"CASE {source_cases} END"))
        .withColumn(
            "annual_days", once(f"CASE {annual_cases} ELSE availability_365 END")
        )
        .drop(*(column for column in bands.columns if column not in by))
    )


def flag_in_band(
    annualized_df: DataFrame,
    by: Sequence[str] = (),
    band: Band = DEFAULTS.band,
    quantile_method: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Add a ``kept`` flag for whether ``annual_days`` is within a band recomputed from the imputed values."""
    bounds = compute_band_bounds(
        annualized_df, ["annual_days"], by, band, quantile_method
    )
    flagged_df = join_lookup(annualized_df, bounds, by).withColumns(
        column_map(kept=in_band("annual_days"))
    )
    return flagged_df.drop("annual_days_lower", "annual_days_upper")
