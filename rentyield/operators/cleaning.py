"""Parse raw listing columns into typed features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rentyield.functions.expressions import number
from rentyield.functions.parsing import (
    money,
    without_nan,
    zip_join_key,
    strip_zip_suffix,
)
from rentyield.schema import FEATURES, HORIZONS, PRICES, require_columns

_PARSED_FEATURES = {
    "borough": "neighbourhood_group_cleansed",
    "zipcode": strip_zip_suffix("zipcode"),
    "zip": zip_join_key("zipcode"),
    **{
        column: without_nan(column)
        for column in ("latitude", "longitude", "bedrooms", "square_feet")
    },
    **{column: money(column) for column in PRICES},
    **{column: column for column in HORIZONS},
}
CLEANED_COLUMNS = list(_PARSED_FEATURES)


def parse_features(listings: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Select the ``keep`` columns or SQL expressions, followed by the typed features, without filtering rows.

    Parses prices as numbers, replaces NaN with null, strips the ``zipcode`` suffix and adds the numeric key ``zip``.
    """
    require_columns(listings, FEATURES, "listings")
    return listings.selectExpr(
        *keep, *(f"{expr} AS {name}" for name, expr in _PARSED_FEATURES.items())
    )


def clean(
    listings: DataFrame, keep: Sequence[str] = ("id",), bedrooms: float | None = None
) -> DataFrame:
    """Return typed features for listings that have a zip code, optionally filtered by bedroom count."""
    require_columns(listings, FEATURES, "listings")
    # Filter on the raw columns so that the predicates are pushed down to the Parquet scan.
    filtered_df = listings.where("zipcode IS NOT NULL")
    if bedrooms is not None:
        filtered_df = filtered_df.where(f"bedrooms = {number(bedrooms)}")
    return parse_features(filtered_df, keep)
