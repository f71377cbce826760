"""Quantile bands that define the valid range for prices and day counts. Zero is treated as missing."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from rentyield.assumptions import DEFAULTS, Band
from rentyield.functions.expressions import once, rows, text
from rentyield.operators.lookup import join_lookup
from rentyield.operators.quantiles import Quantile, QuantileMethod, exact_quantiles
from rentyield.schema import TIERS


def compute_band_bounds(
    df: DataFrame,
    columns: Iterable[str],
    by: Sequence[str] = (),
    band: Band = DEFAULTS.band,
    quantile_method: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Return one row per group with the ``<column>_lower`` and ``<column>_upper`` quantiles of non-zero values."""
    quantile_specs = {
        f"{column}_{side}": Quantile(f"nullif({column}, 0)", fraction)
        for column in columns
        for side, fraction in band._asdict().items()
    }
    return quantile_method(df, by, quantile_specs)


def in_band(column: str) -> str:
    """Return a SQL predicate testing that a value is non-zero and within its joined bounds. It is never null."""
    return f"coalesce({column} != 0 AND {column} >= {column}_lower AND {column} <= {column}_upper, false)"


def flag_prices(
    listings: DataFrame, price_bands: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``price_mask``, a bitmask of the prices within their borough's band (day = 1, week = 2, month = 4).

    No band applies to a listing without a borough, so only its zero prices are invalid.
    """
    bit_exprs = (
        f"if(if(borough IS NULL, {tier.price} IS DISTINCT FROM 0, {in_band(tier.price)}), {tier.bit}, 0)"
        for tier in TIERS
    )
    join_keys = [*by, "borough"]
    bound_columns = [
        column for column in price_bands.columns if column not in join_keys
    ]
    return (
        join_lookup(listings, price_bands, join_keys)
        .withColumn("price_mask", once(" + ".join(bit_exprs)))
        .drop(*bound_columns)
    )


def unpivot_tier_prices(listings: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null, non-zero price, with the ``keep`` columns, ``tier`` and ``amount``."""
    unpivot_expr = rows(
        [(text(tier.name), tier.price) for tier in TIERS], "tier", "amount"
    )
    return listings.selectExpr(*keep, unpivot_expr).where("amount != 0")
