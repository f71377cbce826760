"""Nightly price analysis of the listings snapshot: long-stay discounts, outliers and location effects."""

from pyspark.sql import DataFrame, SparkSession

from rentyield.functions.expressions import aliased_columns, rows, text
from rentyield.functions.parsing import positive_or_null
from rentyield.operators.cleaning import clean
from rentyield.operators.clipping import sigma_clip
from rentyield.operators.effects import with_additive_fit
from rentyield.operators.quantiles import Quantile, summarize
from rentyield.schema import TIERS
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import materialize


def long_stay_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often weekly and monthly prices are offered, and their ratio to the same stay at the nightly rate."""
    listings = clean(read_table(spark, data_dir, "listings"), ["room_type"]).where(
        "price > 0"
    )
    ratios = [
        (text(tier.name), f"{positive_or_null(tier.price)} / ({tier.nights} * price)")
        for tier in TIERS[1:]
    ]
    return summarize(
        listings.selectExpr("borough", "room_type", rows(ratios, "tier", "ratio")),
        ["borough", "room_type", "tier"],
        listings="count(*)",
        offers="count(ratio)",
        ratio_q25=Quantile("ratio", 0.25),
        ratio_median=Quantile("ratio"),
        ratio_q75=Quantile("ratio", 0.75),
    )


def clip_prices_until_stable(
    spark: SparkSession, data_dir: str, num_stddevs: float = 3
) -> DataFrame:
    """Iteratively sigma-clip nightly prices per zip code and bedroom count until no outliers remain."""
    listings = (
        clean(read_table(spark, data_dir, "listings"))
        .where("price > 0")
        .dropna(subset=["zip", "bedrooms"])
    )
    clipped_stats = sigma_clip(listings, ["zip", "bedrooms"], "price", num_stddevs)
    return clipped_stats.toDF(
        "zip", "bedrooms", "n", "kept", "rounds", "min_price", "max_price", "mean_price"
    )


def zipcode_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an additive model of log nightly price to separate zip code, bedroom count and room type effects.

    Returns the observed geometric mean price and the fitted price for each combination of the three factors.
    """
    factors = ["zip", "bedrooms", "room_type"]
    listings = (
        clean(read_table(spark, data_dir, "listings"), ["room_type"])
        .where("price > 0")
        .dropna(subset=factors)
    )
    group_stats = materialize(
        listings.groupBy(*factors).agg(
            *aliased_columns(n="count(*)", level="avg(ln(price))")
        )
    )
    fitted = with_additive_fit(group_stats, factors, "level", "n")
    return fitted.selectExpr(
        *factors, "n", "exp(level) AS observed_price", "exp(fitted) AS fitted_price"
    )
