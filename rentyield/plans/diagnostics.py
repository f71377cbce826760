"""Diagnostic reports for the profit analysis: quantile bands, intermediate rates and dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions, Band
from rentyield.functions.expressions import (
    column_map,
    aliased_columns,
    window_clause,
    rows,
    text,
)
from rentyield.operators.availability import annualize, flag_in_band
from rentyield.operators.bands import (
    compute_band_bounds,
    flag_prices,
    in_band,
    unpivot_tier_prices,
)
from rentyield.operators.cleaning import clean
from rentyield.operators.lookup import join_lookup
from rentyield.operators.quantiles import Quantile, exact_quantiles
from rentyield.operators.valuation import COST_PER_SQFT_EXPR, deduplicate_projections
from rentyield.plans.analysis import Analysis, with_home_values
from rentyield.schema import HORIZONS, PRICES, TIERS
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import materialize


def price_band_bounds(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Return the price band bounds and in-band count per borough, bedroom count and tier."""
    listings = clean(read_table(spark, data_dir, "listings")).where(
        "borough IS NOT NULL AND bedrooms IS NOT NULL"
    )
    prices = unpivot_tier_prices(listings, ["borough", "bedrooms"])
    return _build_band_report(prices, ["borough", "bedrooms", "tier"], assumptions.band)


def availability_band_bounds(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Return the availability band bounds and in-band count per horizon across all listings."""
    unpivot_expr = rows(
        [(days, column) for column, days in HORIZONS.items()], "horizon", "amount"
    )
    availability = (
        read_table(spark, data_dir, "listings")
        .selectExpr(unpivot_expr)
        .where("amount != 0")
    )
    return _build_band_report(availability, ["horizon"], assumptions.band)


def _build_band_report(
    amounts: DataFrame, group_keys: list[str], band: Band
) -> DataFrame:
    value_counts = materialize(
        amounts.groupBy(*group_keys, "amount").agg(*aliased_columns(n="count(*)"))
    )
    bounds = {
        "lower_bound": Quantile("amount", band.lower),
        "upper_bound": Quantile("amount", band.upper),
    }
    return (
        join_lookup(
            value_counts,
            exact_quantiles(value_counts, group_keys, bounds, weight="n"),
            group_keys,
        )
        .groupBy(*group_keys, *bounds)
        .agg(
            *aliased_columns(
                n="sum(n)",
                n_valid="sum(if(amount BETWEEN lower_bound AND upper_bound, n, 0))",
            )
        )
        .selectExpr(*group_keys, "n", *bounds, "n_valid")
    )


def flag_price_band(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Flag the valid price tiers of every in-scope listing, including those the analysis later drops."""
    homes = clean(
        read_table(spark, data_dir, "listings"), bedrooms=assumptions.bedrooms
    )
    flagged = flag_prices(
        homes, compute_band_bounds(homes, PRICES, ["borough"], assumptions.band)
    )
    flags = [f"{tier.is_valid} AS {tier.name}_valid" for tier in TIERS]
    return flagged.selectExpr("id", "borough", *flags, "price_mask")


def flag_availability_band(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Flag which of each listing's four availability values fall within the bands computed across all listings."""
    listings = read_table(spark, data_dir, "listings")
    with_bounds = join_lookup(
        listings, compute_band_bounds(listings, HORIZONS, band=assumptions.band), []
    )
    return with_bounds.selectExpr(
        "id",
        *(f"{in_band(column)} AS valid_{days}" for column, days in HORIZONS.items()),
    )


def flag_price_outliers(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Flag outliers in each price tier relative to listings with the same zip code and bedroom count."""
    group_keys = ["zip", "bedrooms"]
    listings = clean(read_table(spark, data_dir, "listings")).where(
        "zip IS NOT NULL AND bedrooms IS NOT NULL"
    )
    flags = [f"""CASE WHEN {price} IS NULL THEN 'missing' WHEN {price} = 0 THEN 'zero'
                 WHEN {price} < {price}_lower THEN 'low' WHEN {price} > {price}_upper THEN 'high'
                 ELSE 'valid' END AS {name}_flag""" for name, price, *_ in TIERS]
    mask = " + ".join(f"if({in_band(tier.price)}, {tier.bit}, 0)" for tier in TIERS)
    with_bounds = join_lookup(
        listings,
        compute_band_bounds(listings, PRICES, group_keys, assumptions.band),
        group_keys,
    )
    return with_bounds.selectExpr("id", *group_keys, *flags, f"{mask} AS price_mask")


def rent_per_sqft(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Return rent per square foot by borough and tier, with counts of donor listings and imputed areas."""
    analysis = Analysis(assumptions)
    rates = analysis.prepare(
        analysis.clean(read_table(spark, data_dir, "listings"))
    ).rent_rates
    measures = ("donors", "measured_donors", "rate", "filled")
    tier_rows = [
        (text(tier.name), *(f"{tier.name}_{measure}" for measure in measures))
        for tier in TIERS
    ]
    return rates.selectExpr("borough", rows(tier_rows, "tier", *measures)).where(
        "donors > 0"
    )


def annualize_availability(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Annualize each listing's availability, reporting the source horizon and whether the result is in band."""
    listings = read_table(spark, data_dir, "listings").select("id", *HORIZONS)
    annualized = annualize(
        listings, compute_band_bounds(listings, HORIZONS, band=assumptions.band)
    )
    return flag_in_band(annualized, band=assumptions.band).select(
        "id", "source_days", "annual_days", "kept"
    )


def cost_per_sqft(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compare each zip code's cost per square foot with the borough rate used as its proxy."""
    analysis = Analysis(assumptions)
    revenue = analysis.revenue(analysis.clean(read_table(spark, data_dir, "listings")))
    with_values = with_home_values(
        revenue, analysis.project(read_table(spark, data_dir, "home_values"))
    )
    borough_window = window_clause(["borough"])
    return (
        with_values.where("borough IS NOT NULL AND current_value IS NOT NULL")
        .groupBy("borough", "zip")
        .agg(
            *aliased_columns(
                listings="count(*)",
                zip_rate=COST_PER_SQFT_EXPR,
                value="sum(current_value)",
                area="sum(square_feet)",
            )
        )
        .withColumns(
            column_map(
                borough_rate=f"try_divide(sum(value) {borough_window}, sum(area) {borough_window})"
            )
        )
        .withColumns(column_map(rate_ratio="try_divide(zip_rate, borough_rate)"))
        .drop("value", "area")
    )


def listing_attrition(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Count, by borough, the listings dropped at each analysis stage and those that are ranked.

    Dropped rows are labelled at each stage, which avoids joining on listing id.
    """
    analysis = Analysis(assumptions)
    listings = read_table(spark, data_dir, "listings")
    prepared = analysis.prepare(analysis.clean(listings))
    revenue = analysis.estimate_revenue(prepared.listings)
    projected = analysis.project(read_table(spark, data_dir, "home_values"))
    cost_rates = analysis.estimate_returns(
        with_home_values(revenue.listings, projected)
    ).cost_rates

    bedrooms_mismatch = (
        "false"
        if assumptions.bedrooms is None
        else f"bedrooms IS DISTINCT FROM {assumptions.bedrooms}"
    )
    cleaning_outcomes = listings.selectExpr(
        "neighbourhood_group_cleansed AS borough",
        f"CASE WHEN zipcode IS NULL THEN 'no_zipcode' WHEN {bedrooms_mismatch} THEN 'other_bedrooms' END AS outcome",
    ).where("outcome IS NOT NULL")
    imputation_outcomes = prepared.filled.where("square_feet IS NULL").selectExpr(
        "borough", "'no_area' AS outcome"
    )
    downstream_outcomes = join_lookup(
        revenue.untrimmed,
        cost_rates.selectExpr("borough", "true AS rated"),
        ["borough"],
    ).selectExpr(
        "borough",
        """CASE WHEN NOT kept THEN 'availability_trimmed' WHEN price_mask = 0 THEN 'no_valid_price'
                WHEN rated IS NULL THEN 'no_cost_rate' WHEN zip IS NULL THEN 'bad_zip'
                ELSE 'ranked' END AS outcome""",
    )
    outcomes = cleaning_outcomes.union(imputation_outcomes).union(downstream_outcomes)
    counts = outcomes.groupBy("borough", "outcome").agg(
        *aliased_columns(listings="count(*)")
    )
    return counts.selectExpr(
        "*", f"listings / sum(listings) {window_clause(['borough'])} AS share"
    )


def zipcode_value_coverage(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Reconcile listings with projected home values by zip code, reporting the reason for any coverage gap."""
    count_exprs = {
        "listings": "count(*)",
        "two_bedroom_listings": "count_if(bedrooms = 2)",
        "boroughs": "count(DISTINCT borough)",
    }
    listings = clean(read_table(spark, data_dir, "listings")).where("zip IS NOT NULL")
    listing_counts = listings.groupBy("zip").agg(*aliased_columns(**count_exprs))
    home_values = read_table(spark, data_dir, "home_values")
    projected = deduplicate_projections(
        Analysis(assumptions).project(home_values)
    ).selectExpr("*", "true AS in_city")
    zips_with_series = home_values.selectExpr(
        "region_name AS zip", "true AS has_series"
    ).distinct()
    return (
        listing_counts.join(projected, "zip", "full")
        .join(zips_with_series, "zip", "left")
        .selectExpr(
            "zip",
            *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
            """CASE WHEN listings IS NULL THEN 'no_listings' WHEN has_series IS NULL THEN 'no_series'
                    WHEN in_city IS NULL THEN 'other_city' WHEN current_value IS NULL THEN 'no_projection'
                    ELSE 'valued' END AS status""",
        )
    )
