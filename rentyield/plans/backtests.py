"""Backtests of the analysis heuristics against ground truth."""

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.functions.expressions import aliased_columns, rows
from rentyield.functions.months import label_to_month, month_number
from rentyield.functions.series import compounded_value
from rentyield.operators.availability import DAYS_PER_YEAR, scale_to_year
from rentyield.operators.bands import compute_band_bounds, in_band
from rentyield.operators.cleaning import clean
from rentyield.operators.lookup import join_lookup
from rentyield.operators.ordered import get_latest_rows
from rentyield.operators.quantiles import Quantile, summarize
from rentyield.operators.versions import (
    BLOCK_MONTH_KEY,
    REVISION_VERSION_COLUMNS,
    filter_valid_revisions,
)
from rentyield.plans.analysis import Analysis
from rentyield.plans.block_values import block_series
from rentyield.plans.occupancy import build_occupancy_intervals
from rentyield.schema import HORIZONS, REVISIONS, SCRAPES
from rentyield.sources.store import publish
from rentyield.sources.tables import read_feed, read_table
from rentyield.sources.workspace import job_folder, materialize

_ERROR_METRICS = {
    "mean_abs_error": "avg(abs(error))",
    "rmse": "sqrt(avg(error * error))",
}


def area_imputation_backtest(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Evaluate rent-based area imputation per borough with leave-one-out validation on listings of known area."""
    homes = clean(
        read_table(spark, data_dir, "listings"), bedrooms=assumptions.bedrooms
    ).where("borough IS NOT NULL")
    with_bounds = join_lookup(
        homes,
        compute_band_bounds(homes, ["price"], ["borough"], assumptions.band),
        ["borough"],
    )
    with_known_area = with_bounds.where(
        f"{in_band('price')} AND price > 0 AND square_feet > 0"
    )
    donors = materialize(with_known_area.select("borough", "price", "square_feet"))
    totals = donors.groupBy("borough").agg(
        *aliased_columns(donors="count(*)", rent="sum(price)", area="sum(square_feet)")
    )
    estimates = join_lookup(
        donors, totals.where("donors > 1"), ["borough"], "inner"
    ).selectExpr(
        "borough",
        "try_divide(price * (area - square_feet), rent - price) AS estimate",
        "estimate / square_feet AS ratio",
        "estimate - square_feet AS error",
    )
    return summarize(
        estimates,
        ["borough"],
        n="count(*)",
        median_ratio=Quantile("ratio"),
        **_ERROR_METRICS,
    )


def availability_scaling_backtest(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compare annualized 30, 60 and 90-day availability with the 365-day value where both are valid."""
    listings = read_table(spark, data_dir, "listings").selectExpr(
        "neighbourhood_group_cleansed AS borough", *HORIZONS
    )
    error_exprs = [
        (
            days,
            f"if({in_band(column)}, {scale_to_year(column)} - availability_365, NULL)",
        )
        for column, days in HORIZONS.items()
        if days != DAYS_PER_YEAR
    ]
    return (
        join_lookup(
            listings, compute_band_bounds(listings, HORIZONS, band=assumptions.band), []
        )
        .where(in_band("availability_365"))
        .selectExpr("borough", rows(error_exprs, "horizon", "error"))
        .where("error IS NOT NULL")
        .groupBy("borough", "horizon")
        .agg(*aliased_columns(n="count(*)", mean_error="avg(error)", **_ERROR_METRICS))
    )


def projection_backtest(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compare projected block values with those published later, by city and forecast horizon in months.

    ``flat_median_abs_error`` is the error of a zero-growth baseline, which a projection should outperform.
    """
    series = block_series(spark, data_dir, "city")
    growth = materialize(series.growth(assumptions.window_start))
    revisions = (
        filter_valid_revisions(read_feed(spark, data_dir, REVISIONS))
        .selectExpr(
            "*", f"{label_to_month('value_month')} - {series.last_month} AS horizon"
        )
        .where(
            f"horizon BETWEEN 1 AND {month_number(assumptions.as_of) - series.last_month}"
        )
    )
    actuals = get_latest_rows(
        revisions, BLOCK_MONTH_KEY, REVISION_VERSION_COLUMNS
    ).where("home_value > 0")
    errors = actuals.join(growth, "block_id").selectExpr(
        "city",
        "horizon",
        f"{compounded_value('horizon')} / home_value - 1 AS error",
        "base_value / home_value - 1 AS flat_error",
    )
    return summarize(
        materialize(errors.where("error IS NOT NULL")),
        ["city", "horizon"],
        n="count(*)",
        mean_error="avg(error)",
        median_abs_error=Quantile("abs(error)"),
        flat_median_abs_error=Quantile("abs(flat_error)"),
    )


def booked_revenue_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Compare estimated yearly revenue with the revenue implied by listing calendars, by borough and valid price tiers.

    Implied revenue is a listing's annualized revenue per counted night in the feed. Listings with zero revenue are
    ``unbooked``: they have an error but a null ratio. Writes both values for each listing to ``compared_revenue``.
    """
    analysis = Analysis(assumptions)
    job_dir = job_folder(spark, output_dir, "booked_revenue_backtest")
    estimated = analysis.revenue(
        analysis.clean(read_table(spark, data_dir, "listings"))
    )
    revenue_aggs = aliased_columns(
        nights="sum(covered)",
        implied_revenue=f"sum(covered * booked * price) / nights * {DAYS_PER_YEAR}",
    )
    intervals = build_occupancy_intervals(
        read_feed(spark, data_dir, SCRAPES)
    ).selectExpr("*", "datediff(until, day) AS covered")
    comparison = estimated.join(
        intervals.groupBy(*aliased_columns(id="listing_id")).agg(*revenue_aggs), "id"
    ).selectExpr(
        "id",
        "borough",
        "price_mask",
        "nights",
        "est_yearly_revenue",
        "implied_revenue",
        "est_yearly_revenue - implied_revenue AS error",
        "try_divide(est_yearly_revenue, implied_revenue) AS ratio",
    )
    return summarize(
        publish(comparison, f"{job_dir}/compared_revenue"),
        ["borough", "price_mask"],
        n="count(*)",
        nights="sum(nights)",
        unbooked="count_if(ratio IS NULL)",
        median_ratio=Quantile("ratio"),
        mean_error="avg(error)",
        **_ERROR_METRICS,
    )
