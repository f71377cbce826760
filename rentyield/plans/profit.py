"""Core profit jobs: estimate short-term rental returns and rank zip codes by break-even time or ROI."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.operators.cleaning import clean
from rentyield.operators.ranking import rank_zipcodes
from rentyield.plans.analysis import Analysis, listing_metrics
from rentyield.schema import HORIZONS, PRICES
from rentyield.sources.store import publish, read_published
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import job_folder

RANKING_METRICS = ("break_even_year", "annual_roi")

# Output columns of the published tables.
PREPARED_COLUMNS = (
    "id",
    "borough",
    "zipcode",
    "zip",
    "latitude",
    "longitude",
    *PRICES,
    *HORIZONS,
    "price_mask",
    "square_feet",
)
REVENUE_COLUMNS = (
    "id",
    "borough",
    "zip",
    "square_feet",
    "price_mask",
    "annual_days AS availability_365",
    "blended_price",
    "est_yearly_revenue",
)
METRICS_COLUMNS = (
    "id",
    "borough",
    "zip",
    "square_feet",
    "est_yearly_revenue",
    "current_value",
    "avg_cost_per_square_feet",
    "est_cost",
    *RANKING_METRICS,
)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse listings that have a zip code into typed features, regardless of bedroom count."""
    return clean(read_table(spark, data_dir, "listings"))


def prepare_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Flag price outliers by borough and impute missing floor area from rent.

    Publishes ``prepared_listings``: the in-scope listings with a known or imputed floor area.
    """
    analysis = Analysis(assumptions)
    prepared = analysis.prepare(
        analysis.clean(read_table(spark, data_dir, "listings"))
    ).listings
    job_dir = job_folder(spark, output_dir, "prepare_listings")
    return publish(
        prepared.selectExpr(*PREPARED_COLUMNS), f"{job_dir}/prepared_listings"
    )


def estimate_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
    prepared_table: str | None = None,
) -> DataFrame:
    """Estimate each listing's annual revenue from its corrected availability and blended price.

    Reads ``prepared_table`` (published by ``prepare_listings``) if provided, otherwise the raw listings.
    Publishes ``revenue``.
    """
    analysis = Analysis(assumptions)
    if prepared_table:
        revenue = analysis.estimate_revenue(
            read_published(spark, prepared_table)
        ).listings
    else:
        revenue = analysis.revenue(
            analysis.clean(read_table(spark, data_dir, "listings"))
        )
    job_dir = job_folder(spark, output_dir, "estimate_revenue")
    return publish(revenue.selectExpr(*REVENUE_COLUMNS), f"{job_dir}/revenue")


def project_home_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Extrapolate the latest home value of each zip code in the city using its mean monthly growth.

    Publishes ``projected_values``.
    """
    projected = Analysis(assumptions).project(
        read_table(spark, data_dir, "home_values"), keep=["region_id"]
    )
    job_dir = job_folder(spark, output_dir, "project_home_values")
    return publish(projected, f"{job_dir}/projected_values")


def investment_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Estimate each listing's purchase cost, years to break even and annual ROI.

    Publishes ``listing_metrics``.
    """
    metrics = listing_metrics(spark, data_dir, assumptions)
    job_dir = job_folder(spark, output_dir, "investment_metrics")
    return publish(metrics.selectExpr(*METRICS_COLUMNS), f"{job_dir}/listing_metrics")


def top_zipcodes_break_even(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
    top: int = 10,
) -> DataFrame:
    """Return the zip codes with the shortest median break-even time.

    Publishes ``zipcode_ranking``.
    """
    ranking = rank_zipcodes(
        listing_metrics(spark, data_dir, assumptions, keep=[]),
        ["break_even_year"],
        top=top,
    )
    job_dir = job_folder(spark, output_dir, "top_zipcodes_break_even")
    return publish(ranking, f"{job_dir}/zipcode_ranking")


def rank_zipcodes_by_roi(
    spark: SparkSession,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
    metric: str = "annual_roi",
    top: int = 10,
    ascending: bool = True,
) -> DataFrame:
    """Return the first ``top`` zip codes ranked by median ``metric``, lowest ROI first by default."""
    if metric not in RANKING_METRICS:
        raise ValueError(
            f"the metric must be one of {', '.join(RANKING_METRICS)}, got {metric!r}"
        )
    metrics = listing_metrics(spark, data_dir, assumptions, keep=[])
    return rank_zipcodes(metrics, [metric], ascending=ascending, top=top).drop(
        "listings"
    )


def top_zipcodes_roi(
    spark: SparkSession,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
    top: int = 10,
) -> DataFrame:
    """Return the zip codes with the highest median ROI."""
    return rank_zipcodes_by_roi(spark, data_dir, assumptions, top=top, ascending=False)


def best_zipcodes_nightly_roi(
    spark: SparkSession,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
    top: int = 10,
) -> DataFrame:
    """Return the zip codes with the highest median ROI after converting weekly and monthly prices to nightly rates."""
    metrics = listing_metrics(
        spark, data_dir, replace(assumptions, nightly_prices=True), keep=[]
    )
    return rank_zipcodes(
        metrics, ["annual_roi", "break_even_year"], ascending=False, top=top
    )
