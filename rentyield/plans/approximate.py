"""Approximate aggregations that use fixed-size sketches to trade precision for a single fast scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.functions.expressions import aliased_columns, quoted, rows, text
from rentyield.functions.months import timestamp_to_month, month_to_label
from rentyield.functions.parsing import without_nan
from rentyield.operators.bands import unpivot_tier_prices
from rentyield.operators.cleaning import clean
from rentyield.operators.profiling import QUARTILES, cells, get_columns_by_type
from rentyield.operators.quantiles import (
    Quantile,
    approx_quantiles,
    approx_quantile_exprs,
)
from rentyield.operators.ranking import rank_zipcodes
from rentyield.plans.analysis import Analysis, listing_metrics
from rentyield.schema import PRICES, SCRAPES
from rentyield.sources.store import publish
from rentyield.sources.tables import read_feed, read_table
from rentyield.sources.workspace import job_folder

# Each HyperLogLog sketch has 2 ** 14 registers: at most 16 kB, with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A frequency sketch of this size keeps the count error below 0.05% of the column's total count.
MAX_TRACKED_VALUES = 5000
# Halfway between a share of 1%, which must be reported, and 0.5%, which must not.
MIN_REPORTED_SHARE = 0.0075
FREQUENT_VALUE_COLUMNS = ("host_id", "zipcode", "price", "title")


def _read_scrapes_with_zip(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return clean(
        read_feed(spark, data_dir, SCRAPES).where("NOT delisted"), extra_columns
    ).where("zip IS NOT NULL")


def approx_price_bands(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Estimate the price band bounds and median price per zip code and tier over the whole feed."""
    scrapes = (
        _read_scrapes_with_zip(spark, data_dir, "scrape_id")
        .select("scrape_id", "zip", *PRICES)
        .distinct()
    )
    quantiles = {
        "lower_bound": Quantile("amount", assumptions.lower_quantile),
        "median_price": Quantile("amount"),
        "upper_bound": Quantile("amount", assumptions.upper_quantile),
    }
    return approx_quantiles(
        unpivot_tier_prices(scrapes, ["zip"]), ["zip", "tier"], quantiles, count="n"
    )


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's numeric columns in one scan, with estimated quartiles and distinct counts."""
    scrapes = read_table(spark, data_dir, SCRAPES.name)
    profiles = [
        _approx_profile_exprs(column)
        for column in get_columns_by_type(scrapes, NumericType)
    ]
    return scrapes.selectExpr(
        rows([list(profile.values()) for profile in profiles], *profiles[0])
    )


def _approx_profile_exprs(column: str) -> dict[str, str]:
    value = without_nan(quoted(column))
    # Hash the original value, because distinct 64-bit ids can collide when cast to double.
    distinct_sketch = f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({quoted(column)})), {DISTINCT_SKETCH_BITS})"
    return {
        "column_name": text(column),
        "n": f"count({value})",
        "mean": f"avg({value})",
        "min_value": f"min({value})",
        "max_value": f"max({value})",
        **approx_quantile_exprs(
            {
                name: Quantile(quoted(column), quartile.at)
                for name, quartile in QUARTILES.items()
            }
        ),
        "distinct_values": f"hll_sketch_estimate({distinct_sketch})",
    }


def approx_zipcode_medians(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Estimate each zip code's median ROI and break-even time from exact listing metrics."""
    metrics = listing_metrics(spark, data_dir, assumptions).where("zip IS NOT NULL")
    medians = {name: Quantile(name) for name in ("annual_roi", "break_even_year")}
    return approx_quantiles(metrics, ["zip"], medians, count="listings")


def approx_profit_ranking(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Rank all zip codes by break-even time, using approximate quantiles for every band and median.

    Each statistic needs exactly one scan and a fixed amount of memory per group. Approximate bounds
    are not interpolated, which can change which listings are retained in a very small borough.
    """
    analysis = Analysis(assumptions, quantiles=approx_quantiles)
    cleaned = analysis.clean(read_table(spark, data_dir, "listings"), keep=[])
    metrics = analysis.metrics(cleaned, read_table(spark, data_dir, "home_values"))
    return rank_zipcodes(
        metrics, ["break_even_year", "annual_roi"], quantiles=approx_quantiles
    )


def approx_active_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct listing counts per zip code and month, with totals that avoid double counting.

    Writes one sketch per zip and month to ``listing_sketches``. All totals are unions of the stored
    sketches; a null ``zip`` or ``scrape_month`` marks the total across that dimension.
    """
    sketches = (
        _read_scrapes_with_zip(
            spark,
            data_dir,
            "listing_id",
            f"{timestamp_to_month('scraped_at')} AS month",
        )
        .groupBy("zip", "month")
        .agg(
            *aliased_columns(
                sketch=f"hll_sketch_agg(listing_id, {DISTINCT_SKETCH_BITS})"
            )
        )
        .selectExpr("zip", f"{month_to_label('month')} AS scrape_month", "sketch")
    )
    job_dir = job_folder(spark, output_dir, "approx_active_listings")
    stored_sketches = publish(sketches, f"{job_dir}/listing_sketches")
    return stored_sketches.cube("zip", "scrape_month").agg(
        *aliased_columns(listings="hll_sketch_estimate(hll_union_agg(sketch))")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts, zip codes, prices and titles that each make up about 1% or more of the listings."""
    values = cells(
        read_table(spark, data_dir, "listings"), FREQUENT_VALUE_COLUMNS, "STRING"
    ).where("value IS NOT NULL")
    top_k_expr = (
        f"approx_top_k(value, {int(1 / MIN_REPORTED_SHARE) + 1}, {MAX_TRACKED_VALUES})"
    )
    return (
        values.groupBy("column_name")
        .agg(*aliased_columns(total="count(*)", leaders=top_k_expr))
        .selectExpr("column_name", "total", "inline(leaders) AS (category, n)")
        .where(f"n >= {MIN_REPORTED_SHARE} * total")
        .drop("total")
    )
