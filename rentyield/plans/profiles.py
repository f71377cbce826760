"""Data profiling jobs for the raw inputs, arbitrary tables and each stage of the analysis."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.functions.expressions import quoted
from rentyield.operators import profiling
from rentyield.operators.cleaning import clean
from rentyield.plans.analysis import Analysis, with_home_values
from rentyield.plans.profit import METRICS_COLUMNS, PREPARED_COLUMNS, REVENUE_COLUMNS
from rentyield.schema import require_columns
from rentyield.session import run_concurrently
from rentyield.sources.any_csv import read_csv
from rentyield.sources.landing import read_files, unpack_archive
from rentyield.sources.store import read_published_or_parquet
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import materialize, new_scratch_path

ANALYSIS_INPUTS = ("listings", "home_values")
ARCHIVES = ("listing_files", "home_value_files")
RAW_TABLES = ("listings", "listing_scrapes", "home_values", "block_values")
BIN_WIDTHS = {"price": 25, "square_feet": 100, "availability_365": 30}
CORRELATION_COLUMNS = (
    "availability_365",
    "availability_90",
    "monthly_price",
    "price",
    "square_feet",
    "weekly_price",
)


def summarize_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, range and exact quartiles for every numeric column of both inputs."""
    return profiling.describe(
        {name: read_table(spark, data_dir, name) for name in ANALYSIS_INPUTS}
    )


def summarize_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every numeric column of the archived CSV files, including columns that the loaders drop."""
    extracted_files = {
        name: unpack_archive(read_table(spark, data_dir, name), new_scratch_path(spark))
        for name in ARCHIVES
    }
    return profiling.describe(
        {name: read_csv(files) for name, files in extracted_files.items()}
    )


def summarize_csv_folder(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Summarize every numeric column of the CSV files in a directory, regardless of schema."""
    return profiling.describe({csv_dir: read_csv(read_files(spark, csv_dir))})


def profile_table(
    spark: SparkSession, table: str, columns: Sequence[str] = (), shares: bool = False
) -> DataFrame:
    """Profile missing values, numeric statistics and categories for the raw or published table at path ``table``.

    ``columns`` limits the profile to a subset of columns. If ``shares`` is set, return the relative frequency
    of every value instead, including null.
    """
    df = read_published_or_parquet(spark, table)
    require_columns(df, columns, f"the rows of {table}")
    if shares:
        return profiling.value_shares(df, columns or None)
    return profiling.profile_columns(
        {table: df.select(*map(quoted, columns or df.columns))}
    )


def profile_analysis_stages(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Profile the listings after each analysis stage to show the effects of filtering, imputation and trimming."""
    listings = read_table(spark, data_dir, "listings")
    analysis = Analysis(assumptions)
    prepared = analysis.prepare(analysis.clean(listings)).listings
    revenue = analysis.estimate_revenue(prepared).listings
    revenue_with_values = with_home_values(
        revenue, analysis.project(read_table(spark, data_dir, "home_values"))
    )
    stages = {
        "clean_listings": clean(listings),
        "prepare_listings": prepared.selectExpr(*PREPARED_COLUMNS),
        "estimate_revenue": revenue.selectExpr(*REVENUE_COLUMNS),
        "investment_metrics": analysis.estimate_returns(
            revenue_with_values
        ).listings.selectExpr(*METRICS_COLUMNS),
    }
    materialized = run_concurrently(
        spark, *(partial(materialize, stage) for stage in stages.values())
    )
    return profiling.profile_columns(
        dict(zip(stages, materialized, strict=True))
    ).withColumnRenamed("table_name", "stage")


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of both inputs, ranked by descending count."""
    profiles = {
        name: profiling.count_missing_values(read_table(spark, data_dir, name))
        for name in ANALYSIS_INPUTS
    }
    return profiling.union_tables(profiles)


def columns_missing_together(
    spark: SparkSession, data_dir: str, min_share: float = 0.05
) -> DataFrame:
    """Find sets of columns that are frequently missing together in each input, which per-column counts do not show."""

    def find_patterns(name: str) -> DataFrame:
        return profiling.find_missing_patterns(
            read_table(spark, data_dir, name), min_share
        )

    patterns = run_concurrently(
        spark, *(partial(find_patterns, name) for name in ANALYSIS_INPUTS)
    )
    return profiling.union_tables(dict(zip(ANALYSIS_INPUTS, patterns, strict=True)))


def profile_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw table's row count and its column counts by data type."""
    type_counts = {
        name: profiling.count_column_types(read_table(spark, data_dir, name))
        for name in RAW_TABLES
    }
    return profiling.union_tables(type_counts)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of every value in each string and Boolean column of the listings."""
    return profiling.value_shares(read_table(spark, data_dir, "listings"))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of price, floor area and availability per borough."""
    return profiling.histograms(
        clean(read_table(spark, data_dir, "listings")), ["borough"], BIN_WIDTHS
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations of prices, floor area and availability, which the imputation rules rely on."""
    return profiling.correlations(
        clean(read_table(spark, data_dir, "listings")), CORRELATION_COLUMNS
    )
