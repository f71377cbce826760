"""Streaming jobs for listing scores, value projections and zip code rankings.

Each job processes all available data and returns its stored result. Call it again with the same
``output_dir`` and assumptions to resume it or to process new data.
"""

from dataclasses import replace
from functools import cache
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.functions.expressions import column_map, aliased_columns
from rentyield.functions.months import label_to_month, month_number, month_to_label
from rentyield.functions.series import changes, compounded_value, forward_fill, mean
from rentyield.operators import versions
from rentyield.operators.availability import annualize
from rentyield.operators.bands import flag_prices
from rentyield.operators.cleaning import clean
from rentyield.operators.floor_area import impute_floor_area
from rentyield.operators.ranking import rank_zipcodes
from rentyield.operators.valuation import with_cost, with_returns
from rentyield.plans.analysis import Analysis, with_home_values
from rentyield.schema import REVISIONS, SCRAPES
from rentyield.sources.merged_table import MergedTable
from rentyield.sources.store import publish_once, read_published
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import job_folder
from rentyield.streaming.runner import (
    DEFAULT_BATCHES,
    process_available_batches,
    read_feed_stream,
)

LIVE_PROJECTION = replace(DEFAULTS, as_of="2020-06")


class FrozenStatistics(NamedTuple):
    """Statistics fitted on a snapshot by the batch analysis, sufficient to score any new listing."""

    price_bands: DataFrame
    rent_rates: DataFrame
    availability_bands: DataFrame
    cost_rates: DataFrame

    @classmethod
    def fit(
        cls, analysis: Analysis, listings: DataFrame, home_values: DataFrame
    ) -> Self:
        """Run the analysis on raw listings and home values, and return the fitted statistics."""
        prepared = analysis.prepare(analysis.clean(listings, keep=[]))
        revenue = analysis.estimate_revenue(prepared.listings)
        returns = analysis.estimate_returns(
            with_home_values(revenue.listings, analysis.project(home_values))
        )
        return cls(
            prepared.price_bands,
            prepared.rent_rates,
            revenue.availability_bands,
            returns.cost_rates,
        )

    def score(self, analysis: Analysis, cleaned: DataFrame) -> DataFrame:
        """Add revenue, cost and return to cleaned listings, batch or streaming, without a shuffle.

        Only listings in boroughs without a cost rate are dropped. Values that cannot be estimated are null.
        """
        imputed = impute_floor_area(
            flag_prices(cleaned, self.price_bands), self.rent_rates
        )
        annualized = annualize(imputed, self.availability_bands).withColumns(
            column_map(
                square_feet="nullif(square_feet, 0)",
                annual_days="if(source_days IS NULL, NULL, annual_days)",
            )
        )
        valid_rates = self.cost_rates.where("avg_cost_per_square_feet IS NOT NULL")
        return with_returns(with_cost(analysis.with_revenue(annualized), valid_rates))


def stream_score_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Score each incoming listing for revenue, cost and return, using statistics fitted on the snapshot.

    The statistics are saved under ``frozen`` on the first run and reused afterwards. Writes ``scores``.
    """
    job_dir = job_folder(spark, output_dir, "stream_score_listings")
    analysis = Analysis(assumptions)

    @cache
    def fit_statistics() -> FrozenStatistics:
        inputs = (
            read_table(spark, data_dir, name) for name in ("listings", "home_values")
        )
        return FrozenStatistics.fit(analysis, *inputs)

    def load_or_fit(name: str) -> DataFrame:
        return publish_once(
            spark, f"{job_dir}/frozen/{name}", lambda: getattr(fit_statistics(), name)
        )

    statistics = FrozenStatistics(*map(load_or_fit, FrozenStatistics._fields))
    active_scrapes = read_feed_stream(spark, data_dir, SCRAPES, job_dir, batches).where(
        "NOT delisted"
    )
    scored = statistics.score(
        analysis,
        clean(active_scrapes, ["scrape_id", "listing_id"], assumptions.bedrooms),
    )
    metric_cols = [
        "price_mask",
        "square_feet",
        "annual_days",
        "est_yearly_revenue",
        "est_cost",
        "annual_roi",
    ]
    # A duplicate delivery upserts the same score under the same key, so the stream can be stateless.
    scores = MergedTable(spark, f"{job_dir}/scores", ["scrape_id"])
    process_available_batches(
        scored.select("scrape_id", "listing_id", *metric_cols), job_dir, scores.merge
    )
    return scores.read()


def stream_zipcode_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
    batches: int = DEFAULT_BATCHES,
    top: int = 10,
) -> DataFrame:
    """Refresh the published ranking of top zip codes by break-even time as listings change.

    A single scrape can shift a band and so change every listing's metrics. Each batch is therefore
    merged into ``listing_versions`` and followed by a full recompute of ``zipcode_ranking``.
    """
    job_dir = job_folder(spark, output_dir, "stream_zipcode_ranking")
    listings = versions.listing_versions(
        spark, f"{job_dir}/listing_versions", read_table(spark, data_dir, "listings")
    )
    home_values = read_table(spark, data_dir, "home_values")
    analysis = Analysis(assumptions)

    def compute_ranking() -> DataFrame:
        cleaned = analysis.clean(versions.filter_active_listings(listings), keep=[])
        return rank_zipcodes(
            analysis.metrics(cleaned, home_values), ["break_even_year"], top=top
        )

    def process_batch(scrapes: DataFrame, batch_name: str) -> None:
        listings.merge(versions.scrapes_as_versions(scrapes), batch_name)
        publish_once(spark, f"{job_dir}/zipcode_ranking", compute_ranking, batch_name)

    process_available_batches(
        read_feed_stream(spark, data_dir, SCRAPES, job_dir, batches),
        job_dir,
        process_batch,
    )
    return read_published(spark, f"{job_dir}/zipcode_ranking")


def stream_value_projection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = LIVE_PROJECTION,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update each block's projected home value as new and restated monthly values arrive.

    Each block is projected from its own latest month and recomputed whenever a batch affects it. Writes
    ``value_versions``, ``quarantined_notices`` and ``block_projections``.
    """
    job_dir = job_folder(spark, output_dir, "stream_value_projection")
    values = versions.value_versions(
        spark, f"{job_dir}/value_versions", read_table(spark, data_dir, "block_values")
    )
    quarantine = MergedTable(spark, f"{job_dir}/quarantined_notices", ["revision_id"])
    projections = MergedTable(spark, f"{job_dir}/block_projections", ["block_id"])

    def process_batch(revisions: DataFrame, batch_name: str) -> None:
        quarantine.merge(versions.filter_malformed_revisions(revisions), batch_name)
        affected_ids = values.merge(
            versions.filter_valid_revisions(revisions), batch_name
        ).select("block_id")
        values_to_project = values.read(
            only=affected_ids if projections.exists() else None, clustered=True
        )
        projections.merge(_project_blocks(values_to_project, assumptions), batch_name)

    process_available_batches(
        read_feed_stream(spark, data_dir, REVISIONS, job_dir, batches),
        job_dir,
        process_batch,
    )
    return projections.read().where("base_value IS NOT NULL")


def _project_blocks(values: DataFrame, assumptions: Assumptions) -> DataFrame:
    """Return one projection per block, with a null ``base_value`` if all of its values were retracted."""
    as_of = month_number(assumptions.as_of)
    points_expr = f"collect_list(struct(step, home_value AS value)) FILTER (WHERE home_value IS NOT NULL AND step <= {as_of})"
    return (
        values.selectExpr("*", f"{label_to_month('value_month')} AS step")
        .groupBy("block_id")
        .agg(*aliased_columns(points=f"sort_array({points_expr})"))
        .selectExpr("*", "try_element_at(points, -1) AS latest")
        .selectExpr(
            "*",
            f"{forward_fill('points', month_number(assumptions.window_start), 'latest.step')} AS filled",
        )
        .selectExpr("*", f"array_compact({changes('filled')}) AS counted")
        .selectExpr(
            "*", "latest.value AS base_value", f"{mean('counted')} AS mean_growth"
        )
        .selectExpr(
            "block_id",
            f"if(latest IS NULL, NULL, {month_to_label('latest.step')}) AS last_month",
            "base_value",
            "mean_growth",
            f"if(latest.step = {as_of}, base_value, {compounded_value(f'{as_of} - latest.step')}) AS current_value",
        )
    )
