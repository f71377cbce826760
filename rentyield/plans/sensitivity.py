"""Sensitivity of the results to the assumptions and to sampling variability."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions, Band
from rentyield.functions.expressions import array_expr, aliased_columns, number, rows
from rentyield.operators.bootstrap import bootstrap_medians
from rentyield.operators.lookup import join_lookup
from rentyield.operators.ordered import top_n_per_group
from rentyield.operators.quantiles import Quantile, exact_quantiles, expanded_quantiles
from rentyield.operators.ranking import round_for_comparison, rank_zipcodes
from rentyield.operators.revenue import with_revenue
from rentyield.operators.valuation import with_returns
from rentyield.plans.analysis import Analysis, listing_metrics
from rentyield.schema import PRICES
from rentyield.sources.store import publish
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import job_folder, materialize

SCENARIOS_PER_SCAN = 64

_RATIOS = ("day_ratio", "week_ratio", "month_ratio")
_SCENARIO_RANKING = "scenario_id bigint, zip bigint, place int, est_yearly_revenue double, break_even_year double, annual_roi double"


def validate_scenarios(scenarios: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each scenario's validation error, or null if it is valid."""
    ratios = array_expr(_RATIOS)
    return scenarios.selectExpr(
        "*",
        f"""CASE WHEN forall({ratios}, ratio -> ratio >= 0 AND ratio < double('inf')) IS NOT TRUE THEN 'bad_ratio'
                 WHEN size(filter({ratios}, ratio -> ratio = 0)) > 1 THEN 'several_zero_ratios'
                 WHEN (occupancy_rate > 0 AND occupancy_rate <= 1) IS NOT TRUE THEN 'bad_occupancy_rate'
            END AS problem""",
    )


def scenario_rankings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Rank all zip codes under each guest mix and occupancy rate in the ``scenarios`` table.

    Floor areas and costs do not depend on the scenario and are computed once. Invalid scenarios are
    skipped and written to ``unusable_scenarios`` with their validation error.
    """
    scenarios = validate_scenarios(read_table(spark, data_dir, "scenarios"))
    folder = job_folder(spark, output_dir, "scenario_rankings")
    publish(scenarios.where("problem IS NOT NULL"), f"{folder}/unusable_scenarios")

    valid_scenarios = scenarios.where("problem IS NULL").select(
        "scenario_id", *_RATIOS, "occupancy_rate"
    )
    metrics = listing_metrics(spark, data_dir, assumptions)
    listings = materialize(
        metrics.select("zip", "price_mask", *PRICES, "annual_days", "est_cost")
    )

    def apply_scenarios(
        scenario_literals: Sequence[Sequence[str]], listings: DataFrame
    ) -> DataFrame:
        variants = listings.selectExpr(
            "*", rows(scenario_literals, *valid_scenarios.columns)
        )
        revenue = with_revenue(
            variants, _RATIOS, "occupancy_rate", assumptions.nightly_prices
        )
        return with_returns(revenue)

    rankings = [spark.createDataFrame([], _SCENARIO_RANKING).limit(0)]
    for batch in batched(valid_scenarios.toLocalIterator(), SCENARIOS_PER_SCAN):
        scenario_literals = [
            (f"{scenario_id}L", *map(number, rates)) for scenario_id, *rates in batch
        ]
        quantiles = partial(
            expanded_quantiles, partial(apply_scenarios, scenario_literals)
        )
        medians = ["break_even_year", "est_yearly_revenue", "annual_roi"]
        rankings.append(
            rank_zipcodes(
                listings, medians, by=["scenario_id"], quantiles=quantiles
            ).drop("listings")
        )
    return reduce(DataFrame.unionByName, rankings)


def band_sensitivity(
    spark: SparkSession,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
    trim_percents: Sequence[int] = (0, 5, 10, 25),
) -> DataFrame:
    """Rank all zip codes for each percentage trimmed from both tails of every band, sharing scans across them."""
    if not trim_percents or not all(0 <= percent <= 50 for percent in trim_percents):
        raise ValueError(f"each trim is from 0 to 50 percent, got {trim_percents}")
    analysis = Analysis(
        assumptions,
        ["trim_percent"],
        Band("trim_percent / 100", "1 - trim_percent / 100"),
    )
    cleaned = analysis.clean(read_table(spark, data_dir, "listings"), keep=[])
    variants = cleaned.selectExpr(
        "*", f"explode({array_expr(sorted(set(trim_percents)))}) AS trim_percent"
    )
    metrics = analysis.metrics(variants, read_table(spark, data_dir, "home_values"))
    return rank_zipcodes(metrics, ["break_even_year"], by=analysis.by)


def revenue_by_bedrooms(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Estimate median revenue per zip code and bedroom count, with separate bands and rates per bedroom count."""
    analysis = Analysis(replace(assumptions, bedrooms=None), ["bedrooms"])
    cleaned = analysis.clean(read_table(spark, data_dir, "listings"), keep=[])
    revenue = analysis.revenue(cleaned.where("bedrooms IS NOT NULL"))
    medians = {
        "median_revenue": Quantile("est_yearly_revenue"),
        "median_square_feet": Quantile("square_feet"),
        "median_days": Quantile("annual_days"),
    }
    return exact_quantiles(
        revenue.where("zip IS NOT NULL"), ["bedrooms", "zip"], medians, count="listings"
    )


def zipcode_rank_confidence(
    spark: SparkSession,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
    draws: int = 1000,
) -> DataFrame:
    """Estimate each zip code's probability of ranking in the top ten by bootstrap resampling its listings.

    Zip codes with few listings can rank highly by chance. The standard error is at most 0.5 / sqrt(draws).
    """
    metrics = listing_metrics(spark, data_dir, assumptions).where(
        "zip IS NOT NULL AND break_even_year IS NOT NULL"
    )
    return bootstrap_top_ten_probabilities(
        materialize(metrics.select("zip", "id", "break_even_year")), draws
    )


def bootstrap_top_ten_probabilities(listings: DataFrame, draws: int) -> DataFrame:
    """Return, per ``zip``, the fraction of resamples where its median ``break_even_year`` is among the ten lowest."""
    resampled = bootstrap_medians(listings, "zip", "break_even_year", "id", draws)
    top_ten = top_n_per_group(
        resampled, ["draw"], [round_for_comparison("break_even_year"), "zip"], 10
    )
    observed = exact_quantiles(
        listings,
        ["zip"],
        {"break_even_year": Quantile("break_even_year")},
        count="listings",
    )
    with_counts = join_lookup(
        observed,
        top_ten.groupBy("zip").agg(*aliased_columns(places="count(*)")),
        ["zip"],
    )
    return with_counts.selectExpr(
        "zip",
        "listings",
        "break_even_year",
        f"coalesce(places, 0) / {draws} AS top_ten_chance",
    )
