"""Investment reports on listing returns by area, listing and budget."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.functions.expressions import column_map, aliased_columns, rows
from rentyield.functions.parsing import without_nan
from rentyield.functions.pricing import internal_rate_of_return
from rentyield.operators.lookup import join_lookup
from rentyield.operators.ordered import (
    RunningAggregate,
    top_n_per_group,
    with_running_aggregates,
)
from rentyield.operators.portfolio import budget_curve, choose_portfolio
from rentyield.operators.quantiles import Quantile, exact_quantiles, summarize
from rentyield.operators.ranking import round_for_comparison
from rentyield.plans.analysis import listing_metrics
from rentyield.sources.workspace import materialize

IS_INVESTMENT_CANDIDATE = "est_cost > 0 AND est_yearly_revenue > 0"
BUDGETS = (5e6, 10e6, 25e6, 50e6, 100e6, 250e6, 500e6, 1000e6)


def zipcode_scorecard(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute median revenue, cost and break-even time, plus ROI quartiles, for each zip code."""
    metrics = listing_metrics(
        spark,
        data_dir,
        assumptions,
        keep=[f"{without_nan('square_feet')} != 0 AS was_measured"],
    )
    return summarize(
        metrics.where("zip IS NOT NULL"),
        ["zip"],
        listings="count(*)",
        measured_listings="count_if(was_measured)",
        current_value="max(current_value)",
        median_revenue=Quantile("est_yearly_revenue"),
        median_cost=Quantile("est_cost"),
        median_break_even=Quantile("break_even_year"),
        median_roi=Quantile("annual_roi"),
        roi_q25=Quantile("annual_roi", 0.25),
        roi_q75=Quantile("annual_roi", 0.75),
    )


def top_listings_per_zipcode(
    spark: SparkSession,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
    top_n: int = 5,
) -> DataFrame:
    """Return the ``top_n`` listings by ROI in each zip code, with that zip code's median ROI."""
    metrics = listing_metrics(spark, data_dir, assumptions).where(
        "zip IS NOT NULL AND annual_roi IS NOT NULL"
    )
    output_cols = ["id", "annual_roi", "est_cost", "est_yearly_revenue"]
    top_listings = top_n_per_group(
        metrics.select("zip", *output_cols),
        ["zip"],
        [f"{round_for_comparison('annual_roi')} DESC", "id"],
        top_n,
    )
    medians = exact_quantiles(
        metrics, ["zip"], {"zip_median_roi": Quantile("annual_roi")}
    )
    return join_lookup(top_listings, medians, ["zip"]).select(
        "zip", "place", *output_cols, "zip_median_roi"
    )


def market_rollup(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Roll up revenue, cost and ROI at city, borough, district and zip code grain."""
    metrics = listing_metrics(
        spark, data_dir, assumptions, keep=["neighbourhood_cleansed AS district"]
    )
    grains = [
        ("'city'", "NULL", "NULL", "NULL"),
        ("'borough'", "borough", "NULL", "NULL"),
        ("'district'", "borough", "district", "NULL"),
        ("'zip'", "borough", "district", "zip"),
    ]
    group_keys = ["grain", "borough", "district", "zip"]
    revenue_expr, cost_expr = (
        f"sum(if(est_cost > 0, {column}, NULL))"
        for column in ("est_yearly_revenue", "est_cost")
    )
    return summarize(
        metrics.selectExpr(
            rows(grains, *group_keys), "est_yearly_revenue", "est_cost", "annual_roi"
        ),
        group_keys,
        listings="count(*)",
        total_revenue=revenue_expr,
        total_cost=cost_expr,
        pooled_roi=f"{revenue_expr} / {cost_expr} * 100",
        median_roi=Quantile("annual_roi"),
    )


def listing_frontier(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Find the listings on each borough's Pareto frontier of cost and revenue.

    A listing is non-dominated if it has the highest revenue at its cost and earns more than any cheaper
    listing. A running maximum checks this without pairwise comparisons.
    """
    metrics = listing_metrics(spark, data_dir, assumptions).where(
        IS_INVESTMENT_CANDIDATE
    )
    candidates = metrics.withColumns(
        column_map(
            cost=round_for_comparison("est_cost"),
            revenue=round_for_comparison("est_yearly_revenue"),
        )
    )
    max_revenue_by_cost = materialize(
        candidates.groupBy("borough", "cost").agg(
            *aliased_columns(revenue="max(revenue)")
        )
    )
    with_running_max = with_running_aggregates(
        max_revenue_by_cost,
        ["borough"],
        ["cost"],
        for_less=RunningAggregate("max", "revenue"),
    )
    frontier = with_running_max.where("revenue > for_less OR for_less IS NULL")
    non_dominated = join_lookup(
        candidates, frontier, ["borough", "cost", "revenue"], "left_semi"
    )
    return non_dominated.select(
        "id", "borough", "zip", "est_cost", "est_yearly_revenue"
    )


def capital_return_curve(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute cumulative cost, revenue and portfolio ROI when buying listings in descending ROI order."""
    metrics = listing_metrics(spark, data_dir, assumptions).where(
        IS_INVESTMENT_CANDIDATE
    )
    running_totals = with_running_aggregates(
        metrics.selectExpr(
            "id",
            "est_cost",
            "est_yearly_revenue",
            f"-{round_for_comparison('annual_roi')} AS turn",
        ),
        [],
        ["turn", "id"],
        owned=RunningAggregate("sum", "1"),
        spent=RunningAggregate("sum", "est_cost"),
        earned=RunningAggregate("sum", "est_yearly_revenue"),
    )
    return running_totals.selectExpr(
        "id",
        "owned + 1 AS place",
        "spent + est_cost AS cumulative_cost",
        "earned + est_yearly_revenue AS cumulative_revenue",
        "cumulative_revenue / cumulative_cost * 100 AS portfolio_roi",
    )


def listing_irr(
    spark: SparkSession,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
    years: int = 10,
) -> DataFrame:
    """Compute each listing's internal rate of return from renting it out for ``years`` years and then selling it.

    The home appreciates at its zip code's mean monthly growth rate, which defaults to zero if unknown.
    """
    if years < 1:
        raise ValueError(f"a home is held for at least one year, got {years}")
    resale_factor = f"pow(1 + coalesce(mean_growth, 0), {12 * years})"
    per_dollar_cols = column_map(
        income="est_yearly_revenue / est_cost", resale=resale_factor
    )
    cash_flows = (
        listing_metrics(spark, data_dir, assumptions)
        .where(IS_INVESTMENT_CANDIDATE)
        .withColumns(per_dollar_cols)
    )
    irr_expr = internal_rate_of_return("income", "resale", years)
    return cash_flows.selectExpr(
        "id", "zip", "est_cost * resale AS resale_value", f"{irr_expr} AS irr"
    )


def budget_portfolio(
    spark: SparkSession,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
    budget: float = 250_000_000,
    max_per_zip: int = 3,
) -> DataFrame:
    """Select homes to maximize revenue, subject to a budget and a limit per zip code.

    ``upper_bound`` is the optimal revenue of the fractional (LP) relaxation. The ``chosen`` homes are within one
    home's revenue of that bound, and no further home can be added without violating a constraint.
    """
    return choose_portfolio(
        _load_candidates(spark, data_dir, assumptions), budget, max_per_zip
    )


def portfolio_budget_curve(
    spark: SparkSession,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
    budgets: Sequence[float] = BUDGETS,
    max_per_zip: int = 3,
) -> DataFrame:
    """Compute the maximum revenue and marginal return for each budget, subject to a limit per zip code.

    Additional capital is profitable while its annual cost is below ``marginal_roi`` percent.
    """
    return budget_curve(
        _load_candidates(spark, data_dir, assumptions), budgets, max_per_zip
    )


def _load_candidates(
    spark: SparkSession, data_dir: str, assumptions: Assumptions
) -> DataFrame:
    candidates = listing_metrics(spark, data_dir, assumptions).where(
        f"zip IS NOT NULL AND {IS_INVESTMENT_CANDIDATE}"
    )
    return materialize(candidates.select("id", "zip", "est_cost", "est_yearly_revenue"))
