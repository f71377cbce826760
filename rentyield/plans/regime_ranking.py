"""Profit analysis that uses each zip code's latest growth regime as its projection window."""

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.functions.expressions import aliased_columns, rows
from rentyield.operators.lookup import join_lookup, pin
from rentyield.operators.ranking import rank_zipcodes
from rentyield.operators.regimes import project_regimes
from rentyield.operators.series import city_series
from rentyield.operators.valuation import deduplicate_projections
from rentyield.plans.analysis import Analysis
from rentyield.session import run_concurrently
from rentyield.sources.tables import read_table


def rank_zipcodes_by_latest_regime(
    spark: SparkSession,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
    min_months: int = 12,
    penalty: float = 2,
) -> DataFrame:
    """Rank all zip codes by break-even time, projecting home values from each one's latest growth regime.

    A fixed window keeps extrapolating a boom after it has ended. Here a zip's ``current_value`` is projected from the
    ``mean_growth`` since its own ``window_start``. The ``fixed_`` columns hold the fixed-window results for comparison.
    A zip with no time series, or with several, has no projected value and uses the usual borough rate for its cost.
    """
    analysis = Analysis(assumptions)
    revenue, projections = run_concurrently(
        spark,
        lambda: analysis.revenue(
            analysis.clean(read_table(spark, data_dir, "listings"), keep=[])
        ),
        lambda: pin(
            _join_fixed_and_regime_projections(
                read_table(spark, data_dir, "home_values"),
                analysis,
                min_months,
                penalty,
            )
        ),
    )
    # Revenue does not depend on home values, so both variants share the plan up to this point.
    variants = rows(
        [("true", "fixed_value"), ("false", "latest_value")],
        "is_fixed",
        "current_value",
    )
    joined = join_lookup(
        revenue,
        projections.selectExpr("zip", "fixed_value", "current_value AS latest_value"),
        ["zip"],
    )
    returns = Analysis(assumptions, by=["is_fixed"]).estimate_returns(
        joined.selectExpr("*", variants)
    )
    pivot_exprs = {
        f"{prefix}{name}": f"max({name}) FILTER (WHERE {condition})"
        for prefix, condition in (("", "NOT is_fixed"), ("fixed_", "is_fixed"))
        for name in ("place", "break_even_year")
    }
    ranked = rank_zipcodes(returns.listings, ["break_even_year"], by=["is_fixed"])
    return join_lookup(
        ranked.groupBy("zip", "listings").agg(*aliased_columns(**pivot_exprs)),
        projections,
        ["zip"],
    )


def _join_fixed_and_regime_projections(
    home_values: DataFrame, analysis: Analysis, min_months: int, penalty: float
) -> DataFrame:
    series = city_series(home_values, analysis.assumptions.city, ["region_id"])
    regimes = project_regimes(series, analysis.assumptions.as_of, min_months, penalty)
    latest = regimes.where("is_last").select(
        "region_id", "window_start", "mean_growth", "current_value"
    )
    fixed = analysis.project(home_values, ["region_id"]).selectExpr(
        "region_id", "zip", "current_value AS fixed_value"
    )
    return deduplicate_projections(
        fixed.join(latest, "region_id", "left").drop("region_id")
    )
