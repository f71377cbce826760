"""Time series jobs over the block-level home value index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.functions.expressions import array_expr, aliased_columns, window_clause
from rentyield.functions.months import month_number
from rentyield.functions.parsing import positive_or_null
from rentyield.functions.series import to_points, compounded_value, max_drawdown
from rentyield.operators.quantiles import Quantile, summarize
from rentyield.operators.regimes import project_regimes
from rentyield.operators.series import MonthlySeries
from rentyield.sources.store import publish
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import job_folder

WINDOW_STARTS = ("2008-06", "2010-06", "2012-06", "2014-06", "2016-06")


def block_series(spark: SparkSession, data_dir: str, *details: str) -> MonthlySeries:
    """Load the monthly series for all blocks, with ``block_id`` and the columns in ``details``."""
    return MonthlySeries.from_wide(
        read_table(spark, data_dir, "block_values"), ["block_id", *details]
    )


def unpivot_block_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the wide block index into one row per block and month.

    Writes the result to ``block_series``.
    """
    unpivoted = block_series(spark, data_dir, "region_name", "city").long()
    job_dir = job_folder(spark, output_dir, "unpivot_block_values")
    series = unpivoted.select(
        "block_id", "value_month", "region_name", "city", "home_value"
    )
    return publish(series, f"{job_dir}/block_series")


def monthly_value_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each block's values and compute the month-over-month and year-over-year changes."""
    series = block_series(spark, data_dir)
    monthly_values = series.with_changes().selectExpr(
        "*", "posexplode_outer(filled) AS (step, filled_value)"
    )
    return monthly_values.selectExpr(
        "block_id",
        f"{series.label('step')} AS value_month",
        "filled_value",
        "filled_value IS NOT NULL AND history[step] IS NULL AS was_filled",
        f"try_divide(filled_value, get(filled, {series.earlier_step('step', 1)})) - 1 AS monthly_change",
        f"try_divide(filled_value, get(filled, {series.earlier_step('step', 12)})) - 1 AS yearly_change",
    )


def project_block_values(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Project the home value of every block in every city to the as-of month."""
    return block_series(spark, data_dir, "region_name", "city").project(
        assumptions.window_start, assumptions.as_of
    )


def growth_window_sensitivity(
    spark: SparkSession,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
    window_starts: Sequence[str] = WINDOW_STARTS,
) -> DataFrame:
    """Show how each block's projected value depends on where the growth window starts."""
    series = block_series(spark, data_dir)
    growth = series.growth(*window_starts)
    projected_value = compounded_value(
        month_number(assumptions.as_of) - series.last_month
    )
    return growth.selectExpr(
        "block_id",
        "window_start",
        "n_changes",
        "mean_growth",
        f"{projected_value} AS current_value",
    )


def city_value_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked monthly index per city from blocks with values in consecutive months.

    Unlike the median value, the index does not jump when blocks enter or leave the data.
    """
    series = block_series(spark, data_dir, "city")
    previous_value = positive_or_null(f"get(history, {series.earlier_step('step', 1)})")
    exploded = series.frame.selectExpr(
        "city", "history", "posexplode_outer(history) AS (step, cell)"
    )
    monthly_stats = summarize(
        exploded.selectExpr(
            "city",
            "step",
            f"{positive_or_null('cell')} AS value",
            f"value / {previous_value} AS factor",
        ),
        ["city", "step"],
        blocks="count(value)",
        median_value=Quantile("value"),
        pairs="count(factor)",
        median_factor=Quantile("factor"),
    )
    return monthly_stats.selectExpr(
        "city",
        f"{series.label('step')} AS value_month",
        "* EXCEPT (city, step)",
        f"100 * exp(sum(coalesce(ln(median_factor), 0)) {window_clause(['city'], ['step'])}) AS value_index",
    )


def value_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's maximum drawdown, with its peak, trough and recovery months."""
    series = block_series(spark, data_dir)
    recovery = "get(filter(points, point -> point.step > fall.trough.step AND point.value >= fall.peak.value), 0)"
    return (
        series.frame.selectExpr("block_id", f"{to_points('history', '> 0')} AS points")
        .where("size(points) > 0")
        .selectExpr("*", f"{max_drawdown('points')} AS fall")
        .selectExpr(
            "block_id",
            "fall.depth AS max_drawdown",
            f"{series.label('fall.peak.step')} AS peak_month",
            f"{series.label('fall.trough.step')} AS trough_month",
            f"{series.label(f'{recovery}.step')} AS recovery_month",
        )
    )


def value_trend_fit(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Fit a log-linear trend to each block's values, which gives a projection even if the last month is missing."""
    series = block_series(spark, data_dir)
    # Measure time relative to the as-of month so that the intercept gives the projection.
    month_offsets = array_expr(
        month_number(month) - month_number(assumptions.as_of) for month in series.months
    )
    points = series.frame.selectExpr(
        "block_id", "posexplode_outer(history) AS (step, cell)"
    ).selectExpr(
        "block_id",
        f"{month_offsets}[step] AS elapsed",
        f"if(cell > 0 AND step > {series.step(assumptions.window_start)}, ln(cell), NULL) AS level",
    )
    return points.groupBy("block_id").agg(
        *aliased_columns(
            n="count(level)",
            monthly_factor="exp(regr_slope(level, elapsed))",
            trend_value="exp(regr_intercept(level, elapsed))",
            r_squared="if(min(level) < max(level), regr_r2(level, elapsed), NULL)",
        )
    )


def value_growth_regimes(
    spark: SparkSession,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
    min_months: int = 12,
    penalty: float = 2,
) -> DataFrame:
    """Detect change points in each block's growth rate and project its value from the latest regime.

    Returns one row per block and regime of at least ``min_months``; a higher ``penalty`` gives fewer regimes. Only the
    latest regime has a ``current_value``, and its ``window_start`` is a data-driven alternative to the assumed one.
    """
    return project_regimes(
        block_series(spark, data_dir), assumptions.as_of, min_months, penalty
    ).drop("is_last")
