"""Forecast home values with one global model for all time series.

Future growth is regressed on each series' own growth over several lookback windows, with a per-horizon
effect for seasonality and market drift. Training examples use a forecast origin in every earlier year
of the history, in the same calendar month as the actual forecast origin.
"""

from dataclasses import replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.functions.expressions import array_expr, clamp, number, rows
from rentyield.functions.months import month_to_label
from rentyield.functions.parsing import positive_or_null
from rentyield.functions.series import compounded_value, total
from rentyield.learning.ridge import fit_ridge, load_model, save_model
from rentyield.operators.quantiles import Quantile, exact_quantiles
from rentyield.operators.series import MonthlySeries
from rentyield.plans.block_values import block_series
from rentyield.sources.store import publish
from rentyield.sources.workspace import job_folder, materialize

LOOKBACK_MONTHS = (6, 12, 24, 36)
# Sample weights decay by this factor per year of age, since market drift changes over time.
YEARLY_DISCOUNT = 0.5
# A log change beyond this is treated as a data error, such as an extra digit, rather than a market move.
SPIKE_THRESHOLD = 1.0
# The latest value is checked for spikes against the median of this many trailing months.
SPIKE_CHECK_MONTHS = 5
RIDGE_PENALTY = 1e-4


def forecast_block_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
    horizons: int = 12,
    yearly_discount: float = YEARLY_DISCOUNT,
) -> DataFrame:
    """Backtest each block on a holdout period (the last year by default), returning forecasts and actuals.

    Writes ``forecast_model``, ``block_forecasts`` and ``forecast_error``. The error table compares the
    model against the mean-growth and no-change baselines.
    """
    job_dir = job_folder(spark, output_dir, "forecast_block_values")
    train = _split_holdout(block_series(spark, data_dir), horizons)
    save_model(
        spark,
        fit_forecaster(train, horizons, yearly_discount),
        f"{job_dir}/forecast_model",
    )

    baseline_df = replace(
        train, frame=train.frame.selectExpr("*", "history AS seen")
    ).growth(assumptions.window_start)
    eval_series = replace(train, frame=baseline_df.withColumnRenamed("seen", "history"))
    forecasts_df = forecast(
        load_model(spark, f"{job_dir}/forecast_model"), eval_series, horizons
    ).selectExpr(
        "block_id",
        f"{month_to_label(f'{train.last_month} + horizon')} AS value_month",
        f"{positive_or_null('held_back[horizon - 1]')} AS actual",
        "forecast",
        f"{compounded_value('horizon')} AS projection",
        "base_value",
    )
    published_df = publish(forecasts_df, f"{job_dir}/block_forecasts")
    publish(_compute_error_metrics(published_df), f"{job_dir}/forecast_error")
    return published_df.drop("projection", "base_value")


def fit_forecaster(
    series: MonthlySeries, horizons: int, yearly_discount: float = YEARLY_DISCOUNT
) -> LinearRegressionModel:
    """Fit a model on the full history of ``series`` to forecast 1 to ``horizons`` months ahead."""
    last_index = len(series.months) - 1
    weight = f"pow({number(yearly_discount)}, ({last_index} - origin) / 12 - 1) / horizon AS weight"
    examples_df = _with_features(
        series, list(range(last_index - 12, -1, -12)) or [0], horizons
    ).selectExpr(
        "features", "ln(get(history, origin + horizon) / level) AS target", weight
    )
    train_df = materialize(examples_df).where(f"abs(target) < {SPIKE_THRESHOLD}")
    return fit_ridge(
        train_df,
        width=2 * len(LOOKBACK_MONTHS) + horizons,
        penalty=RIDGE_PENALTY,
        prior=0,
    )


def forecast(
    model: LinearRegressionModel, series: MonthlySeries, horizons: int
) -> DataFrame:
    """Return one ``forecast`` row per ``horizon`` for each series whose last value is positive."""
    predictions_df = model.transform(
        _with_features(series, [len(series.months) - 1], horizons)
    )
    forecast_expr = f"level * exp({clamp('prediction', -SPIKE_THRESHOLD, SPIKE_THRESHOLD)}) AS forecast"
    return predictions_df.selectExpr(
        *series.frame.drop("history").columns, "horizon", forecast_expr
    )


def _with_features(
    series: MonthlySeries, origins: list[int], horizons: int
) -> DataFrame:
    """Build the base ``level`` and point-in-time ``features`` for each series, ``origin`` and ``horizon``."""
    lookback_features = []
    for lookback in LOOKBACK_MONTHS:
        log_returns = f"filter({_array_tail('moves', lookback, 'origin')}, move -> abs(move) < {SPIKE_THRESHOLD})"
        # The window's missing fraction lets the model impute the market growth rate for months without data.
        lookback_features += [
            f"{total(log_returns)} / {lookback}",
            f"1 - size({log_returns}) / {lookback}",
        ]
    recent_values = f"sort_array(filter({_array_tail('filled', SPIKE_CHECK_MONTHS, 'origin + 1')}, value -> value > 0))"
    recent_median = "lately[int((size(lately) - 1) / 2)]"
    level = f"if(abs(ln(history[origin] / {recent_median})) < {SPIKE_THRESHOLD}, history[origin], {recent_median})"
    growth_features = "transform(paces, pace -> pace * horizon)"
    horizon_one_hot = (
        f"transform(sequence(1, {horizons}), other -> double(other = horizon))"
    )
    return (
        series.with_changes()
        .selectExpr("*", "transform(changes, change -> ln(1 + change)) AS moves")
        .selectExpr("*", f"explode({array_expr(origins)}) AS origin")
        .where("get(history, origin) > 0")
        .selectExpr(
            "*",
            f"{array_expr(lookback_features)} AS paces",
            f"{recent_values} AS lately",
        )
        .selectExpr("*", f"{level} AS level")
        .selectExpr("*", f"explode(sequence(1, {horizons})) AS horizon")
        .withColumn(
            "features",
            array_to_vector(F.expr(f"concat({growth_features}, {horizon_one_hot})")),
        )
    )


def _array_tail(values: str, count: int, end: str) -> str:
    """Slice the last ``count`` elements from the first ``end`` elements of an array."""
    return f"slice({values}, greatest({end} - {count}, 0) + 1, least({end}, {count}))"


def _split_holdout(series: MonthlySeries, n_holdout: int) -> MonthlySeries:
    """Move the last ``n_holdout`` months of each series from ``history`` to the ``held_back`` array."""
    n_train = len(series.months) - n_holdout
    if n_train < 1:
        raise ValueError(
            f"holding back {n_holdout} months leaves no history to learn from"
        )
    slices = [
        f"slice(history, 1, {n_train}) AS history",
        f"slice(history, {n_train + 1}, {n_holdout}) AS held_back",
    ]
    return MonthlySeries(
        series.frame.selectExpr("* EXCEPT (history)", *slices), series.months[:n_train]
    )


def _compute_error_metrics(forecasts_df: DataFrame) -> DataFrame:
    methods = [
        ("'model'", "forecast"),
        ("'mean_growth'", "projection"),
        ("'no_change'", "base_value"),
    ]
    unpivoted_df = forecasts_df.selectExpr(
        "actual", rows(methods, "method", "guess")
    ).where("actual > 0 AND guess > 0")
    metrics = {"median_abs_log_error": Quantile("abs(ln(guess / actual))")}
    return exact_quantiles(unpivoted_df, ["method"], metrics, count="n")
