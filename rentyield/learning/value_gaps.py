"""Impute the missing months of value series, with prediction intervals, by Kalman smoothing in log space.

There are three scans, none of which shuffles a series: the first selects the maximum-likelihood model across all
series, the second holds out some observed months to calibrate the interval width, and the third imputes.
Test months are excluded from everything their own estimates depend on, so they cannot leak into the reported errors.
"""

from collections.abc import Iterator
from itertools import product, starmap
from statistics import NormalDist
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rentyield.functions.expressions import column_map, aliased_columns
from rentyield.functions.months import month_number
from rentyield.learning import kalman
from rentyield.operators.quantiles import Quantile, exact_quantiles, summarize
from rentyield.operators.series import MonthlySeries, as_matrix
from rentyield.plans.block_values import block_series
from rentyield.sources.store import publish
from rentyield.sources.workspace import job_folder, materialize

# The first candidate is the fallback when there is no usable training data.
CANDIDATE_MODELS = list(
    starmap(
        kalman.StateSpaceModel,
        product((0.6, 0.2, 0.85), (0.02, 0.001), (0.02, 0.3, 10)),
    )
)
# Month numbers modulo 24: in odd years, April to June are the test set and October to December the calibration set.
TEST_MONTHS = (15, 16, 17)
TRIAL_MONTHS = (21, 22, 23)
# A value that differs from the rolling median by more than this factor is masked as an outlier.
SPIKE_FACTOR = 3
# Prior weight, in months, for shrinking a series' variance towards the pooled variance.
USUAL_MONTHS = 4
# With fewer calibration samples than this, the interval width falls back to the normal quantile.
MIN_TRIALS = 50
SERIES_BATCH_SIZE = 2000
# Clipping logs to this magnitude keeps their exponential a finite, positive double.
_MAX_LOG = 700


class GapModel(NamedTuple):
    """A state-space ``model``, the pooled shock variance, and the interval half-width in standard deviations."""

    model: kalman.StateSpaceModel = CANDIDATE_MODELS[0]
    usual_variance: float = 1e-4
    half_width: float = 1

    def estimate(self, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the smoothed mean and interval half-width for every cell, in log space."""
        logs = mask_spikes(logs)
        stats, (means, variances) = kalman.fit(logs, self.model), kalman.smooth(
            logs, self.model
        )
        scales = (stats.squared_errors + USUAL_MONTHS * self.usual_variance) / (
            stats.forecasts + USUAL_MONTHS
        )
        return means, self.half_width * np.sqrt(variances * scales[:, None])


def estimate_value_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    coverage: float = 0.9,
) -> DataFrame:
    """Impute each block's missing months with intervals, and evaluate against forward fill on held-out months.

    Positive values count as observed. Returns the gaps and test months (April to June of odd years) after a block's
    first non-test observation. Writes ``filled_block_values``, in which observed values are unchanged, and
    ``gap_accuracy``: the median error of both methods as a log ratio, and the intervals' coverage and median width.
    """
    series = block_series(spark, data_dir)
    folder = job_folder(spark, output_dir, "estimate_value_gaps")
    block_months = materialize(with_estimates(series, fit_gap_model(series, coverage)))
    bound_exprs = (
        f"if(actual IS NULL, {bound}, NULL) AS {bound}" for bound in ("low", "high")
    )
    filled_exprs = [
        "block_id",
        "value_month",
        "nvl(actual, estimate) AS home_value",
        "actual IS NULL AS is_estimate",
    ]
    publish(
        block_months.selectExpr(*filled_exprs, *bound_exprs),
        f"{folder}/filled_block_values",
    )
    estimated = block_months.where("estimate IS NOT NULL")
    accuracy = summarize(
        estimated.where("actual IS NOT NULL"),
        [],
        tested="count(*)",
        median_error=Quantile("abs(ln(estimate) - ln(actual))"),
        forward_fill_error=Quantile("abs(ln(carried) - ln(actual))"),
        coverage="avg(double(actual BETWEEN low AND high))",
        median_width=Quantile("ln(high) - ln(low)"),
    )
    publish(accuracy, f"{folder}/gap_accuracy")
    return estimated.select(
        "block_id", "value_month", "actual", "estimate", "low", "high"
    )


def fit_gap_model(series: MonthlySeries, coverage: float) -> GapModel:
    """Fit a model on all series, excluding test months, and calibrate its intervals to the target ``coverage``."""
    if not 0 < coverage < 1:
        raise ValueError(f"the coverage lies between 0 and 1, got {coverage}")
    calendar = _Calendar.of(series)
    histories = series.frame.select("history")

    def score_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values in _iter_matrices(batches):
            logs = mask_spikes(calendar.logs(values, TEST_MONTHS))
            for model_index, model in enumerate(CANDIDATE_MODELS):
                stats = kalman.fit(logs, model)
                forecast_counts, squared_errors, log_variances = np.array(stats)[
                    :, stats.squared_errors > 0
                ]
                log_scale_sum = np.sum(
                    forecast_counts * np.log(squared_errors / forecast_counts)
                )
                row = [
                    model_index,
                    log_scale_sum + log_variances.sum(),
                    log_scale_sum,
                    forecast_counts.sum(),
                ]
                yield pa.record_batch(
                    [[value] for value in row],
                    ["model", "deviance", "log_units", "forecasts"],
                )

    scores = histories.mapInArrow(
        score_candidates,
        "model long, deviance double, log_units double, forecasts double",
    )
    totals = aliased_columns(
        deviance="sum(deviance)",
        usual="double(float(exp(sum(log_units) / sum(forecasts))))",
    )
    best = (
        scores.where("forecasts > 0")
        .groupBy("model")
        .agg(*totals)
        .orderBy("deviance", "model")
        .first()
    )
    gap_model = (
        GapModel(CANDIDATE_MODELS[best.model], best.usual) if best else GapModel()
    )

    def compute_residuals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, values in _iter_matrices(batches):
            actual = calendar.logs(values, TEST_MONTHS)
            train = calendar.logs(values, TEST_MONTHS + TRIAL_MONTHS)
            means, stddevs = gap_model.estimate(train)
            held_out = (
                np.isnan(train)
                & ~np.isnan(actual)
                & np.logical_or.accumulate(~np.isnan(train), axis=1)
            )
            yield pa.record_batch(
                {"miss": (np.abs(actual - means) / stddevs)[held_out]}
            )

    residuals = materialize(histories.mapInArrow(compute_residuals, "miss double"))
    count, width = exact_quantiles(
        residuals, [], {"width": Quantile("miss", coverage)}, count="trials"
    ).first()
    return gap_model._replace(
        half_width=(
            width if count >= MIN_TRIALS else NormalDist().inv_cdf((1 + coverage) / 2)
        )
    )


def with_estimates(series: MonthlySeries, gap_model: GapModel) -> DataFrame:
    """Return a row for each series and ``value_month`` that has an ``actual`` value or an ``estimate``.

    Gaps and test months after the first non-test observation get an estimate with ``low`` and ``high`` bounds,
    and the forward-fill baseline in ``carried``. Test-month values are used only to estimate gaps.
    """
    calendar = _Calendar.of(series)
    keys = series.frame.drop("history")
    value_cols = ("actual", "carried", "estimate", "low", "high")

    def estimate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in _iter_matrices(batches):
            observed = values > 0
            steps = np.arange(values.shape[1])
            is_train = observed & ~calendar.among(TEST_MONTHS)
            ffill_index = np.maximum.accumulate(np.where(is_train, steps, -1), axis=1)
            holdout_fit, full_fit = np.array(
                [
                    gap_model.estimate(calendar.logs(values, excluded))
                    for excluded in (TEST_MONTHS, ())
                ]
            )
            means, half_widths = np.where(
                observed,
                holdout_fit[..., calendar.places],
                full_fit[..., calendar.places],
            )
            bounds = np.exp(
                np.clip(
                    [means, means - half_widths, means + half_widths],
                    -_MAX_LOG,
                    _MAX_LOG,
                )
            )
            bounds[:, is_train | (ffill_index < 0)] = np.nan
            columns = [
                np.where(observed, values, np.nan),
                np.take_along_axis(values, ffill_index, axis=1),
                *bounds,
            ]
            cells = np.nonzero(observed | (ffill_index >= 0))
            rows = (
                batch.drop_columns("history")
                .take(cells[0])
                .append_column("step", pa.array(cells[1], pa.int32()))
            )
            for name, column in zip(value_cols, columns, strict=True):
                rows = rows.append_column(
                    name, pa.array(column[cells], from_pandas=True)
                )
            yield rows

    schema = ", ".join(
        [
            keys.schema.toNullable().toDDL(),
            "step int",
            *(f"{name} double" for name in value_cols),
        ]
    )
    estimated = series.frame.mapInArrow(estimate_batches, schema)
    return estimated.withColumns(column_map(value_month=series.label("step"))).drop(
        "step"
    )


def mask_spikes(logs: np.ndarray) -> np.ndarray:
    """Replace log values with NaN where they are far from the centred rolling median of five observations."""
    observed = ~np.isnan(logs)
    packed_mask = np.arange(logs.shape[1]) < observed.sum(axis=1, keepdims=True)
    padded = np.full((len(logs), logs.shape[1] + 4), np.nan)
    padded[:, 2:-2][packed_mask] = logs[observed]
    windows = np.sort(
        np.lib.stride_tricks.sliding_window_view(padded, 5, axis=1)[packed_mask], axis=1
    )
    medians = windows[
        np.arange(len(windows)), (np.sum(~np.isnan(windows), axis=1) - 1) // 2
    ]
    cleaned = logs.copy()
    cleaned[observed] = np.where(
        np.abs(logs[observed] - medians) > np.log(SPIKE_FACTOR), np.nan, logs[observed]
    )
    return cleaned


class _Calendar(NamedTuple):
    """Maps a table's month ``numbers``, which may be non-contiguous, to model steps, one per calendar month."""

    numbers: np.ndarray

    @classmethod
    def of(cls, series: MonthlySeries) -> Self:
        return cls(np.array([month_number(month) for month in series.months]))

    @property
    def places(self) -> np.ndarray:
        return self.numbers - self.numbers[0]

    def among(self, months: tuple[int, ...]) -> np.ndarray:
        return np.isin(self.numbers % 24, months)

    def logs(self, values: np.ndarray, excluded_months: tuple[int, ...]) -> np.ndarray:
        usable = (values > 0) & np.isfinite(values) & ~self.among(excluded_months)
        logs = np.full((len(values), self.places[-1] + 1), np.nan)
        logs[:, self.places] = np.log(np.where(usable, values, np.nan))
        return logs


def _iter_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), SERIES_BATCH_SIZE):
            chunk = batch.slice(start, SERIES_BATCH_SIZE)
            yield chunk, as_matrix(chunk["history"])
