import math
from statistics import mean, median

import numpy as np
import pytest

from rentyield.learning import kalman
from rentyield.learning.value_gaps import estimate_value_gaps, mask_spikes
from rentyield.sources.store import read_published
from tests.support import (
    MONTH_COLUMNS,
    MONTHS,
    assert_same_rows,
    query,
    collect_records,
    write_tables,
)

TEST_COLUMNS = [
    column
    for column in MONTH_COLUMNS
    if int(column[1:5]) % 2 and column[6:] in ("04", "05", "06")
]


def _cells_to_impute(blocks):
    """Return the actual and forward-filled values for each (block_id, month) that must be imputed."""
    cells = {}
    for block in blocks:
        last_observed = None
        for month, column in zip(MONTHS, MONTH_COLUMNS, strict=True):
            actual = block[column] if (block[column] or 0) > 0 else None
            if actual and column not in TEST_COLUMNS:
                last_observed = actual
            elif last_observed:
                cells[block["block_id"], month] = actual, last_observed
    return cells


def _collect_and_validate(result_df, data_dir):
    rows = collect_records(result_df)
    cells = _cells_to_impute(query(data_dir, "FROM block_values"))
    assert sorted((row["block_id"], row["value_month"]) for row in rows) == sorted(
        cells
    )
    for row in rows:
        actual, row["carried"] = cells[row["block_id"], row["value_month"]]
        assert (
            row["actual"] == actual
            and 0 < row["low"] <= row["estimate"] <= row["high"] < math.inf
        )
    return rows


@pytest.mark.parametrize(
    "model", [kalman.StateSpaceModel(0.6, 0.02, 0.3), kalman.StateSpaceModel(0, 0, 10)]
)
def test_kalman_recursions_match_joint_gaussian_conditioning(model):
    rng, steps = np.random.default_rng(1), 14
    values = np.where(
        rng.random((20, steps)) < 0.4,
        np.nan,
        rng.normal(size=(20, steps)).cumsum(axis=1),
    )
    powers = [
        np.linalg.matrix_power(model.transition, step)[0] for step in range(steps)
    ]
    joint_cov = model.noise_variance * np.eye(steps)
    for shock_step, shock_cov in enumerate(
        [model.prior, *[model.shocks] * (steps - 1)]
    ):
        effects = np.array([np.zeros(3)] * shock_step + powers[: steps - shock_step])
        joint_cov += effects @ shock_cov @ effects.T

    for series, means, variances, sum_squares in zip(
        values, *kalman.smooth(values, model), kalman.fit(values, model)[1]
    ):
        missing = np.isnan(series)
        first_value = series[~np.isnan(series)][0]
        obs = series[~missing] - first_value
        cross_cov = joint_cov[missing][:, ~missing]
        obs_cov = joint_cov[~missing][:, ~missing]
        assert means[missing] == pytest.approx(
            first_value + cross_cov @ np.linalg.solve(obs_cov, obs), abs=1e-5
        )
        posterior_cov = joint_cov[missing][:, missing] - cross_cov @ np.linalg.solve(
            obs_cov, cross_cov.T
        )
        assert variances[missing] == pytest.approx(posterior_cov.diagonal(), rel=1e-3)
        assert sum_squares == pytest.approx(
            obs @ np.linalg.solve(obs_cov, obs), rel=1e-5
        )


def test_spikes_are_masked_and_level_shifts_are_preserved():
    log_values = np.log(
        [[1, 1, np.nan, 10, 1, 1, 1], [1, 1, 1, np.nan, 10, 10, 10], [np.nan] * 7]
    )
    assert np.isnan(mask_spikes(log_values)).sum(axis=1).tolist() == [2, 1, 7]


def test_smoothing_outperforms_forward_fill_and_reports_accuracy(
    spark, sample_dir, tmp_path
):
    rows = _collect_and_validate(
        estimate_value_gaps(spark, sample_dir, str(tmp_path)), sample_dir
    )
    holdout_rows = [row for row in rows if row["actual"]]
    error, baseline_error, interval_width = (
        median(abs(math.log(row[numerator] / row[denominator])) for row in holdout_rows)
        for numerator, denominator in (
            ("estimate", "actual"),
            ("carried", "actual"),
            ("high", "low"),
        )
    )
    coverage = mean(row["low"] <= row["actual"] <= row["high"] for row in holdout_rows)
    assert (
        error <= 0.3 * baseline_error
        and interval_width <= 1.3 * baseline_error
        and 0.87 <= coverage <= 0.93
    )
    report_df = read_published(spark, f"{tmp_path}/gap_accuracy")
    assert_same_rows(
        report_df,
        [(len(holdout_rows), error, baseline_error, coverage, interval_width)],
    )

    filled_df = read_published(spark, f"{tmp_path}/filled_block_values").select(
        "block_id", "value_month", "home_value"
    )
    blocks = query(sample_dir, "FROM block_values")
    cells = (
        (block["block_id"], month, block[column])
        for block in blocks
        for month, column in zip(MONTHS, MONTH_COLUMNS)
    )
    imputed_cells = [
        (row["block_id"], row["value_month"], row["estimate"])
        for row in rows
        if not row["actual"]
    ]
    assert_same_rows(
        filled_df,
        [cell for cell in cells if (cell[2] or 0) > 0] + imputed_cells,
        tolerance=0,
    )


def test_holdout_values_do_not_leak_into_holdout_estimates(spark, odd_dir, tmp_path):
    blocks = query(odd_dir, "FROM block_values")
    perturbed = [
        block
        | {column: block[column] and block[column] * 1.5 for column in TEST_COLUMNS}
        for block in blocks
    ]
    baseline_rows = [
        row
        for row in _collect_and_validate(estimate_value_gaps(spark, odd_dir), odd_dir)
        if row["actual"]
    ]
    result_df = (
        estimate_value_gaps(spark, write_tables(tmp_path, block_values=perturbed))
        .where("actual > 0")
        .drop("actual")
    )
    assert_same_rows(
        result_df,
        [
            {column: row[column] for column in result_df.columns}
            for row in baseline_rows
        ],
    )


@pytest.mark.parametrize("values", [[], [None, 5.0, math.inf, 1e308]])
def test_intervals_are_valid_with_insufficient_training_data(spark, tmp_path, values):
    data_dir = write_tables(
        tmp_path,
        block_values=[{"block_id": n, "m2016_01": v} for n, v in enumerate(values)],
    )
    _collect_and_validate(estimate_value_gaps(spark, data_dir), data_dir)
