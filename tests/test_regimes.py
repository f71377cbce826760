import math
from fractions import Fraction
from itertools import accumulate, pairwise
from operator import mul
from random import Random

import numpy as np
import pytest

from rentyield.operators.regimes import TOLERANCE, find_change_points
from rentyield.plans.block_values import value_growth_regimes
from rentyield.plans.block_values_sql import MONTHLY_VALUE_CHANGE
from tests.support import (
    MONTH_COLUMNS,
    assert_same_rows,
    query,
    collect_records,
    write_tables,
)


def _all_splits(start, end, min_length):
    yield [start]
    for split in range(start + min_length, end - min_length + 1):
        yield from ([start, *rest] for rest in _all_splits(split, end, min_length))


def _brute_force_segmentation(values, min_length, penalty):
    def sum_squared_errors(segment):
        return sum(value**2 for value in segment) - sum(segment) ** 2 / len(segment)

    exact_values = list(map(Fraction, values))
    segment_penalty = (
        Fraction(penalty * math.log(len(exact_values)))
        * sum_squared_errors(exact_values)
        / len(exact_values)
    )
    costs = {
        tuple(starts): sum(
            sum_squared_errors(exact_values[start:end]) + segment_penalty
            for start, end in pairwise([*starts, len(exact_values)])
        )
        for starts in _all_splits(0, len(exact_values), min_length)
    }
    optimal_splits = (
        starts
        for starts, cost in costs.items()
        if cost - min(costs.values()) <= TOLERANCE
    )
    return list(min(optimal_splits, key=lambda starts: starts[::-1]))


@pytest.mark.parametrize(("least", "penalty"), [(2, 0), (2, 0.3), (3, 2)])
def test_change_points_match_brute_force(least, penalty):
    rng, series = Random(least), []
    for _ in range(120):
        levels = rng.choice(
            [
                [0, 1],
                [0.01],
                [0, 1e-7, 2e-6],
                [rng.gauss(0, 0.01) for _ in range(9)] + [9],
            ]
        )
        runs = ([rng.choice(levels)] * rng.randint(1, 4) for _ in range(6))
        series.append(sum(runs, [])[: rng.randint(0, 11)])
    padded = np.array([values + [0] * (12 - len(values)) for values in series], float)
    start_masks = find_change_points(
        padded, np.array(list(map(len, series))), least, penalty
    )
    for values, start_mask in zip(series, start_masks, strict=True):
        assert np.flatnonzero(start_mask).tolist() == (
            _brute_force_segmentation(values, least, penalty) if values else []
        ), values


def test_detects_known_change_points_and_projects_latest_growth_rate(spark, tmp_path):
    values = list(accumulate([1e5] + [0.99] * 30 + [1.0] * 47 + [1.02] * 42, mul))
    blocks = [
        {"block_id": 1, **dict(zip(MONTH_COLUMNS, values, strict=True))},
        {"block_id": 2, "m2017_02": 100, "m2017_03": 0, "m2017_04": 50, "m2017_05": 75},
        {"block_id": 3, "m2017_06": 5},
        {"block_id": 4},
        {"block_id": 5, "m2014_06": 1, "m2017_06": math.inf},
    ]
    assert_same_rows(
        value_growth_regimes(spark, write_tables(tmp_path, block_values=blocks)),
        [
            (1, 1, "2007-07", "2010-01", 30, -0.01, None),
            (1, 2, "2010-01", "2013-12", 47, 0, None),
            (1, 3, "2013-12", "2017-06", 42, 0.02, values[-1] * 1.02**28),
            (2, 1, "2017-02", "2017-06", 3, -0.5 / 3, None),
            (5, 1, "2014-06", "2017-06", 36, math.inf, math.inf),
        ],
    )
    assert value_growth_regimes(
        spark, write_tables(tmp_path, block_values=blocks[2:4])
    ).isEmpty()


def test_regimes_account_for_every_monthly_change(spark, odd_dir):
    changes = query(
        odd_dir, f"FROM ({MONTHLY_VALUE_CHANGE}) WHERE monthly_change IS NOT NULL"
    )
    regimes = collect_records(value_growth_regimes(spark, odd_dir))
    assert sum(regime["n_changes"] for regime in regimes) == len(changes)
    for regime in regimes:
        block_rows = (row for row in changes if row["block_id"] == regime["block_id"])
        start_month, end_month = regime["window_start"], regime["last_month"]
        regime_changes = [
            row["monthly_change"]
            for row in block_rows
            if start_month < row["value_month"] <= end_month
        ]
        assert (regime["n_changes"], regime["mean_growth"]) == (
            len(regime_changes),
            pytest.approx(np.mean(regime_changes)),
        )
