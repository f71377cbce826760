import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentyield.operators import lookup
from rentyield.operators.quantiles import (
    Quantile,
    approx_quantiles,
    exact_quantiles,
    expanded_quantiles,
)
from tests.support import assert_same_rows, collect_records

FRACTIONS = (0, 0.1, 0.5, 0.9, 1)
QUANTILES = {
    f"q{index}": Quantile("x", fraction) for index, fraction in enumerate(FRACTIONS)
}


def _make_df(spark, groups):
    keys = [key for key, values in groups.items() for _ in values]
    values = [value for group in groups.values() for value in group]
    return spark.createDataFrame(
        pa.table(
            {"key": pa.array(keys, pa.string()), "x": pa.array(values, pa.float64())}
        )
    )


def _assert_exact_quantiles(spark, groups):
    expected = []
    for key, values in groups.items():
        valid_values = [
            value for value in values if value is not None and not math.isnan(value)
        ]
        expected.append(
            (
                key,
                len(values),
                *(
                    np.quantile(valid_values, FRACTIONS).tolist()
                    if valid_values
                    else [None] * len(FRACTIONS)
                ),
            )
        )
    assert_same_rows(
        exact_quantiles(_make_df(spark, groups), ["key"], QUANTILES, count="n"),
        expected,
        tolerance=1e-15,
    )


def _make_edge_case_groups():
    rng = np.random.default_rng(1)
    return {
        "spread": rng.lognormal(0, 3, 3001).tolist(),
        "signs": rng.normal(0, 1, 500).tolist() + [0.0, -0.0] * 20,
        "ids": (1e12 + rng.permutation(4000)).tolist(),
        "cluster in a cluster": (1 + rng.integers(0, 3000, 2000) * 2.0**-52).tolist()
        + [1.0001],
        "mostly one value": [7.0] * 900 + rng.uniform(6.9999, 7.0001, 300).tolist(),
        "extremes": [5e-324, 1e-310, 1e300, -1e300, 2.0],
        "unknown": [None, math.nan],
        None: [3.0, None, 4.0],
    }


def test_exact_quantiles_of_edge_case_distributions(spark):
    _assert_exact_quantiles(spark, _make_edge_case_groups())


def test_exact_quantiles_with_coarse_buckets_and_no_broadcast(spark, tight_limits):
    _assert_exact_quantiles(
        spark,
        {
            key: values
            for key, values in _make_edge_case_groups().items()
            if key in ("spread", "signs", None)
        },
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.none() | st.integers(-50, 50).map(float), min_size=1),
        min_size=20,
        max_size=40,
    )
)
def test_medians_of_arbitrary_small_groups(spark, groups):
    medians_df = exact_quantiles(
        _make_df(spark, {str(i): group for i, group in enumerate(groups)}),
        ["key"],
        {"m": Quantile("x")},
    )
    non_null_groups = [
        [value for value in group if value is not None] for group in groups
    ]
    assert_same_rows(
        medians_df,
        [
            (str(i), float(np.median(group)) if group else None)
            for i, group in enumerate(non_null_groups)
        ],
    )


def test_weights_are_treated_as_row_frequencies(spark):
    weighted_df = spark.createDataFrame(
        [(1.0, 3), (2.0, 1), (10.0, 4)], "x double, copies int"
    )
    assert_same_rows(
        exact_quantiles(
            weighted_df, [], {"median": Quantile("x")}, count="n", weight="copies"
        ),
        [(8, 6)],
    )


def test_fraction_may_differ_between_groups(spark):
    df = spark.range(202).selectExpr(
        "int(id % 2 * 50 + 25) AS percent", "id DIV 2 AS x"
    )
    assert_same_rows(
        exact_quantiles(df, ["percent"], {"q": Quantile("x", "percent / 100")}),
        [(25, 25), (75, 75)],
    )


def test_infinite_values_rank_first_and_last(spark):
    df = _make_df(spark, {"a": [-math.inf, 1.0, 2.0, math.inf, math.inf]})
    quantiles = {
        "median": Quantile("x"),
        "high": Quantile("x", 0.9),
        "lowest": Quantile("x", 0),
    }
    assert_same_rows(exact_quantiles(df, [], quantiles), [(2, math.inf, -math.inf)])


def test_empty_input_returns_no_groups_but_one_global_row(spark):
    empty_df = _make_df(spark, {})
    assert exact_quantiles(empty_df, ["key"], QUANTILES).isEmpty()
    assert_same_rows(
        exact_quantiles(empty_df, [], {"median": Quantile("x")}, count="n"), [(0, None)]
    )


@pytest.mark.parametrize("most_per_key", [0, 5000, 100_000])
def test_expanded_quantiles_are_independent_of_hot_key_threshold(
    spark, monkeypatch, most_per_key
):
    def expand(input_df):
        return input_df.selectExpr(
            "*", "explode(array(-1, 3, 3)) AS factor"
        ).selectExpr("factor", "key", "factor * x AS x")

    monkeypatch.setattr(lookup, "MAX_ROWS_PER_KEY", most_per_key)
    df = _make_df(
        spark,
        {**_make_edge_case_groups(), "infinite": [1.0, 2.0, 3.0, math.inf, math.inf]},
    )
    expected = collect_records(
        exact_quantiles(expand(df), ["factor", "key"], QUANTILES, count="n")
    )
    assert_same_rows(
        expanded_quantiles(expand, df, ["factor", "key"], QUANTILES, count="n"),
        expected,
        tolerance=0,
    )


def test_approx_medians_of_small_groups_are_exact(spark):
    groups = {
        str(size): [float(value**2) for value in range(size)] for size in range(1, 12)
    }
    medians_df = approx_quantiles(
        _make_df(spark, groups), ["key"], {"median": Quantile("x")}
    )
    assert_same_rows(
        medians_df, [(key, float(np.median(values))) for key, values in groups.items()]
    )


def test_approx_quantiles_have_small_rank_error(spark):
    (estimates,) = approx_quantiles(
        spark.range(200_000).toDF("x"), [], QUANTILES
    ).collect()
    assert np.allclose(estimates, np.array(FRACTIONS) * 200_000, rtol=0, atol=25)
