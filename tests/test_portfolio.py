from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations
from math import inf
from random import Random

import pytest

from rentyield.operators.portfolio import budget_curve, choose_portfolio
from rentyield.plans.investment import BUDGETS, budget_portfolio, portfolio_budget_curve
from rentyield.plans.profit_sql import INVESTMENT_METRICS
from tests.support import assert_same_rows, collect_as_map, query, collect_records

SCHEMA = "id long, zip long, est_cost double, est_yearly_revenue double"


def _is_feasible(rows, budget, max_per_zip):
    return (
        sum(row[2] for row in rows) <= budget
        and max(Counter(row[1] for row in rows).values(), default=0) <= max_per_zip
    )


def _lp_relaxation_optimum(rows, budget, max_per_zip):
    """Return the optimum of the LP relaxation by minimising its dual with ternary search."""

    def dual_objective(shadow_price):
        gains_by_zip = {}
        for _, zip_code, cost, revenue in rows:
            gains_by_zip.setdefault(zip_code, []).append(
                max(revenue - shadow_price * cost, 0)
            )
        return shadow_price * budget + sum(
            sum(sorted(gains)[-max_per_zip:]) for gains in gains_by_zip.values()
        )

    low = 0
    high = max(revenue / cost for *_, cost, revenue in rows)
    for _ in range(120):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (
            (low, right)
            if dual_objective(left) <= dual_objective(right)
            else (left, high)
        )
    return dual_objective(high)


def _validate_portfolio(portfolio_df, budget, max_per_zip):
    """Assert that the portfolio is feasible, maximal and within one listing's revenue of the LP bound.

    Return the total revenue of the chosen listings and the upper bound.
    """
    rows = [tuple(row.values()) for row in collect_records(portfolio_df)]
    chosen, (upper_bound,) = [row for row in rows if row[4]], {row[5] for row in rows}
    revenue = sum(row[3] for row in chosen)
    assert _is_feasible(chosen, budget, max_per_zip)
    assert not any(
        _is_feasible([*chosen, row], budget, max_per_zip)
        for row in rows
        if row[4] is False
    )
    assert upper_bound == pytest.approx(
        _lp_relaxation_optimum([row[:4] for row in rows], budget, max_per_zip),
        rel=1e-9,
        abs=1e-9,
    )
    assert upper_bound - revenue <= max(row[3] for row in rows) + 1e-9
    return revenue, upper_bound


def test_brute_force_optimum_lies_between_revenue_and_upper_bound(spark):
    def check_bounds(seed, budget, max_per_zip):
        rng = Random(seed)
        costs = [float(rng.randint(1, 12)) for _ in range(13)]
        # With an odd seed, all listings have the same rate of return.
        rows = [
            (i, i % 4, cost, 2 * cost if seed % 2 else float(rng.randint(1, 9)))
            for i, cost in enumerate(costs)
        ]
        subsets = (
            subset
            for size in range(len(rows) + 1)
            for subset in combinations(rows, size)
        )
        optimum = max(
            sum(row[3] for row in subset)
            for subset in subsets
            if _is_feasible(subset, budget, max_per_zip)
        )
        df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
        revenue, upper_bound = _validate_portfolio(
            choose_portfolio(df, budget, max_per_zip), budget, max_per_zip
        )
        assert revenue <= optimum <= upper_bound + 1e-9

    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                check_bounds,
                [0, 1, 2, 3, 4, 6],
                [20, 31, 0, 0.5, 1000, 14],
                [2, 2, 1, 3, 2, 1],
            )
        )


def test_portfolio_is_independent_of_partitioning(spark, sample_dir):
    portfolio_df = budget_portfolio(spark, sample_dir, budget=6e7)
    _validate_portfolio(portfolio_df, 6e7, 3)
    recomputed_df = choose_portfolio(
        portfolio_df.drop("chosen", "upper_bound").repartition(3), 6e7, 3
    )
    assert collect_as_map(recomputed_df, "id", "chosen") == collect_as_map(
        portfolio_df, "id", "chosen"
    )


def test_portfolio_with_empty_input_infinite_values_and_negative_budget(spark):
    infinite_df = spark.createDataFrame(
        [(1, 1, inf, 1.0), (2, 1, 1.0, inf)], SCHEMA
    ).coalesce(1)
    assert collect_as_map(choose_portfolio(infinite_df, 10, 1), "id", "chosen") == {
        1: False,
        2: False,
    }
    assert choose_portfolio(infinite_df.limit(0), 10, 1).isEmpty()
    with pytest.raises(ValueError, match="budget"):
        choose_portfolio(infinite_df, -1, 1)


def test_budget_curve_allocates_by_descending_marginal_return(spark):
    # At most one listing per zip: listing 1 returns 50%, listing 3 returns 20%, and replacing
    # listing 1 with listing 2 adds 1 in revenue for 10 in extra cost.
    listings_sql = (
        "VALUES (1, 1, 10D, 5D), (2, 1, 20D, 6D), (3, 2, 10D, 2D), (4, 2, 30D, 1D)"
    )
    df = spark.sql(listings_sql).toDF("id", "zip", "est_cost", "est_yearly_revenue")
    expected = [
        (0, 0, None, 50),
        (4, 2, 50, 50),
        (10, 5, 50, 20),
        (25, 7.5, 30, 10),
        (40, 8, 20, 0),
    ]
    assert_same_rows(budget_curve(df, [40, 0, 4, 10, 10, 25], 1), expected)
    assert_same_rows(budget_curve(df.limit(0), [5], 1), [(5, 0, 0, 0)])
    with pytest.raises(ValueError, match="budget"):
        budget_curve(df, [], 1)


def test_budget_curve_matches_lp_optimum_and_marginal_return(spark, sample_dir):
    eligibility_filter = "zip IS NOT NULL AND est_cost > 0 AND est_yearly_revenue > 0"
    listings_sql = f"SELECT id, zip, est_cost, est_yearly_revenue FROM ({INVESTMENT_METRICS}) WHERE {eligibility_filter}"
    rows = [tuple(row.values()) for row in query(sample_dir, listings_sql)]
    optima, perturbed_optima = (
        [_lp_relaxation_optimum(rows, budget + delta, 3) for budget in BUDGETS]
        for delta in (0, 1)
    )
    expected = [
        (budget, revenue, 100 * revenue / budget, 100 * (perturbed_revenue - revenue))
        for budget, revenue, perturbed_revenue in zip(
            BUDGETS, optima, perturbed_optima, strict=True
        )
    ]
    assert_same_rows(
        portfolio_budget_curve(spark, sample_dir), expected, tolerance=1e-5
    )
