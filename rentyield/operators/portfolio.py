"""Select listings to maximize revenue under a budget and a per-zip limit, using Lagrangian relaxation.

Replacing the budget constraint with a shadow *price* on capital decomposes the problem: each zip selects its listings
with the highest positive *gain*, ``revenue - price * cost``. Total gain plus ``price * budget`` is an upper bound on
any feasible selection's revenue, and the lowest such bound is the optimum of the LP relaxation. Each distributed
aggregation evaluates several prices, and a few scans find the price at which an infeasible (over-budget) selection
and a feasible one have equal gain.

Swapping listings between those two leaves the gain unchanged. Swapping while the budget allows therefore ends within
one listing's revenue of the bound, and the remaining budget is filled greedily.

The shadow price is also the marginal revenue of one more dollar. Multiple budgets share the same scans, and every
price evaluated for one budget narrows the search for all.
"""

import math
from collections.abc import Sequence
from itertools import chain, repeat
from typing import NamedTuple

from pyspark.sql import DataFrame

from rentyield.functions.expressions import (
    array_expr,
    column_map,
    aliased_columns,
    number,
    window_clause,
    rows,
)
from rentyield.operators.lookup import join_lookup
from rentyield.operators.ordered import (
    RunningAggregate,
    top_n_per_group,
    with_running_aggregates,
)
from rentyield.sources.workspace import materialize

PRICES_PER_SCAN = 8
# Selection counts money in whole fixed-point ticks of about budget / 2**TICK_BITS, and rounds costs up. Sums are then
# exact, so the budget is never exceeded and the result does not depend on task completion order.
TICK_BITS = 42


class _Selection(NamedTuple):
    """Total cost and revenue of the listings selected across all zips at a shadow price."""

    price: float
    cost: float = 0
    revenue: float = 0

    def gain(self, price: float) -> float:
        return self.revenue - price * self.cost


def choose_portfolio(listings: DataFrame, budget: float, max_per_zip: int) -> DataFrame:
    """Add a ``chosen`` flag and the ``upper_bound`` on achievable revenue to a materialized table of listings.

    Listings must have a unique ``id``, a ``zip`` and positive ``est_cost`` and ``est_yearly_revenue``. Those with an
    infinite value are excluded from the selection and the bound. Ties go to the cheaper listing, then the smaller id.
    """
    unscaled, candidates, tick = _prepare_candidates(listings, [budget], max_per_zip)
    budget_ticks = budget // tick
    price, infeasible, feasible = _find_shadow_prices(
        candidates, {budget_ticks}, max_per_zip
    )[budget_ticks]
    chosen = _fill_remaining_budget(
        candidates,
        _swap_within_budget(
            candidates, infeasible, feasible, budget_ticks, max_per_zip
        ),
        budget_ticks,
        max_per_zip,
    )
    total_gain = (
        _select_at_prices(unscaled, [price], max_per_zip)
        .selectExpr("nvl(sum(gain), 0)")
        .first()[0]
    )
    flagged = join_lookup(listings, chosen.selectExpr("id", "true AS chosen"), ["id"])
    return flagged.withColumns(
        column_map(
            chosen="nvl(chosen, false)", upper_bound=number(total_gain + price * budget)
        )
    )


def budget_curve(
    listings: DataFrame, budgets: Sequence[float], max_per_zip: int
) -> DataFrame:
    """Return the ``upper_bound`` that ``choose_portfolio`` gives on the same table for each distinct ``budget``.

    ``average_roi`` is that revenue as a percentage of the budget, or null for a budget of 0. ``marginal_roi`` is the
    return on the next dollar, or 0 once the per-zip limit leaves nothing better to buy. Empty input yields zeros.
    """
    unscaled, candidates, tick = _prepare_candidates(listings, budgets, max_per_zip)
    solutions = _find_shadow_prices(
        candidates, {budget // tick for budget in budgets}, max_per_zip
    )
    prices = {budget: solutions[budget // tick][0] for budget in budgets}
    budget_rows_expr = rows(
        [(number(budget), number(price)) for budget, price in prices.items()],
        "budget",
        "price",
    )
    gains = (
        _select_at_prices(unscaled, list(prices.values()), max_per_zip)
        .groupBy("price")
        .agg(*aliased_columns(gains="sum(gain)"))
    )
    return join_lookup(
        listings.sparkSession.sql(f"SELECT {budget_rows_expr}"), gains, ["price"]
    ).selectExpr(
        "budget",
        "nvl(gains, 0) + price * budget AS upper_bound",
        "try_divide(upper_bound, budget) * 100 AS average_roi",
        "price * 100 AS marginal_roi",
    )


def _prepare_candidates(
    listings: DataFrame, budgets: Sequence[float], max_per_zip: int
) -> tuple[DataFrame, DataFrame, float]:
    """Return the finite-valued listings in dollars and in ticks, plus the dollars per tick for the largest budget."""
    if (
        not budgets
        or not all(0 <= budget < math.inf for budget in budgets)
        or max_per_zip < 1
    ):
        raise ValueError(
            "there is a budget, each is finite and not negative, and the limit per zip is at least 1"
        )
    tick = math.ldexp(1, math.frexp(max(budgets))[1] - TICK_BITS)
    unscaled = listings.selectExpr(
        "id", "zip", "est_cost AS cost", "est_yearly_revenue AS revenue"
    )
    unscaled = unscaled.where(f"(cost + revenue) / {number(tick)} < double('inf')")
    candidates = unscaled.withColumns(
        column_map(
            cost=f"cost / {number(tick)}", revenue=f"rint(revenue / {number(tick)})"
        )
    )
    return (
        unscaled,
        candidates.withColumns(column_map(cost="rint(cost) + int(rint(cost) < cost)")),
        tick,
    )


def _select_at_prices(
    candidates: DataFrame, prices: Sequence[float], max_per_zip: int
) -> DataFrame:
    priced = candidates.selectExpr(
        "*", f"explode({array_expr(map(number, sorted(set(prices))))}) AS price"
    )
    profitable = priced.withColumns(column_map(gain="revenue - price * cost")).where(
        "gain > 0"
    )
    return top_n_per_group(
        profitable, ["price", "zip"], ["gain DESC", "cost", "id"], max_per_zip
    ).drop("place")


def _evaluate_prices(
    candidates: DataFrame, prices: Sequence[float], max_per_zip: int
) -> list[_Selection]:
    totals = (
        _select_at_prices(candidates, prices, max_per_zip)
        .groupBy("price")
        .sum("cost", "revenue")
    )
    selections = {row.price: _Selection(*row) for row in totals.collect()}
    return [selections.get(price, _Selection(price)) for price in prices]


def _find_shadow_prices(
    candidates: DataFrame, budgets: set[float], max_per_zip: int
) -> dict[float, tuple[float, _Selection, _Selection]]:
    """Map each budget in ticks to its shadow price and the infeasible and feasible selections optimal at that price.

    The price minimizes the upper bound. If the budget is not binding, it is 0 and the two selections are the same.
    """
    (unconstrained,) = _evaluate_prices(candidates, [0.0], max_per_zip)
    solutions = {
        budget_ticks: (0.0, unconstrained, unconstrained)
        for budget_ticks in budgets
        if unconstrained.cost <= budget_ticks
    }
    if len(solutions) == len(budgets):
        return solutions
    empty_selection = _Selection(
        math.nextafter(
            candidates.selectExpr("max(revenue / cost)").first()[0], math.inf
        )
    )
    brackets = dict.fromkeys(
        budgets - solutions.keys(), (unconstrained, empty_selection)
    )
    while brackets:
        prices_per_bracket = max(PRICES_PER_SCAN // len(set(brackets.values())), 2)
        trials = {
            budget_ticks: _trial_prices(*bracket, prices_per_bracket)
            for budget_ticks, bracket in brackets.items()
        }
        selections = {
            selection.price: selection
            for selection in _evaluate_prices(
                candidates, [*chain(*trials.values())], max_per_zip
            )
        }
        for budget_ticks, (price, *_) in trials.items():
            infeasible, feasible = brackets.pop(budget_ticks)
            in_bracket = [
                selection
                for selection in selections.values()
                if infeasible.price < selection.price < feasible.price
            ]
            if (
                not in_bracket
                or selections[price].gain(price) - feasible.gain(price)
                <= 1e-13 * infeasible.revenue
            ):
                solutions[budget_ticks] = price, infeasible, feasible
                continue
            brackets[budget_ticks] = (
                max(
                    (
                        selection
                        for selection in in_bracket
                        if selection.cost > budget_ticks
                    ),
                    default=infeasible,
                ),
                min(
                    (
                        selection
                        for selection in in_bracket
                        if selection.cost <= budget_ticks
                    ),
                    default=feasible,
                ),
            )
    return solutions


def _trial_prices(
    infeasible: _Selection, feasible: _Selection, count: int
) -> list[float]:
    """Return the price at which both selections have equal gain, then evenly spaced prices within their bracket."""
    crossover_price = (infeasible.revenue - feasible.revenue) / (
        infeasible.cost - feasible.cost
    )
    step = (feasible.price - infeasible.price) / count
    return [crossover_price, *(infeasible.price + step * i for i in range(1, count))]


def _swap_within_budget(
    candidates: DataFrame,
    infeasible: _Selection,
    feasible: _Selection,
    budget_ticks: float,
    max_per_zip: int,
) -> DataFrame:
    """Move the feasible selection towards the infeasible one by single swaps within a zip, while the budget allows."""
    membership_flags = aliased_columns(
        held=f"max(price) = {number(feasible.price)}",
        wanted=f"min(price) = {number(infeasible.price)}",
    )
    flagged = (
        _select_at_prices(candidates, [infeasible.price, feasible.price], max_per_zip)
        .groupBy("id", "zip", "cost")
        .agg(*membership_flags)
    )
    pair_expr = f"if(held AND wanted, 0, row_number() {window_clause(['zip', 'held', 'wanted'], ['cost', 'id'])})"
    paired = materialize(flagged.withColumns(column_map(pair=pair_expr)))
    swaps = (
        paired.where("pair > 0")
        .groupBy("zip", "pair")
        .agg(*aliased_columns(extra="sum(if(wanted, cost, -cost))"))
    )
    running_costs = with_running_aggregates(
        swaps, [], ["extra", "zip", "pair"], spent=RunningAggregate("sum", "extra")
    )
    swap_flags = running_costs.selectExpr(
        "zip",
        "pair",
        f"spent + extra <= {number(budget_ticks - feasible.cost)} AS made",
    )
    return (
        join_lookup(paired, swap_flags, ["zip", "pair"])
        .where("if(made, wanted, held)")
        .select("id", "zip", "cost")
    )


def _fill_remaining_budget(
    candidates: DataFrame, chosen: DataFrame, budget_ticks: float, max_per_zip: int
) -> DataFrame:
    """Greedily add listings until none fits, by highest ROI in the first pass and by highest cost afterwards.

    Each pass by cost leaves less than half of the remaining budget, or nothing to buy, so the loop terminates quickly.
    """
    for sort_expr in chain(["cost / (revenue + 1)"], repeat("-cost")):
        chosen = materialize(chosen)
        remaining_budget = number(
            budget_ticks - chosen.selectExpr("nvl(sum(cost), 0)").first()[0]
        )
        zip_capacity = chosen.groupBy("zip").agg(
            *aliased_columns(room=f"{max_per_zip:d} - count(*)")
        )
        eligible = (
            join_lookup(
                candidates.where(f"cost <= {remaining_budget}"), zip_capacity, ["zip"]
            )
            .fillna(max_per_zip, "room")
            .where("room > 0")
        )
        ranked = top_n_per_group(
            join_lookup(eligible, chosen.select("id"), ["id"], "left_anti"),
            ["zip"],
            [sort_expr, "id"],
            max_per_zip,
        )
        top_candidates = materialize(ranked.where("place <= room"))
        if top_candidates.isEmpty():
            return chosen
        running_costs = with_running_aggregates(
            top_candidates, [], [sort_expr, "id"], spent=RunningAggregate("sum", "cost")
        )
        chosen = chosen.union(
            running_costs.where(f"spent + cost <= {remaining_budget}").select(
                *chosen.columns
            )
        )
