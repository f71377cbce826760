"""Listing price, investment return and loan amortization calculations."""

import math
from collections.abc import Sequence
from itertools import pairwise

from rentyield.functions.expressions import number
from rentyield.schema import TIERS

NEWTON_STEPS = 12


def weighted_tier_mean(
    amounts: Sequence[str], guest_ratios: Sequence[float | str]
) -> str:
    """Average the amounts of the valid tiers, weighted by guest ratio; null if no tier is valid.

    If only one tier is valid, it has weight 1 even if its ratio is zero.
    """
    masked = [
        f"if({tier.is_valid}, {amount}, 0)"
        for tier, amount in zip(TIERS, amounts, strict=True)
    ]
    weights = [
        f"if({tier.is_valid}, {number(ratio)}, 0)"
        for tier, ratio in zip(TIERS, guest_ratios, strict=True)
    ]
    weighted_sum = " + ".join(
        f"{weight} * {amount}" for weight, amount in zip(weights, masked, strict=True)
    )
    return f"if(bit_count(price_mask) = 1, {' + '.join(masked)}, try_divide({weighted_sum}, {' + '.join(weights)}))"


def blended_price(
    guest_ratios: Sequence[float | str], nightly_prices: bool = False
) -> str:
    """Compute the weighted mean price across valid tiers. A null price in a valid tier counts as 0."""
    prices = [
        f"coalesce({tier.price}, 0) / {tier.nights if nightly_prices else 1}"
        for tier in TIERS
    ]
    return weighted_tier_mean(prices, guest_ratios)


def internal_rate_of_return(income: str, resale: str, years: int) -> str:
    """Compute the annual IRR of a unit investment that pays ``income`` each year and ``resale`` at the end.

    Present value is an increasing convex polynomial in the discount factor d = 1 / (1 + rate), so Newton's
    method converges to the only positive root of the NPV from any initial guess above it. The initial guess
    is the smallest d at which the first or last cash flow alone would repay the investment.
    """
    polynomial = f"({income} + {resale})"
    derivative = f"{years} * ({income} + {resale})"
    for year in range(years - 1, 0, -1):
        polynomial = f"({polynomial} * d + {income})"
        derivative = f"({derivative} * d + {year} * {income})"
    initial_guess = f"least(1 / {income}, pow({income} + {resale}, -1 / {years}))"
    newton_step = f"d - ({polynomial} * d - 1) / ({derivative})"
    return f"1 / aggregate(sequence(1, {NEWTON_STEPS}), {initial_guess}, (d, attempt) -> {newton_step}) - 1"


def amortization_schedule(
    annual_rate: float, years: int
) -> list[tuple[float, float, float]]:
    """Return (opening balance, interest, principal) per year for a unit loan with equal month-end payments."""
    monthly_rate = annual_rate / 12

    def annuity_factor(periods: int) -> float:
        return (
            -math.expm1(-periods * math.log1p(monthly_rate)) / monthly_rate
            if monthly_rate
            else periods
        )

    payment = 1 / annuity_factor(12 * years)
    balances = [
        annuity_factor(12 * years_left) / annuity_factor(12 * years)
        for years_left in range(years, -1, -1)
    ]
    return [
        (start, max(12 * payment - (start - end), 0), start - end)
        for start, end in pairwise(balances)
    ]
