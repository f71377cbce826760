"""Parameters for the profit analysis."""

import math
import re
from dataclasses import dataclass
from typing import NamedTuple

from rentyield.functions.months import MONTH_PATTERN


class Band(NamedTuple):
    """Inclusive quantile bounds; values outside them are outliers.

    Each bound is a fraction, or a SQL expression over the group keys if it varies by group.
    """

    lower: float | str = 0.1
    upper: float | str = 0.9


@dataclass(frozen=True)
class Assumptions:
    """Configurable assumptions for the profit analysis.

    Attributes:
        bedrooms: bedroom count to filter on; None disables the filter.
        lower_quantile, upper_quantile: bounds of every price and availability band.
        guest_ratios: relative numbers of guests who book daily, weekly and monthly.
        occupancy_rate: fraction of available days that get booked.
        nightly_prices: convert weekly and monthly prices to per-night rates before blending.
            By default they are blended as listed, which overstates prices for listings that offer them.
        city: city to use home values from (exact match).
        window_start: growth is averaged over the months after this one (yyyy-MM).
        as_of: month that home values are projected to (yyyy-MM).
    """

    bedrooms: float | None = 2
    lower_quantile: float = 0.1
    upper_quantile: float = 0.9
    guest_ratios: tuple[float, float, float] = (3, 1, 1)
    occupancy_rate: float = 0.75
    nightly_prices: bool = False
    city: str = "New York"
    window_start: str = "2012-06"
    as_of: str = "2019-10"

    def __post_init__(self) -> None:
        if not 0 <= self.lower_quantile <= self.upper_quantile <= 1:
            raise ValueError(
                f"quantile limits must rise from 0 to 1, got {tuple(self.band)}"
            )
        if len(self.guest_ratios) != 3 or not all(
            0 <= ratio < math.inf for ratio in self.guest_ratios
        ):
            raise ValueError(
                f"guest ratios must be three finite numbers of 0 or more, got {self.guest_ratios}"
            )
        if self.guest_ratios.count(0) > 1:
            raise ValueError(
                f"at most one guest ratio may be zero, got {self.guest_ratios}"
            )
        if not 0 < self.occupancy_rate <= 1:
            raise ValueError(
                f"the occupancy rate must be above 0 and at most 1, got {self.occupancy_rate}"
            )
        for month in (self.window_start, self.as_of):
            if not re.fullmatch(MONTH_PATTERN, month):
                raise ValueError(f"months are written yyyy-MM, got {month!r}")

    @property
    def band(self) -> Band:
        return Band(self.lower_quantile, self.upper_quantile)


DEFAULTS = Assumptions()
