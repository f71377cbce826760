"""The profit analysis pipeline, from raw listings and home values to each listing's return.

The listings are cleaned once into a narrow table. Each downstream statistic (price bands, rent rates,
two availability bands, cost rates) takes one more scan of that table joined with the earlier
statistics, so the listings themselves are never shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions, Band
from rentyield.functions.expressions import quoted
from rentyield.operators.availability import annualize, flag_in_band
from rentyield.operators.bands import compute_band_bounds, flag_prices
from rentyield.operators.cleaning import CLEANED_COLUMNS, clean
from rentyield.operators.floor_area import impute_floor_area, rent_rates
from rentyield.operators.lookup import join_lookup, pin
from rentyield.operators.quantiles import QuantileMethod, exact_quantiles
from rentyield.operators.revenue import with_revenue
from rentyield.operators.series import city_series
from rentyield.operators.valuation import (
    cost_rates,
    deduplicate_projections,
    with_cost,
    with_returns,
)
from rentyield.schema import FEATURES, HORIZONS, PRICES
from rentyield.session import run_concurrently
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import materialize

# The stages that a custom step can follow, in execution order.
STAGES = (
    "cleaning",
    "price_flags",
    "floor_area",
    "availability",
    "revenue",
    "cost",
    "returns",
)


@dataclass(frozen=True)
class CustomStep:
    """A user-defined transformation, ``function(listings, **arguments)``, run ``after`` one of ``STAGES``.

    It receives the stage's output listings and may modify, add or drop rows and add columns. The input has every
    column of the listings table, unless ``reads`` lists the columns it needs in addition to the features.
    """

    after: str
    function: Callable[..., DataFrame]
    arguments: Mapping[str, object] = field(default_factory=dict)
    reads: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.after not in STAGES:
            raise ValueError(
                f"a step follows one of {', '.join(STAGES)}, got {self.after!r}"
            )


@dataclass(frozen=True)
class PreparationResult:
    """Listings with a ``price_mask``, before and after floor area imputation, and the statistics used."""

    flagged: DataFrame
    filled: DataFrame
    price_bands: DataFrame
    rent_rates: DataFrame

    @property
    def listings(self) -> DataFrame:
        """Listings with a non-null floor area after imputation, including those with an area of zero."""
        return self.filled.where("square_feet IS NOT NULL")


@dataclass(frozen=True)
class RevenueResult:
    """Listings with ``annual_days`` and ``est_yearly_revenue``, and the bands used to correct availability."""

    untrimmed: DataFrame
    availability_bands: DataFrame

    @property
    def listings(self) -> DataFrame:
        """Listings with availability within the band and at least one valid price."""
        return self.untrimmed.where("kept AND price_mask != 0")


@dataclass(frozen=True)
class ReturnsResult:
    """Listings with their cost, break-even time and return, and the borough rates used to estimate the cost."""

    listings: DataFrame
    cost_rates: DataFrame


@dataclass(frozen=True)
class Analysis:
    """The pipeline stages, configured with one set of assumptions.

    Attributes:
        by: grouping columns; statistics are computed separately for each group.
        band: overrides the assumed quantile limits when they vary by group.
        quantiles: ``exact_quantiles`` or ``approx_quantiles``.
        steps: custom steps, run in the given order after their respective stages.
    """

    assumptions: Assumptions = DEFAULTS
    by: Sequence[str] = ()
    band: Band | None = None
    quantiles: QuantileMethod = exact_quantiles
    steps: Sequence[CustomStep] = ()

    @property
    def _band(self) -> Band:
        return self.band or self.assumptions.band

    def _after(self, stage: str, listings: DataFrame) -> DataFrame:
        for step in self.steps:
            if step.after == stage:
                listings = listings.transform(step.function, **step.arguments)
        return listings

    def clean(self, listings: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
        """Materialize the typed features of in-scope listings, plus the ``keep`` columns and those read by steps.

        With no ``keep`` columns or custom steps, only aggregates are needed, so descriptive columns are dropped.
        """
        non_feature_columns = [
            name for name in listings.columns if name not in FEATURES
        ]
        step_columns = {
            name: quoted(name)
            for step in self.steps
            for name in (non_feature_columns if step.reads is None else step.reads)
        }
        passthrough_columns = [
            *keep,
            *(
                column
                for name, column in step_columns.items()
                if name not in [*keep, *CLEANED_COLUMNS]
            ),
        ]
        cleaned = self._after(
            "cleaning", clean(listings, passthrough_columns, self.assumptions.bedrooms)
        )
        return materialize(
            cleaned
            if keep or self.steps
            else cleaned.drop("zipcode", "latitude", "longitude")
        )

    def prepare(self, cleaned: DataFrame) -> PreparationResult:
        """Flag price outliers by borough and impute missing floor area from the valid prices."""
        bands = compute_band_bounds(
            cleaned, PRICES, [*self.by, "borough"], self._band, self.quantiles
        )
        flagged = self._after("price_flags", flag_prices(cleaned, bands, self.by))
        rates = pin(rent_rates(flagged, self.by))
        return PreparationResult(
            flagged, impute_floor_area(flagged, rates, self.by), bands, rates
        )

    def estimate_revenue(self, prepared: DataFrame) -> RevenueResult:
        """Correct availability and trim its outliers, then estimate revenue from the available days.

        Listings without a valid price still count towards both availability bands.
        """
        prepared = self._after("floor_area", prepared)
        bands = compute_band_bounds(
            prepared, HORIZONS, self.by, self._band, self.quantiles
        )
        flagged = flag_in_band(
            annualize(prepared, bands, self.by), self.by, self._band, self.quantiles
        )
        if any(step.after == "availability" for step in self.steps):
            in_band = self._after("availability", flagged.where("kept"))
            flagged = in_band.unionByName(
                flagged.where("NOT kept"), allowMissingColumns=True
            )
        return RevenueResult(self.with_revenue(flagged), bands)

    def with_revenue(self, listings: DataFrame) -> DataFrame:
        """Estimate revenue from ``annual_days`` using the assumed guest mix and occupancy rate."""
        assumptions = self.assumptions
        return with_revenue(
            listings,
            assumptions.guest_ratios,
            assumptions.occupancy_rate,
            assumptions.nightly_prices,
        )

    def project(self, home_values: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Project the home value of each of the city's zip codes to the as-of month."""
        assumptions = self.assumptions
        projections = city_series(home_values, assumptions.city, keep).project(
            assumptions.window_start, assumptions.as_of
        )
        return projections.select(
            *keep, "zip", "base_value", "mean_growth", "current_value"
        )

    def estimate_returns(self, valued_listings: DataFrame) -> ReturnsResult:
        """Estimate cost and return for listings that already have revenue and their zip's ``current_value``."""
        valued_listings = self._after("revenue", valued_listings)
        rates = pin(cost_rates(valued_listings, self.by))
        listings_with_cost = self._after(
            "cost", with_cost(valued_listings, rates, self.by)
        )
        return ReturnsResult(
            self._after("returns", with_returns(listings_with_cost)), rates
        )

    def revenue(self, cleaned: DataFrame) -> DataFrame:
        """Prepare cleaned listings and return those with a revenue estimate."""
        return self.estimate_revenue(self.prepare(cleaned).listings).listings

    def metrics(self, cleaned: DataFrame, home_values: DataFrame) -> DataFrame:
        """Compute per-listing cost and return from cleaned listings and raw home values."""
        revenue, zip_values = run_concurrently(
            cleaned.sparkSession,
            lambda: self.revenue(cleaned),
            lambda: pin(deduplicate_projections(self.project(home_values))),
        )
        return self.estimate_returns(join_lookup(revenue, zip_values, ["zip"])).listings


def with_home_values(listings: DataFrame, projections: DataFrame) -> DataFrame:
    """Left join the home value projections on ``zip``; their columns are null for unmatched listings."""
    return join_lookup(listings, deduplicate_projections(projections), ["zip"])


def listing_metrics(
    spark: SparkSession,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
    keep: Sequence[str] = ("id",),
    steps: Sequence[CustomStep] = (),
) -> DataFrame:
    """Run the full analysis on the ``listings`` and ``home_values`` tables, returning one row per retained listing."""
    analysis = Analysis(assumptions, steps=steps)
    cleaned = analysis.clean(read_table(spark, data_dir, "listings"), keep)
    return analysis.metrics(cleaned, read_table(spark, data_dir, "home_values"))
