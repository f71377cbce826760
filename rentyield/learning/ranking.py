"""The profit analysis with its three heuristics replaced by models."""

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.functions.expressions import column_map, text
from rentyield.functions.months import month_number
from rentyield.learning.attributes import AVAILABILITY, SQUARE_FEET
from rentyield.learning.forecast import fit_forecaster, forecast
from rentyield.operators.availability import DAYS_PER_YEAR, annualize, flag_in_band
from rentyield.operators.bands import compute_band_bounds, flag_prices
from rentyield.operators.ranking import rank_zipcodes
from rentyield.operators.series import MonthlySeries
from rentyield.plans.analysis import Analysis, with_home_values
from rentyield.plans.profit import RANKING_METRICS
from rentyield.schema import HORIZONS, PRICES
from rentyield.session import run_concurrently
from rentyield.sources.tables import read_table

PREDICTED_ATTRIBUTES = (SQUARE_FEET, AVAILABILITY)


def rank_zipcodes_with_models(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Rank all zip codes by break-even time using predicted floor areas, availability and home values.

    Predictions are used exactly where the heuristics would apply: for a missing area, for a yearly
    availability that would be extrapolated from a shorter horizon, and for the months since the last home
    value. The models are trained on homes of every size and on the series of every city.
    """
    analysis = Analysis(assumptions)
    band = assumptions.band
    listings, home_values = run_concurrently(
        spark,
        lambda: _with_predictions(read_table(spark, data_dir, "listings")),
        lambda: _forecast_home_values(
            read_table(spark, data_dir, "home_values"), assumptions
        ),
    )
    cleaned = analysis.clean(
        listings, keep=[attribute.prediction for attribute in PREDICTED_ATTRIBUTES]
    )
    flagged = flag_prices(
        cleaned, compute_band_bounds(cleaned, PRICES, ["borough"], band)
    )
    imputations = column_map(
        square_feet=f"if(square_feet > 0, square_feet, {SQUARE_FEET.prediction})",
        annual_days=f"if(source_days < {DAYS_PER_YEAR}, {AVAILABILITY.prediction}, annual_days)",
    )
    imputed = annualize(
        flagged, compute_band_bounds(cleaned, HORIZONS, band=band)
    ).withColumns(imputations)
    revenue = analysis.with_revenue(
        flag_in_band(imputed, band=band).where("kept AND price_mask != 0")
    )
    with_values = with_home_values(revenue, home_values)
    return rank_zipcodes(
        analysis.estimate_returns(with_values).listings, RANKING_METRICS
    )


def _with_predictions(listings: DataFrame) -> DataFrame:
    models = [
        attribute.fit(attribute.with_features(listings))
        for attribute in PREDICTED_ATTRIBUTES
    ]
    for attribute, model in zip(PREDICTED_ATTRIBUTES, models, strict=True):
        listings = attribute.predict(model, attribute.with_features(listings))
    return listings


def _forecast_home_values(
    home_values: DataFrame, assumptions: Assumptions
) -> DataFrame:
    series = MonthlySeries.from_wide(home_values, ["region_name", "city"])
    horizon = month_number(assumptions.as_of) - series.last_month
    if horizon < 1:
        raise ValueError(
            f"the as-of month must come after the last home value, {series.months[-1]}"
        )
    forecasts = forecast(
        fit_forecaster(series, horizon),
        series.where(f"city = {text(assumptions.city)}"),
        horizon,
    )
    return forecasts.where(f"horizon = {horizon}").selectExpr(
        "region_name AS zip", "forecast AS current_value"
    )
