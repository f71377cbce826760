from rentyield.plans.regime_ranking import rank_zipcodes_by_latest_regime
from tests.support import MONTH_COLUMNS, assert_same_rows, listing, write_tables

# Yearly revenue of the default listing: $100 per night at 75% occupancy over 200 available days.
REVENUE = 15_000


def _make_two_regime_series(region_id, zip_code, earlier_growth, later_growth):
    """Build a home value series that ends at $300,000 and changes growth rate 24 months before the end."""
    month_lags = range(len(MONTH_COLUMNS) - 1, -1, -1)
    values = [
        3e5
        / (1 + later_growth) ** min(lag, 24)
        / (1 + earlier_growth) ** max(lag - 24, 0)
        for lag in month_lags
    ]
    values_by_month = dict(zip(MONTH_COLUMNS, values, strict=True))
    return {
        "region_id": region_id,
        "region_name": zip_code,
        "city": "New York",
        **values_by_month,
    }


def test_projected_cost_ignores_growth_from_earlier_regimes(spark, tmp_path):
    locations = [
        ("A", "10001"),
        ("B", "10002"),
        ("B", "10003"),
        ("B", "10004"),
        ("B", "10004"),
    ]
    listings = [
        listing(i, neighbourhood_group_cleansed=group, zipcode=zip_code)
        for i, (group, zip_code) in enumerate(locations)
    ]
    # The second series for 10003 is empty and has no regime, but still makes that zip ambiguous. 10004 has no series.
    ambiguous_series = [
        _make_two_regime_series(3, 10003, 0, 0.05),
        {"region_id": 4, "region_name": 10003, "city": "New York"},
    ]
    home_values = [
        _make_two_regime_series(1, 10001, 0.02, 0),
        _make_two_regime_series(2, 10002, 0, 0.01),
        *ambiguous_series,
    ]
    ranking_df = rank_zipcodes_by_latest_regime(
        spark, write_tables(tmp_path, listings=listings, home_values=home_values)
    )

    # The fixed window covers 36 months at the earlier growth rate and 24 at the later one.
    # Values are then projected 28 months ahead to the as-of month.
    flat_cost, rising_cost, fixed_cost_a, fixed_cost_b = (
        3e5 * (1 + growth) ** 28 for growth in (0, 0.01, 0.012, 0.004)
    )
    assert_same_rows(
        ranking_df,
        [
            (
                10001,
                1,
                1,
                flat_cost / REVENUE,
                4,
                fixed_cost_a / REVENUE,
                fixed_cost_a,
                "2015-06",
                0,
                flat_cost,
            ),
            (
                10002,
                1,
                2,
                rising_cost / REVENUE,
                1,
                fixed_cost_b / REVENUE,
                fixed_cost_b,
                "2015-06",
                0.01,
                rising_cost,
            ),
            (
                10003,
                1,
                3,
                rising_cost / REVENUE,
                2,
                fixed_cost_b / REVENUE,
                None,
                None,
                None,
                None,
            ),
            (
                10004,
                2,
                4,
                rising_cost / REVENUE,
                3,
                fixed_cost_b / REVENUE,
                None,
                None,
                None,
                None,
            ),
        ],
    )


def test_empty_input_returns_empty_ranking(spark, tmp_path):
    assert rank_zipcodes_by_latest_regime(
        spark, write_tables(tmp_path, listings=[], home_values=[])
    ).isEmpty()
