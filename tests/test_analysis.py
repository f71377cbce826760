"""Test each stage of the profit analysis against hand-calculated examples."""

import math
from dataclasses import replace

import pytest

from rentyield import Assumptions
from rentyield.operators.cleaning import clean
from rentyield.operators.ranking import rank_zipcodes
from rentyield.operators.revenue import with_revenue
from rentyield.operators.series import MonthlySeries
from rentyield.plans import profit
from rentyield.plans.analysis import Analysis, with_home_values
from rentyield.sources.store import read_published
from tests.support import (
    as_table,
    assert_same_rows,
    collect_as_map,
    listing,
    collect_records,
)

UNTRIMMED = Assumptions(lower_quantile=0, upper_quantile=1)
PRICED_SCHEMA = "id int, borough string, price double, weekly_price double, monthly_price double, square_feet double"


def test_clean_parses_prices_and_zip_codes(spark):
    raw_records = [
        listing(1, price="$1,250.00", zipcode="10025-3456"),
        listing(2, price="$0.00", zipcode="07030"),
        listing(3, price=None, zipcode="11211.0"),
        listing(4, price="$90.00", zipcode=None),
        listing(5, price="ask", zipcode="NY 10025"),
        listing(6, price=" -$40 ", zipcode=" 7030"),
        listing(7, price="$90\n", zipcode="7030\n"),
    ]
    cleaned_df = clean(spark.createDataFrame(as_table("listings", raw_records))).select(
        "id", "price", "zipcode", "zip"
    )
    assert_same_rows(
        cleaned_df,
        [
            (1, 1250, "10025", 10025),
            (2, 0, "07030", 7030),
            (3, None, "11211", 11211),
            (5, None, "NY 10", None),
            (6, -40, " 7030", 7030),
            (7, None, "7030\n", None),
        ],
    )


def test_clean_reports_missing_columns(spark):
    listings_df = spark.createDataFrame(as_table("listings", [listing(1)])).drop(
        "zipcode", "weekly_price"
    )
    with pytest.raises(ValueError, match="zipcode, weekly_price"):
        clean(listings_df)


def test_flags_price_outliers_per_borough(spark):
    prices = {
        "A": [0.0, 100.0, 200.0, 300.0, 400.0, 500.0, None],
        "B": [150.0],
        "C": [100.0, 200.0],
        None: [0.0, 999.0, None],
    }
    rows = [
        (0, borough, price, 0.0, 0.0, 1.0)
        for borough in prices
        for price in prices[borough]
    ]
    valid_df = (
        Analysis()
        .prepare(spark.createDataFrame(rows, PRICED_SCHEMA))
        .flagged.where("price_mask = 1")
    )
    expected = [
        ("A", 200),
        ("A", 300),
        ("A", 400),
        ("B", 150),
        (None, 999),
        (None, None),
    ]
    assert_same_rows(valid_df.select("borough", "price"), expected)


def test_later_price_tiers_use_imputed_areas(spark):
    rows = [
        (1, "A", 100.0, 600.0, None, 1000.0),
        (2, "A", 200.0, None, None, 500.0),
        (3, "A", 100.0, 900.0, None, None),
        (4, "A", None, 700.0, 2800.0, 0.0),
        (5, "A", None, None, 3200.0, None),
        (6, "A", 0.0, None, None, 0.0),
        (7, "A", 0.0, None, None, None),
        (8, "B", 150.0, None, None, 0.0),
        (9, "B", 150.0, None, None, None),
    ]
    prepared = Analysis(UNTRIMMED).prepare(spark.createDataFrame(rows, PRICED_SCHEMA))
    assert_same_rows(
        prepared.rent_rates.select("day_rate", "week_rate", "month_rate"),
        [(0.2, 1, 4), (None, None, None)],
    )
    assert_same_rows(
        prepared.listings.select("id", "price_mask", "square_feet"),
        [
            (1, 3, 1000),
            (2, 1, 500),
            (3, 3, 500),
            (4, 6, 700),
            (5, 4, 800),
            (6, 0, 0),
            (8, 1, 0),
        ],
    )


def _repair(spark, assumptions, rows):
    schema = "availability_30 int, availability_60 int, availability_90 int, availability_365 int"
    price_exprs = (
        "1 AS price_mask",
        "1D AS price",
        "1D AS weekly_price",
        "1D AS monthly_price",
    )
    revenue = Analysis(assumptions).estimate_revenue(
        spark.createDataFrame(rows, schema).selectExpr("*", *price_exprs)
    )
    return revenue.untrimmed.select("annual_days", "kept")


def test_availability_falls_back_to_longest_valid_horizon(spark):
    rows = [
        (10, 20, 30, 200),
        (5, 10, 45, 0),
        (3, 12, 0, None),
        (3, 0, 0, 0),
        (0, 0, 0, 0),
    ]
    assert_same_rows(
        _repair(spark, UNTRIMMED, rows),
        [(200, True), (182.5, True), (73, True), (36.5, True), (0, False)],
    )


def test_trims_repaired_availability_with_recomputed_quantiles(spark):
    rows = [
        (0, 0, 9, 10),
        (0, 0, 1, 100),
        (0, 0, 45, 200),
        (0, 0, 90, 300),
        (0, 0, 72, 360),
    ]
    expected = [(36.5, False), (100, True), (200, True), (300, False), (292, True)]
    assert_same_rows(_repair(spark, Assumptions(), rows), expected)


@pytest.mark.parametrize(
    ("ratios", "nightly", "expected"),
    [
        (
            (3, 1, 1),
            False,
            [None, 18000, 105000, 39750, 360000, 103500, 232500, 103800],
        ),
        ((6, 2, 2), True, [None, 18000, 15000, 17250, 12000, 16500, 13500, 16200]),
        (
            (0, 1, 1),
            False,
            [None, 18000, 105000, 105000, 360000, 360000, 232500, 232500],
        ),
    ],
)
def test_revenue_is_weighted_average_of_valid_price_tiers(
    spark, ratios, nightly, expected
):
    price_exprs = ("120D AS price", "700D AS weekly_price", "2400D AS monthly_price")
    masks_df = spark.range(8).selectExpr(
        "int(id) AS price_mask", "200D AS annual_days", *price_exprs
    )
    revenue_df = with_revenue(masks_df, ratios, 0.75, nightly)
    assert_same_rows(
        revenue_df.select("price_mask", "est_yearly_revenue"), enumerate(expected)
    )


def test_projection_treats_missing_months_as_zero_growth(spark):
    rows = [
        (1, 121.0, 50.0, 100.0, 110.0),
        (2, 120.0, 100.0, 100.0, math.nan),
        (3, 210.0, None, None, 200.0),
        (4, None, 100.0, 100.0, 110.0),
        (5, 300.0, None, None, None),
    ]
    wide_df = spark.createDataFrame(
        rows, ["zip", "2012-08", "2012-05", "2012-06", "2012-07"]
    )
    series = MonthlySeries.from_wide(wide_df, ["zip"])
    projected_df = series.project("2012-06", "2012-10").select("zip", "current_value")
    assert_same_rows(
        projected_df, [(1, 146.41), (2, 145.2), (3, 231.525), (4, None), (5, None)]
    )
    zero_horizon_values = collect_as_map(
        series.project("2012-06", "2012-08"), "zip", "current_value"
    )
    assert zero_horizon_values == {1: 121, 2: 120, 3: 210, 4: None, 5: None}


def test_cost_roi_and_ranking(spark):
    revenue_df = spark.createDataFrame(
        [
            (1, "A", 10001, 1000.0, 50000.0),
            (2, "A", 10001, 500.0, 40000.0),
            (3, "A", 10002, 1500.0, 60000.0),
            (4, "A", 10009, 800.0, 48000.0),
            (5, "A", 10011, 0.0, 20000.0),
            (6, "B", 10010, 900.0, 30000.0),
            (7, None, 10001, 700.0, 30000.0),
        ],
        ["id", "borough", "zip", "square_feet", "est_yearly_revenue"],
    )
    values_df = spark.createDataFrame(
        [(10001, 9e5), (10002, 12e5), (10010, 1e5), (10010, 2e5)],
        ["zip", "current_value"],
    )
    metrics_df = (
        Analysis().estimate_returns(with_home_values(revenue_df, values_df)).listings
    )
    assert_same_rows(
        metrics_df.select("id", "est_cost", "break_even_year", "annual_roi"),
        [
            (1, 1e6, 20, 5),
            (2, 5e5, 12.5, 8),
            (3, 15e5, 25, 4),
            (4, 8e5, 50 / 3, 6),
            (5, 0, 0, None),
        ],
    )
    assert collect_as_map(
        rank_zipcodes(metrics_df, ["annual_roi"], top=2), "place", "zip"
    ) == {1: 10002, 2: 10009}
    descending_ranking = collect_as_map(
        rank_zipcodes(metrics_df, ["annual_roi"], ascending=False), "place", "zip"
    )
    assert descending_ranking == {1: 10001, 2: 10009, 3: 10002, 4: 10011}


def test_revenue_from_stored_prepared_table_matches_full_run(spark, odd_dir, tmp_path):
    assumptions = Assumptions(
        bedrooms=1, lower_quantile=0.05, guest_ratios=(1, 2, 0), occupancy_rate=0.5
    )
    prepared_df = profit.prepare_listings(spark, odd_dir, str(tmp_path), assumptions)
    assert_same_rows(
        read_published(spark, f"{tmp_path}/prepared_listings"),
        collect_records(prepared_df),
    )
    resumed_df = profit.estimate_revenue(
        spark,
        "unused",
        None,
        assumptions,
        prepared_table=f"{tmp_path}/prepared_listings",
    )
    expected = collect_records(
        profit.estimate_revenue(spark, odd_dir, None, assumptions)
    )
    assert expected
    assert_same_rows(resumed_df, expected)


@pytest.mark.parametrize(
    "change",
    [
        {"guest_ratios": (1, 0, 0)},
        {"guest_ratios": (1, -1, 1)},
        {"guest_ratios": (1, math.nan, 1)},
        {"occupancy_rate": 75},
        {"lower_quantile": 0.95},
        {"as_of": "2019-13"},
    ],
)
def test_rejects_invalid_assumptions(change):
    with pytest.raises(ValueError):
        replace(Assumptions(), **change)


def test_rejects_unknown_ranking_metric(spark):
    with pytest.raises(ValueError, match="annual_roi"):
        profit.rank_zipcodes_by_roi(spark, "unused", metric="price")
