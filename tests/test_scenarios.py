"""Test shuffle volume and edge case handling in scenario rankings. All listings are synthetic."""

import pytest

from rentyield.operators import lookup, quantiles
from rentyield.plans.sensitivity import scenario_rankings
from rentyield.plans.sensitivity_sql import SCENARIO_RANKINGS
from tests.support import (
    MONTH_COLUMNS,
    as_records,
    assert_same_rows,
    listing,
    query,
    shuffle_row_counts,
    write_tables,
)

SERIES = [
    {
        "region_id": 1,
        "region_name": 10001,
        "city": "New York",
        **dict.fromkeys(MONTH_COLUMNS, 3e5),
    }
]
SCENARIOS = as_records(
    "scenarios", [(number, 3, 1, 1, number / 10) for number in range(1, 9)]
)


@pytest.mark.parametrize("most_per_zip", [100_000, 10_000])
def test_listings_are_not_shuffled_once_per_scenario(
    spark, tmp_path, monkeypatch, most_per_zip
):
    listings = [
        listing(i, zipcode="10001" if i % 10 else "10002", price=f"{100 + i / 100:.2f}")
        for i in range(6000)
    ]
    data_dir = write_tables(
        tmp_path, listings=listings, home_values=SERIES, scenarios=SCENARIOS
    )
    shuffle_counts = []

    def record_shuffles_and_pin(df):
        df.collect()
        if df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan":
            shuffle_counts.extend(shuffle_row_counts(df))
        return lookup.pin(df)

    monkeypatch.setattr(lookup, "MAX_ROWS_PER_KEY", most_per_zip)
    monkeypatch.setattr(quantiles, "pin", record_shuffles_and_pin)
    assert_same_rows(
        scenario_rankings(spark, data_dir), query(data_dir, SCENARIO_RANKINGS)
    )
    assert 0 < max(shuffle_counts) <= len(listings)


@pytest.mark.parametrize("copies", [0, 2])
def test_rankings_handle_duplicate_incomplete_and_empty_input(spark, tmp_path, copies):
    listings = [
        listing(1),
        listing(1, square_feet=400),
        listing(2, zipcode="unknown"),
        listing(3, zipcode=None),
        listing(4, zipcode="10002", square_feet=None),
        listing(5, zipcode="10003", price=None),
    ]
    scenarios = [
        *SCENARIOS[:2],
        {**SCENARIOS[2], "scenario_id": 1},
        {**SCENARIOS[3], "week_ratio": None},
    ]
    data_dir = write_tables(
        tmp_path, listings=listings * copies, home_values=SERIES, scenarios=scenarios
    )
    expected = query(data_dir, SCENARIO_RANKINGS)
    assert len(expected) == (4 if copies else 0)
    assert_same_rows(scenario_rankings(spark, data_dir), expected)
