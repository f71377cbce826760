"""Check each job against hand-computed results on small synthetic inputs with a tie, null or boundary value."""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime
from typing import NamedTuple

import pytest

from rentyield.assumptions import DEFAULTS
from rentyield.cli import get_jobs
from rentyield.sources.store import read_published
from tests.support import (
    MONTH_COLUMNS,
    as_records,
    assert_same_rows,
    listing,
    make_scrape,
    write_tables,
)

UNTRIMMED = {"assumptions": replace(DEFAULTS, lower_quantile=0, upper_quantile=1)}
NO_AVAILABILITY = dict.fromkeys(
    ["availability_30", "availability_60", "availability_90", "availability_365"], 0
)
at = datetime.fromisoformat


class Case(NamedTuple):
    tables: dict
    expected: list[tuple]
    options: dict = {}
    where: str = "true"
    # Published table to verify, as (table name, columns to select, expected rows).
    stored: tuple[str, list[str], list[tuple]] | None = None
    shown: str = "*"


def _make_listing(
    listing_id, zipcode="10001", area=800, price="$100", borough="A", **overrides
):
    location = {"zipcode": zipcode, "neighbourhood_group_cleansed": borough}
    return listing(listing_id, square_feet=area, price=price, **location, **overrides)


def _make_constant_series(zip_code, value, city="New York", **overrides):
    return (
        {"region_id": -zip_code, "region_name": zip_code, "city": city}
        | dict.fromkeys(MONTH_COLUMNS, value)
        | overrides
    )


def _make_block(block_id, *last_values, city="X"):
    monthly_values = zip(MONTH_COLUMNS[::-1], last_values[::-1], strict=False)
    return {
        "block_id": block_id,
        "region_name": 10001,
        "city": city,
        **dict(monthly_values),
    }


def _make_revisions(*rows):
    return as_records(
        "value_revisions",
        [(revision_id, *row[:3], at(row[3])) for revision_id, row in enumerate(rows)],
    )


VALUES = [
    _make_constant_series(10001, 400_000),
    _make_constant_series(10002, 100_000),
    _make_constant_series(10004, 1, "Elsewhere"),
    _make_constant_series(10005, 1, m2017_06=None),
    _make_constant_series(10009, 1),
]
# Annual revenue is 150 times the nightly price. In borough A a square foot rents for $0.20 and costs $400, so listings
# 1 to 6 cost 400, 200, 200, 200, 400 and 200 thousand and return 3.75, 7.5, 15, 7.5, 7.5 and 7.5%. Listing 7's cost is null.
MARKET_TABLES = {
    "listings": [
        _make_listing(
            1,
            "10001",
            1000,
            neighbourhood_cleansed="Docks",
            host_id=7,
            minimum_nights=30,
            latitude=0,
            longitude=0,
        ),
        _make_listing(
            2,
            "10001",
            500,
            neighbourhood_cleansed="Docks",
            host_id=8,
            minimum_nights=29,
        ),
        _make_listing(3, "10002", 500, "$200", host_id=7),
        _make_listing(4, "10002", None),
        _make_listing(5, "10003", 1000, "$200"),
        _make_listing(6, "QA 1", 500, host_id=8),
        _make_listing(7, "10001", 0, borough="B", host_id=9),
        _make_listing(8, "10004", borough="C"),
        _make_listing(9, None, host_id=7),
        _make_listing(10, "10001", 400, "$50", bedrooms=1, availability_365=100),
        _make_listing(11, "10005", 700, "ask"),
        _make_listing(12, "10001", None, "$0"),
        _make_listing(13, "10001", 500, **NO_AVAILABILITY),
    ],
    "home_values": VALUES,
}
# These listings cost 400, 100 and 400 thousand. The second has only a weekly price.
WEEKLY_PRICE_TABLES = {
    "listings": [
        _make_listing(1, "10001", 1000, weekly_price="$400"),
        _make_listing(2, "10002", 250, None, weekly_price="$400"),
        _make_listing(3, "QA 1", 1000, "$10"),
    ],
    "home_values": VALUES,
    "scenarios": as_records(
        "scenarios",
        [
            (1, 3, 1, 1, 0.75),
            (2, 1, 0, 1, 1),
            (3, 1, 0, 0, 0.5),
            (4, None, 1, 1, 0.5),
            (5, 1, 1, 1, 75),
        ],
    ),
    "running_costs": as_records(
        "running_costs",
        [
            (1, "A", 1, 0, 1),
            (2, "A", 0.01, 70, 0.1),
            (3, "A", 1.2, 9, 0),
            (4, "A", 0, math.nan, 0),
            (5, None, 0, 0, 0),
        ],
    ),
}
# Block 1 starts in 2016-12; blocks 2 and 3 start in 2017-05.
BLOCK_TABLES = {
    "block_values": [
        _make_block(1, 100, 100, 50, math.nan, 0, 50, 100),
        _make_block(2, 200, 200),
        _make_block(3, None, 7),
    ]
}
SCRAPE_TABLES = {
    "listing_scrapes": [
        *[make_scrape(1, 1, "2019-01-31", availability_30=15)] * 2,
        make_scrape(
            2, 1, "2019-03-05", price="100", zipcode="10002", availability_30=30
        ),
        make_scrape(3, 1, "2019-03-10", price="$999"),
        make_scrape(4, 1, "2019-03-10", price=None, delisted=True),
        make_scrape(5, 2, "2019-02-01", price=None, delisted=True),
        make_scrape(6, 2, "2019-02-27 23:00", price="$300", availability_30=0),
        make_scrape(7, 2, "2019-04-06 01:00", price="ask"),
    ],
    "listings": [
        _make_listing(1),
        _make_listing(2, None, price="$300"),
        _make_listing(3, price="$0"),
    ],
}

# Listing 1 is updated, 2 changes zip code, 3 is delisted, 4 has only a stale scrape, and 5 is inserted.
UPDATE_TABLES = {
    "listings": [_make_listing(listing_id) for listing_id in range(1, 5)],
    "home_values": [_make_constant_series(10001, 300_000)],
    "listing_scrapes": [
        make_scrape(1, 1, "2019-07-08", price="$150", availability_365=100),
        make_scrape(2, 2, "2019-08-01", zipcode="10002"),
        make_scrape(3, 3, "2019-08-01", delisted=True),
        make_scrape(4, 4, "2019-07-07", price="$900"),
        make_scrape(5, 5, "2019-07-01", zipcode="10002"),
    ],
}
# Day 1 has a duplicate and a delisting. On day 2, one scrape arrives exactly a day late and another a second later.
STREAMING_TABLES = {
    "listing_scrapes": [
        *[make_scrape(1, 1, "2019-01-07")] * 2,
        make_scrape(2, 2, "2019-01-07 23:59:59", price="$200", square_feet=0),
        make_scrape(3, 3, "2019-01-07", delisted=True, zipcode=None),
        make_scrape(4, 4, "2019-01-08", price="$600"),
        make_scrape(5, 5, "2019-01-07", received_at=at("2019-01-08"), zipcode="none"),
        make_scrape(
            6, 6, "2019-01-07", received_at=at("2019-01-08 00:00:01"), price="$0"
        ),
    ]
}

CASES = {
    "area_imputation_backtest": Case(
        {
            "listings": [
                _make_listing(1, area=400),
                _make_listing(2, area=1000, price="$200"),
                _make_listing(3, area=0),
                _make_listing(4, borough="B"),
            ]
        },
        [("A", 2, (1.25 + 0.8) / 2, 150, 25_000**0.5)],
        UNTRIMMED,
    ),
    "availability_scaling_backtest": Case(
        {
            "listings": [
                _make_listing(
                    1,
                    borough=None,
                    **NO_AVAILABILITY
                    | {"availability_30": 30, "availability_365": 362},
                ),
                _make_listing(
                    2,
                    borough=None,
                    **NO_AVAILABILITY | {"availability_30": 6, "availability_365": 77},
                ),
                _make_listing(
                    3, borough=None, **NO_AVAILABILITY | {"availability_30": 6}
                ),
            ]
        },
        [(None, 30, 2, -0.5, 3.5, 12.5**0.5)],
        UNTRIMMED,
    ),
    "projection_backtest": Case(
        {
            "block_values": [_make_block(1, 100, 200, city=None), _make_block(2, 7)],
            "value_revisions": _make_revisions(
                (1, "2017-07", 1, "2017-08-01"),
                (1, "2017-07", 500, "2017-08-01"),
                (1, "2017-08", 0, "2017-09-01"),
                (1, "2019-11", 9, "2019-12-01"),
                (2, "2017-07", 9, "2017-08-01"),
            ),
        },
        [(None, 1, 1, -0.2, 0.2, 0.6)],
    ),
    "unpivot_block_values": Case(
        BLOCK_TABLES,
        [
            (1, "2017-02", 10001, "X", 50),
            (1, "2017-03", 10001, "X", None),
            (1, "2017-04", 10001, "X", 0),
        ],
        where="block_id = 1 AND value_month BETWEEN '2017-02' AND '2017-04'",
    ),
    "monthly_value_change": Case(
        {"block_values": [_make_block(1, 80, 40, *[None] * 10, 0, 50)]},
        [
            (1, "2017-04", 40, True, 0, None),
            (1, "2017-05", 0, False, -1, -1),
            (1, "2017-06", 50, False, None, 0.25),
        ],
        where="value_month >= '2017-04'",
    ),
    "city_value_index": Case(
        BLOCK_TABLES,
        [("X", "2017-04", 0, None, 0, None, 50), ("X", "2017-05", 2, 125, 0, None, 50)]
        + [("X", "2017-06", 3, 100, 2, 1.5, 75)],
        where="value_month >= '2017-04'",
    ),
    "value_drawdowns": Case(
        BLOCK_TABLES,
        [
            (1, 0.5, "2016-12", "2017-02", "2017-06"),
            (2, 0, None, None, None),
            (3, 0, None, None, None),
        ],
    ),
    "value_trend_fit": Case(
        {
            "block_values": [
                _make_block(1, 1, 0, 4, 8),
                _make_block(2, 200, 200),
                _make_block(3, 7) | {"m2012_06": 5},
            ]
        },
        [(1, 3, 2, 2**31, 1), (2, 2, 1, 200, None), (3, 1, None, None, None)],
    ),
    "project_home_values": Case(
        {
            "home_values": [
                *VALUES[1:4],
                _make_constant_series(10002, 5) | {"region_id": 1},
            ]
        },
        [
            (-10002, 10002, 100_000, 0, 100_000),
            (-10005, 10005, None, 0, None),
            (1, 10002, 5, 0, 5),
        ],
    ),
    "price_band_bounds": Case(
        {
            "listings": [
                _make_listing(1, weekly_price="5"),
                _make_listing(2, price="200"),
                _make_listing(3, price="0"),
                _make_listing(4, borough=None),
            ]
        },
        [("A", 2, "day", 2, 110, 190, 0), ("A", 2, "week", 1, 5, 5, 1)],
    ),
    "availability_band_bounds": Case(
        {
            "listings": [
                _make_listing(days, **NO_AVAILABILITY | {"availability_30": days})
                for days in range(12)
            ]
        },
        [(30, 11, 2, 10, 9)],
    ),
    "flag_availability_band": Case(
        {
            "listings": [
                _make_listing(days, availability_30=days, availability_60=None)
                for days in range(12)
            ]
        },
        [(days, days in range(2, 11), False, True, True) for days in range(12)],
    ),
    "flag_price_outliers": Case(
        {
            "listings": [
                _make_listing(1, price="$50", weekly_price="0"),
                _make_listing(2, monthly_price="9"),
                _make_listing(3, price="$150"),
            ]
        },
        [
            (1, 10001, 2, "low", "zero", "missing", 0),
            (2, 10001, 2, "valid", "missing", "valid", 5),
            (3, 10001, 2, "high", "missing", "missing", 0),
        ],
    ),
    "cost_per_sqft": Case(
        MARKET_TABLES,
        [
            ("A", 10001, 2, 1600 / 3, 400, 4 / 3),
            ("A", 10002, 2, 200, 400, 0.5),
            ("B", 10001, 1, None, None, None),
        ],
        UNTRIMMED,
    ),
    "listing_attrition": Case(
        MARKET_TABLES,
        [("A", "ranked", 5, 5 / 11), ("B", "ranked", 1, 1), ("C", "no_cost_rate", 1, 1)]
        + [
            ("A", outcome, 1, 1 / 11)
            for outcome in ("bad_zip", "no_zipcode", "other_bedrooms", "no_valid_price")
        ]
        + [
            ("A", outcome, 1, 1 / 11) for outcome in ("no_area", "availability_trimmed")
        ],
        UNTRIMMED,
    ),
    "zipcode_value_coverage": Case(
        MARKET_TABLES,
        [
            (10001, 6, 5, 2, "valued"),
            (10002, 2, 2, 1, "valued"),
            (10003, 1, 1, 1, "no_series"),
        ]
        + [
            (10004, 1, 1, 1, "other_city"),
            (10005, 1, 1, 1, "no_projection"),
            (10009, 0, 0, 0, "no_listings"),
        ],
    ),
    "listing_price_history": Case(
        SCRAPE_TABLES,
        [
            (1, at("2019-01-31"), at("2019-03-10"), False, 100, 2),
            (1, at("2019-03-10"), None, True, None, 1),
        ],
        where="listing_id = 1",
    ),
    "monthly_listing_turnover": Case(
        SCRAPE_TABLES,
        [
            ("2019-01", 10001, 1, 1, 0),
            ("2019-02", 10001, 2, 1, 0),
            ("2019-03", 10001, 1, 0, 1),
        ]
        + [("2019-04", 10001, 1, 0, 0)],
    ),
    "rent_to_value_asof": Case(
        {
            "block_values": [_make_block(1), _make_block(2)],
            "value_revisions": _make_revisions(
                (1, "2018-12", 1e18, "2019-01-02"),
                (1, "2018-12", 1e30, "2019-01-03"),
                (1, "2018-12", math.inf, "2019-01-04"),
                (1, "2018-12", 500_001, "2019-01-05"),
                (1, "2018-11", 7, "2019-01-06"),
                (2, "2018-11", 0.5, "2019-01-06"),
            ),
            "listing_scrapes": [
                make_scrape(day, 1, f"2019-01-0{day}") for day in range(1, 7)
            ],
        },
        [
            (1, 10001, 100, 0, None, None),
            (2, 10001, 100, 1, 1e18, 1e16),
            (3, 10001, 100, 1, 1e30, 1e28),
        ]
        + [(4, 10001, 100, 1, math.inf, math.inf), (5, 10001, 100, 1, 500_001, 5000.01)]
        + [(6, 10001, 100, 2, 250_000.75, 2500.0075)],
    ),
    "price_drift": Case(
        SCRAPE_TABLES,
        [
            ("A", "2019-01", 2, 1, 0.5, 0.5),
            ("A", "2019-02", 2, 1, 1.5, 0.5),
            ("A", "2019-03", 2, 2, 2.7475, 0.5),
        ],
    ),
    "zipcode_scorecard": Case(
        MARKET_TABLES,
        [
            (10001, 3, 2, 400_000, 15_000, 300_000, 20, 5.625, 4.6875, 6.5625),
            (10002, 2, 1, 100_000, 22_500, 200_000, 10, 11.25, 9.375, 13.125),
            (10003, 1, 1, None, 30_000, 400_000, 40 / 3, 7.5, 7.5, 7.5),
        ],
        UNTRIMMED,
    ),
    "top_listings_per_zipcode": Case(
        MARKET_TABLES,
        [(10001, 1, 2, 7.5, 2e5, 15e3, 5.625), (10001, 2, 1, 3.75, 4e5, 15e3, 5.625)]
        + [(10002, 1, 3, 15, 2e5, 30e3, 11.25), (10002, 2, 4, 7.5, 2e5, 15e3, 11.25)]
        + [(10003, 1, 5, 7.5, 4e5, 3e4, 7.5)],
        UNTRIMMED,
    ),
    "market_rollup": Case(
        MARKET_TABLES,
        [
            ("city", None, None, None, 7, 120e3, 16e5, 7.5, 7.5),
            ("borough", "A", None, None, 6, 120e3, 16e5, 7.5, 7.5),
            ("borough", "B", None, None, 1, None, None, None, None),
            ("district", "A", "Docks", None, 2, 30e3, 6e5, 5, 5.625),
            ("district", "A", None, None, 4, 90e3, 10e5, 9, 7.5),
            ("district", "B", None, None, 1, None, None, None, None),
            ("zip", "A", None, None, 1, 15e3, 2e5, 7.5, 7.5),
        ],
        UNTRIMMED,
        where="zip IS NULL",
    ),
    "listing_frontier": Case(
        MARKET_TABLES, [(3, "A", 10002, 200_000, 30_000)], UNTRIMMED
    ),
    "capital_return_curve": Case(
        MARKET_TABLES,
        [
            (3, 1, 2e5, 30e3, 15),
            (2, 2, 4e5, 45e3, 11.25),
            (4, 3, 6e5, 60e3, 10),
            (5, 4, 10e5, 90e3, 9),
        ]
        + [(6, 5, 12e5, 105e3, 8.75), (1, 6, 16e5, 120e3, 7.5)],
        UNTRIMMED,
    ),
    "map_grid": Case(
        {
            "listings": [
                _make_listing(1, None, 0, "$30", latitude=0.25, longitude=-0.001),
                _make_listing(2, "10001", 600, "-$5", latitude=0.258, longitude=-0.003),
                _make_listing(
                    3, "10001", None, "ask", None, latitude=0.25, longitude=-0.001
                ),
                _make_listing(4, latitude=90, longitude=0),
                _make_listing(5, latitude=0, longitude=0),
                _make_listing(6, latitude=90.1),
            ]
        },
        [
            (25, -1, "A", 2, 0.254, -0.002, 30, 600),
            (25, -1, None, 1, 0.25, -0.001, None, None),
        ]
        + [(9000, 0, "A", 1, 90, 0, 100, 800)],
    ),
    "roi_map_tiles": Case(
        MARKET_TABLES, [(10, 301, 385, 6, 7.5, 20_000)], UNTRIMMED, where="zoom = 10"
    ),
    "long_stay_discounts": Case(
        {
            "listings": [
                _make_listing(1, weekly_price="$350"),
                _make_listing(2, weekly_price="$1,050"),
                _make_listing(3, weekly_price="$0"),
            ]
        },
        [
            ("A", None, "week", 3, 2, 0.75, 1, 1.25),
            ("A", None, "month", 3, 0, None, None, None),
        ],
    ),
    "numeric_histograms": Case(
        {
            "listings": [
                _make_listing(n, "1", None, price, None, **NO_AVAILABILITY)
                for n, price in enumerate(["-1", "0", "25", "49.9"])
            ]
        },
        [(None, "price", -25, 1, 1 / 3, 1 / 3), (None, "price", 25, 2, 2 / 3, 1)],
    ),
    "scenario_rankings": Case(
        WEEKLY_PRICE_TABLES,
        [(1, 10002, 1, 60_000, 10 / 6, 60), (1, 10001, 2, 26_250, 400 / 26.25, 6.5625)]
        + [(2, 10002, 1, 80_000, 1.25, 80), (2, 10001, 2, 20_000, 20, 5)],
        UNTRIMMED,
        stored=(
            "unusable_scenarios",
            ["scenario_id", "problem"],
            [(3, "several_zero_ratios"), (4, "bad_ratio"), (5, "bad_occupancy_rate")],
        ),
    ),
    "band_sensitivity": Case(
        {
            "listings": [
                _make_listing(n, f"1000{1 + n // 4}", price=f"{n}00")
                for n in range(1, 6)
            ],
            "home_values": VALUES,
        },
        [
            (0, 10002, 1, 2, 4.2),
            (0, 10001, 2, 3, 28 / 3),
            (25, 10002, 1, 1, 5),
            (25, 10001, 2, 2, 25 / 3),
        ],
        where="trim_percent IN (0, 25)",
    ),
    "revenue_by_bedrooms": Case(
        MARKET_TABLES,
        [
            (2, 10001, 3, 15_000, 500, 200),
            (2, 10002, 2, 22_500, 500, 200),
            (2, 10003, 1, 30_000, 1000, 200),
        ]
        + [(2, 10004, 1, 15_000, 800, 200), (1, 10001, 1, 3750, 400, 100)],
        UNTRIMMED,
    ),
    "net_investment_metrics": Case(
        WEEKLY_PRICE_TABLES,
        [
            (
                1,
                "A",
                10001,
                26_250,
                4e5,
                60,
                2625,
                4200,
                4000,
                15_425,
                3.85625,
                4e5 / 15_425,
            ),
            (
                2,
                "A",
                10002,
                60_000,
                1e5,
                150 / 7,
                6000,
                1500,
                1000,
                51_500,
                51.5,
                1e5 / 51_500,
            ),
            (3, "A", None, 1500, 4e5, 150, 150, 10_500, 4000, -13_150, -3.2875, None),
        ],
        UNTRIMMED,
        stored=(
            "unusable_running_costs",
            ["cost_id", "problem"],
            [(3, "bad_property_tax_rate"), (4, "bad_cleaning_cost"), (5, "no_borough")],
        ),
    ),
    "host_portfolio_returns": Case(
        MARKET_TABLES,
        [
            ("host", 7, None, 2, 45e3, 6e5, 7.5, 2, 1),
            ("host", 8, None, 2, 30e3, 4e5, 7.5, 0, 0),
        ]
        + [
            ("host", 9, None, 1, None, None, None, 0, 0),
            ("zip", None, 10001, 3, 30e3, 6e5, 5, 1, 1 / 3),
        ]
        + [
            ("zip", None, 10002, 2, 45e3, 4e5, 11.25, 1, 0.5),
            ("zip", None, 10003, 1, 30e3, 4e5, 7.5, 0, 0),
        ],
        UNTRIMMED | {"manager_listings": 3},
    ),
    "letting_cap_impact": Case(
        MARKET_TABLES,
        [
            (10001, 3, 2, 45e3, 33e3, 20, 220 / 9, 3, 3),
            (10002, 2, 2, 45e3, 27e3, 10, 50 / 3, 1, 1),
        ]
        + [(10003, 1, 1, 30e3, 18e3, 40 / 3, 200 / 9, 2, 2)],
        UNTRIMMED,
    ),
    "double_posted_homes": Case(
        {
            "listings": [
                _make_listing(1, area=None, host_id=7),
                _make_listing(
                    2, None, 0, "100", host_id=7, last_scraped=at("2019-08-01")
                ),
                _make_listing(3, area=math.nan, last_scraped=at("2019-08-01")),
                _make_listing(4, area=None, bedrooms=None),
                _make_listing(5, price="$0"),
                _make_listing(6, price="$0"),
            ]
        },
        [(1, 1, 3, 1, False), (2, 1, 3, 1, True), (3, 1, 3, 1, False)],
        stored=(
            "single_listings",
            ["id", "price"],
            [(2, "100"), (4, "$100"), (5, "$0"), (6, "$0")],
        ),
    ),
    "monthly_booked_revenue": Case(
        SCRAPE_TABLES,
        [
            (10001, "2019-01", 1, 1, 0.5, 50, 0.5, 100),
            (10001, "2019-02", 2, 30, 16, 2000, 16 / 30, 125),
        ]
        + [
            (10001, "2019-03", 2, 29, 28.5, 8450, 28.5 / 29, 8450 / 28.5),
            (10002, "2019-03", 1, 5, 0, 0, 0, None),
        ],
    ),
    "mortgage_cash_flow": Case(
        {
            "listings": [_make_listing(1), _make_listing(2, borough="B")],
            "home_values": [_make_constant_series(10001, 100_000)],
            "running_costs": as_records("running_costs", [(1, "A", 0.05, 0, 0)]),
        },
        [
            (1, 1, 10001, 80_000, 20_000, 0, 40_000, -30_000, -150, 50),
            (1, 2, 10001, 40_000, 60_000, 0, 40_000, -30_000, -150, 50 / 3),
            (2, 1, 10001, 80_000, 20_000, 0, 40_000, None, None, None),
            (2, 2, 10001, 40_000, 60_000, 0, 40_000, None, None, None),
        ],
        {"down_share": 0.2, "interest_rate": 0, "term_years": 2},
    ),
    "booked_revenue_backtest": Case(
        {
            "listings": [_make_listing(1), _make_listing(2), _make_listing(3)],
            "listing_scrapes": [
                make_scrape(1, 1, "2019-01-01", availability_30=0),
                make_scrape(2, 1, "2019-01-11", availability_30=30),
                *[make_scrape(3, 2, "2019-01-01", availability_30=30)] * 2,
                make_scrape(4, 3, "2019-01-01", **NO_AVAILABILITY),
            ],
        },
        [
            (
                "A",
                1,
                2,
                70,
                1,
                15_000 / 9125,
                10_437.5,
                10_437.5,
                math.hypot(5875, 15_000) / 2**0.5,
            )
        ],
        stored=("compared_revenue", ["id", "implied_revenue"], [(1, 9125), (2, 0)]),
    ),
    "explain_revenue_change": Case(
        UPDATE_TABLES,
        [
            (10001, 2, 0, 2, 60_000, 0, 30_000, 7500, -11_250, 26_250),
            (10002, 0, 2, 0, 0, 30_000, 0, 0, 0, 30_000),
        ],
        UNTRIMMED,
    ),
    "upsert_listings": Case(
        UPDATE_TABLES,
        [(1, 1, "$150"), (2, 2, "$100.00"), (4, None, "$100"), (5, 5, "$100.00")],
        shown="id scrape_id price",
    ),
    "stream_zipcode_ranking": Case(
        UPDATE_TABLES,
        [(10002, 1, 2, 20), (10001, 2, 2, 70 / 3)],
        UNTRIMMED | {"batches": 1},
    ),
    "stream_score_listings": Case(
        UPDATE_TABLES,
        [(1, 1, 0, 800, 365 / 3, None), (2, 2, 1, 800, 200, 5)],
        UNTRIMMED | {"batches": 1},
        where="scrape_id < 3",
        shown="scrape_id listing_id price_mask square_feet annual_days annual_roi",
    ),
    "stream_feed_quality": Case(
        STREAMING_TABLES,
        [
            (date(2019, 1, 7), 4, 3, 0, 1, 0, 0, 1),
            (date(2019, 1, 8), 3, 3, 1, 0, 1, 1, 0),
        ],
        {"batches": 2},
    ),
    "stream_rolling_prices": Case(
        STREAMING_TABLES,
        [
            (date(2019, 1, 1), 10001, 2, 150, 100, 200),
            *((date(2019, 1, day), 10001, 3, 300, 100, 600) for day in range(2, 8)),
            (date(2019, 1, 8), 10001, 1, 600, 600, 600),
        ],
        {"batches": 2},
    ),
    "validate_listings": Case(
        {
            "listings": [
                listing(
                    1,
                    availability_30=None,
                    availability_60=30,
                    availability_365=365,
                    weekly_price="$0",
                ),
                _make_listing(2, zipcode=None, borough=None, price="$0.00"),
                _make_listing(
                    3, zipcode="QA 10001", monthly_price="-$40", latitude=0, longitude=0
                ),
                listing(4, availability_30=31, availability_60=None),
            ]
        },
        [
            *(
                (2, problem)
                for problem in ("missing_zip", "missing_borough", "no_price")
            ),
            *((3, problem) for problem in ("bad_zip", "bad_price", "bad_coordinates")),
            *((4, problem) for problem in ("availability_range", "availability_order")),
        ],
    ),
    "merge_value_revisions": Case(
        {
            "block_values": [_make_block(1, 10, 20, 30)],
            "value_revisions": _make_revisions(
                (1, "2017-05", None, "2018-01-01"),
                (1, "2017-06", 31, "2019-01-01"),
                (1, "2017-06", 32, "2019-01-01"),
                (1, "2017-06", 33, "2018-01-01"),
                (2, "2017-13", 40, "2018-01-01"),
            ),
        },
        [(1, "2017-04", 10, None), (1, "2017-06", 32, 2)],
    ),
    "listing_survival": Case(
        {
            "listing_scrapes": [
                *SCRAPE_TABLES["listing_scrapes"],
                make_scrape(8, 3, "2019-01-01"),
            ]
        },
        [("A", 0, 3, 0, 1, 1), ("A", 38, 2, 1, 1, 0.5)],
    ),
    "profile_analysis_stages": Case(
        MARKET_TABLES,
        [
            ("clean_listings", "borough", 12, 0, 0, *[None] * 7, 3, "A", 10 / 12),
            ("prepare_listings", "borough", 10, 0, 0, *[None] * 7, 3, "A", 8 / 10),
            ("estimate_revenue", "borough", 8, 0, 0, *[None] * 7, 3, "A", 6 / 8),
            ("investment_metrics", "borough", 7, 0, 0, *[None] * 7, 2, "A", 6 / 7),
            ("investment_metrics", "annual_roi", 7, 1, 100 / 7)
            + (8.125, 13.59375**0.5, 3.75, 7.5, 7.5, 7.5, 15, None, None, None),
        ],
        UNTRIMMED,
        where="column_name IN ('borough', 'annual_roi')",
    ),
    "map_point_layers": Case(
        MARKET_TABLES,
        [
            ("supply", 7, 40.7, -73.9, "B", None, None, None, 15 / 2**0.5),
            ("supply", 11, 40.7, -73.9, "A", None, None, None, None),
            ("supply", 12, 40.7, -73.9, "A", None, None, None, 0),
            ("return", 7, 40.7, -73.9, None, None, 7.5, 15, 15 / 2**0.5),
        ],
        UNTRIMMED,
        where="id IN (1, 7, 11, 12)",
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request):
    """Run the selected tests' jobs concurrently, since no single job saturates the machine."""

    def run_job(name, tmp_dir):
        case = CASES[name]
        options = case.options | (
            {"output_dir": f"{tmp_dir}/out"} if case.stored else {}
        )
        return (
            get_jobs()[name](spark, write_tables(tmp_dir, **case.tables), **options),
            f"{tmp_dir}/out",
        )

    job_names = [
        test.callspec.params["job"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(spark, results, job):
    case, (result_df, output_dir) = CASES[job], results[job].result()
    assert_same_rows(
        result_df.where(case.where).select(case.shown.split()), case.expected
    )
    if case.stored:
        table_name, columns, expected_rows = case.stored
        assert_same_rows(
            read_published(spark, f"{output_dir}/{table_name}").select(*columns),
            expected_rows,
        )
