"""Input tables with frequent edge cases: nulls, NaN, zeros, ties, duplicates and hot keys holding a third of the rows.

All data, including the malformed text, is synthetic.
"""

import math
from datetime import datetime, timedelta
from random import Random

from tests.support import MONTH_COLUMNS, SNAPSHOT_TIME, as_records

FIRST_ID = 2**40
ZIPS = [*range(10001, 10015), 7030]
BOROUGHS = (
    ["North"] * 8 + ["Süd"] * 5 + ["East"] * 3 + ["north", "North ", "", None, None]
)
EDGE_CASE_ZIPCODES = [
    None,
    "",
    "10002-1234",
    "10003.0",
    "7030",
    " 10004",
    "QA 10005",
    "1000\n10006",
    "00000",
    "١٠٠٠١",
    "-1234",
]
EDGE_CASE_PRICES = [
    None,
    "",
    "$0.00",
    "-$40.00",
    " $95 ",
    "ask",
    "€90.00",
    "$1.2.3",
    "1e3",
    "$.50",
    "$90\n",
    "NaN",
    "$25,000.00",
]
EDGE_CASE_COORDINATES = [
    (None, None),
    (0, 0),
    (math.nan, 1),
    (407.1, -73.9),
    (40.7, None),
    (0, 0.001),
    (0.0005, -0.001),
]
EDGE_CASE_COORDINATES += [
    (10, 179.9995),
    (10, -179.9995),
    (10, 180),
    (89.9999, 10),
    (89.9999, -170),
    (90, 0),
]


def build_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate records for every table read by the SQL queries."""
    rng = Random(seed)
    cities = ["New York"] * 6 + ["new york", "Elsewhere", None]
    return {
        "listings": [_random_listing(rng, FIRST_ID + 3 * i) for i in range(900)],
        "listing_scrapes": _with_duplicates(
            rng, [_random_scrape(rng, FIRST_ID + i) for i in range(1500)]
        ),
        "home_values": [
            {
                "region_id": i,
                "region_name": zip_code,
                "city": rng.choice(cities),
                **_random_series(rng),
            }
            for i, zip_code in enumerate([*ZIPS[:-3], 7030, 10002, 20001, 20002])
        ],
        "block_values": [
            {
                "block_id": i,
                "region_name": rng.choice([*ZIPS[:6], None]),
                "city": rng.choice(cities),
            }
            | _random_series(rng)
            for i in range(40)
        ],
        "value_revisions": _with_duplicates(
            rng, [_random_revision(rng, i) for i in range(700)]
        ),
        "running_costs": as_records(
            "running_costs",
            [
                (1, "North", 0.02, 90, 0.03),
                (FIRST_ID, "North", 0, 0, 1),
                (3, "Süd", 0.01, 40, 0.1),
                (4, "Süd", 1.1, 40, 0.1),
                (5, "Süd", 0.01, math.inf, 0.1),
                (6, "East", 0.01, -1, 0.1),
                (7, "East", 0.01, 40, math.nan),
                (8, None, 0.01, 40, 0.1),
            ],
        ),
        "scenarios": [
            dict(
                zip(
                    (
                        "scenario_id",
                        "day_ratio",
                        "week_ratio",
                        "month_ratio",
                        "occupancy_rate",
                    ),
                    row,
                    strict=True,
                )
            )
            for row in [
                (1, 3, 1, 1, 0.75),
                (FIRST_ID, 0, 2, 5, 1),
                (3, 1, 0, 0, 0.5),
                (4, 1, None, 1, 0.5),
                (5, 1, math.nan, 1, 0.5),
                (6, 1, math.inf, 1, 0.5),
                (7, -1, 1, 1, 0.5),
                (8, 1, 1, 1, 75),
                (9, 1, 1, 1, math.nan),
            ]
        ],
    }


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: list, probability: float = 0.15
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_features(rng: Random) -> dict:
    nightly_price = 10 * rng.randint(5, 40)
    coordinates = (
        round(rng.uniform(40.70, 40.76), 3),
        round(rng.uniform(-74.0, -73.93), 3),
    )
    latitude, longitude = _maybe_edge_case(
        rng,
        _maybe_edge_case(rng, coordinates, [(40.73, -73.97)], 0.33),
        EDGE_CASE_COORDINATES,
    )
    row = {
        "neighbourhood_group_cleansed": rng.choice(BOROUGHS),
        "zipcode": _maybe_edge_case(
            rng,
            f"{_maybe_edge_case(rng, rng.choice(ZIPS), ZIPS[:1], 0.33):05d}",
            EDGE_CASE_ZIPCODES,
        ),
        "latitude": latitude,
        "longitude": longitude,
        "bedrooms": _maybe_edge_case(rng, 2, [None, math.nan, 0, 1, 1, 1, 2.5, 3], 0.3),
        "square_feet": _maybe_edge_case(
            rng, rng.randint(300, 1500), [None] * 16 + [0] * 4 + [math.nan, -20], 0.75
        ),
    }
    for column, nights, fill_rate in (
        ("price", 1, 1),
        ("weekly_price", 6, 0.5),
        ("monthly_price", 22, 0.4),
    ):
        price_text = f"${nightly_price * nights + rng.choice([0, 0, 5]):,.2f}"
        row[column] = (
            _maybe_edge_case(rng, price_text, EDGE_CASE_PRICES)
            if rng.random() < fill_rate
            else None
        )
    availability_rate = rng.random()
    for days in (30, 60, 90, 365):
        row[f"availability_{days}"] = _maybe_edge_case(
            rng, int(availability_rate * days), [None, 0, 0, -3, days + 9], 0.2
        )
    return row


def _random_listing(rng: Random, listing_id: int) -> dict:
    return _random_features(rng) | {
        "id": listing_id,
        "last_scraped": SNAPSHOT_TIME,
        "host_id": _maybe_edge_case(rng, rng.randrange(2**50), [None, 1, 1, 2], 0.4),
        "title": _maybe_edge_case(
            rng,
            f"Flat {listing_id}",
            [None, "", "N/A", "café", "café", 'a "b",\nc\\'],
            0.4,
        ),
        "neighbourhood_cleansed": rng.choice(["Docks", "Hill", "Park", None]),
        "room_type": rng.choice(["Whole home"] * 4 + ["whole home", "Own room", None]),
        "accommodates": _maybe_edge_case(rng, rng.randint(1, 6), [None, 0, -1, 2**62]),
        "bathrooms": _maybe_edge_case(rng, 1, [None, math.nan, 1.5, -0.0]),
        "minimum_nights": [None, 1, 29, 30, 90][listing_id % 5],
        "instant_bookable": rng.choice([True, False, None]),
    }


def _random_scrape(rng: Random, scrape_id: int) -> dict:
    # Use five-day intervals to produce tied timestamps and gaps of exactly 45 days.
    scraped_at = SNAPSHOT_TIME + timedelta(
        days=5 * rng.choice([*range(-30, 8), *range(20, 34)])
    )
    scraped_at += _maybe_edge_case(
        rng,
        timedelta(0),
        [timedelta(microseconds=1), timedelta(minutes=rng.randrange(1440))],
        0.4,
    )
    scrape = {
        "scrape_id": scrape_id,
        "listing_id": FIRST_ID + _maybe_edge_case(rng, rng.randrange(150), [0], 0.33),
        "scraped_at": scraped_at,
        "received_at": scraped_at
        + timedelta(hours=_maybe_edge_case(rng, 0, [24, 25, 900, 5000])),
        "delisted": rng.random() < 0.1,
    }
    return (
        scrape
        if scrape["delisted"]
        else _random_features(rng)
        | _maybe_edge_case(rng, {}, [{"price": "120"}], 0.4)
        | scrape
    )


def _random_series(rng: Random) -> dict:
    home_value = rng.uniform(2e5, 9e5)
    growth_rate = rng.choice([0, 0.004, -0.002, 0.008])
    noise = rng.choice([0, 0.01, 0.01])
    start, end = _maybe_edge_case(
        rng, (0, 120), [(70, 120), (0, 110), (119, 120), (0, 0), (0, 50)], 0.3
    )
    monthly_values = {}
    for month_index, column in enumerate(MONTH_COLUMNS[:end]):
        home_value *= 1 + growth_rate + rng.gauss(0, noise)
        value = _maybe_edge_case(
            rng, round(home_value, -3), [None, None, math.nan, 0], 0.04 if noise else 0
        )
        monthly_values[column] = value if month_index >= start else None
    return monthly_values


def _random_revision(rng: Random, revision_id: int) -> dict:
    month = f"{rng.choice([2017, 2018, 2019])}-{rng.randint(1, 12):02d}"
    edge_case_months = [
        None,
        "2018-13",
        "2019-3",
        "2018-01 ",
        "2018-01\n",
        "2005-01",
        "2012-06",
        "2020-06",
        "2020-07",
    ]
    return {
        "revision_id": revision_id,
        "block_id": _maybe_edge_case(rng, rng.randrange(5, 90), [5], 0.33),
        "value_month": _maybe_edge_case(rng, month, edge_case_months),
        "home_value": _maybe_edge_case(
            rng, rng.uniform(2e5, 9e5), [None, None, math.nan, 0]
        ),
        "published_at": datetime(2018, 7, 3) + timedelta(days=10 * rng.randrange(50)),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = (
        rows + rng.choices(rows, k=len(rows) // 20) + [rows[0]] * (len(rows) // 3)
    )
    return rng.sample(all_rows, len(all_rows))
