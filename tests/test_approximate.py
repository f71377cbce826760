"""Tests that approximate results stay within their stated error bounds."""

import math
from random import Random

import numpy as np
import pytest

from rentyield.plans import approximate
from rentyield.plans.analysis_sql import SCRAPES, STAGE_CTES
from tests.support import collect_as_map, listing, query, collect_records, write_tables


def _assert_near_in_rank(estimate, values, quantile):
    ordered = sorted(values)
    if not ordered:
        assert estimate is None
        return
    lower_bound = ordered[max(math.floor((quantile - 0.01) * len(ordered)), 1) - 1]
    upper_bound = ordered[
        min(math.ceil((quantile + 0.01) * len(ordered)) + 1, len(ordered)) - 1
    ]
    assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_price_bands(spark, odd_dir):
    tiers = f"""SELECT zip, unnest(['day', 'week', 'month']) AS tier,
                       unnest([price, weekly_price, monthly_price]) AS amount
                FROM {SCRAPES} WHERE NOT delisted AND zip IS NOT NULL"""
    exact = query(
        odd_dir,
        f"SELECT zip, tier, list(amount) AS amounts FROM ({tiers}) WHERE amount <> 0 GROUP BY ALL",
    )
    bands = {
        (row["zip"], row["tier"]): row
        for row in collect_records(approximate.approx_price_bands(spark, odd_dir))
    }
    assert len(bands) == len(exact)
    for group in exact:
        band = bands[group["zip"], group["tier"]]
        assert band["n"] == len(group["amounts"])
        for column, quantile in (
            ("lower_bound", 0.1),
            ("median_price", 0.5),
            ("upper_bound", 0.9),
        ):
            _assert_near_in_rank(band[column], group["amounts"], quantile)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_numeric_summary(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scrapes = query(data_dir, "FROM listing_scrapes")
    profiles = collect_records(approximate.approx_numeric_summary(spark, data_dir))
    assert len(profiles) == 10
    for profile in profiles:
        raw_values = [row[profile["column_name"]] for row in scrapes]
        values = [
            value for value in raw_values if value is not None and not math.isnan(value)
        ]
        exact = [len(values), np.mean(values), min(values), max(values)]
        assert [
            profile[name] for name in ("n", "mean", "min_value", "max_value")
        ] == pytest.approx(exact, rel=1e-10)
        assert profile["distinct_values"] == pytest.approx(
            len(set(values)), rel=0.05, abs=2
        )
        for column, quantile in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            _assert_near_in_rank(profile[column], values, quantile)


def test_zipcode_medians(spark, odd_dir):
    aggs = "list(annual_roi) AS annual_roi, list(break_even_year) AS break_even_year"
    exact = query(
        odd_dir,
        f"{STAGE_CTES} SELECT zip, {aggs} FROM metrics WHERE zip IS NOT NULL GROUP BY zip",
    )
    estimates = {
        row["zip"]: row
        for row in collect_records(approximate.approx_zipcode_medians(spark, odd_dir))
    }
    assert len(estimates) == len(exact)
    for group in exact:
        assert estimates[group["zip"]]["listings"] == len(group["annual_roi"])
        for column in ("annual_roi", "break_even_year"):
            _assert_near_in_rank(
                estimates[group["zip"]][column],
                [x for x in group[column] if x is not None],
                0.5,
            )


def test_approx_ranking_is_within_tolerance_of_exact_ranking(spark, sample_dir):
    medians_sql = """SELECT zip, count(*) AS n, median(break_even_year) AS years
                 FROM metrics WHERE zip IS NOT NULL GROUP BY zip"""
    exact = query(sample_dir, f"{STAGE_CTES} {medians_sql}")
    ranking = sorted(
        collect_records(approximate.approx_profit_ranking(spark, sample_dir)),
        key=lambda row: row["place"],
    )
    years = {row["zip"]: row["break_even_year"] for row in ranking}

    assert [row["place"] for row in ranking] == list(range(1, len(ranking) + 1))
    assert list(years.values()) == pytest.approx(sorted(years.values()), abs=1e-6)
    assert sum(row["listings"] for row in ranking) == pytest.approx(
        sum(row["n"] for row in exact), rel=0.03
    )
    assert (
        np.median(
            [
                abs(years[row["zip"]] / row["years"] - 1)
                for row in exact
                if row["n"] >= 15
            ]
        )
        < 0.03
    )


def test_active_listings(spark, odd_dir):
    exact = query(
        odd_dir,
        f"""SELECT zip, strftime(scraped_at, '%Y-%m') AS label, count(DISTINCT listing_id) AS listings
            FROM {SCRAPES} WHERE NOT delisted AND zip IS NOT NULL GROUP BY CUBE (zip, label)""",
    )
    estimates = {
        (zip_code, label): n
        for zip_code, label, n in approximate.approx_active_listings(
            spark, odd_dir
        ).collect()
    }
    assert estimates == pytest.approx(
        {(row["zip"], row["label"]): row["listings"] for row in exact}, rel=0.05, abs=2
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    hosts = (
        [1] * 10_000
        + [2] * 300
        + [3] * 149
        + list(range(100, 19_651))
        + [None] * 20_000
    )
    Random(1).shuffle(hosts)
    listings = [
        listing(i, host_id=host, zipcode=None, price=f"${i}")
        for i, host in enumerate(hosts)
    ]
    frequent_df = approximate.approx_frequent_values(
        spark, write_tables(tmp_path, listings=listings)
    )
    assert collect_as_map(frequent_df, "category", "n") == pytest.approx(
        {"1": 10_000, "2": 300}, abs=150
    )
