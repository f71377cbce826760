"""Tests that compare iterative jobs and numerical solvers with reference solutions."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from rentyield.functions.pricing import internal_rate_of_return
from rentyield.operators.effects import with_additive_fit
from rentyield.plans import investment, prices, rent_trends, sensitivity
from rentyield.plans.analysis_sql import CLEANED, SCRAPES, STAGE_CTES
from rentyield.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    collect_as_map,
    listing,
    query,
    collect_records,
    make_scrape,
    write_tables,
)


def _reference_clipped_stats(values):
    values, iterations = np.array(values), 0
    while len(set(values)) > 1:
        log_values = np.log(values)
        is_inlier = np.abs(log_values - log_values.mean()) <= 3 * log_values.std()
        if is_inlier.all():
            break
        values = values[is_inlier]
        iterations = iterations + 1
    return (
        len(values),
        iterations,
        float(values.min()),
        float(values.max()),
        float(values.mean()),
    )


def test_sigma_clipping_matches_reference_implementation(spark, odd_dir):
    sql = f"""SELECT zip, bedrooms, list(price) AS prices FROM {CLEANED}
              WHERE price > 0 AND zip IS NOT NULL AND bedrooms IS NOT NULL GROUP BY ALL"""
    expected = [
        (
            row["zip"],
            row["bedrooms"],
            len(row["prices"]),
            *_reference_clipped_stats(row["prices"]),
        )
        for row in query(odd_dir, sql)
    ]
    assert_same_rows(prices.clip_prices_until_stable(spark, odd_dir), expected)


def test_sigma_clipping_iterates_until_convergence(spark, tmp_path):
    prices_by_zip = {
        "1": [100] * 40 + [101, 110, 200, 5000, 10**9],
        "2": [100] * 9 + [900],
        "3": [70, 70],
    }
    rows = [
        (zipcode, price)
        for zipcode, amounts in prices_by_zip.items()
        for price in amounts
    ]
    listings = [
        listing(i, zipcode=zipcode, price=str(price))
        for i, (zipcode, price) in enumerate(rows)
    ]
    clipped_df = prices.clip_prices_until_stable(
        spark, write_tables(tmp_path, listings=listings)
    )
    assert_same_rows(
        clipped_df,
        [
            (1, 2, 45, 40, 5, 100, 100, 100),
            (2, 2, 10, 10, 0, 100, 900, 180),
            (3, 2, 2, 2, 0, 70, 70, 70),
        ],
    )


def test_price_effects_match_dense_least_squares(spark, odd_dir):
    factors = ["zip", "bedrooms", "room_type"]
    prices_pdf = pd.DataFrame(
        query(
            odd_dir,
            f"SELECT {', '.join(factors)}, ln(price) AS level FROM {CLEANED} WHERE price > 0",
        )
    ).dropna()
    design = pd.get_dummies(prices_pdf[factors].astype(str)).to_numpy(float)
    prices_pdf["fitted"] = design @ np.linalg.lstsq(design, prices_pdf["level"])[0]
    expected = [
        (
            int(zip_code),
            bedrooms,
            room_type,
            len(group),
            np.exp(group["level"].mean()),
            np.exp(group["fitted"].mean()),
        )
        for (zip_code, bedrooms, room_type), group in prices_pdf.groupby(factors)
    ]
    assert_same_rows(prices.zipcode_price_effects(spark, odd_dir), expected)


def test_additive_fit_handles_disconnected_factor_levels(spark):
    rows = [
        ("a", "x", 1.0),
        ("a", "y", 2.0),
        ("b", "x", 3.0),
        ("b", "y", 8.0),
        ("island", "alone", 5.0),
    ]
    fitted_df = with_additive_fit(
        materialize(spark.createDataFrame(rows, ["one", "two", "value"])),
        ["one", "two"],
        "value",
        "1",
    )
    assert_same_rows(
        fitted_df, [(*row, fit) for row, fit in zip(rows, [0, 3, 4, 7, 5], strict=True)]
    )


def test_rent_index_matches_dense_least_squares(spark, odd_dir):
    monthly_scrapes = query(
        odd_dir,
        f"""SELECT listing_id, borough, price, strftime(scraped_at, '%Y-%m') AS label FROM {SCRAPES}
            WHERE NOT delisted AND borough IS NOT NULL AND price > 0
            QUALIFY row_number() OVER (PARTITION BY listing_id, label ORDER BY scraped_at DESC, scrape_id DESC) = 1
            ORDER BY listing_id, label""",
    )
    pairs_by_borough = defaultdict(list)
    for previous, current in pairwise(monthly_scrapes):
        if (previous["listing_id"], previous["borough"]) == (
            current["listing_id"],
            current["borough"],
        ):
            pairs_by_borough[current["borough"]].append(
                (
                    previous["label"],
                    current["label"],
                    np.log(current["price"] / previous["price"]),
                )
            )

    expected = []
    for borough, pairs in pairs_by_borough.items():
        months = sorted({month for pair in pairs for month in pair[:2]})
        design = np.array(
            [
                [(month == end) - (month == start) for month in months]
                for start, end, _ in pairs
            ]
        )
        effects = np.linalg.lstsq(design, [log_ratio for *_, log_ratio in pairs])[0]
        is_connected = np.linalg.matrix_power(
            np.abs(design.T @ design) > 0, len(months)
        )[0]
        expected += [
            (
                borough,
                month,
                np.abs(design[:, i]).sum(),
                100 * np.exp(effects[i] - effects[0]) if is_connected[i] else None,
            )
            for i, month in enumerate(months)
        ]
    assert_same_rows(rent_trends.repeat_rent_index(spark, odd_dir), expected)


def test_rent_index_is_null_for_months_disconnected_from_base_month(spark, tmp_path):
    rows = [
        (1, "01", "100"),
        (1, "03", "120"),
        (2, "02", "50"),
        (2, "04", "60"),
        (3, "05", "70"),
    ]
    scrapes = [
        make_scrape(i, listing_id, f"2019-{month}-10", price=price)
        for i, (listing_id, month, price) in enumerate(rows)
    ]
    index_df = rent_trends.repeat_rent_index(
        spark, write_tables(tmp_path, listing_scrapes=scrapes)
    ).drop("borough", "pairs")
    assert_same_rows(
        index_df,
        [("2019-01", 100), ("2019-02", None), ("2019-03", 120), ("2019-04", None)],
    )


def _present_value(rate, income, resale):
    return (
        sum(income / (1 + rate) ** year for year in range(1, 11))
        + resale / (1 + rate) ** 10
    )


def test_irr_handles_extreme_cash_flows(spark):
    cash_flows = [
        (10.0**power, resale)
        for power in range(-9, 10)
        for resale in (0.0, 1e-9, 0.3, 1.0, 4.0, 1e12)
    ]
    rates_df = spark.createDataFrame(cash_flows, ["income", "resale"]).selectExpr(
        internal_rate_of_return("income", "resale", 10), "*"
    )
    for rate, income, resale in rates_df.collect():
        assert _present_value(rate, income, resale) == pytest.approx(1, rel=1e-12)


def test_present_value_at_listing_irr_equals_cost(spark, odd_dir):
    listings = query(
        odd_dir,
        f"{STAGE_CTES} SELECT * FROM metrics WHERE est_cost > 0 AND est_yearly_revenue > 0",
    )
    results = {
        row["id"]: row
        for row in collect_records(investment.listing_irr(spark, odd_dir))
    }
    assert results.keys() == {record["id"] for record in listings}
    for record in listings:
        result = results[record["id"]]
        assert result["resale_value"] == pytest.approx(
            record["est_cost"] * (1 + (record["mean_growth"] or 0)) ** 120
        )
        present_value = _present_value(
            result["irr"], record["est_yearly_revenue"], result["resale_value"]
        )
        assert present_value == pytest.approx(record["est_cost"], rel=1e-10)


def test_top_ten_probabilities_match_reference_bootstrap(spark, odd_dir):
    groups = query(
        odd_dir,
        f"""{STAGE_CTES} SELECT zip, list(break_even_year) AS years FROM metrics
            WHERE zip IS NOT NULL AND break_even_year IS NOT NULL GROUP BY zip ORDER BY zip""",
    )
    rng = np.random.default_rng(0)
    medians = np.array(
        [
            np.median(rng.choice(group["years"], (20_000, len(group["years"]))), axis=1)
            for group in groups
        ]
    )
    probabilities = (
        medians.round(6).argsort(axis=0, kind="stable").argsort(axis=0) < 10
    ).mean(axis=1)
    assert ((probabilities > 0.2) & (probabilities < 0.8)).any()

    confidence_df = sensitivity.zipcode_rank_confidence(spark, odd_dir)
    observed = [
        (group["zip"], len(group["years"]), np.median(group["years"]))
        for group in groups
    ]
    assert_same_rows(confidence_df.drop("top_ten_chance"), observed)
    estimates = collect_as_map(confidence_df, "zip", "top_ten_chance")
    assert [estimates[group["zip"]] for group in groups] == pytest.approx(
        probabilities, abs=0.06
    )
    assert sum(estimates.values()) == pytest.approx(10)
