"""Evaluate the models on held-out data."""

import math
from random import Random

import numpy as np
import pandas as pd
import pytest

from rentyield.learning import anomalies, attributes, forecast, market_types, ranking
from rentyield.plans.analysis_sql import STAGE_CTES
from rentyield.sources.store import read_published
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    MONTH_COLUMNS,
    assert_same_rows,
    collect_as_map,
    listing,
    query,
    collect_records,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "label", "share_of_naive_error"),
    [
        (attributes.learn_square_feet, "square_feet", 0.7),
        (attributes.learn_nightly_price, "price", 0.65),
    ],
)
def test_models_beat_median_baseline(
    spark, sample_dir, tmp_path, job, label, share_of_naive_error
):
    predictions = job(spark, sample_dir, str(tmp_path)).toArrow().to_pandas()
    assert predictions["id"].is_unique
    assert (predictions["fold"].isna() == predictions[label].isna()).all()
    assert predictions["fold"].value_counts(normalize=True).to_dict() == pytest.approx(
        dict.fromkeys(range(5), 0.2), abs=0.05
    )
    error = np.log(predictions[f"predicted_{label}"] / predictions[label]).abs().mean()
    assert (
        error
        <= share_of_naive_error
        * np.log(predictions[label].median() / predictions[label]).abs().mean()
    )
    assert read_published(
        spark, f"{tmp_path}/{label}_error"
    ).first().mean_abs_error == pytest.approx(error)


def test_availability_model_beats_linear_scaling(spark, sample_dir):
    availability_sql = "SELECT id, availability_90 FROM listings WHERE availability_90 BETWEEN 1 AND 90"
    predictions = attributes.learn_availability(spark, sample_dir).toArrow().to_pandas()
    assert predictions["predicted_days"].between(0, 365).all()
    predictions = predictions.merge(
        pd.DataFrame(query(sample_dir, availability_sql))
    ).dropna()
    model_error = predictions["predicted_days"] - predictions["availability_365"]
    scaling_error = (
        predictions["availability_90"] / 90 * 365 - predictions["availability_365"]
    )
    assert (model_error**2).mean() < (scaling_error**2).mean()


def test_out_of_fold_predictions_have_no_label_leakage(spark, odd_dir, tmp_path):
    before_df = attributes.learn_nightly_price(spark, odd_dir)
    listings = build_edge_case_tables()["listings"]
    assert all(
        0 < prediction < math.inf
        for prediction in collect_as_map(before_df, "id", "predicted_price").values()
    )

    folds = collect_as_map(before_df, "id", "fold")
    modified_listings = [
        row | {"price": "$9,999"} if folds[row["id"]] == 2 else row for row in listings
    ]
    after_df = attributes.learn_nightly_price(
        spark, write_tables(tmp_path, listings=modified_listings)
    )
    assert_same_rows(
        after_df.where("fold = 2").drop("price"),
        collect_records(before_df.where("fold = 2").drop("price")),
    )


def test_price_model_learns_high_cardinality_zip_codes(spark, tmp_path):
    rng = Random(4)
    zip_log_prices = [rng.gauss(5, 0.6) for _ in range(5000)]
    prices = [
        math.exp(zip_log_prices[i % 5000] + rng.gauss(0, 0.1)) for i in range(40_000)
    ]
    listings = [
        listing(i, zipcode=f"{10_000 + i % 5000}", price=f"{price:.2f}")
        for i, price in enumerate(prices)
    ]
    predictions = (
        attributes.learn_nightly_price(spark, write_tables(tmp_path, listings=listings))
        .toArrow()
        .to_pandas()
    )
    error = np.log(predictions["predicted_price"] / predictions["price"]).abs().mean()
    assert (
        error
        <= 0.45
        * np.log(predictions["price"].median() / predictions["price"]).abs().mean()
    )


def test_predictions_fall_back_to_default_without_labels(spark, tmp_path):
    data_dir = write_tables(tmp_path, listings=[listing(1, price="ask"), {"id": 2}])
    assert_same_rows(
        attributes.learn_nightly_price(spark, data_dir),
        [(1, None, None, 120), (2, None, None, 120)],
    )


def test_forecasts_beat_no_change_baseline(spark, sample_dir, tmp_path):
    origin_values = pd.DataFrame(
        query(
            sample_dir,
            "SELECT block_id, m2016_06 FROM block_values WHERE m2016_06 BETWEEN 1 AND 1e99",
        )
    )
    forecasts = (
        forecast.forecast_block_values(spark, sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert len(forecasts) == 12 * len(origin_values)
    forecasts = forecasts.merge(origin_values)
    error = np.log(forecasts["forecast"] / forecasts["actual"]).abs().median()
    assert (
        error
        <= 0.55 * np.log(forecasts["m2016_06"] / forecasts["actual"]).abs().median()
    )
    reported_errors = collect_as_map(
        read_published(spark, f"{tmp_path}/forecast_error"),
        "method",
        "median_abs_log_error",
    )
    assert reported_errors.keys() == {"model", "mean_growth", "no_change"}
    assert reported_errors["model"] == pytest.approx(error)


def test_forecasts_have_no_lookahead_bias(spark, odd_dir, tmp_path):
    modified_blocks = [
        row | dict.fromkeys(MONTH_COLUMNS[-12:], 1.0)
        for row in build_edge_case_tables()["block_values"]
    ]
    expected = collect_records(
        forecast.forecast_block_values(spark, odd_dir).drop("actual")
    )
    assert all(0 < row["forecast"] < math.inf for row in expected)
    assert_same_rows(
        forecast.forecast_block_values(
            spark, write_tables(tmp_path, block_values=modified_blocks)
        ).drop("actual"),
        expected,
    )


def test_market_clusters_are_compact_and_converged(spark, sample_dir, tmp_path):
    june_values = pd.DataFrame(
        query(sample_dir, "SELECT block_id, COLUMNS('_06$') FROM block_values")
    ).set_index("block_id")
    log_growth = (
        np.log(june_values[(june_values > 0).all(axis=1)])
        .diff(axis=1)
        .iloc[:, 1:]
        .clip(-0.3, 0.3)
        .sort_index()
    )
    assignments = (
        market_types.cluster_value_trends(spark, sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assignments = assignments.set_index("block_id").sort_index()
    assert list(assignments.index) == list(log_growth.index)

    centroids = log_growth.groupby(assignments["cluster_no"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        log_growth.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert distances[
        np.arange(len(assignments)), assignments["cluster_no"]
    ] == pytest.approx(assignments["distance"].to_numpy())
    assert (distances.argmin(axis=1) == assignments["cluster_no"]).mean() >= 0.98
    assert (assignments["distance"] ** 2).sum() <= 0.45 * (
        (log_growth - log_growth.mean()) ** 2
    ).to_numpy().sum()
    cluster_sizes = collect_as_map(
        read_published(spark, f"{tmp_path}/cluster_centres"), "cluster_no", "blocks"
    )
    assert cluster_sizes == assignments["cluster_no"].value_counts().to_dict()


def test_four_imbalanced_trends_form_four_clusters(spark, tmp_path):
    growth_rates = [0.0] * 200 + [0.001, 0.002, 0.02]
    blocks = [
        {
            "block_id": block_id,
            **{
                column: 1e5 * (1 + rate) ** month
                for month, column in enumerate(MONTH_COLUMNS)
            },
        }
        for block_id, rate in enumerate(growth_rates)
    ]
    assignments = collect_records(
        market_types.cluster_value_trends(
            spark, write_tables(tmp_path, block_values=[*blocks, {"block_id": -1}])
        )
    )
    assert len(assignments) == len(growth_rates)
    assert {row["cluster_no"] for row in assignments} == {0, 1, 2, 3}
    assert max(row["distance"] for row in assignments) < 1e-9


def test_detects_multivariate_anomalies(spark, tmp_path):
    rng = Random(9)

    def make_listing(listing_id, bedrooms, availability_rate, **overrides):
        nightly_price = 60 * (1 + bedrooms) * rng.lognormvariate(0, 0.08)
        availability = {
            f"availability_{days}": int(days * availability_rate)
            for days in (30, 60, 90, 365)
        }
        features = {
            "bedrooms": bedrooms,
            "square_feet": 300 * (1 + bedrooms) * rng.lognormvariate(0, 0.08),
            **availability,
        }
        return listing(
            listing_id,
            **{
                "accommodates": 2 + 2 * bedrooms,
                "price": f"{nightly_price:.2f}",
                **features,
                **overrides,
            },
        )

    listings = [
        make_listing(listing_id, rng.randint(0, 5), rng.random())
        for listing_id in range(1000)
    ]
    listings += [
        make_listing(-1, 0, 0.5, price="330"),
        make_listing(-2, 5, 0.5, square_feet=320),
        make_listing(-3, 2, 0.05, availability_365=270),
    ]
    listings += [{"id": -4}, make_listing(-5, 2, 0.5, price=None, square_feet=math.inf)]
    scores_df = anomalies.learn_listing_anomalies(
        spark, write_tables(tmp_path, listings=listings)
    )
    assert len(
        collect_as_map(
            scores_df.where("abs(anomaly_score) < 100"), "id", "anomaly_score"
        )
    ) == len(listings)
    causes = collect_as_map(scores_df.where("is_anomaly"), "id", "main_cause")
    assert causes == {-1: "nightly_price", -2: "floor_area", -3: "free_days_91_365"}


def test_model_ranking_is_close_to_rule_based_ranking(spark, sample_dir):
    medians_sql = """SELECT zip, count(*) AS n, median(break_even_year) AS years
                 FROM metrics WHERE zip IS NOT NULL GROUP BY zip"""
    model_ranking = (
        ranking.rank_zipcodes_with_models(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .sort_values("place")
    )
    assert list(model_ranking["place"]) == list(range(1, len(model_ranking) + 1))
    assert model_ranking["break_even_year"].round(6).is_monotonic_increasing
    comparison = model_ranking.merge(
        pd.DataFrame(query(sample_dir, f"{STAGE_CTES} {medians_sql}"))
    ).query("n >= 10")
    assert (
        np.log(comparison["break_even_year"] / comparison["years"]).abs().median() < 0.3
    )
    assert comparison["break_even_year"].corr(comparison["years"]) > 0.5
