"""Detect multivariate outliers: listings whose values are plausible individually but not jointly.

The model is the mean and covariance of a few features. Each listing is scored by its Mahalanobis
distance over its non-null features, so a missing value neither triggers nor masks an anomaly.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from rentyield.functions.expressions import (
    array_expr,
    column_map,
    aliased_columns,
    text,
)
from rentyield.operators.cleaning import parse_features
from rentyield.operators.lookup import join_lookup
from rentyield.operators.quantiles import Quantile, approx_quantiles
from rentyield.sources.store import publish
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import job_folder, materialize

# The log of a non-positive value is null. Availability is split into non-overlapping intervals.
MEASURES = {
    "nightly_price": "ln(price)",
    "weekly_to_nightly": "ln(weekly_price) - ln(price)",
    "monthly_to_nightly": "ln(monthly_price) - ln(price)",
    "floor_area": "ln(square_feet)",
    "bedroom_count": "ln(1 + bedrooms)",
    "guest_count": "ln(accommodates)",
    "free_days_1_30": "double(availability_30)",
    "free_days_31_60": "double(availability_60) - availability_30",
    "free_days_61_90": "double(availability_90) - availability_60",
    "free_days_91_365": "double(availability_365) - availability_90",
}
# Winsorize this fraction of each feature's tails during training, so outliers do not skew the model.
TRIM_FRACTION = 0.01
# Pseudo-count of average listings that shrinks each zip's price level towards the global mean.
ZIP_SHRINKAGE = 5
MIN_EIGENVALUE = 0.01
ANOMALY_THRESHOLD = 5


def learn_listing_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each listing for anomalous combinations of price, size and availability.

    Returns ``anomaly_score`` (approximately standard normal for inliers, regardless of the non-null
    feature count in ``measures``), ``is_anomaly``, and ``main_cause``, the feature least consistent with
    the others. A listing whose features are all null scores 0. Writes ``anomaly_model``.
    """
    listings_df = parse_features(
        read_table(spark, data_dir, "listings"), ["id", "accommodates"]
    )
    finite_exprs = {
        name: f"if(abs({expr}) < double('inf'), {expr}, NULL)"
        for name, expr in MEASURES.items()
    }
    features_df = _remove_zip_effect(
        materialize(listings_df.select("id", "zip", *aliased_columns(**finite_exprs)))
    )

    job_dir = job_folder(spark, output_dir, "learn_listing_anomalies")
    model = publish(_fit_gaussian(features_df), f"{job_dir}/anomaly_model").first()
    score_fn = partial(
        _score_batches,
        means=np.array(model.means),
        covariance=np.array(model.covariance),
    )
    scores_df = features_df.mapInPandas(
        score_fn, "id bigint, anomaly_score double, measures int, main_cause string"
    )
    is_anomaly = f"anomaly_score > {ANOMALY_THRESHOLD} AS is_anomaly"
    return scores_df.selectExpr(
        "id", "anomaly_score", is_anomaly, "main_cause", "measures"
    )


def _remove_zip_effect(df: DataFrame) -> DataFrame:
    """Subtract the zip-level premium from each log nightly price, so expensive areas are not flagged."""
    with_mean_df = join_lookup(df, df.selectExpr("avg(nightly_price) AS overall"), [])
    premium = f"sum(nightly_price - overall) / (count(nightly_price) + {ZIP_SHRINKAGE})"
    premiums_df = (
        with_mean_df.where("zip IS NOT NULL")
        .groupBy("zip")
        .agg(*aliased_columns(premium=premium))
    )
    adjusted_cols = column_map(nightly_price="nightly_price - coalesce(premium, 0)")
    return (
        join_lookup(df, premiums_df, ["zip"])
        .withColumns(adjusted_cols)
        .select("id", *MEASURES)
    )


def _fit_gaussian(df: DataFrame) -> DataFrame:
    """Return one row with the means and pairwise-complete covariances of the winsorized features."""
    bounds = {f"{name}_low": Quantile(name, TRIM_FRACTION) for name in MEASURES}
    bounds |= {f"{name}_high": Quantile(name, 1 - TRIM_FRACTION) for name in MEASURES}
    winsorized_df = join_lookup(df, approx_quantiles(df, [], bounds), []).selectExpr(
        *(
            f"if({name} IS NULL, NULL, least(greatest({name}, {name}_low), {name}_high)) AS {name}"
            for name in MEASURES
        )
    )
    covariance = array_expr(
        array_expr(
            f"coalesce(covar_pop({min(a, b)}, {max(a, b)}), 0)" for b in MEASURES
        )
        for a in MEASURES
    )
    return winsorized_df.selectExpr(
        f"{array_expr(map(text, MEASURES))} AS measures",
        f"{array_expr(f'coalesce(avg({name}), 0)' for name in MEASURES)} AS means",
        f"{covariance} AS covariance",
    )


def _score_batches(
    batches: Iterator[pd.DataFrame], means: np.ndarray, covariance: np.ndarray
) -> Iterator[pd.DataFrame]:
    stddevs = np.sqrt(np.diag(covariance))
    stddevs = np.where(stddevs > 1e-9, stddevs, 1)
    # A pairwise-complete covariance matrix may not be positive definite; floor the eigenvalues to make it invertible.
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    correlation = (
        eigenvectors * np.maximum(eigenvalues, MIN_EIGENVALUE) @ eigenvectors.T
    )
    names = np.array(list(MEASURES))

    for batch in batches:
        non_null_masks = batch[names].notna().to_numpy() @ 2 ** np.arange(len(names))
        for _, group in batch.groupby(non_null_masks):
            observed = np.flatnonzero(group[names].iloc[0].notna())
            result = pd.DataFrame(
                {
                    "id": group["id"],
                    "anomaly_score": 0.0,
                    "measures": len(observed),
                    "main_cause": None,
                }
            )
            if len(observed):
                z_scores = (
                    group[names[observed]].to_numpy() - means[observed]
                ) / stddevs[observed]
                precision = np.linalg.inv(correlation[np.ix_(observed, observed)])
                residuals = z_scores @ precision
                result["anomaly_score"] = _chi_square_to_z_score(
                    (residuals * z_scores).sum(axis=1), len(observed)
                )
                result["main_cause"] = names[observed][
                    np.abs(residuals / np.sqrt(np.diag(precision))).argmax(axis=1)
                ]
            yield result


def _chi_square_to_z_score(chi_square: np.ndarray, dof: int) -> np.ndarray:
    """Apply the Wilson-Hilferty approximation to make scores comparable across degrees of freedom."""
    variance = 2 / (9 * dof)
    return (np.cbrt(chi_square / dof) - 1 + variance) / np.sqrt(variance)
