"""Monthly trends in nightly prices per borough: distribution drift and a repeat-rent index."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from rentyield.functions.expressions import aliased_columns, window_clause
from rentyield.functions.months import timestamp_to_month, month_to_label
from rentyield.operators.cleaning import parse_features
from rentyield.operators.grid import find_component_roots
from rentyield.operators.lookup import join_lookup
from rentyield.operators.ordered import RunningAggregate, with_running_aggregates
from rentyield.operators.quantiles import Quantile, exact_quantiles
from rentyield.plans.history import get_latest_monthly_scrapes
from rentyield.schema import SCRAPES
from rentyield.sources.tables import read_feed, read_table
from rentyield.sources.workspace import materialize

_HAS_BOROUGH_AND_PRICE = "borough IS NOT NULL AND price > 0"


def _read_priced_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    key_columns = ["scrape_id", "listing_id", "scraped_at"]
    scrapes = parse_features(
        read_feed(spark, data_dir, SCRAPES).where("NOT delisted"), key_columns
    )
    return scrapes.where(_HAS_BOROUGH_AND_PRICE).select(
        *key_columns, "borough", "price"
    )


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's price drift from the baseline snapshot used to compute the bands and rates.

    Returns the ratio of the medians and the Kolmogorov-Smirnov distance. The two empirical CDFs differ
    most at, or just below, one of the month's prices, so only those points are compared.
    """
    month_expr = f"{timestamp_to_month('scraped_at')} AS month"
    scrapes = (
        _read_priced_scrapes(spark, data_dir)
        .selectExpr("scrape_id", "borough", "price", month_expr)
        .distinct()
    )
    snapshot = (
        parse_features(read_table(spark, data_dir, "listings"))
        .where(_HAS_BOROUGH_AND_PRICE)
        .select("borough", "price")
    )
    # After the union, a null month identifies the snapshot rows.
    prices = scrapes.unionByName(snapshot, allowMissingColumns=True)
    counts = materialize(
        prices.groupBy("borough", "month", "price").agg(*aliased_columns(n="count(*)"))
    )

    sample_stats = _compare_sample_medians(counts)
    cdf_diff_below = "below / n_month - baseline_below / n_baseline"
    cdf_diff_at = "(below + n) / n_month - (baseline_below + baseline_n) / n_baseline"
    return (
        join_lookup(
            _cumulative_counts(counts), sample_stats, ["borough", "month"], "inner"
        )
        .groupBy(*sample_stats.columns)
        .agg(
            *aliased_columns(
                ks_distance=f"max(greatest(abs({cdf_diff_below}), abs({cdf_diff_at})))"
            )
        )
        .selectExpr(
            "borough",
            f"{month_to_label('month')} AS scrape_month",
            "* EXCEPT (borough, month)",
        )
    )


def _compare_sample_medians(counts: DataFrame) -> DataFrame:
    """Return the monthly and baseline sample sizes and the ratio of their medians, per borough and month."""
    medians = exact_quantiles(
        counts,
        ["borough", "month"],
        {"median": Quantile("price")},
        count="size",
        weight="n",
    )
    baselines = medians.where("month IS NULL").selectExpr(
        "borough", "size AS n_baseline", "median AS usual"
    )
    joined = join_lookup(
        medians.where("month IS NOT NULL"), baselines, ["borough"], "inner"
    )
    return joined.selectExpr(
        "borough",
        "month",
        "n_baseline",
        "size AS n_month",
        "median / usual AS median_ratio",
    )


def _cumulative_counts(counts: DataFrame) -> DataFrame:
    """Return each month's distinct prices with the monthly and baseline counts at and below each price."""
    all_prices = counts.groupBy("borough", "price").agg(
        *aliased_columns(baseline_n="sum(if(month IS NULL, n, 0))")
    )
    baseline = with_running_aggregates(
        all_prices,
        ["borough"],
        ["price"],
        baseline_below=RunningAggregate("sum", "baseline_n"),
    )
    monthly_counts = counts.where("month IS NOT NULL")
    monthly = with_running_aggregates(
        monthly_counts,
        ["borough", "month"],
        ["price"],
        below=RunningAggregate("sum", "n"),
    )
    return monthly.join(baseline, ["borough", "price"])


def repeat_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each borough's monthly rent index from price changes of the same listings.

    Uses the repeat-sales regression of Bailey, Muth and Nourse (1963), which is robust to changes in the mix of
    listings. Scrape pairs are pre-aggregated by start and end month, so the size of
    each borough's regression depends only on the number of months.
    """
    lag_expr = f"lag(struct(borough, month, price)) {window_clause(['listing_id'], ['month'])} AS earlier"
    spans = (
        get_latest_monthly_scrapes(_read_priced_scrapes(spark, data_dir))
        .selectExpr("borough", "month", "price", lag_expr)
        .where("borough = earlier.borough")
        .groupBy("borough", *aliased_columns(start="earlier.month", end="month"))
        .agg(
            *aliased_columns(pairs="count(*)", change="sum(ln(price / earlier.price))")
        )
    )
    schema = "borough string, month int, pairs bigint, rent_index double"
    index = spans.groupBy("borough").applyInPandas(_fit_rent_index, schema)
    return index.selectExpr(
        "borough", f"{month_to_label('month')} AS scrape_month", "pairs", "rent_index"
    )


def _fit_rent_index(spans: pd.DataFrame) -> pd.DataFrame:
    """Fit one borough's index with its first month as base 100. Months not connected to the base by pairs are null."""
    months, month_indices = np.unique(
        np.concatenate([spans["start"], spans["end"]]), return_inverse=True
    )
    start, end = np.split(month_indices, 2)
    adjacency = np.zeros((len(months), len(months)), dtype=np.int64)
    adjacency[start, end] = adjacency[end, start] = spans["pairs"]
    pair_counts = adjacency.sum(axis=0)
    log_changes = np.bincount(end, spans["change"], len(months)) - np.bincount(
        start, spans["change"], len(months)
    )

    connected = np.flatnonzero(find_component_roots(start, end, len(months)) == 0)[1:]
    log_index = np.full(len(months), np.nan)
    log_index[0] = 0
    log_index[connected] = np.linalg.solve(
        (np.diag(pair_counts) - adjacency)[np.ix_(connected, connected)],
        log_changes[connected],
    )
    borough = spans["borough"].iloc[0]
    return pd.DataFrame(
        {
            "borough": borough,
            "month": months,
            "pairs": pair_counts,
            "rent_index": 100 * np.exp(log_index),
        }
    )
