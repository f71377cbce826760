"""Seasonal occupancy and listing survival analysis based on the scrape history."""

from pyspark.sql import DataFrame, SparkSession

from rentyield.functions.expressions import aliased_columns, window_clause
from rentyield.operators.cleaning import parse_features
from rentyield.operators.lookup import join_lookup
from rentyield.operators.ordered import get_latest_rows
from rentyield.schema import HORIZONS, SCRAPES
from rentyield.sources.tables import read_feed
from rentyield.sources.workspace import materialize

CALENDAR_HORIZON_NIGHTS = HORIZONS["availability_30"]


def build_occupancy_intervals(scrapes: DataFrame) -> DataFrame:
    """Build ``[day, until)`` intervals per listing, each with a ``booked`` fraction and a nightly ``price``.

    A listing's latest scrape of each day covers the next 30 nights, or until its next such scrape if sooner.
    ``booked`` is the unavailable fraction of those 30 nights. Calendars blocked for the whole year are excluded.
    Scrapes are first deduplicated to one row per listing and day, which keeps the window partitions small.
    """
    is_bookable = f"NOT delisted AND price > 0 AND availability_30 BETWEEN 0 AND {CALENDAR_HORIZON_NIGHTS} AND availability_365 > 0"
    parsed_scrapes = parse_features(
        scrapes, ["listing_id", "scrape_id", "scraped_at", "delisted"]
    ).selectExpr(
        "listing_id",
        "scrape_id",
        "scraped_at",
        "date(scraped_at) AS day",
        f"if({is_bookable}, zip, NULL) AS zip",
        "price",
        f"1 - availability_30 / {CALENDAR_HORIZON_NIGHTS} AS booked",
    )
    return (
        get_latest_rows(
            parsed_scrapes, ["listing_id", "day"], ["scraped_at", "scrape_id"]
        )
        .selectExpr(
            "*",
            f"least(day + {CALENDAR_HORIZON_NIGHTS}, lead(day) {window_clause(['listing_id'], ['day'])}) AS until",
        )
        .where("zip IS NOT NULL")
    )


def monthly_booked_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly occupancy, nightly rate and revenue per zip code from the scraped calendars.

    See ``build_occupancy_intervals`` for the nights that each scrape covers.
    """
    aggregations = aliased_columns(
        listings="count(DISTINCT listing_id)",
        nights="sum(covered)",
        booked_nights="sum(covered * booked)",
        revenue="sum(covered * booked * price)",
    )
    return (
        build_occupancy_intervals(read_feed(spark, data_dir, SCRAPES))
        .selectExpr(
            "*",
            "explode(sequence(trunc(day, 'month'), until - 1, INTERVAL 1 MONTH)) AS month",
        )
        .selectExpr(
            "*",
            "datediff(least(until, add_months(month, 1)), greatest(day, month)) AS covered",
        )
        .groupBy("zip", *aliased_columns(stay_month="date_format(month, 'yyyy-MM')"))
        .agg(*aggregations)
        .selectExpr(
            "*",
            "booked_nights / nights AS occupancy",
            "try_divide(revenue, booked_nights) AS nightly_rate",
        )
    )


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of each borough's listings by days since first seen.

    The event is a listing's first removal; listings that are never removed are right-censored at their last
    scrape. Each borough has one row per duration, so its size is bounded by the number of days observed.
    """
    scrapes = read_feed(spark, data_dir, SCRAPES).selectExpr(
        "listing_id",
        "scraped_at",
        "scrape_id",
        "delisted",
        "neighbourhood_group_cleansed AS borough",
    )
    deduplicated = materialize(
        get_latest_rows(scrapes, ["listing_id", "scraped_at"], ["scrape_id"]).drop(
            "scrape_id"
        )
    )
    period_bounds = aliased_columns(
        start="min(struct(scraped_at, borough)) FILTER (WHERE NOT delisted)",
        last_seen="max(scraped_at)",
    )
    observation_periods = materialize(
        deduplicated.groupBy("listing_id")
        .agg(*period_bounds)
        .where("start IS NOT NULL")
    )
    removals = join_lookup(
        deduplicated.where("delisted"), observation_periods, ["listing_id"], "inner"
    ).where("scraped_at > start.scraped_at")
    durations = (
        observation_periods.join(
            removals.groupBy("listing_id").agg(
                *aliased_columns(removed_at="min(scraped_at)")
            ),
            "listing_id",
            "left",
        )
        .groupBy(
            *aliased_columns(
                borough="start.borough",
                days="datediff(nvl(removed_at, last_seen), start.scraped_at)",
            )
        )
        .agg(
            *aliased_columns(
                removed="count(removed_at)", censored="count_if(removed_at IS NULL)"
            )
        )
    )
    at_risk = f"sum(removed + censored) {window_clause(['borough'], ['days DESC'])} AS at_risk"
    cumulative_product = (
        f"exp(sum(ln(1 - removed / at_risk)) {window_clause(['borough'], ['days'])})"
    )
    return durations.selectExpr(
        "borough", "days", at_risk, "removed", "censored"
    ).selectExpr("*", f"if(removed = at_risk, 0, {cumulative_product}) AS survival")
