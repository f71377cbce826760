"""Historical market analysis built from the listing scrape feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.functions.expressions import (
    clamp,
    column_map,
    aliased_columns,
    window_clause,
    rows,
    text,
)
from rentyield.functions.months import timestamp_to_month, month_to_label
from rentyield.functions.parsing import money, zip_join_key
from rentyield.functions.series import compounded_value
from rentyield.operators.cleaning import clean
from rentyield.operators.lookup import join_lookup
from rentyield.operators.ordered import (
    RunningAggregate,
    get_latest_rows,
    with_running_aggregates,
)
from rentyield.operators.ranking import rank_zipcodes
from rentyield.operators.series import city_series
from rentyield.operators.versions import filter_valid_revisions
from rentyield.plans.analysis import Analysis, with_home_values
from rentyield.schema import REVISIONS, SCRAPES
from rentyield.sources.store import publish, publish_partitions
from rentyield.sources.tables import read_feed, read_table
from rentyield.sources.workspace import job_folder, materialize

# Width of a magnitude bucket in powers of ten. Each bucket is summed as decimals, in units of its lower bound.
DIGITS_PER_MAGNITUDE = 8


def get_latest_monthly_scrapes(scrapes: DataFrame) -> DataFrame:
    """Return the latest scrape per listing and calendar month, adding a ``month`` index column."""
    with_month = scrapes.selectExpr("*", f"{timestamp_to_month('scraped_at')} AS month")
    return get_latest_rows(
        with_month, ["listing_id", "month"], ["scraped_at", "scrape_id"]
    )


def listing_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each listing's nightly price and delisted status, with contiguous intervals.

    Scrapes with the same timestamp are deduplicated by highest ``scrape_id``. Writes ``price_history``.
    """
    scrapes = read_feed(spark, data_dir, SCRAPES).selectExpr(
        "listing_id",
        "scraped_at",
        "scrape_id",
        f"struct(delisted, {money('price')} AS price) AS state",
    )
    deduplicated = materialize(
        get_latest_rows(scrapes, ["listing_id", "scraped_at"], ["scrape_id"]).drop(
            "scrape_id"
        )
    )
    numbered = with_running_aggregates(
        deduplicated,
        ["listing_id"],
        ["scraped_at"],
        visit=RunningAggregate("sum", "1"),
        before=RunningAggregate("last", "state"),
    )
    state_changes = numbered.where("state IS DISTINCT FROM before").drop("before")
    # A sentinel row after each listing's last scrape bounds its open interval, as the next state change would.
    sentinels = deduplicated.groupBy("listing_id").agg(
        *aliased_columns(visit="count(*)")
    )
    boundaries = materialize(
        state_changes.unionByName(sentinels, allowMissingColumns=True)
    )
    intervals = with_running_aggregates(
        boundaries,
        ["listing_id"],
        ["-visit"],
        following=RunningAggregate("last", "struct(scraped_at, visit)"),
    )
    history = intervals.where("state IS NOT NULL").selectExpr(
        "listing_id",
        "scraped_at AS valid_from",
        "following.scraped_at AS valid_to",
        "state.*",
        "following.visit - visit AS scrapes",
    )
    job_dir = job_folder(spark, output_dir, "listing_price_history")
    return publish(history, f"{job_dir}/price_history")


def monthly_listing_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, entered and departed listings per zip code and month.

    A listing's last known state carries forward. Only transitions are counted, and the active count is
    their running total, which avoids generating a row per listing for months with no change.
    """
    scrapes = read_feed(spark, data_dir, SCRAPES)
    active_zip_expr = f"if(delisted, NULL, {zip_join_key('zipcode')})"
    listing_zips = scrapes.selectExpr(
        "listing_id", "scraped_at", "scrape_id", f"{active_zip_expr} AS now"
    )
    transitions = (
        get_latest_monthly_scrapes(listing_zips)
        .selectExpr(
            "month",
            "now",
            f"lag(now) {window_clause(['listing_id'], ['month'])} AS before",
        )
        .where("now IS DISTINCT FROM before")
        .selectExpr(
            "month",
            rows([("now", 1, 0), ("before", 0, 1)], "zip", "entered", "departed"),
        )
        .where("zip IS NOT NULL")
    )
    totals = transitions.groupBy("zip", "month").agg(
        *aliased_columns(entered="sum(entered)", departed="sum(departed)")
    )
    zip_window = window_clause(["zip"], ["month"])
    return (
        join_lookup(
            totals,
            scrapes.selectExpr(
                f"{timestamp_to_month('max(scraped_at)')} AS final_month"
            ),
            [],
        )
        .selectExpr(
            "*",
            f"sum(entered - departed) {zip_window} AS active",
            f"coalesce(lead(month) {zip_window} - 1, final_month) AS unchanged_until",
        )
        .selectExpr("*", "explode(sequence(month, unchanged_until)) AS shown")
        .selectExpr(
            f"{month_to_label('shown')} AS scrape_month",
            "zip",
            "active",
            "if(shown = month, entered, 0) AS entered",
            "if(shown = month, departed, 0) AS departed",
        )
        .where("active > 0 OR departed > 0")
    )


def monthly_zipcode_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
    months: Sequence[str] = (),
) -> DataFrame:
    """Run the full profit analysis on each monthly market snapshot, sharing scans across months.

    Bands and rates are computed per month, and home values are projected to that month. Writes ``monthly_ranking``
    partitioned by month. If ``months`` (yyyy-MM) is given, only those partitions are computed and overwritten.
    """
    scrapes = read_feed(spark, data_dir, SCRAPES)
    if months:
        scrapes = scrapes.where(
            " OR ".join(_month_range_predicate("scraped_at", month) for month in months)
        )
    analysis = Analysis(assumptions, ["month"])
    revenue = analysis.revenue(
        analysis.clean(
            get_latest_monthly_scrapes(scrapes).where("NOT delisted"), analysis.by
        )
    )

    series = city_series(read_table(spark, data_dir, "home_values"), assumptions.city)
    with_growth = with_home_values(revenue, series.growth(assumptions.window_start))
    with_values = with_growth.withColumns(
        column_map(current_value=compounded_value(f"month - {series.last_month}"))
    )
    ranking = rank_zipcodes(
        analysis.estimate_returns(with_values).listings,
        ["break_even_year"],
        by=analysis.by,
    )

    labelled = ranking.selectExpr(
        f"{month_to_label('month')} AS scrape_month", "* EXCEPT (month)"
    )
    job_dir = job_folder(spark, output_dir, "monthly_zipcode_ranking")
    return publish_partitions(
        labelled, f"{job_dir}/monthly_ranking", "scrape_month", replaced=months
    )


def _month_range_predicate(timestamp_col: str, month: str) -> str:
    """Build a timestamp range predicate for a month. Unlike a filter on a formatted label, it can be pushed down."""
    start = f"TIMESTAMP_NTZ {text(f'{month}-01')}"
    return (
        f"({timestamp_col} >= {start} AND {timestamp_col} < {start} + INTERVAL 1 MONTH)"
    )


def rent_to_value_asof(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """As-of join each scraped price to its zip code's mean block value, as published at scrape time.

    Each revision becomes a delta to its zip code's count and total of block values. Deltas and scrapes are
    unioned into one timeline per zip code, where running sums give the point-in-time values. Totals use
    a separate decimal sum per magnitude bucket, so retracting a superseded value leaves no rounding error.
    """
    block_zips = read_table(spark, data_dir, "block_values").selectExpr(
        "block_id", "region_name AS zip"
    )
    # Clamp so that the smallest bucket's unit does not underflow to zero and infinity gets its own bucket.
    magnitude_expr = (
        f"int(floor({clamp('log10(value)', -304, 312)} / {DIGITS_PER_MAGNITUDE}))"
    )
    units_expr = f"CAST(nanvl(value / pow(10, {DIGITS_PER_MAGNITUDE} * magnitude), 1) AS DECIMAL(26, 17))"
    deltas = materialize(
        _build_value_changelog(read_feed(spark, data_dir, REVISIONS))
        .join(block_zips.where("zip IS NOT NULL"), "block_id")
        .withColumns(column_map(magnitude=magnitude_expr, units=units_expr))
        .groupBy("zip", "magnitude", *aliased_columns(moment="published_at"))
        .agg(
            *aliased_columns(
                new_blocks="sum(sign)", new_units="sum(if(sign > 0, units, -units))"
            )
        )
    )
    magnitudes = sorted(
        row.magnitude for row in deltas.select("magnitude").distinct().collect()
    )
    running_sums = {
        f"units_{i}": RunningAggregate(
            "sum", f"if(magnitude = {magnitude}, new_units, NULL)"
        )
        for i, magnitude in enumerate(magnitudes)
    }
    mean_terms = (
        f"if({name} = 0, 0, double({name}) / blocks * pow(10, {DIGITS_PER_MAGNITUDE * magnitude}))"
        for name, magnitude in zip(running_sums, magnitudes, strict=True)
    )
    active_scrapes = read_feed(spark, data_dir, SCRAPES).where("NOT delisted")
    cleaned = clean(
        active_scrapes, ["scrape_id", "scraped_at AS moment"], assumptions.bedrooms
    )
    prices = (
        cleaned.where("price > 0 AND zip IS NOT NULL")
        .select("scrape_id", "zip", "moment", "price")
        .distinct()
    )
    timeline = materialize(prices).unionByName(deltas, allowMissingColumns=True)
    # Deltas have a null scrape_id, so they sort before scrapes with the same timestamp.
    return (
        with_running_aggregates(
            timeline,
            ["zip"],
            ["moment", "scrape_id"],
            blocks=RunningAggregate("sum", "new_blocks"),
            **running_sums,
        )
        .where("scrape_id IS NOT NULL")
        .withColumns(
            column_map(
                zip_value=f"if(blocks > 0, {' + '.join(['0D', *mean_terms])}, NULL)"
            )
        )
        .selectExpr(
            "scrape_id",
            "zip",
            "price",
            "blocks",
            "zip_value",
            "zip_value / price AS nights_to_buy",
        )
    )


def _build_value_changelog(revisions: DataFrame) -> DataFrame:
    """Build a changelog of each block's latest-month ``value``: ``sign`` 1 adds the new value, -1 retracts the old.

    Revisions to earlier months are ignored.
    """
    valid_revisions = filter_valid_revisions(revisions).where("home_value > 0")
    releases = materialize(
        get_latest_rows(
            valid_revisions,
            ["block_id", "published_at"],
            ["value_month", "revision_id"],
        )
    )
    latest_value_agg = RunningAggregate(
        "max", "struct(value_month, published_at, home_value)"
    )
    return (
        with_running_aggregates(
            releases, ["block_id"], ["published_at"], known=latest_value_agg
        )
        .where("known IS NULL OR value_month >= known.value_month")
        .selectExpr(
            "block_id",
            "published_at",
            rows([(1, "home_value"), (-1, "known.home_value")], "sign", "value"),
        )
        .where("value IS NOT NULL")
    )
