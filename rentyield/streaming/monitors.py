"""Streaming aggregations over the listing scrapes feed.

Each job processes all available data and returns its stored result. Call it again with the same
``output_dir`` to resume it or to process new data. Late rows are never dropped, and the result
does not depend on arrival order or batch boundaries.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentyield.functions.expressions import (
    PRECEDING_ROWS,
    aliased_columns,
    once,
    window_clause,
)
from rentyield.functions.parsing import money, positive_or_null
from rentyield.operators.cleaning import clean, parse_features
from rentyield.operators.ordered import RunningAggregate, with_running_aggregates
from rentyield.schema import SCRAPES
from rentyield.sources.merged_table import MergedTable
from rentyield.sources.workspace import job_folder, materialize
from rentyield.streaming.runner import (
    DEFAULT_BATCHES,
    process_available_batches,
    first_deliveries,
    read_feed_stream,
)

# Data quality conditions, counted over each day's deduplicated scrapes.
QUALITY_FINDINGS = {
    "late": "received_at > scraped_at + INTERVAL 24 HOURS",
    "removals": "delisted",
    "missing_zip": "NOT delisted AND zip IS NULL",
    "missing_price": "NOT delisted AND coalesce(price, 0) = 0",
    "missing_area": "NOT delisted AND coalesce(square_feet, 0) = 0",
}


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Monitor the feed for duplicates, late rows and missing values by arrival date. Writes ``feed_quality``."""
    job_dir = job_folder(spark, output_dir, "stream_feed_quality")
    table = MergedTable(spark, f"{job_dir}/feed_quality", ["received_day"])
    feed = read_feed_stream(spark, data_dir, SCRAPES, job_dir, batches)
    scrapes = parse_features(
        feed, ["scrape_id", "scraped_at", "received_at", "delisted"]
    ).select(
        "scrape_id",
        *aliased_columns(
            received_day="date(received_at)", scrapes="true", **QUALITY_FINDINGS
        ),
    )
    deliveries = scrapes.selectExpr("received_day", "true AS deliveries")

    def sum_by_day(counts: DataFrame) -> DataFrame:
        agg_exprs = {
            name: f"coalesce(sum(bigint({name})), 0)"
            for name in ("deliveries", "scrapes", *QUALITY_FINDINGS)
        }
        return counts.groupBy("received_day").agg(*aliased_columns(**agg_exprs))

    flags = deliveries.unionByName(first_deliveries(scrapes), allowMissingColumns=True)
    process_available_batches(
        flags,
        job_dir,
        lambda batch, batch_name: _merge_batch_aggregates(
            table, sum_by_day(batch), sum_by_day, batch_name
        ),
    )
    return table.read()


def stream_rolling_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    days: int = 7,
) -> DataFrame:
    """Maintain nightly price statistics per zip code over windows that slide daily. Writes ``rolling_prices``."""
    job_dir = job_folder(spark, output_dir, "stream_rolling_prices")
    table = MergedTable(spark, f"{job_dir}/rolling_prices", ["window_start", "zip"])
    active_scrapes = read_feed_stream(spark, data_dir, SCRAPES, job_dir, batches).where(
        "NOT delisted"
    )
    cleaned = clean(active_scrapes, ["scrape_id", "date(scraped_at) AS day"])
    # Block predicate pushdown, which would parse every zip code and price a second time.
    parsed = cleaned.withColumn("zip", once("zip")).withColumn("price", once("price"))
    valid_scrapes = parsed.where("zip IS NOT NULL AND price > 0")

    def combine_stats(windows: DataFrame) -> DataFrame:
        return windows.groupBy(*table.key).agg(
            *aliased_columns(
                scrapes="sum(scrapes)",
                mean_price="sum(mean_price * scrapes) / sum(scrapes)",
                min_price="min(min_price)",
                max_price="max(max_price)",
            )
        )

    def process_batch(scrapes: DataFrame, batch_name: str) -> None:
        agg_exprs = aliased_columns(
            scrapes="count(*)",
            mean_price="avg(price)",
            min_price="min(price)",
            max_price="max(price)",
        )
        daily_stats = scrapes.groupBy("day", "zip").agg(*agg_exprs)
        windows = daily_stats.selectExpr(
            "*", f"explode(sequence(day - {days - 1:d}, day)) AS window_start"
        )
        _merge_batch_aggregates(
            table, combine_stats(windows), combine_stats, batch_name
        )

    process_available_batches(
        first_deliveries(valid_scrapes.select("scrape_id", "day", "zip", "price")),
        job_dir,
        process_batch,
    )
    return table.read()


def stream_listing_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    longest_pause_days: int = 45,
) -> DataFrame:
    """Sessionize each listing's scrapes into continuous on-market periods (spells). A late scrape may merge two.

    Writes ``listing_spells``, with one array of spells per listing. The feed's time span bounds the array size.
    """
    job_dir = job_folder(spark, output_dir, "stream_listing_spells")
    table = MergedTable(spark, f"{job_dir}/listing_spells", ["listing_id"])
    active_scrapes = read_feed_stream(spark, data_dir, SCRAPES, job_dir, batches).where(
        "NOT delisted"
    )

    def process_batch(scrapes: DataFrame, batch_name: str) -> None:
        # Pre-aggregate by tumbling window: scrapes in a window as long as the maximum gap always share a spell.
        windowed = scrapes.groupBy(
            "listing_id",
            *aliased_columns(
                stretch=f"window(scraped_at, '{longest_pause_days:d} days')"
            ),
        )
        intervals = windowed.agg(
            *aliased_columns(
                first_seen="min(scraped_at)",
                last_seen="max(scraped_at)",
                scrapes="count(*)",
                free_days="sum(double(availability_30))",
                readings="count(availability_30)",
            )
        )
        intervals = materialize(intervals.drop("stretch"))
        if table.exists():
            existing_spells = table.read(
                only=intervals.select("listing_id")
            ).selectExpr("listing_id", "inline(spells)")
            intervals = existing_spells.unionByName(intervals)
        table.merge(_merge_intervals(intervals, longest_pause_days), batch_name)

    events = active_scrapes.select(
        "scrape_id", "listing_id", "scraped_at", "availability_30"
    )
    process_available_batches(first_deliveries(events), job_dir, process_batch)
    return (
        table.read()
        .selectExpr("listing_id", "inline(spells)")
        .selectExpr(
            "* EXCEPT (free_days, readings)",
            "try_divide(free_days, readings) AS mean_availability_30",
        )
    )


def _merge_intervals(pieces: DataFrame, longest_pause_days: int) -> DataFrame:
    """Merge each listing's intervals into ``spells`` where they overlap or are at most ``longest_pause_days`` apart."""
    order_by = ["first_seen", "last_seen"]
    previous_max_end = (
        f"max(last_seen) {window_clause(['listing_id'], order_by, PRECEDING_ROWS)}"
    )
    agg_exprs = {"first_seen": "min(first_seen)", "last_seen": "max(last_seen)"}
    agg_exprs |= {name: f"sum({name})" for name in ("scrapes", "free_days", "readings")}
    return (
        pieces.selectExpr(
            "*",
            f"first_seen > {previous_max_end} + INTERVAL {longest_pause_days:d} DAYS AS after_pause",
        )
        .selectExpr(
            "*",
            f"count_if(after_pause) {window_clause(['listing_id'], order_by)} AS spell",
        )
        .groupBy("listing_id", "spell")
        .agg(*aliased_columns(**agg_exprs))
        .groupBy("listing_id")
        .agg(
            *aliased_columns(
                spells=f"sort_array(collect_list(struct({', '.join(agg_exprs)})))"
            )
        )
    )


def stream_price_jumps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    factor: float = 1.5,
) -> DataFrame:
    """Emit an alert when a listing's nightly price rises or falls by ``factor`` or more between scrapes.

    Late and corrected scrapes are ordered by event time, so each batch recomputes the alerts for
    the affected listings and upserts those that are new, changed or retracted.
    Writes ``visits`` and ``price_alerts``.
    """
    job_dir = job_folder(spark, output_dir, "stream_price_jumps")
    key_cols = ["listing_id", "scraped_at"]
    visits = MergedTable(spark, f"{job_dir}/visits", key_cols, ["scrape_id"])
    alerts = MergedTable(spark, f"{job_dir}/price_alerts", key_cols)
    is_active = "scrape_id IS NOT NULL"
    alert_signature = "struct(scrape_id, previous_price)"

    def process_batch(scrapes: DataFrame, batch_name: str) -> None:
        affected_ids = visits.merge(scrapes, batch_name).select("listing_id")
        price_history = materialize(
            visits.read(only=affected_ids).where("price IS NOT NULL")
        )
        changes = (
            with_running_aggregates(
                price_history,
                ["listing_id"],
                ["scraped_at"],
                previous_price=RunningAggregate("last", "price"),
            )
            .where(
                f"previous_price > 0 AND greatest(price, previous_price) >= {factor} * least(price, previous_price)"
            )
            .selectExpr(
                "scrape_id",
                *key_cols,
                "previous_price",
                "price",
                "price / previous_price AS price_ratio",
            )
        )
        if alerts.exists():
            existing_alerts = alerts.read(only=affected_ids).where(is_active)
            joined = changes.join(
                existing_alerts.selectExpr(*key_cols, f"{alert_signature} AS was"),
                key_cols,
                "full",
            )
            changes = joined.where(f"was IS DISTINCT FROM {alert_signature}").select(
                *changes.columns
            )
        alerts.merge(changes, batch_name)

    feed = read_feed_stream(spark, data_dir, SCRAPES, job_dir, batches)
    price_expr = f"if(delisted, NULL, {positive_or_null(money('price'))}) AS price"
    process_available_batches(
        feed.selectExpr("scrape_id", *key_cols, price_expr), job_dir, process_batch
    )
    return alerts.read().where(is_active)


def _merge_batch_aggregates(
    table: MergedTable,
    aggregates: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_name: str,
) -> None:
    """Combine a batch's partial aggregates with the stored aggregates for the same keys and upsert the result."""
    if table.exists():
        aggregates = materialize(aggregates)
        aggregates = combine(
            table.read(only=aggregates.select(*table.key)).unionByName(aggregates)
        )
    table.merge(aggregates, batch_name)
