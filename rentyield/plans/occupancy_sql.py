"""DuckDB SQL for the occupancy jobs."""

from rentyield.plans.analysis_sql import SCRAPES

COUNTED_NIGHTS = f"""
WITH kept AS (
    SELECT *, scraped_at::DATE AS visit_day FROM {SCRAPES}
    QUALIFY row_number() OVER (PARTITION BY listing_id, visit_day ORDER BY scraped_at DESC, scrape_id DESC) = 1),
followed AS (SELECT *, lead(visit_day) OVER (PARTITION BY listing_id ORDER BY visit_day) AS next_day FROM kept),
calendar AS (
    SELECT *, visit_day + ahead::INTEGER AS night, 1 - availability_30 / 30 AS booked FROM followed, range(30) r(ahead))
SELECT * FROM calendar
WHERE (next_day IS NULL OR night < next_day) AND NOT delisted AND zip IS NOT NULL AND price > 0
  AND availability_30 BETWEEN 0 AND 30 AND availability_365 > 0"""

MONTHLY_BOOKED_REVENUE = f"""
SELECT zip, strftime(night, '%Y-%m') AS stay_month, count(DISTINCT listing_id) AS listings, count(*) AS nights,
       sum(booked) AS booked_nights, sum(booked * price) AS revenue, booked_nights / nights AS occupancy,
       revenue / nullif(booked_nights, 0) AS nightly_rate
FROM ({COUNTED_NIGHTS}) GROUP BY zip, stay_month"""

LISTING_SURVIVAL = f"""
WITH visits AS (
    SELECT * FROM {SCRAPES} QUALIFY scrape_id = max(scrape_id) OVER (PARTITION BY listing_id, scraped_at)),
starts AS (
    SELECT listing_id, borough, scraped_at AS started_at FROM visits WHERE NOT delisted
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at) = 1),
lives AS (
    SELECT starts.borough, bool_or(delisted) AS was_removed,
           coalesce(min(scraped_at) FILTER (delisted), max(scraped_at))::DATE - started_at::DATE AS duration
    FROM starts JOIN visits USING (listing_id) WHERE scraped_at >= started_at
    GROUP BY listing_id, starts.borough, started_at),
steps AS (
    SELECT borough, duration::INTEGER AS days,
           (sum(count(*)) OVER (PARTITION BY borough ORDER BY duration DESC))::BIGINT AS at_risk,
           count(*) FILTER (was_removed) AS removed, count(*) FILTER (NOT was_removed) AS censored
    FROM lives GROUP BY borough, duration)
SELECT *, product(1 - removed / at_risk) OVER (PARTITION BY borough ORDER BY days) AS survival FROM steps"""
