"""DuckDB SQL equivalents of the streaming monitors, computed over the whole feed."""

from rentyield.plans.analysis_sql import SCRAPES, parse_listings_sql
from rentyield.plans.history_sql import CORRECTED_SCRAPES

STREAM_FEED_QUALITY = f"""
SELECT received_at::DATE AS received_day, count(*) AS deliveries, count(DISTINCT scrape_id) AS scrapes,
       count(DISTINCT scrape_id) FILTER (received_at > scraped_at + INTERVAL 24 HOUR) AS late,
       count(DISTINCT scrape_id) FILTER (delisted) AS removals,
       count(DISTINCT scrape_id) FILTER (NOT delisted AND zip IS NULL) AS missing_zip,
       count(DISTINCT scrape_id) FILTER (NOT delisted AND (price IS NULL OR price = 0)) AS missing_price,
       count(DISTINCT scrape_id) FILTER (NOT delisted AND (square_feet IS NULL OR square_feet = 0)) AS missing_area
FROM {parse_listings_sql("listing_scrapes")} GROUP BY ALL"""

STREAM_ROLLING_PRICES = f"""
SELECT scraped_at::DATE - back::INTEGER AS window_start, zip, count(*) AS scrapes, avg(price) AS mean_price,
       min(price) AS min_price, max(price) AS max_price
FROM {SCRAPES}, range(7) AS week(back) WHERE NOT delisted AND zip IS NOT NULL AND price > 0 GROUP BY ALL"""

STREAM_LISTING_SPELLS = f"""
WITH marked AS (
    SELECT *, scraped_at > lag(scraped_at) OVER (PARTITION BY listing_id ORDER BY scraped_at)
                           + INTERVAL 1080 HOUR AS resumed
    FROM {SCRAPES} WHERE NOT delisted),
spells AS (SELECT *, count(*) FILTER (resumed) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS spell FROM marked)
SELECT listing_id, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(*) AS scrapes,
       avg(availability_30) AS mean_availability_30
FROM spells GROUP BY listing_id, spell"""

STREAM_PRICE_JUMPS = f"""
SELECT scrape_id, listing_id, scraped_at,
       lag(price) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS previous_price,
       price, price / previous_price AS price_ratio
FROM {CORRECTED_SCRAPES} WHERE NOT delisted AND price > 0
QUALIFY price >= 1.5 * previous_price OR previous_price >= 1.5 * price"""
