"""DuckDB SQL equivalents of the scrape history jobs."""

from rentyield.plans.analysis_sql import (
    SCRAPES,
    month_index_sql,
    place,
    build_stage_ctes,
)
from rentyield.plans.merges_sql import VALID_REVISIONS

CORRECTED_SCRAPES = f"""(
    SELECT * FROM {SCRAPES}
    QUALIFY row_number() OVER (PARTITION BY listing_id, scraped_at ORDER BY scrape_id DESC) = 1)"""

LISTING_PRICE_HISTORY = f"""
WITH marked AS (
    SELECT *, delisted IS DISTINCT FROM lag(delisted) OVER visits
              OR price IS DISTINCT FROM lag(price) OVER visits AS changed
    FROM {CORRECTED_SCRAPES} WINDOW visits AS (PARTITION BY listing_id ORDER BY scraped_at)),
runs AS (SELECT *, sum(changed::INTEGER) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS run FROM marked)
SELECT listing_id, min(scraped_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY listing_id ORDER BY run) AS valid_to,
       delisted, price, count(*) AS scrapes
FROM runs GROUP BY listing_id, run, delisted, price"""

MONTHLY_LISTING_TURNOVER = f"""
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(scraped_at))::TIMESTAMP, max(scraped_at), INTERVAL 1 MONTH)) AS start
    FROM listing_scrapes),
states AS (
    SELECT start, listing_id, if(delisted, NULL, zip) AS zip
    FROM months JOIN {SCRAPES} ON scraped_at < start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY start, listing_id ORDER BY scraped_at DESC, scrape_id DESC) = 1),
compared AS (SELECT *, lag(zip) OVER (PARTITION BY listing_id ORDER BY start) AS former FROM states),
events AS (
    SELECT start, zip, 1 AS active, (zip IS DISTINCT FROM former)::INTEGER AS entered, 0 AS departed FROM compared
    UNION ALL SELECT start, former, 0, 0, 1 FROM compared WHERE zip IS DISTINCT FROM former)
SELECT strftime(start, '%Y-%m') AS scrape_month, zip, sum(active)::BIGINT AS active, sum(entered)::BIGINT AS entered,
       sum(departed)::BIGINT AS departed
FROM events WHERE zip IS NOT NULL GROUP BY ALL"""

_MONTHLY_HOMES = f"""
    SELECT *, strftime(scraped_at, '%Y-%m') AS cohort FROM {SCRAPES}
    QUALIFY row_number() OVER (PARTITION BY listing_id, cohort ORDER BY scraped_at DESC, scrape_id DESC) = 1
        AND NOT delisted AND zipcode IS NOT NULL AND bedrooms = 2"""

MONTHLY_ZIPCODE_RANKING = f"""{build_stage_ctes(_MONTHLY_HOMES, gap=f"{month_index_sql('cohort')} - (2017 * 12 + 6)")}
SELECT cohort AS scrape_month, zip, {place("median(break_even_year)", "PARTITION BY cohort")}, count(*) AS listings,
       median(break_even_year) AS break_even_year
FROM metrics WHERE zip IS NOT NULL GROUP BY cohort, zip"""

RENT_TO_VALUE_ASOF = f"""
WITH visits AS (SELECT * FROM {SCRAPES} WHERE NOT delisted AND bedrooms = 2 AND price > 0 AND zip IS NOT NULL),
known AS (
    SELECT scrape_id, home_value
    FROM visits JOIN block_values ON region_name = zip JOIN {VALID_REVISIONS} USING (block_id)
    WHERE home_value > 0 AND published_at <= scraped_at
    QUALIFY row_number() OVER (
        PARTITION BY scrape_id, block_id ORDER BY value_month DESC, published_at DESC, revision_id DESC) = 1)
SELECT scrape_id, zip, price, count(home_value) AS blocks, avg(home_value) AS zip_value,
       zip_value / price AS nights_to_buy
FROM visits LEFT JOIN known USING (scrape_id) GROUP BY scrape_id, zip, price"""
