"""DuckDB SQL equivalent of the monthly price drift job."""

from rentyield.plans.analysis_sql import LISTINGS, SCRAPES

PRICE_DRIFT = f"""
WITH seen AS (
    SELECT borough, strftime(scraped_at, '%Y-%m') AS scrape_month, price
    FROM {SCRAPES} WHERE NOT delisted AND price > 0),
both_samples AS (
    SELECT *, false AS is_baseline FROM seen
    UNION ALL SELECT borough, scrape_month, price, true
    FROM {LISTINGS} JOIN (SELECT DISTINCT borough, scrape_month FROM seen) USING (borough) WHERE price > 0),
gaps AS (
    SELECT *, count_if(is_baseline) OVER up_to / count_if(is_baseline) OVER whole
              - count_if(NOT is_baseline) OVER up_to / count_if(NOT is_baseline) OVER whole AS gap
    FROM both_samples
    WINDOW whole AS (PARTITION BY borough, scrape_month), up_to AS (PARTITION BY borough, scrape_month ORDER BY price))
SELECT borough, scrape_month, count(*) FILTER (is_baseline) AS n_baseline, count(*) FILTER (NOT is_baseline) AS n_month,
       median(price) FILTER (NOT is_baseline) / median(price) FILTER (is_baseline) AS median_ratio,
       max(abs(gap)) AS ks_distance
FROM gaps GROUP BY borough, scrape_month HAVING n_baseline > 0"""
