"""DuckDB SQL equivalents of the streaming scores, projections and ranking, computed over the whole feeds."""

from rentyield.plans.analysis_sql import (
    PRICE_MASK,
    SCRAPES,
    STAGE_CTES,
    VALID_DAYS,
    VALID_TIERS,
    blended_price_sql,
    month_index_sql,
    parse_listings_sql,
    place,
    build_stage_ctes,
)
from rentyield.plans.merges_sql import MERGE_VALUE_REVISIONS, UPSERT_LISTINGS

STREAM_SCORE_LISTINGS = f"""{STAGE_CTES},
arrivals AS (
    SELECT scrapes.*, avg_cost_per_square_feet, {VALID_TIERS}, {PRICE_MASK} AS price_mask, {VALID_DAYS} AS annual_days,
           CASE WHEN square_feet <> 0 THEN square_feet
                WHEN day_ok AND day_rates.rate <> 0 THEN price / day_rates.rate
                WHEN week_ok AND week_rates.rate <> 0 THEN weekly_price / week_rates.rate
                WHEN month_ok AND month_rates.rate <> 0 THEN monthly_price / month_rates.rate END AS area
    FROM {SCRAPES} AS scrapes JOIN cost_rates USING (borough) JOIN first_bands USING (cohort)
    LEFT JOIN price_bands USING (borough) LEFT JOIN day_rates USING (borough)
    LEFT JOIN week_rates USING (borough) LEFT JOIN month_rates USING (borough)
    WHERE NOT delisted AND zipcode IS NOT NULL AND bedrooms = 2 AND avg_cost_per_square_feet IS NOT NULL)
SELECT scrape_id, listing_id, price_mask, area AS square_feet, annual_days,
       {blended_price_sql()} * annual_days * 0.75e0 AS est_yearly_revenue, avg_cost_per_square_feet * area AS est_cost,
       est_yearly_revenue / nullif(est_cost, 0) * 100 AS annual_roi
FROM arrivals"""

_MERGED_LISTINGS = parse_listings_sql(f"({UPSERT_LISTINGS})")
_MERGED_HOMES = f"SELECT *, 0 AS cohort FROM {_MERGED_LISTINGS} WHERE zipcode IS NOT NULL AND bedrooms = 2"

STREAM_ZIPCODE_RANKING = f"""{build_stage_ctes(_MERGED_HOMES)}
SELECT zip, {place("median(break_even_year)")}, count(*) AS listings, median(break_even_year) AS break_even_year
FROM metrics WHERE zip IS NOT NULL GROUP BY zip QUALIFY place <= 10"""

STREAM_VALUE_PROJECTION = f"""
WITH merged AS MATERIALIZED (
    SELECT *, {month_index_sql("value_month")} AS step FROM ({MERGE_VALUE_REVISIONS}) WHERE value_month <= '2020-06'),
calendar AS (SELECT block_id, unnest(generate_series(min(step), max(step))) AS step FROM merged GROUP BY block_id),
padded AS (
    SELECT *, last_value(home_value IGNORE NULLS) OVER (PARTITION BY block_id ORDER BY step) AS filled
    FROM calendar LEFT JOIN merged USING (block_id, step)),
changes AS (
    SELECT *, filled / nullif(lag(filled) OVER (PARTITION BY block_id ORDER BY step), 0) - 1 AS change FROM padded)
SELECT block_id, max(value_month) AS last_month, arg_max(filled, step) AS base_value,
       avg(change) FILTER (step > 2012 * 12 + 6) AS mean_growth,
       if(last_month = '2020-06', base_value,
          base_value * pow(1 + mean_growth, 2020 * 12 + 6 - max(step))) AS current_value
FROM changes GROUP BY block_id"""
