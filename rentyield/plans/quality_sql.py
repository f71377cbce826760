"""DuckDB SQL equivalents of the listing data quality jobs."""

from rentyield.plans.analysis_sql import (
    LISTINGS,
    HAS_VALID_COORDINATES,
    parse_listings_sql,
)

_WITH_RAW_PRICES = parse_listings_sql(
    "(SELECT *, price AS day_text, weekly_price AS week_text, monthly_price AS month_text FROM listings)"
)

VALIDATE_LISTINGS = f"""
WITH checked AS MATERIALIZED {_WITH_RAW_PRICES}
SELECT id, 'missing_zip' AS problem FROM checked WHERE zipcode IS NULL
UNION ALL SELECT id, 'bad_zip' FROM checked WHERE zipcode IS NOT NULL AND zip IS NULL
UNION ALL SELECT id, 'missing_borough' FROM checked WHERE borough IS NULL
UNION ALL SELECT id, 'bad_price' FROM checked
    WHERE day_text IS NOT NULL AND coalesce(price, -1) < 0 OR week_text IS NOT NULL AND coalesce(weekly_price, -1) < 0
       OR month_text IS NOT NULL AND coalesce(monthly_price, -1) < 0
UNION ALL SELECT id, 'no_price' FROM checked
    WHERE NOT coalesce(price > 0 OR weekly_price > 0 OR monthly_price > 0, false)
UNION ALL SELECT id, 'bad_coordinates' FROM checked WHERE NOT coalesce({HAS_VALID_COORDINATES}, false)
UNION ALL SELECT id, 'availability_range' FROM checked
    WHERE least(availability_30, availability_60, availability_90, availability_365) < 0
       OR availability_30 > 30 OR availability_60 > 60 OR availability_90 > 90 OR availability_365 > 365
UNION ALL SELECT id, 'availability_order' FROM checked
    WHERE availability_30 > least(availability_60, availability_90, availability_365)
       OR availability_60 > least(availability_90, availability_365) OR availability_90 > availability_365"""

DOUBLE_POSTED_HOMES = f"""
SELECT id, min(id) OVER home AS home_id, count(*) OVER home AS postings, count(DISTINCT host_id) OVER home AS hosts,
       row_number() OVER (home ORDER BY last_scraped DESC, id) = 1 AS kept
FROM {LISTINGS} WHERE price > 0 AND {HAS_VALID_COORDINATES}
WINDOW home AS (PARTITION BY latitude, longitude, bedrooms, nullif(square_feet, 0), price)
QUALIFY postings > 1"""
