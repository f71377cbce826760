"""DuckDB SQL for the final table state after merging each feed in full."""

from rentyield.plans.analysis_sql import nan_to_null_sql
from rentyield.plans.block_values_sql import BLOCK_MONTHS

_FEATURES = """neighbourhood_group_cleansed, zipcode, latitude, longitude, bedrooms, square_feet, price, weekly_price,
    monthly_price, availability_30, availability_60, availability_90, availability_365"""

VALID_REVISIONS = f"""(
    SELECT * REPLACE ({nan_to_null_sql("home_value")} AS home_value) FROM value_revisions
    WHERE regexp_full_match(value_month, '[0-9]{{4}}-(0[1-9]|1[0-2])'))"""

UPSERT_LISTINGS = f"""
SELECT * EXCLUDE (delisted)
FROM (SELECT id, last_scraped AS version_at, NULL::BIGINT AS scrape_id, false AS delisted, {_FEATURES} FROM listings
      UNION ALL SELECT listing_id, scraped_at, scrape_id, delisted, {_FEATURES} FROM listing_scrapes)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version_at DESC, scrape_id DESC NULLS LAST) = 1 AND NOT delisted"""

MERGE_VALUE_REVISIONS = f"""
SELECT block_id, value_month, home_value, revision_id
FROM (SELECT block_id, value_month, home_value FROM {BLOCK_MONTHS} UNION ALL BY NAME SELECT * FROM {VALID_REVISIONS})
QUALIFY row_number() OVER (
        PARTITION BY block_id, value_month ORDER BY published_at DESC NULLS LAST, revision_id DESC) = 1
    AND home_value IS NOT NULL"""
