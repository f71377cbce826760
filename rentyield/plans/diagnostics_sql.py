"""DuckDB reference queries for the diagnostic jobs."""

from rentyield.plans.analysis_sql import (
    AVAILABILITIES,
    CLEANED,
    LISTINGS,
    PROJECTED,
    STAGE_CTES,
    TIER_PRICES,
    VALID_DAYS,
    quantile_bounds_sql,
    valid,
)


def _band_report_sql(amounts_query: str, group_keys: str) -> str:
    return f"""
WITH amounts AS ({amounts_query}),
bands AS (SELECT {group_keys}, {quantile_bounds_sql(("amount",))} FROM amounts GROUP BY ALL)
SELECT {group_keys}, count(*) AS n, amount_lo AS lower_bound, amount_hi AS upper_bound,
       count(*) FILTER ({valid("amount")}) AS n_valid
FROM amounts JOIN bands USING ({group_keys}) WHERE amount <> 0 GROUP BY ALL"""


def _flag(price: str) -> str:
    return f"""CASE WHEN {price} IS NULL THEN 'missing' WHEN {price} = 0 THEN 'zero'
                    WHEN {price} < {price}_lo THEN 'low' WHEN {price} > {price}_hi THEN 'high' ELSE 'valid' END"""


PRICE_BAND_BOUNDS = _band_report_sql(
    f"""SELECT borough, bedrooms, unnest(['day', 'week', 'month']) AS tier,
               unnest([price, weekly_price, monthly_price]) AS amount FROM {CLEANED}""",
    "borough, bedrooms, tier",
)

AVAILABILITY_BAND_BOUNDS = _band_report_sql(
    f"SELECT unnest([30, 60, 90, 365]) AS horizon, unnest([{', '.join(AVAILABILITIES)}]) AS amount FROM listings",
    "horizon",
)

FLAG_PRICE_BAND = f"""{STAGE_CTES}
SELECT id, borough, day_ok AS day_valid, week_ok AS week_valid, month_ok AS month_valid, price_mask FROM flagged"""

FLAG_AVAILABILITY_BAND = f"""
SELECT id, {valid("availability_30")} AS valid_30, {valid("availability_60")} AS valid_60,
       {valid("availability_90")} AS valid_90, {valid("availability_365")} AS valid_365
FROM listings, (SELECT {quantile_bounds_sql(AVAILABILITIES)} FROM listings)"""

FLAG_PRICE_OUTLIERS = f"""
WITH bands AS (SELECT zip, bedrooms, {quantile_bounds_sql(TIER_PRICES)} FROM {CLEANED} GROUP BY ALL)
SELECT id, zip, bedrooms, {_flag("price")} AS day_flag, {_flag("weekly_price")} AS week_flag,
       {_flag("monthly_price")} AS month_flag,
       if(day_flag = 'valid', 1, 0) + if(week_flag = 'valid', 2, 0) + if(month_flag = 'valid', 4, 0) AS price_mask
FROM {CLEANED} JOIN bands USING (zip, bedrooms)"""

RENT_PER_SQFT = f"""{STAGE_CTES},
rates AS (SELECT *, 'day' AS tier FROM day_rates UNION ALL SELECT *, 'week' FROM week_rates
          UNION ALL SELECT *, 'month' FROM month_rates)
SELECT borough, tier, donors, measured_donors, rate,
       (SELECT count(*) FROM prepared WHERE prepared.borough = rates.borough AND filled_from = tier) AS filled
FROM rates"""

ANNUALIZE_AVAILABILITY = f"""
WITH repaired AS (
    SELECT id, coalesce({VALID_DAYS}, availability_365) AS annual_days,
           CASE WHEN {valid("availability_365")} THEN 365 WHEN {valid("availability_90")} THEN 90
                WHEN {valid("availability_60")} THEN 60 WHEN {valid("availability_30")} THEN 30 END AS source_days
    FROM listings, (SELECT {quantile_bounds_sql(AVAILABILITIES)} FROM listings))
SELECT id, source_days, annual_days, {valid("annual_days")} AS kept
FROM repaired, (SELECT {quantile_bounds_sql(("annual_days",))} FROM repaired)"""

COST_PER_SQFT = f"""{STAGE_CTES}
SELECT borough, zip, count(*) AS listings, sum(current_value) / nullif(sum(square_feet), 0) AS zip_rate,
       max(avg_cost_per_square_feet) AS borough_rate, zip_rate / nullif(borough_rate, 0) AS rate_ratio
FROM metrics WHERE current_value IS NOT NULL GROUP BY borough, zip"""

LISTING_ATTRITION = f"""{STAGE_CTES},
outcomes AS (
    SELECT borough,
           CASE WHEN zipcode IS NULL THEN 'no_zipcode'
                WHEN bedrooms IS DISTINCT FROM 2 THEN 'other_bedrooms'
                WHEN id NOT IN (SELECT id FROM prepared) THEN 'no_area'
                WHEN id NOT IN (SELECT id FROM trimmed) THEN 'availability_trimmed'
                WHEN id NOT IN (SELECT id FROM revenue) THEN 'no_valid_price'
                WHEN id NOT IN (SELECT id FROM metrics) THEN 'no_cost_rate'
                WHEN zip IS NULL THEN 'bad_zip' ELSE 'ranked' END AS outcome
    FROM {LISTINGS})
SELECT borough, outcome, count(*) AS listings, count(*) / sum(count(*)) OVER (PARTITION BY borough) AS share
FROM outcomes GROUP BY borough, outcome"""

ZIPCODE_VALUE_COVERAGE = f"""
WITH projected AS (
    SELECT zip, if(count(*) = 1, max(current_value), NULL) AS current_value FROM {PROJECTED} GROUP BY zip),
counted AS (
    SELECT zip, count(id) AS listings, count(*) FILTER (bedrooms = 2) AS two_bedroom_listings,
           count(DISTINCT borough) AS boroughs, max(current_value) AS current_value
    FROM {CLEANED} FULL JOIN projected USING (zip) WHERE zip IS NOT NULL GROUP BY zip)
SELECT zip, listings, two_bedroom_listings, boroughs,
       CASE WHEN listings = 0 THEN 'no_listings'
            WHEN zip NOT IN (SELECT region_name FROM home_values) THEN 'no_series'
            WHEN zip NOT IN (SELECT zip FROM projected) THEN 'other_city'
            WHEN current_value IS NULL THEN 'no_projection' ELSE 'valued' END AS status
FROM counted"""
