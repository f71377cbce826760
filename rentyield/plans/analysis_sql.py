"""DuckDB common table expressions for the profit analysis stages, shared by the other SQL modules.

The SQL is a reference implementation: it favours clarity over scalability and shares no code with the jobs.
"""


def nan_to_null_sql(column: str) -> str:
    """Return an expression that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def amount(column: str) -> str:
    """Return an expression that parses a currency string as a double, or null if it is malformed."""
    stripped = f"trim(replace(replace({column}, '$', ''), ',', ''), ' ')"
    return rf"CASE WHEN regexp_full_match({stripped}, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({stripped} AS DOUBLE) END"


def parse_listings_sql(table: str) -> str:
    """Return a subquery that parses raw listings and adds ``borough`` and ``zip``, without filtering rows."""
    numeric_exprs = ", ".join(
        f"{nan_to_null_sql(name)} AS {name}"
        for name in ("latitude", "longitude", "bedrooms", "square_feet")
    )
    price_exprs = ", ".join(
        f"{amount(name)} AS {name}"
        for name in ("price", "weekly_price", "monthly_price")
    )
    return f"""(
    SELECT * REPLACE (left(zipcode, 5) AS zipcode, {numeric_exprs}, {price_exprs}),
           neighbourhood_group_cleansed AS borough,
           CASE WHEN regexp_full_match(trim(left(zipcode, 5), ' '), '[0-9]+')
                THEN TRY_CAST(left(zipcode, 5) AS BIGINT) END AS zip
    FROM {table})"""


def quantile(value: str, fraction: float, window: str = "") -> str:
    """Return a linearly interpolated quantile expression that is exact when the two adjacent values are equal."""
    sorted_values = (
        f"list_sort(list(CAST({value} AS DOUBLE)) {window}, 'ASC', 'NULLS LAST')"
    )
    position = f"(CAST({fraction} AS DOUBLE) * (count({value}) {window} - 1))"
    lower_value, upper_value = (
        f"{sorted_values}[CAST({rounding}({position}) AS BIGINT) + 1]"
        for rounding in ("floor", "ceil")
    )
    return f"({lower_value} + ({upper_value} - {lower_value}) * ({position} - floor({position})))"


def quantile_bounds_sql(
    columns: tuple[str, ...], lower: float = 0.1, upper: float = 0.9
) -> str:
    """Return the quantile aggregates ``<column>_lo`` and ``<column>_hi`` over each column's non-zero values."""
    return ", ".join(
        f"{quantile(f'nullif({column}, 0)', fraction)} AS {column}_{suffix}"
        for column in columns
        for suffix, fraction in (("lo", lower), ("hi", upper))
    )


def valid(column: str) -> str:
    """Return a predicate that checks that a value is non-zero and within its quantile bounds."""
    return f"coalesce({column} <> 0 AND {column} BETWEEN {column}_lo AND {column}_hi, false)"


def place(metric: str, partition_clause: str = "") -> str:
    """Return an expression that ranks zip codes by a rounded metric, breaking ties by zip code."""
    return f"CAST(row_number() OVER ({partition_clause} ORDER BY round({metric}, 6) NULLS LAST, zip) AS INTEGER) AS place"


def unpivot_months_sql(table: str, key: str) -> str:
    """Return a subquery that unpivots a wide value table to ``value_month``, ``home_value``, ``filled`` and ``change``."""
    return f"""(
    SELECT *, filled / nullif(lag(filled) OVER (PARTITION BY {key} ORDER BY value_month), 0) - 1 AS change
    FROM (SELECT *, last_value(home_value IGNORE NULLS) OVER (PARTITION BY {key} ORDER BY value_month) AS filled
          FROM (SELECT {key}, region_name, city, replace(substr(name, 2), '_', '-') AS value_month,
                       {nan_to_null_sql("cell")} AS home_value
                FROM {table} UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^m[0-9]{{4}}_[0-9]{{2}}$'))))))"""


def month_index_sql(label: str) -> str:
    """Return an expression that converts a yyyy-MM label to a sequential month index."""
    return f"(TRY_CAST(left({label}, 4) AS INTEGER) * 12 + TRY_CAST(right({label}, 2) AS INTEGER))"


TIER_PRICES = ("price", "weekly_price", "monthly_price")
AVAILABILITIES = (
    "availability_30",
    "availability_60",
    "availability_90",
    "availability_365",
)

LISTINGS = parse_listings_sql("listings")
CLEANED = f"(SELECT * FROM {LISTINGS} WHERE zipcode IS NOT NULL)"
SCRAPES = parse_listings_sql("(SELECT DISTINCT * FROM listing_scrapes)")
HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)"

PROJECTED = f"""(
    SELECT *, base_value * pow(1 + mean_growth, 28) AS current_value
    FROM (SELECT region_id, region_name AS zip,
                 max(home_value) FILTER (value_month = '2017-06') AS base_value,
                 avg(change) FILTER (value_month > '2012-06') AS mean_growth
          FROM {unpivot_months_sql("home_values", "region_id")} WHERE city = 'New York' GROUP BY region_id, region_name))"""

VALID_TIERS = ", ".join(
    f"CASE WHEN borough IS NULL THEN {price} IS DISTINCT FROM 0 ELSE {valid(price)} END AS {tier}_ok"
    for tier, price in zip(("day", "week", "month"), TIER_PRICES, strict=True)
)
PRICE_MASK = "day_ok::INTEGER + 2 * week_ok::INTEGER + 4 * month_ok::INTEGER"
VALID_DAYS = f"""CASE WHEN {valid("availability_365")} THEN availability_365
                      WHEN {valid("availability_90")} THEN availability_90 / 90 * 365
                      WHEN {valid("availability_60")} THEN availability_60 / 60 * 365
                      WHEN {valid("availability_30")} THEN availability_30 / 30 * 365 END"""


def blended_price_sql(
    day_weight: str = "3",
    week_weight: str = "1",
    month_weight: str = "1",
    nights: tuple[int, int] = (1, 1),
) -> str:
    """Return an expression for the average of the valid tier prices, weighted by guest mix."""
    day_price, week_price, month_price = (
        f"coalesce({price}, 0) / {stay_nights}"
        for price, stay_nights in zip(TIER_PRICES, (1, *nights), strict=True)
    )
    return f"""CASE price_mask WHEN 0 THEN NULL WHEN 1 THEN {day_price} WHEN 2 THEN {week_price} WHEN 4 THEN {month_price}
        ELSE (if(day_ok, {day_weight} * {day_price}, 0) + if(week_ok, {week_weight} * {week_price}, 0) + if(month_ok, {month_weight} * {month_price}, 0))
             / (if(day_ok, {day_weight}, 0) + if(week_ok, {week_weight}, 0) + if(month_ok, {month_weight}, 0)) END"""


def _imputation_ctes(source: str, tier: str, price: str) -> str:
    return f"""
{tier}_rates AS MATERIALIZED (
    SELECT cohort, borough, count(*) AS donors, count(*) FILTER (was_measured) AS measured_donors,
           sum({price}) / nullif(sum(square_feet), 0) AS rate
    FROM {source} WHERE {tier}_ok AND square_feet <> 0 AND borough IS NOT NULL GROUP BY ALL),
after_{tier} AS MATERIALIZED (
    SELECT listing.* REPLACE (
        CASE WHEN {tier}_ok AND coalesce(square_feet, 0) = 0 AND rate <> 0 THEN {price} / rate
             ELSE square_feet END AS square_feet,
        CASE WHEN {tier}_ok AND coalesce(square_feet, 0) = 0 AND rate <> 0 THEN '{tier}'
             ELSE filled_from END AS filled_from)
    FROM {source} AS listing LEFT JOIN {tier}_rates USING (cohort, borough))"""


def build_stage_ctes(
    homes_query: str = f"SELECT *, 0 AS cohort FROM {CLEANED} WHERE bedrooms = 2",
    lower: float = 0.1,
    upper: float = 0.9,
    blended: str = blended_price_sql(),
    gap: str = "28",
) -> str:
    """Build the WITH clause deriving ``prepared``, ``revenue`` and ``metrics`` from ``homes_query``, per ``cohort``."""
    return f"""
WITH homes AS MATERIALIZED ({homes_query}),
price_bands AS MATERIALIZED (SELECT cohort, borough, {quantile_bounds_sql(TIER_PRICES, lower, upper)} FROM homes GROUP BY ALL),
flagged AS MATERIALIZED (
    SELECT homes.*, {VALID_TIERS}, {PRICE_MASK} AS price_mask,
           coalesce(square_feet <> 0, false) AS was_measured, CAST(NULL AS VARCHAR) AS filled_from
    FROM homes LEFT JOIN price_bands USING (cohort, borough)),
{_imputation_ctes("flagged", "day", "price")},
{_imputation_ctes("after_day", "week", "weekly_price")},
{_imputation_ctes("after_week", "month", "monthly_price")},
prepared AS (SELECT * FROM after_month WHERE square_feet IS NOT NULL),
first_bands AS MATERIALIZED (SELECT cohort, {quantile_bounds_sql(AVAILABILITIES, lower, upper)} FROM prepared GROUP BY ALL),
repaired AS MATERIALIZED (
    SELECT prepared.*, coalesce({VALID_DAYS}, availability_365) AS annual_days
    FROM prepared JOIN first_bands USING (cohort)),
second_band AS (SELECT cohort, {quantile_bounds_sql(("annual_days",), lower, upper)} FROM repaired GROUP BY ALL),
trimmed AS MATERIALIZED (SELECT * FROM repaired JOIN second_band USING (cohort) WHERE {valid("annual_days")}),
revenue AS MATERIALIZED (
    SELECT *, {blended} AS blended_price, blended_price * annual_days * 0.75e0 AS est_yearly_revenue
    FROM trimmed WHERE price_mask <> 0),
projected AS MATERIALIZED (SELECT * FROM {PROJECTED} QUALIFY count(*) OVER (PARTITION BY zip) = 1),
valued AS MATERIALIZED (
    SELECT revenue.*, mean_growth, base_value * pow(1 + mean_growth, {gap}) AS current_value
    FROM revenue LEFT JOIN projected USING (zip)),
cost_rates AS MATERIALIZED (
    SELECT cohort, borough, sum(current_value) / nullif(sum(square_feet), 0) AS avg_cost_per_square_feet
    FROM valued WHERE current_value IS NOT NULL GROUP BY ALL),
metrics AS MATERIALIZED (
    SELECT *, avg_cost_per_square_feet * square_feet AS est_cost,
           est_cost / nullif(est_yearly_revenue, 0) AS break_even_year,
           est_yearly_revenue / nullif(est_cost, 0) * 100 AS annual_roi
    FROM valued JOIN cost_rates USING (cohort, borough))"""


STAGE_CTES = build_stage_ctes()
