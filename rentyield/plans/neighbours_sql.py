"""DuckDB SQL for the nearest-neighbour jobs, using pairwise distances within a latitude band."""

from rentyield.plans.analysis_sql import CLEANED, LISTINGS, HAS_VALID_COORDINATES


def _nearest_neighbours_sql(origins: str, candidates: str, count: int) -> str:
    return f"""
    SELECT own.id, other.id AS nearest_id, other.zip AS nearest_zip, other.price AS nearest_price,
           2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(other.latitude - own.latitude) / 2), 2)
               + cos(radians(own.latitude)) * cos(radians(other.latitude))
                 * pow(sin(radians(other.longitude - own.longitude) / 2), 2)))) AS distance_m
    FROM {origins} AS own JOIN {candidates} AS other
      ON other.latitude BETWEEN own.latitude - 0.01 AND own.latitude + 0.01 AND other.id <> own.id
    WHERE round(distance_m, 3) <= 1000
    QUALIFY row_number() OVER (PARTITION BY own.id ORDER BY round(distance_m, 3), other.id) <= {count}"""


FILL_MISSING_ZIPCODES = f"""
WITH placed AS MATERIALIZED (SELECT id, zip, price, latitude, longitude FROM {LISTINGS} WHERE {HAS_VALID_COORDINATES}),
lacking AS (SELECT * FROM placed WHERE zip IS NULL),
nearest AS ({_nearest_neighbours_sql("lacking", "(SELECT * FROM placed WHERE zip IS NOT NULL)", 1)})
SELECT id, nearest_id, nearest_zip AS zip, distance_m FROM lacking LEFT JOIN nearest USING (id)"""

NEAREST_COMPARABLES = f"""
WITH homes AS MATERIALIZED (
    SELECT id, zip, price, latitude, longitude FROM {CLEANED} WHERE bedrooms = 2 AND price > 0 AND {HAS_VALID_COORDINATES}),
nearest AS ({_nearest_neighbours_sql("homes", "homes", 5)})
SELECT id, price, count(nearest_id)::INTEGER AS comparables, median(nearest_price) AS comparable_price,
       price / comparable_price AS price_ratio
FROM homes LEFT JOIN nearest USING (id) GROUP BY id, price"""
