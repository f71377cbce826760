"""DuckDB SQL equivalents of the map layer jobs."""

from rentyield.plans.analysis_sql import LISTINGS, HAS_VALID_COORDINATES, STAGE_CTES

MAP_GRID = f"""
SELECT floor(latitude * 100)::BIGINT AS cell_y, floor(longitude * 100)::BIGINT AS cell_x, borough, count(*) AS listings,
       avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude, avg(price) FILTER (price > 0) AS mean_price,
       avg(square_feet) FILTER (square_feet > 0) AS mean_square_feet
FROM {LISTINGS} WHERE {HAS_VALID_COORDINATES} GROUP BY ALL"""

ROI_MAP_TILES = f"""{STAGE_CTES}
SELECT zoom::INTEGER AS zoom, floor((longitude + 180) / 360 * pow(2, zoom))::BIGINT AS tile_x,
       floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * pow(2, zoom))::BIGINT AS tile_y,
       count(*) AS listings, median(annual_roi) AS median_roi, avg(est_yearly_revenue) AS mean_revenue
FROM metrics, range(10, 16) AS zooms(zoom)
WHERE {HAS_VALID_COORDINATES} AND abs(latitude) < 85 AND abs(longitude) < 180 GROUP BY ALL"""
