"""DuckDB SQL for the raw input profiling jobs."""

from itertools import combinations

from rentyield.plans.analysis_sql import CLEANED, nan_to_null_sql

_NUMERIC_TYPES = "('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')"


def _unpivot_cells_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, column_type, cell
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {table}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE {table}) USING (column_name)"""


_INPUT_CELLS = (
    f"({_unpivot_cells_sql('listings')} UNION ALL {_unpivot_cells_sql('home_values')})"
)

SUMMARIZE_INPUTS = f"""
SELECT table_name, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM (SELECT *, {nan_to_null_sql("TRY_CAST(cell AS DOUBLE)")} AS x FROM {_INPUT_CELLS} WHERE column_type IN {_NUMERIC_TYPES})
GROUP BY ALL"""

PROFILE_MISSING = f"""
SELECT table_name, column_name,
       count(*) FILTER (cell IS NULL OR column_type IN ('FLOAT', 'DOUBLE') AND cell LIKE '%nan') AS missing_count,
       missing_count / count(*) * 100 AS missing_perc,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY missing_count DESC, column_name) AS INTEGER) AS place
FROM {_INPUT_CELLS} GROUP BY table_name, column_name"""

PROFILE_TYPES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows, count(*)::INTEGER AS n_columns,
           count_if(column_type IN {_NUMERIC_TYPES} OR column_type = 'BOOLEAN')::INTEGER AS numeric_columns,
           count_if(column_type = 'VARCHAR')::INTEGER AS text_columns,
           count_if(column_type = 'BOOLEAN')::INTEGER AS bool_columns,
           n_columns - numeric_columns - text_columns AS other_columns
    FROM (DESCRIBE {table})"""
    for table in ("listings", "listing_scrapes", "home_values", "block_values")
)

CATEGORY_SHARES = f"""
SELECT column_name, cell AS category, count(*) AS n, n / (SELECT count(*) FROM listings) AS share,
       rank() OVER (PARTITION BY column_name ORDER BY n DESC) AS place
FROM ({_unpivot_cells_sql("listings")}) WHERE column_type IN ('VARCHAR', 'BOOLEAN') GROUP BY column_name, cell"""

NUMERIC_HISTOGRAMS = f"""
WITH measured AS (
    SELECT borough, unnest(['price', 'square_feet', 'availability_365']) AS measure,
           unnest([price, square_feet, availability_365]) AS x, unnest([25, 100, 30]) AS width
    FROM {CLEANED}),
bins AS (
    SELECT borough, measure, floor(x / width) * width AS bin_start, count(*) AS n
    FROM measured WHERE x <> 0 GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY borough, measure) AS share,
       sum(n) OVER (PARTITION BY borough, measure ORDER BY bin_start)
           / sum(n) OVER (PARTITION BY borough, measure) AS cumulative_share
FROM bins"""

FEATURE_CORRELATIONS = f"WITH cleaned AS MATERIALIZED {CLEANED}" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, {nan_to_null_sql(f"corr({a}, {b})")} AS pearson,
           {nan_to_null_sql("corr(rank_a, rank_b)")} AS spearman
    FROM (SELECT *, rank() OVER (ORDER BY {a}) + (count(*) OVER (PARTITION BY {a}) - 1) / 2 AS rank_a,
                 rank() OVER (ORDER BY {b}) + (count(*) OVER (PARTITION BY {b}) - 1) / 2 AS rank_b
          FROM cleaned WHERE {a} <> 0 AND {b} <> 0)"""
    for a, b in combinations(
        (
            "availability_365",
            "availability_90",
            "monthly_price",
            "price",
            "square_feet",
            "weekly_price",
        ),
        2,
    )
)
