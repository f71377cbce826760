"""Test helpers for writing small input tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

Record = Mapping[str, object]

SNAPSHOT_TIME = datetime(2019, 7, 8)
MONTHS = [
    f"{index // 12}-{index % 12 + 1:02d}"
    for index in range(2007 * 12 + 6, 2017 * 12 + 6)
]
MONTH_COLUMNS = [f"m{month.replace('-', '_')}" for month in MONTHS]

_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "text": pa.string(),
    "time": pa.timestamp("us"),
    "bool": pa.bool_(),
}
_FEATURES = """neighbourhood_group_cleansed text, zipcode text, latitude double, longitude double, bedrooms double,
    square_feet double, price text, weekly_price text, monthly_price text, availability_30 long, availability_60 long,
    availability_90 long, availability_365 long"""
_MONTH_VALUES = ", ".join(f"{column} double" for column in MONTH_COLUMNS)
_COLUMNS = {
    "listings": f"""id long, last_scraped time, host_id long, title text, neighbourhood_cleansed text,
        property_type text, room_type text, accommodates long, bathrooms double, {_FEATURES},
        minimum_nights long, review_scores_rating double, instant_bookable bool""",
    "listing_scrapes": f"""scrape_id long, listing_id long, scraped_at time, received_at time, delisted bool,
        {_FEATURES}""",
    "listing_files": "file_id long, file_name text, landed_at time, body text",
    "home_values": f"region_id long, region_name long, city text, {_MONTH_VALUES}",
    "home_value_files": "file_id long, file_name text, body text",
    "block_values": f"block_id long, region_name long, city text, {_MONTH_VALUES}",
    "value_revisions": "revision_id long, block_id long, value_month text, home_value double, published_at time",
    "scenarios": "scenario_id long, day_ratio double, week_ratio double, month_ratio double, occupancy_rate double",
    "running_costs": """cost_id long, borough text, property_tax_rate double, cleaning_cost_per_stay double,
        platform_fee_rate double""",
}


def as_table(table_name: str, records: Sequence[Record]) -> pa.Table:
    """Build an Arrow table with the input table's schema, filling missing fields with null."""
    columns = (column.split() for column in _COLUMNS[table_name].split(","))
    return pa.Table.from_pylist(
        list(records), pa.schema((column, _TYPES[dtype]) for column, dtype in columns)
    )


def as_records(table_name: str, rows: Iterable[tuple]) -> list[dict]:
    """Convert tuples to dicts keyed by column name. Each tuple must include every column of the input table."""
    return [
        dict(zip(as_table(table_name, []).column_names, row, strict=True))
        for row in rows
    ]


def write_tables(data_dir: Path, **tables: Sequence[Record]) -> str:
    """Write each input table as a single Parquet file and return the data directory."""
    for table_name, records in tables.items():
        pq.write_table(
            as_table(table_name, records), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def append_feed_file(data_dir: Path, feed: str, records: Sequence[Record]) -> str:
    """Append one Parquet file to the feed's directory."""
    feed_dir = data_dir / f"{feed}.parquet"
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        as_table(feed, records),
        feed_dir / f"delivery-{len(list(feed_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def features(**overrides: object) -> dict[str, object]:
    """Return the raw features of a typical two-bedroom listing, with optional overrides."""
    location = {
        "neighbourhood_group_cleansed": "A",
        "zipcode": "10001",
        "latitude": 40.7,
        "longitude": -73.9,
    }
    availability = {
        "availability_30": 10,
        "availability_60": 20,
        "availability_90": 30,
        "availability_365": 200,
    }
    return {
        **location,
        **availability,
        "bedrooms": 2,
        "square_feet": 800,
        "price": "$100.00",
        **overrides,
    }


def listing(listing_id: int, **overrides: object) -> dict[str, object]:
    """Build a record for the listings snapshot."""
    return features(**{"id": listing_id, "last_scraped": SNAPSHOT_TIME, **overrides})


def make_scrape(
    scrape_id: int, listing_id: int, scraped_at: str, **overrides: object
) -> dict[str, object]:
    """Build a scrape record with no ingestion delay by default."""
    timestamp = datetime.fromisoformat(scraped_at)
    scrape = {
        "scrape_id": scrape_id,
        "listing_id": listing_id,
        "scraped_at": timestamp,
        "received_at": timestamp,
    }
    return features(**{**scrape, "delisted": False, **overrides})


def query(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows of a DataFrame as dicts."""
    return df.toArrow().to_pylist()


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = [tuple(row) for row in df.select(key_col, value_col).collect()]
    assert len(dict(pairs)) == len(pairs), f"{key_col} is not unique"
    return dict(pairs)


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle. The DataFrame must already have been collected."""
    counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = node.children()
        stack += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return counts


def assert_same_rows(
    df: DataFrame, expected: Iterable[Record | tuple], tolerance: float = 1e-8
) -> None:
    """Assert that rows match in any order, with a float tolerance. For mappings, also check column names and order."""
    expected = list(expected)
    if expected and isinstance(expected[0], Mapping):
        assert df.columns == list(expected[0])
        expected = [tuple(record.values()) for record in expected]
    actual = [tuple(record.values()) for record in collect_records(df)]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        (
            (2,)
            if value != value
            else (0,) if value is None else (1, _round_if_float(value))
        )
        for value in row
    ]


def _round_if_float(value: object) -> object:
    return float(f"{value:.7g}") if isinstance(value, float) else value


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected
