"""Listing feature columns and the declared feed schemas."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

# The raw feature columns and their types, shared by the snapshot, the feed and the CSV exports.
FEATURES = {
    "neighbourhood_group_cleansed": "string",
    "zipcode": "string",
    "latitude": "double",
    "longitude": "double",
    "bedrooms": "double",
    "square_feet": "double",
    "price": "string",
    "weekly_price": "string",
    "monthly_price": "string",
    "availability_30": "bigint",
    "availability_60": "bigint",
    "availability_90": "bigint",
    "availability_365": "bigint",
}

# Maps each availability column to its horizon N. The column counts the available days in the next N days.
HORIZONS = {
    "availability_30": 30,
    "availability_60": 60,
    "availability_90": 90,
    "availability_365": 365,
}


class Tier(NamedTuple):
    """A pricing tier (daily, weekly or monthly), with its price column and its bit in ``price_mask``."""

    name: str
    price: str
    nights: int
    bit: int

    @property
    def is_valid(self) -> str:
        """SQL predicate that checks whether this tier's bit is set."""
        return f"(price_mask & {self.bit} != 0)"


TIERS = (
    Tier("day", "price", 1, 1),
    Tier("week", "weekly_price", 7, 2),
    Tier("month", "monthly_price", 30, 4),
)
PRICES = [tier.price for tier in TIERS]


class Feed(NamedTuple):
    """An append-only table. ``identity`` is its deduplication key and ``arrival`` its arrival timestamp column."""

    name: str
    columns: Mapping[str, str]
    identity: str
    arrival: str

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


SCRAPES = Feed(
    "listing_scrapes",
    {
        "scrape_id": "bigint",
        "listing_id": "bigint",
        "scraped_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "delisted": "boolean",
        **FEATURES,
    },
    identity="scrape_id",
    arrival="received_at",
)

REVISIONS = Feed(
    "value_revisions",
    {
        "revision_id": "bigint",
        "block_id": "bigint",
        "value_month": "string",
        "home_value": "double",
        "published_at": "timestamp_ntz",
    },
    identity="revision_id",
    arrival="published_at",
)


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Fail fast with a ``ValueError`` listing all missing columns, if there are any."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise ValueError(
            f"{dataset_name} lack the required columns: {', '.join(missing)}"
        )
