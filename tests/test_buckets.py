"""Tests that large batches are shuffled to match the base table's bucketing."""

from random import Random

import pytest

from rentyield.operators import lookup, versions
from rentyield.schema import FEATURES
from rentyield.session import unless_set
from rentyield.sources import buckets
from rentyield.sources.merged_table import MergedTable
from tests.support import assert_same_rows, shuffle_row_counts

SCHEMA = "a int, b string, version int, value int"


def test_large_upsert_shuffles_only_the_batch(spark, tmp_path):
    null_features = [
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in FEATURES.items()
    ]
    noon = "TIMESTAMP_NTZ '2019-07-08 12:00'"
    snapshot_df = spark.range(400_000).selectExpr(
        "id", f"{noon} AS last_scraped", *null_features
    )
    scraped_at = f"{noon} + make_dt_interval(int(id % 2) * 2 - 1) AS scraped_at"
    scrapes_df = spark.range(300_000, 420_000).selectExpr(
        "id AS listing_id", "id AS scrape_id", scraped_at, *null_features
    )
    versions_table = versions.listing_versions(spark, str(tmp_path), snapshot_df)
    versions_table.merge(
        versions.scrapes_as_versions(scrapes_df.selectExpr("*", "false AS delisted")),
        "batch-0",
    )

    new_session = spark.newSession()
    with unless_set(new_session, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        active_df = versions.filter_active_listings(
            versions.listing_versions(new_session, str(tmp_path), snapshot_df)
        )
        counts_df = active_df.selectExpr("count(*)", "count(scrape_id)")
        assert [tuple(row) for row in counts_df.collect()] == [(420_000, 70_000)]
    assert max(shuffle_row_counts(counts_df)) == 120_000
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize(
    ("stored_keys", "rows_per_bucket"), [(60, 20), (3, 1), (0, 20)]
)
def test_bucketed_merge_keeps_latest_rows_with_null_keys_and_versions(
    spark, tmp_path, monkeypatch, stored_keys, rows_per_bucket
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(buckets, "MOST_ROWS_PER_BUCKET", rows_per_bucket)
    rng = Random(1)
    keys = [(a, b) for a in (None, *range(24)) for b in (None, "", "x")]
    table, latest_by_key = (
        MergedTable(
            spark, f"{tmp_path}/with space", ["a", "b"], ["version"], compact_after=2
        ),
        {},
    )
    for batch_id, size in enumerate([stored_keys, 20, 20, 20]):
        rows = [
            (*key, rng.choice([None, 1, 2]), batch_id) for key in rng.sample(keys, size)
        ]
        batch_df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
        (
            table.merge(batch_df, f"batch-{batch_id}")
            if batch_id
            else table.start_from(batch_df)
        )
        latest_by_key |= {
            row[:2]: row
            for row in rows
            if (row[2] or 0) >= (latest_by_key.get(row[:2], row)[2] or 0)
        }
    assert_same_rows(table.read(), latest_by_key.values())


def test_large_key_lookup_does_not_shuffle_unrequested_groups(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), ["block", "month"], ["version"], bucket_columns=1
    )
    table.start_from(
        spark.range(800_000).selectExpr(
            "0 AS version", "id DIV 2 AS block", "id % 2 AS month"
        )
    )
    batch_df = spark.range(300_000, 410_000).selectExpr(
        "1 AS version", "id AS block", "1L AS month"
    )
    changed_keys_df = table.merge(batch_df, "batch-0").select("block")
    with unless_set(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df, full_df = (
            df.selectExpr("count(*)", "sum(version)")
            for df in (table.read(changed_keys_df, clustered=True), table.read())
        )
        assert [tuple(row) for row in filtered_df.collect() + full_df.collect()] == [
            (210_000, 110_000),
            (810_000, 110_000),
        ]
    assert max(shuffle_row_counts(filtered_df)) <= 200_000 + 110_000
    assert max(shuffle_row_counts(full_df)) == 110_000


@pytest.mark.parametrize("bucket_columns", [1, None])
def test_key_lookup_matches_null_keys_regardless_of_bucket_columns(
    spark, tmp_path, monkeypatch, bucket_columns
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(buckets, "MOST_ROWS_PER_BUCKET", 20)
    rng = Random(2)
    keys = [(a, b) for a in (None, *range(24)) for b in (None, "", "x")]
    base_rows = [(*key, 1, 0) for key in keys[:60]]
    updates = [(*key, rng.choice([None, 1, 2]), 1) for key in keys[::2]]
    latest_by_key = {
        row[:2]: row
        for row in sorted(base_rows + updates, key=lambda row: (row[2] or 0, row[3]))
    }
    writer = MergedTable(
        spark, str(tmp_path), ["a", "b"], ["version"], bucket_columns=bucket_columns
    )
    writer.start_from(spark.createDataFrame(base_rows, SCHEMA).coalesce(2))
    lookup_df = writer.merge(
        spark.createDataFrame(updates, SCHEMA).coalesce(2), "batch-0"
    ).where("nvl(a, 0) % 3 = 0")

    reader = MergedTable(spark, str(tmp_path), ["a", "b"], ["version"])
    group_rows = [row for row in latest_by_key.values() if (row[0] or 0) % 3 == 0]
    assert_same_rows(reader.read(), latest_by_key.values())
    assert_same_rows(reader.read(lookup_df.select("a")), group_rows)
    assert_same_rows(
        reader.read(lookup_df.select("a", "b")),
        [row for row in group_rows if row[:2] in keys[::2]],
    )
