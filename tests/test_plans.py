"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from rentyield.operators import lookup
from rentyield.operators.lookup import join_lookup
from rentyield.plans import block_values, investment, maps, profit
from rentyield.plans.analysis import listing_metrics
from rentyield.session import unless_set
from rentyield.sources.merged_table import MergedTable
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def no_automatic_broadcast(spark):
    with unless_set(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_cleaning_prunes_columns_and_pushes_down_filters(spark, odd_dir, plan_of):
    plan = plan_of(profit.clean_listings(spark, odd_dir))
    assert "IsNotNull(zipcode)" in re.search("PushedFilters.*", plan)[0]
    assert "title" not in plan


def test_analysis_avoids_listing_shuffles_and_python_udfs(
    spark, odd_dir, plan_of, no_automatic_broadcast
):
    plan = plan_of(listing_metrics(spark, odd_dir))
    assert plan.count("ReadSchema") == 1
    assert not re.search(r"\bExchange\b|NestedLoop|Cartesian|Python|Pandas", plan)


@pytest.mark.parametrize(
    "job",
    [
        block_values.project_block_values,
        block_values.monthly_value_change,
        block_values.value_drawdowns,
    ],
)
def test_time_series_jobs_do_not_shuffle(spark, odd_dir, plan_of, job):
    assert "Exchange" not in plan_of(job(spark, odd_dir))


def test_group_limit_is_applied_before_shuffle(spark, odd_dir, plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial", plan_of(maps.map_sample(spark, odd_dir))
    )


def test_global_running_total_avoids_single_partition(spark, odd_dir, plan_of):
    assert "SinglePartition" not in plan_of(
        investment.capital_return_curve(spark, odd_dir)
    )


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, plan_of, tight_limits, no_automatic_broadcast
):
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 10 < 9, NULL, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    joined_df = join_lookup(
        skewed_df,
        spark.range(1000).selectExpr("nullif(id, 0) AS key").groupBy("key").count(),
        ["key"],
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with unless_set(spark, skew_join_conf):
        assert joined_df.toArrow()["count"].to_pylist() == [1] * 90_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(("groups", "is_broadcast"), [(2, True), (3, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, plan_of, tight_limits, no_automatic_broadcast, groups, is_broadcast
):
    df = spark.range(4).selectExpr("nullif(id, 0) AS key")
    joined_df = join_lookup(
        df,
        spark.range(groups).selectExpr("nullif(id, 0) AS key", "id + 10 AS value"),
        ["key"],
    )
    assert ("Broadcast" in plan_of(joined_df)) == is_broadcast
    assert_same_rows(
        joined_df,
        [(key or None, key + 10 if key < groups else None) for key in range(4)],
    )


def test_large_lookup_is_computed_once(spark, tight_limits):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    assert (
        join_lookup(
            spark.range(5),
            spark.range(50).mapInArrow(count_rows, "id long"),
            ["id"],
            "inner",
        ).count()
        == 5
    )
    assert rows_processed.value == 50


def test_wide_rows_are_not_collected_before_size_check(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 50_000)
    wide_df = spark.range(20).selectExpr(
        "id", "array(struct(repeat('x', 20000))) AS texts"
    )
    original_to_arrow = type(wide_df).toArrow
    collected = []
    monkeypatch.setattr(
        type(wide_df),
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    pinned_df = lookup.pin(wide_df)
    assert not lookup.is_broadcastable(pinned_df) and pinned_df.count() == 20
    assert lookup.is_broadcastable(lookup.pin(wide_df.where("id < 2")))
    assert max(table.nbytes for table in collected) < 50_000


def test_merged_table_reads_unchanged_rows_without_shuffle(spark, tmp_path, plan_of):
    table = MergedTable(spark, str(tmp_path), ["id"])
    table.start_from(spark.range(1000).selectExpr("id", "'old' AS value"))
    table.merge(spark.range(998, 1002).selectExpr("id", "'new' AS value"), "batch-0")
    merged_df = table.read()
    unchanged_plan, upserted_plan = re.split(
        r"\n {3}\+- ", plan_of(merged_df).partition("\n\n")[0]
    )
    assert "LeftAnti" in unchanged_plan and not re.search(r"\bExchange", unchanged_plan)
    assert re.search(r"\bExchange.*LeftSemi", upserted_plan, re.DOTALL)
    assert_same_rows(merged_df.groupBy("value").count(), [("old", 998), ("new", 4)])
    assert "LessThanOrEqual(id,7)" in plan_of(table.read(only=spark.range(7, 8)))
