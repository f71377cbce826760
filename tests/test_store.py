from pathlib import Path
from types import SimpleNamespace

import pytest

from rentyield.plans import approximate, history, merges, quality
from rentyield.session import run_concurrently
from rentyield.sources.merged_table import COMPACTED, MergedTable
from rentyield.sources.store import (
    list_commits,
    publish,
    publish_once,
    publish_partitions,
    read_published,
)
from rentyield.sources.workspace import (
    materialize,
    materialize_with_cleanup,
    shared_folder,
    short_lived_scratch,
)
from tests.support import (
    MONTH_COLUMNS,
    assert_same_rows,
    collect_as_map,
    query,
    make_scrape,
    write_tables,
)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    publish(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        publish(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('stopped')) AS id"
            ),
            str(tmp_path),
        )
    assert read_published(spark, str(tmp_path)).count() == 3
    publish(spark.range(5), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 5


def test_publish_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    first_version_df = publish(spark.range(3), str(tmp_path))
    publish(spark.range(0), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
    assert (first_version_df.count(), read_published(spark, str(tmp_path)).count()) == (
        3,
        0,
    )


def test_publish_once_rebuilds_only_when_label_changes(spark, tmp_path):
    def run_stage(num_rows, label):
        return publish_once(
            spark, str(tmp_path), lambda: spark.range(num_rows), label
        ).count()

    assert [
        run_stage(1, "a"),
        run_stage(2, "a"),
        run_stage(3, "b"),
        run_stage(4, "a"),
    ] == [1, 1, 3, 4]


def test_publish_partitions_overwrites_only_selected_partitions(spark, tmp_path):
    def write(rows, replaced_months=()):
        return publish_partitions(
            spark.createDataFrame(rows, "month string, n int"),
            str(tmp_path),
            "month",
            replaced_months,
        )

    write([("2019-01", 1), ("2019-02", 2), ("2019-03", 3)])
    assert_same_rows(
        write([("2019-02", 20)], ["2019-02", "2019-03"]),
        [("2019-01", 1), ("2019-02", 20)],
    )


def test_single_month_ranking_rerun_preserves_other_months(spark, tmp_path):
    home_values = [
        {
            "region_id": 1,
            "region_name": 10001,
            "city": "New York",
            **dict.fromkeys(MONTH_COLUMNS, 3e5),
        }
    ]

    def run_ranking(price, months):
        scrapes = [
            make_scrape(1, 1, "2019-01-31 23:59:59", price=price),
            make_scrape(2, 1, "2019-02-01", price=price),
        ]
        data_dir = write_tables(
            tmp_path, listing_scrapes=scrapes, home_values=home_values
        )
        result_df = history.monthly_zipcode_ranking(
            spark, data_dir, f"{tmp_path}/out", months=months
        )
        return collect_as_map(result_df, "scrape_month", "break_even_year")

    assert run_ranking("$100", []) == {"2019-01": 20, "2019-02": 20}
    assert run_ranking("$200", ["2019-02"]) == {"2019-01": 20, "2019-02": 10}


def test_merge_handles_replayed_batches_and_compaction(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), ["key"], ["version"], compact_after=2)
    batches = [
        [(1, 1, "a"), (2, 5, "b")],
        [(1, 2, "c"), (1, 3, "d")],
        [(3, 1, "e")],
        [(2, 4, "late"), (3, 1, "same version")],
    ]
    for batch_id, rows in [*enumerate(batches), (2, batches[2])]:
        table.merge(
            spark.createDataFrame(rows, "key int, version int, value string"),
            f"batch-{batch_id}",
        )
    assert [commit.label for commit in list_commits(spark, str(tmp_path))] == [
        "batch-0",
        "batch-1",
        "batch-2",
        COMPACTED,
        "batch-3",
    ]
    assert collect_as_map(table.read(), "key", "value") == {
        1: "d",
        2: "b",
        3: "same version",
    }
    assert collect_as_map(
        table.read(only=spark.sql("SELECT 2 AS key")), "key", "value"
    ) == {2: "b"}


def test_every_listing_is_accepted_or_quarantined_unchanged(spark, odd_dir, tmp_path):
    invalid_ids = {
        row.id
        for row in quality.validate_listings(spark, odd_dir, str(tmp_path)).collect()
    }
    listings = query(odd_dir, "FROM listings")
    (commit,) = list_commits(spark, f"{tmp_path}/validated_listings")
    for verdict, is_invalid in (("accepted", False), ("quarantine", True)):
        partition_df = spark.read.parquet(f"{commit.path}/verdict={verdict}").drop(
            "problems"
        )
        assert_same_rows(
            partition_df,
            [row for row in listings if (row["id"] in invalid_ids) == is_invalid],
            tolerance=0,
        )


def test_materialize_writes_to_shared_folder(spark):
    (file_uri,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(file_uri.removeprefix("file:")).is_relative_to(
        shared_folder(spark).removeprefix("file:")
    )


def test_short_lived_scratch_removes_only_its_own_tables(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        (temp_file_uri,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert Path(temp_file_uri.removeprefix("file:")).exists()
    assert not Path(temp_file_uri.removeprefix("file:")).exists()
    assert retained_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_revisions_with_malformed_month_are_quarantined(spark, odd_dir, tmp_path):
    merges.merge_value_revisions(spark, odd_dir, str(tmp_path))
    is_malformed = (
        "regexp_full_match(value_month, '[0-9]{4}-(0[1-9]|1[0-2])') IS NOT TRUE"
    )
    quarantine_df = read_published(spark, f"{tmp_path}/quarantined_notices")
    assert_same_rows(
        quarantine_df.distinct(),
        query(odd_dir, f"SELECT DISTINCT * FROM value_revisions WHERE {is_malformed}"),
    )


def test_stored_sketches_count_each_listing_once(spark, tmp_path):
    scrapes = [
        make_scrape(1, 1, "2019-01-01"),
        make_scrape(2, 1, "2019-01-31"),
        make_scrape(3, 2, "2019-01-31"),
    ]
    data_dir = write_tables(
        tmp_path, listing_scrapes=[*scrapes, make_scrape(4, 1, "2019-02-01")]
    )
    approximate.approx_active_listings(spark, data_dir, f"{tmp_path}/out")
    sketches_df = read_published(spark, f"{tmp_path}/out/listing_sketches")
    counts_df = sketches_df.selectExpr(
        "zip", "scrape_month", "hll_sketch_estimate(sketch)"
    )
    assert_same_rows(counts_df, [(10001, "2019-01", 2), (10001, "2019-02", 1)])


def test_materialize_with_cleanup_keeps_result_and_removes_intermediates_across_threads(
    spark,
):
    intermediate_dfs = []

    def build():
        intermediate_dfs.extend(
            run_concurrently(
                spark, lambda: materialize(spark.range(2, numPartitions=1))
            )
        )
        return intermediate_dfs[0].selectExpr("id + 1")

    assert_same_rows(materialize_with_cleanup(spark, build), [(1,), (2,)])
    assert not Path(intermediate_dfs[0].inputFiles()[0].removeprefix("file:")).exists()
