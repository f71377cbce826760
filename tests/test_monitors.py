"""Test the feed monitors' per-scrape processing cost and edge case handling. All scrapes are synthetic."""

from datetime import date, datetime

from rentyield.schema import SCRAPES
from rentyield.streaming import monitors
from rentyield.streaming.runner import (
    process_available_batches,
    first_deliveries,
    read_feed_stream,
)
from tests.support import assert_same_rows, append_feed_file, make_scrape


def test_deduplication_reads_state_once_per_key_per_batch(spark, tmp_path):
    for scrape_ids in ([1, 2, 3, 3, 3], [3, 4]):
        data_dir = append_feed_file(
            tmp_path,
            "listing_scrapes",
            [make_scrape(scrape_id, 1, "2019-01-01") for scrape_id in scrape_ids],
        )
    emitted_ids, active_queries = [], []

    def process_batch(batch_df, _):
        emitted_ids.extend(row.scrape_id for row in batch_df.collect())
        active_queries.extend(spark.streams.active)

    stream_df = read_feed_stream(spark, data_dir, SCRAPES, f"{tmp_path}/out", batches=2)
    process_available_batches(
        first_deliveries(stream_df.select("scrape_id")),
        f"{tmp_path}/out",
        process_batch,
    )
    lookup_counts = [
        progress.stateOperators[0].customMetrics["rocksdbGetCount"]
        for progress in active_queries[0].recentProgress
    ]
    assert sorted(emitted_ids) == [1, 2, 3, 4]
    assert sorted(lookup_counts) == [2, 3]


def test_listing_spells_handle_duplicate_and_incomplete_scrapes(spark, tmp_path):
    duplicated_scrapes = [
        make_scrape(1, 1, "2019-01-01"),
        make_scrape(2, None, "2019-01-02", availability_30=None),
        make_scrape(None, 2, "2019-01-03", availability_30=0),
    ]
    same_id_scrape = make_scrape(1, 1, "2019-01-05", availability_30=20)
    invalid_scrapes = [
        {**make_scrape(3, 1, "2019-01-06"), "scraped_at": None},
        make_scrape(4, 1, "2019-01-07", delisted=None),
    ]
    for scrapes in (
        duplicated_scrapes * 2,
        [],
        [*duplicated_scrapes, same_id_scrape, *invalid_scrapes],
    ):
        data_dir = append_feed_file(tmp_path, "listing_scrapes", scrapes)
    assert_same_rows(
        monitors.stream_listing_spells(spark, data_dir, f"{tmp_path}/out"),
        [
            (1, datetime(2019, 1, 1), datetime(2019, 1, 5), 2, 15),
            (None, datetime(2019, 1, 2), datetime(2019, 1, 2), 1, None),
            (2, datetime(2019, 1, 3), datetime(2019, 1, 3), 1, 0),
        ],
    )


def test_rolling_prices_parse_each_zip_code_and_price_once(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_deduplicate(stream_df):
        stream_df.explain()
        return first_deliveries(stream_df)

    monkeypatch.setattr(monitors, "first_deliveries", explain_and_deduplicate)
    data_dir = append_feed_file(
        tmp_path, "listing_scrapes", [make_scrape(1, 1, "2019-01-01")]
    )
    monitors.stream_rolling_prices(spark, data_dir, f"{tmp_path}/out")
    assert capsys.readouterr().out.count("RLIKE") == 2


def test_rolling_prices_handle_duplicate_and_incomplete_scrapes(spark, tmp_path):
    duplicated_scrapes = [
        make_scrape(1, 1, "2019-01-02"),
        make_scrape(None, None, "2019-01-02", zipcode="10001-1234", price="$1,100.00"),
    ]
    same_id_scrape = make_scrape(1, 1, "2019-01-02", price="300")
    invalid_scrapes = [
        *(
            make_scrape(2, 1, "2019-01-02", price=price)
            for price in (None, "", "ask", "$0.00", "-$40.00")
        ),
        *(
            make_scrape(3, 1, "2019-01-02", zipcode=zipcode)
            for zipcode in (None, "", "NY 10001")
        ),
        make_scrape(4, 1, "2019-01-02", delisted=None),
        {**make_scrape(5, 1, "2019-01-02"), "scraped_at": None},
    ]
    for scrapes in (
        duplicated_scrapes * 2,
        [],
        [*duplicated_scrapes, same_id_scrape, *invalid_scrapes],
    ):
        data_dir = append_feed_file(tmp_path, "listing_scrapes", scrapes)
    assert_same_rows(
        monitors.stream_rolling_prices(spark, data_dir, f"{tmp_path}/out", days=2),
        [(date(2019, 1, day), 10001, 3, 500, 100, 1100) for day in (1, 2)],
    )
