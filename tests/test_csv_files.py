"""Tests for CSV ingestion. All file contents, including the malformed ones, are synthetic."""

import csv
import gzip
import io
import os
import re
from dataclasses import replace
from datetime import datetime
from random import Random

import pytest

from rentyield.assumptions import DEFAULTS
from rentyield.functions.parsing import MISSING_TOKENS
from rentyield.plans import ingest, profiles
from rentyield.plans.analysis_sql import STAGE_CTES, place
from rentyield.plans.profiles_sql import SUMMARIZE_INPUTS
from rentyield.schema import FEATURES
from rentyield.session import unless_set
from rentyield.sources import csv_records, csv_splits, listing_files
from rentyield.sources.any_csv import read_csv
from rentyield.sources.landing import read_files
from rentyield.sources.store import list_commits, read_published
from rentyield.sources.workspace import materialize
from rentyield.streaming import exports
from tests.support import (
    MONTH_COLUMNS,
    MONTHS,
    assert_same_rows,
    collect_as_map,
    features,
    query,
    collect_records,
    write_tables,
)

CSV_COLUMNS = ["id", "title", *FEATURES]
HEADER = ",".join(
    ["id", "title", "price", *(column for column in FEATURES if column != "price")]
)
EMPTY_TRAILING_FIELDS = "," * 12


def _make_archive(bodies, arrival_times=None):
    timestamps = arrival_times or [datetime(2019, 7, 9)] * len(bodies)
    return [
        {
            "file_id": file_id,
            "file_name": "../same name.csv",
            "landed_at": landed_at,
            "body": body,
        }
        for file_id, (body, landed_at) in enumerate(
            zip(bodies, timestamps, strict=True), start=1
        )
    ]


def _as_csv(header, rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *rows])
    return buffer.getvalue()


IRREGULAR_CSV = "\r\n".join(
    [
        "",
        HEADER,
        f'1,"two\nlines ""q""\r\n","$1,200.00"{EMPTY_TRAILING_FIELDS}',
        "2,short",
        f"3,long,$5.00{EMPTY_TRAILING_FIELDS},",
        "",
        f'4,"N/A", $7 {EMPTY_TRAILING_FIELDS}',
        f'x,"back\\",NaN{EMPTY_TRAILING_FIELDS}',
        " ",
    ]
)
CSV_BODIES = [
    IRREGULAR_CSV,
    "",
    "\n\r\n",
    HEADER,
    HEADER.replace("title", "Title").replace(",zipcode", "") + "\n1\n",
    IRREGULAR_CSV,
]


def test_malformed_records_are_rejected_and_short_records_padded(spark, tmp_path):
    data_dir = write_tables(tmp_path, listing_files=_make_archive(CSV_BODIES[:5]))
    expected = [
        (1, 'two\nlines "q"\r\n', "$1,200.00"),
        (2, "short", None),
        (4, None, " $7 "),
        (None, "back\\", None),
        (None,) * 3,
    ]
    for _ in range(2):
        assert_same_rows(
            ingest.load_listing_files(spark, data_dir, f"{tmp_path}/out").select(
                "id", "title", "price"
            ),
            expected,
        )
    assert len(list_commits(spark, f"{tmp_path}/out/raw_listings")) == 1
    assert_same_rows(
        read_published(spark, f"{tmp_path}/out/listing_rejects").drop("path"),
        [
            (1, 3, "too_many_fields"),
            (2, 0, "empty"),
            (3, 0, "empty"),
            (5, 0, "missing_columns"),
        ],
    )


def test_audit_accounts_for_every_file(spark, tmp_path):
    assert_same_rows(
        ingest.audit_listing_files(
            spark, write_tables(tmp_path, listing_files=_make_archive(CSV_BODIES))
        ),
        [
            (1, "ok", None, 6, 1, 2, 5, None),
            (2, "empty", None, 0, 0, 0, 0, None),
            (3, "empty", None, 0, 0, 0, 0, None),
            (4, "ok", None, 0, 0, 0, 0, None),
            (5, "missing_columns", "title,zipcode", 1, 0, 1, 0, None),
            (6, "ok", None, 6, 1, 2, 5, 1),
        ],
    )


def test_sample_file_parsing_matches_stdlib_csv_reader(spark, sample_dir):
    expected = []
    for file in query(sample_dir, "FROM listing_files"):
        header, *records = [
            row for row in csv.reader(io.StringIO(file["body"], newline="")) if row
        ] or [[]]
        valid_records = (
            dict(zip(header, row))
            for row in records
            if set(CSV_COLUMNS) <= set(header) and len(row) <= len(header)
        )
        raw_rows = (
            [record.get(name) for name in ("title", "zipcode", "price")]
            for record in valid_records
        )
        expected += [
            (
                file["file_id"],
                *(None if text in MISSING_TOKENS else text for text in row),
            )
            for row in raw_rows
        ]
    loaded_df = ingest.load_listing_files(spark, sample_dir)
    assert_same_rows(loaded_df.select("file_id", "title", "zipcode", "price"), expected)


def _make_csv_exports(listings):
    """Split the listings across three CSV bodies that differ in column order, quoting and line endings."""
    layouts = [
        (CSV_COLUMNS, {}),
        (CSV_COLUMNS[::-1], {"quoting": csv.QUOTE_ALL}),
        (["host_id", *CSV_COLUMNS], {"lineterminator": "\n"}),
    ]
    return [
        _as_csv(
            columns,
            ([row[column] for column in columns] for row in listings[i::3]),
            **dialect,
        )
        for i, (columns, dialect) in enumerate(layouts)
    ]


def _normalize_csv_nulls(row):
    """Return a listing's CSV columns, using None for values that CSV cannot distinguish from null."""
    return {
        name: None if str(row[name]) in ("", "N/A", "NaN", "nan") else row[name]
        for name in CSV_COLUMNS
    }


def test_listings_round_trip_through_csv(spark, odd_dir, tmp_path):
    listings = query(odd_dir, "FROM listings")
    listings[0]["title"] = "a very long title, " * 20_000
    loaded_df = ingest.load_listing_files(
        spark,
        write_tables(
            tmp_path, listing_files=_make_archive(_make_csv_exports(listings))
        ),
    )
    expected = [
        {"file_id": i % 3 + 1} | _normalize_csv_nulls(row)
        for i, row in enumerate(listings)
    ]
    assert_same_rows(loaded_df, expected, tolerance=0)


def _read_in_splits(spark, folder, monkeypatch, split_bytes):
    """Return a folder's CSV records and the lines materialized by the scan. Only that scan uses `split_bytes`."""
    settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
    }
    materialized_dfs = []

    def materialize_spy(df, **options):
        with unless_set(spark, {} if materialized_dfs else settings):
            materialized_dfs.append(materialize(df, **options))
        return materialized_dfs[-1]

    monkeypatch.setattr(csv_splits, "materialize", materialize_spy)
    return csv_records.read_records(read_files(spark, str(folder))), materialized_dfs[0]


@pytest.mark.parametrize(("split_bytes", "chunk_lines"), [(7, 1000), (10_000, 2)])
def test_fields_round_trip_with_random_quoting_and_line_endings(
    spark, tmp_path, monkeypatch, split_bytes, chunk_lines
):
    # Tiny splits or chunks force most records to cross a boundary.
    monkeypatch.setattr(csv_splits, "CHUNK_LINES", chunk_lines)
    rng, expected = Random(6), []

    def encode_field(field):
        must_quote = re.search(r'^"|[,\n]|\r\Z', field)
        return (
            '"' + field.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.3
            else field
        )

    for file_id in range(60):
        body = '"a ""b""\n",c,d'
        for record_no in range(1, file_id // 4):
            num_fields = rng.randint(2, 4)
            fields = [
                "".join(rng.choices('xé ,"\r\n\\#', k=rng.randint(0, 4)))
                for _ in range(num_fields)
            ]
            body += rng.choice(["\n", "\r\n", "\n\r\n\n"]) + ",".join(
                map(encode_field, fields)
            )
            expected.append((file_id, record_no, num_fields - 3, [*fields, None][:3]))
        (tmp_path / f"file_{file_id}.csv").write_bytes(
            (body + rng.choice(["", "\n", "\r\n"])).encode()
        )
    content = _read_in_splits(spark, tmp_path, monkeypatch, split_bytes)[0]
    records_df = content.records(
        content.headers, csv_records.header_positions_expr(['a "b"\n', "c", "d"])
    )
    assert_same_rows(
        records_df.select("file_id", "record_no", "surplus", "fields"), expected
    )


def test_large_multiline_csv_is_read_in_parallel(spark, odd_dir, tmp_path, monkeypatch):
    listings = query(odd_dir, "FROM listings")
    # This title spans entire splits, and its lines look like CSV records.
    listings[400]["title"] = (
        f"{HEADER}\n" + f'7,"not a record",$1{EMPTY_TRAILING_FIELDS}\n\n' * 1000
    )
    (tmp_path / "all.csv").write_bytes(
        _as_csv(
            CSV_COLUMNS, ([row[name] for name in CSV_COLUMNS] for row in listings)
        ).encode()
    )
    content, lines_df = _read_in_splits(spark, tmp_path, monkeypatch, split_bytes=3000)
    assert lines_df.selectExpr("shiftright(serial, 33) AS task").distinct().count() >= 7
    expected = [
        {"record_no": record_no} | _normalize_csv_nulls(row)
        for record_no, row in enumerate(listings, 1)
    ]
    assert_same_rows(
        listing_files.listings(content, "record_no"), expected, tolerance=0
    )


def test_oversized_record_rejects_only_its_listing_or_home_value_file(spark, tmp_path):
    wide_records = ["," * 1_000_000, '"a",' * 1_000_000 + '"b\nc"']
    releases = [
        f"RegionName,City,2017-01\n1,X,5{extra}"
        for extra in ("", *(f",{record}" for record in wide_records))
    ]
    export = "\n".join([HEADER, "1,before", *wide_records, "2,after"])
    data_dir = write_tables(
        tmp_path,
        listing_files=_make_archive([export]),
        home_value_files=_make_archive(releases),
    )
    assert collect_as_map(
        ingest.load_listing_files(spark, data_dir), "id", "title"
    ) == {1: "before", 2: "after"}
    assert_same_rows(
        ingest.audit_listing_files(spark, data_dir), [(1, "ok", None, 4, 2, 2, 2, None)]
    )
    assert_same_rows(
        ingest.load_home_value_files(spark, data_dir), [(1, 1, "X", "2017-01", 5)]
    )


def test_bare_carriage_return_is_not_a_line_terminator(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        listing_files=_make_archive(
            [f"{HEADER}\r\n1,a\rb,$5{EMPTY_TRAILING_FIELDS}\r\n"]
        ),
    )
    assert_same_rows(
        ingest.load_listing_files(spark, data_dir).select("id", "title", "price"),
        [(1, "a\rb", "$5")],
    )


def test_rerun_detects_modified_and_removed_files(spark, tmp_path):
    def load_prices(*prices):
        data_dir = write_tables(
            tmp_path,
            listing_files=_make_archive(
                [f"{HEADER}\n1,flat,{price}" for price in prices]
            ),
        )
        return collect_as_map(
            ingest.load_listing_files(spark, data_dir, f"{tmp_path}/out"),
            "file_id",
            "price",
        )

    def get_output_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("out/**/*")
            if path.is_file()
        }

    assert load_prices(100, 5) == {1: "100", 2: "5"}
    assert load_prices(900, 77777) == {1: "900", 2: "77777"}
    assert load_prices(100) == {1: "100"}
    mtimes_before = get_output_mtimes()
    assert load_prices(100) == {1: "100"} and get_output_mtimes() == mtimes_before


def test_overwritten_file_of_same_size_is_reloaded(spark, tmp_path):
    file = tmp_path / "landing" / "2019-07-09T01.12.32_42.csv"
    file.parent.mkdir()
    for value in (100, 900):
        file.write_text(f"RegionName,City,2017-01\n1,X,{value}")
        os.utime(file, (value, value))
        values_df = ingest.ingest_home_values(
            read_files(spark, str(file.parent)), f"{tmp_path}/out"
        )
        assert collect_as_map(values_df, "file_id", "home_value") == {42: value}


def test_pipeline_preserves_all_source_columns(spark, tmp_path):
    base_listing = dict.fromkeys(CSV_COLUMNS) | features(id=1)
    extra_fields = [
        [
            ("summary", ' a "view",\n'),
            ("Zip", "z"),
            ("odd. `name`", "o"),
            ("summary", "second"),
            ("", "blank"),
        ],
        [("host_id", "007"), ("room_type", "N/A"), ("Summary", "other case")],
    ]
    bodies = [
        _as_csv(names, [values])
        for names, values in (
            zip(*fields, *base_listing.items()) for fields in extra_fields
        )
    ]
    release = "RegionName,City,2019-09,2019-10\n10001,New York,400000,400000"
    archives = {
        "listing_files": _make_archive([*bodies, "id,unseen\n1,2"]),
        "home_value_files": _make_archive([release]),
    }
    profit_df = ingest.profit_dataset_from_files(
        spark, write_tables(tmp_path, **archives), f"{tmp_path}/out"
    )
    metrics = (10001, 800, 15_000, 400_000, 400 / 15, 3.75)
    expected = [
        (1, 1, None, ' a "view",\n', *[None] * 5, *metrics),
        (2, 1, None, None, "007", *[None] * 4, *metrics),
    ]
    assert_same_rows(profit_df, expected)
    for table in ("prepared_listings", "revenue", "listing_metrics"):
        published_df = read_published(spark, f"{tmp_path}/out/full_{table}")
        assert (
            set(CSV_COLUMNS) < set(published_df.columns)
            and "unseen" not in published_df.columns
        )
        passthrough_df = published_df.select(
            "file_id", "Zip_2", "`odd. ``name```", "_2", "Summary_2"
        )
        assert_same_rows(
            passthrough_df,
            [(1, "z", "o", "blank", None), (2, None, None, None, "other case")],
        )


def test_truncated_gzip_is_rejected_entirely(spark, tmp_path):
    landing_dir = tmp_path / "with space"
    landing_dir.mkdir()
    content = gzip.compress(
        (
            "\N{BYTE ORDER MARK}"
            + HEADER
            + "".join(f"\n{listing_id},flat" for listing_id in range(20_000))
        ).encode()
    )
    (landing_dir / "whole.csv.gz").write_bytes(content)
    (landing_dir / "cut_7.csv.gz").write_bytes(content[:-500])
    (landing_dir / "notes.txt").write_text("not an export")
    assert (
        ingest.ingest_listings(
            read_files(spark, str(landing_dir)), str(tmp_path)
        ).count()
        == 20_000
    )
    assert_same_rows(
        read_published(spark, f"{tmp_path}/listing_rejects").drop("path"),
        [(7, 0, "unreadable")],
    )


def test_read_csv_merges_columns_by_name_and_infers_types_from_all_values(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "count,size,open,note,unused\n1,2,True,7,\n2,N/A,false\n3,4,true,x,,extra\n"
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"count,size,open,note,unused,2012-06\n4,2.5,,seven,NA,1e3")
    )
    (tmp_path / "c.csv").write_text("\n")
    df = read_csv(read_files(spark, str(tmp_path)))
    assert df.columns == ["count", "size", "open", "note", "unused", "2012-06"]
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
        "double",
    ]
    expected = [
        (1, 2, True, "7", None, None),
        (2, None, False, None, None, None),
        (4, 2.5, None, "seven", None, 1000),
    ]
    assert_same_rows(df, expected)
    means = collect_as_map(
        profiles.summarize_csv_folder(spark, str(tmp_path)), "column_name", "mean"
    )
    assert means == {"count": 7 / 3, "size": 2.25, "unused": None, "2012-06": 1000}


def test_file_summary_matches_source_table_summary(spark, odd_dir, tmp_path):
    archives = {
        "listing_files": _make_archive(
            _make_csv_exports(query(odd_dir, "FROM listings"))
        ),
        "home_value_files": [],
    }
    summary_df = profiles.summarize_delivered_files(
        spark, write_tables(tmp_path, **archives)
    )
    expected = [
        row
        for row in query(odd_dir, SUMMARIZE_INPUTS)
        if row["column_name"] in CSV_COLUMNS
    ]
    common_columns_df = summary_df.where("column_name != 'host_id'")
    assert_same_rows(
        common_columns_df, [row | {"table_name": "listing_files"} for row in expected]
    )
    assert summary_df.count() == len(expected) + 1


def test_home_value_ingestion_is_all_or_nothing_per_file(spark, tmp_path):
    bodies = [
        '"2012-07","City",Note 2012-01,"RegionName","2012-06"\r\n2,"A, B",x,07030,1e3\r\n\r\nNA,null\r\nNA,null',
        "RegionName,City,2017-01\nnone,X,much\n",
        "RegionName,City,2017-01\n1,X,5\n2,X,5,6\n",
        "RegionName,city,2017-01\n1,X,5\n",
        "RegionName,City\n1,X\n",
        "",
    ]
    values_df = ingest.load_home_value_files(
        spark,
        write_tables(tmp_path, home_value_files=_make_archive(bodies)),
        str(tmp_path),
    )
    padded_rows = [(1, None, None, "2012-07", None), (1, None, None, "2012-06", None)]
    assert_same_rows(
        values_df,
        [
            (1, 7030, "A, B", "2012-07", 2),
            (1, 7030, "A, B", "2012-06", 1000),
            *padded_rows * 2,
            (2, None, "X", "2017-01", None),
        ],
    )
    reasons = collect_as_map(
        read_published(spark, f"{tmp_path}/home_value_rejects"), "file_id", "reason"
    )
    assert reasons == {
        3: "too_many_fields",
        4: "missing_columns",
        5: "no_month_columns",
        6: "empty",
    }


def test_report_from_files_resumes_after_failure_and_matches_table_report(
    spark, odd_dir, tmp_path, monkeypatch
):
    listings, home_values = query(odd_dir, "FROM listings"), query(
        odd_dir, "FROM home_values"
    )
    write_tables(
        tmp_path,
        listings=[_normalize_csv_nulls(row) for row in listings],
        home_values=home_values,
    )
    series = [
        [row["region_name"], row["city"], *map(row.get, MONTH_COLUMNS)]
        for row in home_values
    ]
    late_start_series = [row for row in series if not any(row[2:62])]
    releases = [
        _as_csv(
            ["RegionName", "City", *MONTHS],
            (row for row in series if row not in late_start_series),
        ),
        _as_csv(
            ["RegionName", "City", *MONTHS[60:]],
            (row[:2] + row[62:] for row in late_start_series),
        ),
        _as_csv(["RegionName", "City", "2018-01"], [(10001, "Elsewhere", 5)]),
    ]
    archives = {
        "listing_files": _make_archive(_make_csv_exports(listings)),
        "home_value_files": _make_archive(releases),
    }
    data_dir = write_tables(tmp_path, **archives)
    output_dir = f"{tmp_path}/out"

    def simulate_failure(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "with_home_values", simulate_failure)
        ingest.profit_report_from_files(spark, data_dir, output_dir)
    assert not list_commits(spark, f"{output_dir}/zipcode_report")

    report_sql = f"""{STAGE_CTES} SELECT zip, {place("median(break_even_year)")}, count(*) AS listings,
                                 median(break_even_year) AS break_even_year, median(annual_roi) AS annual_roi
                          FROM metrics WHERE zip IS NOT NULL GROUP BY zip"""
    expected = query(data_dir, report_sql)
    assert_same_rows(
        ingest.profit_report_from_files(spark, data_dir, output_dir), expected
    )
    for table in (
        "raw_listings",
        "prepared_listings",
        "revenue",
        "projected_values",
        "listing_metrics",
    ):
        assert len(list_commits(spark, f"{output_dir}/{table}")) == 1

    half_occupancy_df = ingest.profit_report_from_files(
        spark, data_dir, output_dir, replace(DEFAULTS, occupancy_rate=0.375)
    )
    assert collect_as_map(half_occupancy_df, "zip", "annual_roi") == pytest.approx(
        {row["zip"]: row["annual_roi"] / 2 for row in expected}
    )


def test_stream_keeps_latest_record_per_listing(spark, tmp_path):
    bodies = [
        f"{HEADER}\n1,latest file\n2,first of two\n2,last of two\n,no id",
        f"{HEADER}\n1,earlier file\n3,smaller file id\n4,only",
        f"{HEADER}\n3,greater file id\n4,too long,{EMPTY_TRAILING_FIELDS},",
        "id,title\n1,rejected file",
        f"{HEADER}\n1,delivered last but landed first\n5,new",
    ]
    noon = datetime(2019, 7, 9, 12)
    archive = _make_archive(
        bodies,
        [
            noon.replace(microsecond=10),
            noon,
            noon,
            noon.replace(day=20),
            noon.replace(day=1),
        ],
    )
    output_dir = f"{tmp_path}/out"
    expected = {1: "latest file", 2: "last of two", 3: "greater file id", 4: "only"}

    latest_df = exports.stream_listing_files(
        spark, write_tables(tmp_path, listing_files=archive[:4]), output_dir
    )
    assert collect_as_map(latest_df, "id", "title") == expected
    initial_commits = list_commits(spark, f"{output_dir}/newest_listings")
    assert len(initial_commits) > 1

    latest_df = exports.stream_listing_files(
        spark, write_tables(tmp_path, listing_files=archive), output_dir
    )
    assert collect_as_map(latest_df, "id", "title") == expected | {5: "new"}
    (new_commit,) = list_commits(spark, f"{output_dir}/newest_listings")[
        len(initial_commits) :
    ]
    assert {
        row["file_id"] for row in collect_records(spark.read.parquet(new_commit.path))
    } == {5}


def test_corrected_file_retracts_its_records_and_restores_previous_versions(
    spark, tmp_path
):
    def load_latest(*bodies):
        data_dir = write_tables(
            tmp_path,
            listing_files=_make_archive([f"{HEADER}\n{body}" for body in bodies]),
        )
        return collect_as_map(
            exports.stream_listing_files(spark, data_dir, f"{tmp_path}/out", batches=1),
            "id",
            "title",
        )

    assert load_latest("3,old", "1,wrong\n3,wrong\n999,wrong") == {
        1: "wrong",
        3: "wrong",
        999: "wrong",
    }
    assert load_latest("3,old", "1,right\n2,right") == {
        1: "right",
        2: "right",
        3: "old",
    }
    commits_before = list_commits(spark, f"{tmp_path}/out/newest_listings")
    assert load_latest("3,old", "1,right\n2,right")[3] == "old"
    assert list_commits(spark, f"{tmp_path}/out/newest_listings") == commits_before
    assert load_latest("3,old", "1,wrong\n3,wrong\n999,wrong") == {
        1: "wrong",
        3: "wrong",
        999: "wrong",
    }


def test_removed_file_is_retracted_only_on_request(spark, tmp_path):
    def load_listing_ids(**options):
        latest_df = exports.ingest_listing_folder(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", batches=1, **options
        )
        return sorted(collect_as_map(latest_df, "id", "title"))

    (tmp_path / "in").mkdir()
    for listing_id in (1, 2):
        (tmp_path / "in" / f"{listing_id}.csv").write_text(
            f"{HEADER}\n{listing_id},flat"
        )
    assert load_listing_ids() == [1, 2]
    (tmp_path / "in" / "2.csv").unlink()
    assert (load_listing_ids(), load_listing_ids(retract_removed=True)) == ([1, 2], [1])
