"""Tests for reading and writing WARC archives. All pages and archive corruption are synthetic."""

import gzip
import io
import tracemalloc
from base64 import b32encode
from hashlib import sha1
from itertools import pairwise
from random import Random

import pytest

from rentyield.llm import gzip_members, warc_records
from rentyield.llm.warc import (
    get_quarantined_gaps,
    read_archives,
    resolve_revisits,
    write_archives,
)
from rentyield.llm.warc_records import (
    CorruptRange,
    WarcRecord,
    encode_record,
    scan_records,
)
from tests.llm.support import LONG_TEXT, make_corpus
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def _make_record(record_id, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:{record_id}>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return encode_record(headers, block or Random(record_id).randbytes(40))


def _record_ids(entries):
    return [
        entry.fields["warc-record-id"]
        for entry in entries
        if isinstance(entry, WarcRecord)
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_truncation_or_byte_flip_affects_only_corrupted_record(pack, monkeypatch):
    monkeypatch.setattr(warc_records, "CHUNK_BYTES", 16)
    first, middle, last = (pack(_make_record(i)) for i in range(3))
    for pos in range(1, len(middle)):
        for corrupted in (
            middle[:pos],
            middle[pos:],
            middle[:pos] + bytes([middle[pos] ^ 0x55]) + middle[pos + 1 :],
        ):
            entries = list(scan_records(io.BytesIO(first + corrupted + last)))
            assert _record_ids(entries[:1] + entries[-1:]) == ["<urn:0>", "<urn:2>"]
            *recovered, middle_entry = entries[1:-1]
            assert middle_entry[:2] == (len(first), len(first + corrupted))
            assert len(recovered) <= isinstance(middle_entry, CorruptRange) and all(
                entry.end <= middle_entry.end for entry in recovered
            )
            assert isinstance(entries[1], CorruptRange) or entries[1].payload == Random(
                1
            ).randbytes(40)


def test_records_and_corrupt_ranges_cover_every_byte():
    nested = _make_record(2, block=_make_record(99) + gzip.compress(_make_record(98)))
    parts = [
        b"junk WARC/1.1\r\n \x1f\x8b\x08",
        gzip.compress(_make_record(0) + _make_record(1)),
        nested,
        _make_record(3, b"true").replace(b"true", b"fake"),
        _make_record(4).replace(
            b"WARC/1.1", b"WARC/1.0\r\nNote: folded\r\n over lines"
        ),
        gzip.compress(_make_record(5))[:-3],
    ]
    entries = list(scan_records(io.BytesIO(b"".join(parts))))
    assert _record_ids(entries) == [
        "<urn:0>",
        "<urn:1>",
        "<urn:2>",
        "<urn:4>",
        "<urn:5>",
    ]
    reasons = [entry.reason for entry in entries if isinstance(entry, CorruptRange)]
    assert reasons == ["no version line", "wrong block digest", "truncated gzip member"]
    offsets = [len(b"".join(parts[:count])) for count in range(len(parts) + 1)]
    recovered = entries.pop(-2)
    assert sorted({entry[:2] for entry in entries}) == list(pairwise(offsets))
    assert offsets[-2] == recovered.start < recovered.end < offsets[-1]


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("held_bytes", [100, 2**24])
def test_recovers_all_intact_records_from_multi_record_gzip_member(
    monkeypatch, held_bytes, level
):
    for name, value in {
        "HELD_BYTES": held_bytes,
        "MARKS": 2,
        "MARK_BYTES": 5000,
    }.items():
        monkeypatch.setattr(gzip_members, name, value)
    records = [_make_record(i) for i in range(1000)]
    # The oversized Content-Length forces the reader to read far ahead and then backtrack.
    records.insert(
        10, _make_record(5000).replace(b"Content-Length: 40", b"Content-Length: 90000")
    )
    member = gzip.compress(b"".join(records), level)
    expected = [f"<urn:{i}>" for i in range(1001)]
    for content in (member, member[:-3]):
        entries = list(
            scan_records(io.BytesIO(content + gzip.compress(_make_record(1000))))
        )
        assert _record_ids(entries) == expected and len(entries) == len(expected) + 1
        payloads = [entry.payload for entry in entries if isinstance(entry, WarcRecord)]
        assert payloads == [Random(i).randbytes(40) for i in range(1001)]
    assert _record_ids(scan_records(io.BytesIO(member[:-3]))) == expected[:1000]
    first_half_ids = _record_ids(scan_records(io.BytesIO(member[: len(member) // 2])))
    assert (
        first_half_ids == expected[: len(first_half_ids)] and len(first_half_ids) > 480
    )


def test_validates_large_record_in_bounded_memory():
    block = bytes(2**27)
    content = gzip.compress(
        _make_record(0, block).replace(
            b"\r\n", b"\r\nNote: " + b"x" * 2**15 + b"\r\n", 1
        ),
        1,
    )
    tracemalloc.start()
    (record,) = scan_records(io.BytesIO(content), with_payloads=False)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (record.payload_bytes, record.payload_sha1) == (
        len(block),
        sha1(block).digest(),
    ) and peak_bytes < len(block) / 3


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_html = "é\r\n\r\n" + _make_record(1, b"inner").decode()
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: revisit", "same page", 3),
        (2, None, "same page", 3),
        (3, "http://c.example/", "same page", None),
        (3, "http://c.example/", "same page", None),
        (None, "http://d.example/", "same page", 3),
        (4, "http://e.example/", None, None),
        (5, "http://e.example/", "", None),
        (6, "http://f.example/", LONG_TEXT, None),
        (7, "http://g.example/", warc_like_html, None),
    ]
    output_dir = f"{tmp_path}/with space"
    files_df = write_archives(
        make_corpus(spark, [row[:3] for row in rows], PAGES_SCHEMA),
        output_dir,
        min_revisit_bytes=1,
        file_bytes=500,
    )
    assert files_df.count() > 3 and sum(
        file.records for file in files_df.collect()
    ) == len(rows)

    expected = []
    for page_id, _, html, original_id in rows:
        payload = (html or "").encode()
        digest = b32encode(sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                "revisit" if original_id else "response",
                original_id,
                len(payload),
                digest,
                payload,
            )
        )
    pages_df = resolve_revisits(read_archives(spark, output_dir))
    assert_same_rows(
        pages_df.select(
            "page_id",
            "record_type",
            "refers_to",
            "payload_bytes",
            "payload_digest",
            "payload",
        ),
        expected,
    )
    with pytest.raises(FileExistsError):
        write_archives(make_corpus(spark, [], PAGES_SCHEMA), output_dir)


def test_corrupt_response_is_quarantined_and_leaves_revisit_unresolved(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "u", None), (2, "u", ""), (3, "u", "other")], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path))
    (archive_path,) = tmp_path.glob("*.warc.gz")
    content = archive_path.read_bytes()
    assert gzip.decompress(content).count(b"WARC/1.1\r\n") == 3
    start, end, *_ = list(scan_records(io.BytesIO(content)))[1]
    archive_path.write_bytes(content[: start + 30] + bytes(20) + content[start + 50 :])

    entries_df = read_archives(spark, str(tmp_path))
    assert_same_rows(
        get_quarantined_gaps(entries_df).select("start", "end"), [(start, end)]
    )
    resolved_df = resolve_revisits(entries_df).select(
        "page_id", "record_type", "refers_to", "payload_bytes"
    )
    assert_same_rows(
        resolved_df, [(1, "revisit", None, None), (3, "response", None, 5)]
    )


def test_empty_input_writes_no_files(spark, tmp_path):
    assert write_archives(make_corpus(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert resolve_revisits(read_archives(spark, str(tmp_path))).isEmpty()
