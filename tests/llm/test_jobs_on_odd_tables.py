"""End-to-end tests for every job on stored tables that are empty or contain edge-case rows."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rentyield.cli import discover_jobs
from rentyield.llm import jobs
from tests.llm.support import CLASHING_NAMES, EDGE_CASE_ROWS
from tests.support import collect_records

JOBS = {
    name: job
    for name, job in discover_jobs([jobs]).items()
    if "data_dir" in inspect.signature(job).parameters
}
LONG, TEXT = pa.int64(), pa.string()
# All rows are synthetic, including the chat turns.
TURNS = [
    (1, 0, "user", "Hi."),
    (1, 1, "assistant", "Hello."),
    (1, 1, "assistant", "Hello."),
    (2, None, None, None),
]
TABLES = {
    "documents": (
        {"doc_id": LONG, "text": TEXT, "lang": TEXT, "source": TEXT},
        [
            (*row, "en" if i % 2 else None, "web" if i % 3 else None)
            for i, row in enumerate(EDGE_CASE_ROWS)
        ],
    ),
    "labels": (
        {"doc_id": LONG, "quality": LONG, "toxic": LONG},
        [(5, 1, 0), (5, 1, 0), (6, None, None), (None, 0, 0)],
    ),
    "benchmark": (
        {"item_id": LONG, "text": TEXT},
        [(1, "other words"), (1, "other words"), (None, None)],
    ),
    "pages": (
        {"page_id": LONG, "html": TEXT, "url": TEXT},
        [(*row, None) for row in EDGE_CASE_ROWS],
    ),
    "conversations": (
        {"conv_id": LONG, "turn": LONG, "role": TEXT, "text": TEXT},
        TURNS,
    ),
}
IDS = {doc_id for doc_id, _ in EDGE_CASE_ROWS}
# Expected output: (identifying column, its distinct values, row count or None if not fixed).
PER_DOCUMENT_COVERAGE = ("doc_id", IDS, len(EDGE_CASE_ROWS))
COVERAGE = {
    "archived_pages": ("page_id", IDS, len(EDGE_CASE_ROWS)),
    "chat_windows": ("conv_id", {1, 2}, 2),
    "conversation_faults": ("audit", {"KKD", "D"}, 2),
    "filter_interactions": ("part", {"", "en"}, 2 * 120 * 5),
    "packed_pieces": ("doc_id", IDS, None),
    "repaired_conversations": ("text", {"Hi.", "Hello."}, 2),
    "source_mix": ("doc_id", IDS, len(EDGE_CASE_ROWS) - 1),
}
TOKENIZER_JOBS = ("token_length_histogram", "training_sequences")


def _run_jobs(spark, data_dir, with_rows):
    for name, (columns, rows) in TABLES.items():
        extra_columns = dict.fromkeys(CLASHING_NAMES, "extra")
        records = [
            dict(zip(columns, row, strict=True)) | extra_columns
            for row in rows
            if with_rows
        ]
        table = pa.Table.from_pylist(
            records, pa.schema(columns | dict.fromkeys(extra_columns, TEXT))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda job: collect_records(job(spark, str(data_dir))), job
            )
            for name, job in JOBS.items()
        }


@pytest.fixture(scope="module")
def on_odd_rows(spark, tmp_path_factory):
    return _run_jobs(spark, tmp_path_factory.mktemp("odd"), with_rows=True)


@pytest.fixture(scope="module")
def on_no_rows(spark, tmp_path_factory):
    return _run_jobs(spark, tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in TOKENIZER_JOBS])
def test_job_output_covers_all_edge_case_rows(on_odd_rows, name):
    rows, (column, expected_values, expected_count) = on_odd_rows[
        name
    ].result(), COVERAGE.get(name, PER_DOCUMENT_COVERAGE)
    assert {row[column] for row in rows} == expected_values
    assert expected_count in (None, len(rows))


def test_token_counts_match_packing_on_edge_case_rows(on_odd_rows):
    histogram, sequences, pieces = (
        on_odd_rows[name].result() for name in (*TOKENIZER_JOBS, "packed_pieces")
    )
    assert sum(row["documents"] for row in histogram) == len(EDGE_CASE_ROWS)
    assert sum(row["documents"] * (row["n_tokens"] + 1) for row in histogram) == sum(
        row["length"] for row in pieces
    )
    assert sorted(row["sequence_id"] for row in sequences) == sorted(
        {row["sequence_id"] for row in pieces}
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_return_no_rows(on_no_rows, name):
    assert on_no_rows[name].result() == []
