"""Integration tests for the jobs and the pipeline on realistic sample tables."""

from base64 import b32encode
from hashlib import sha1
from zlib import crc32

import pytest

import corpus_pipeline
from rentyield.llm import jobs, jobs_sql
from rentyield.sources.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, make_corpus
from tests.support import assert_same_rows, collect_as_map, query, collect_records


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.exact_copies, jobs_sql.EXACT_COPIES),
        (jobs.near_copies, jobs_sql.NEAR_COPIES),
        (jobs.benchmark_contamination, jobs_sql.BENCHMARK_CONTAMINATION),
        (jobs.document_licenses, jobs_sql.LICENSE_PHRASES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    expected = query(sample_dir, statement)
    assert_same_rows(job(spark, sample_dir).select(*expected[0]), expected)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    rows = collect_records(jobs.document_languages(spark, sample_dir))
    true_langs = collect_as_map(
        read_table(spark, sample_dir, "documents"), "doc_id", "lang"
    )
    assert len(rows) == len(true_langs)
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 4 == 2) for row in rows
    )
    is_correct = [
        row["lang_pred"] == true_langs[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_toxic_documents_are_flagged(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    held_out_df = jobs.toxicity_scores(spark, data_dir).where("held_out")
    labeled_df = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    flag_rate_by_label = collect_as_map(
        labeled_df.groupBy("toxic").avg("predicted"), "toxic", "avg(predicted)"
    )
    assert flag_rate_by_label[1] >= 0.95 and flag_rate_by_label[0] <= 0.01


def test_all_pages_round_trip_through_archives(spark, sample_dir):
    pages = query(
        sample_dir,
        "SELECT page_id, html, max(page_id) OVER (PARTITION BY html) AS original FROM pages",
    )
    expected = [
        (page_id, len(html.encode()), b32encode(sha1(html.encode()).digest()).decode())
        + (("response", None) if page_id == original_id else ("revisit", original_id))
        for page_id, html, original_id in map(dict.values, pages)
    ]
    assert_same_rows(jobs.archived_pages(spark, sample_dir), expected)


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, sample_dir, tmp_path
):
    reference_sql = {
        "exact_dedup": f"FROM ({jobs_sql.EXACT_COPIES}) WHERE kept",
        "near_dedup": f"FROM ({jobs_sql.NEAR_COPIES}) WHERE kept",
        "decontamination": f"FROM ({jobs_sql.BENCHMARK_CONTAMINATION}) WHERE NOT contaminated",
    }
    input_dir = sample_dir
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = read_table(spark, input_dir, "documents")
        output_dir = tmp_path / name
        stage(spark, docs_df, sample_dir).write.parquet(
            f"{output_dir}/documents.parquet"
        )
        (output_dir / "benchmark.parquet").symlink_to(f"{sample_dir}/benchmark.parquet")
        filtered_df = read_table(spark, str(output_dir), "documents")
        assert (
            filtered_df.schema == docs_df.schema
            and 0.8 * docs_df.count() < filtered_df.count() < docs_df.count()
        )
        if name in reference_sql:
            assert_same_rows(
                filtered_df,
                query(
                    input_dir,
                    f"FROM documents SEMI JOIN ({reference_sql[name]}) USING (doc_id)",
                ),
            )
        input_dir = str(output_dir)

    mixed_df = corpus_pipeline.mix_sources(spark, filtered_df, sample_dir)
    word_count_expr = r"sum(regexp_count(text, r'\S+'))"
    assert mixed_df.selectExpr(word_count_expr).first()[0] == pytest.approx(
        filtered_df.selectExpr(word_count_expr).first()[0], rel=0.01
    )
    assert {row["copy"] for row in collect_records(mixed_df.select("copy"))} <= {
        1,
        2,
        3,
    }


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    tables = {
        "documents": make_corpus(
            spark,
            [(*row, None) for row in rows],
            "doc_id long, text string, source string",
        ),
        "labels": make_corpus(
            spark,
            [(5, 1, 0), (6, None, None)][: len(rows)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": make_corpus(
            spark,
            [(1, "other words"), (None, None)][: len(rows)],
            "item_id long, text string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns == [*tables["documents"].columns, "copy_2"]
    with_words_df = mixed_df.where(r"text RLIKE r'\w'").select(
        "doc_id", "copy", "copy_2"
    )
    assert_same_rows(
        with_words_df, [(doc_id, "extra", 1) for doc_id in (4, 5, 6, None) if rows]
    )

    histogram_df = jobs.token_length_histogram(spark, str(tmp_path))
    assert sum(collect_as_map(histogram_df, "n_tokens", "documents").values()) == len(
        rows
    )
    assert jobs.source_mix(spark, str(tmp_path)).where("taken != size").isEmpty()
