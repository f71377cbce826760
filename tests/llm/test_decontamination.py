from random import Random

import pytest

from rentyield.llm import phrase_index
from rentyield.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    measure_contamination,
)
from rentyield.llm.phrase_index import build_index, select_posting_lists, search
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, plain_words, random_words
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def _covered_positions(words, phrase, slop):
    covered = set()
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        candidates = iter(range(start, min(start + len(phrase) + slop, len(words))))
        positions = [
            next((i for i in candidates if words[i] == term), None) for term in phrase
        ]
        if None not in positions:
            covered.update(range(start, positions[-1] + 1))
    return covered


@pytest.mark.parametrize("window, slop", [(4, 0), (5, 2)])
def test_hits_match_brute_force_across_segments_and_blocks(
    spark, tmp_path, monkeypatch, window, slop
):
    monkeypatch.setattr(phrase_index, "QUERY_BLOCK_BYTES", 200)
    monkeypatch.setattr(phrase_index, "CANDIDATES_PER_STEP", 30)
    monkeypatch.setattr(phrase_index, "PUSHED_TERMS", 100 * slop)
    rng = Random(11)
    texts = [
        rng.choice([" ", ", ", "\n"]).join(random_words(rng, rng.randint(0, 40), 5))
        for _ in range(80)
    ]
    items = [
        (item_id, " ".join(random_words(rng, rng.randint(3, 9), 5)).upper())
        for item_id in range(5, 17)
    ]
    items += [
        (5, "w1 w1 w1 w1 w1 w1"),
        items[1],
        (None, "w2 w3 w2"),
        (20, None),
        (21, "?!"),
        (22, "absent w1"),
    ]

    expected = []
    for doc_id, words in enumerate(map(plain_words, texts)):
        hit_positions, matched_ids = set(), set()
        for item_id, item_words in (
            (item_id, plain_words(text)) for item_id, text in items if plain_words(text)
        ):
            for i in range(max(len(item_words) - window, 0) + 1):
                if covered := _covered_positions(
                    words, item_words[i : i + window], slop
                ):
                    hit_positions = hit_positions | covered
                    matched_ids = matched_ids | {str(item_id or "")}
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids),
                bool(hit_positions) and 2 * len(hit_positions) >= len(words),
            )
        )

    index = build_index(
        make_corpus(spark, enumerate(texts)), f"{tmp_path}/index", segment_bytes=600
    )
    actual = measure_contamination(
        index, make_corpus(spark, items, ITEMS_SCHEMA), window, slop, percent=50
    )
    assert_same_rows(actual.drop("text_hash"), expected)


def test_exact_and_proximity_matches_do_not_span_documents(spark, tmp_path):
    rows = [
        (1, "so: Red green, BLUE! red"),
        (2, "green blue red and green or blue"),
        (3, "blue green red"),
    ]
    index = build_index(make_corpus(spark, rows).coalesce(1), f"{tmp_path}/index")
    items = spark.createDataFrame([(9, "red green blue")], ITEMS_SCHEMA)
    assert_same_rows(search(index, items).drop("text_hash"), [(1, "9", 1, 4)])
    assert_same_rows(
        search(index, items, slop=2).drop("text_hash"), [(1, "9", 1, 4), (2, "9", 2, 7)]
    )


def test_rare_phrase_scans_small_fraction_of_index(spark, tmp_path):
    words = random_words(Random(2), 400_000, vocabulary=10**6)
    docs = make_corpus(
        spark, [(i, " ".join(words[i : i + 1000])) for i in range(0, len(words), 1000)]
    ).coalesce(1)
    index = build_index(docs, f"{tmp_path}/index")
    items = make_corpus(spark, [(1, " ".join(words[7005:7018]))], ITEMS_SCHEMA)
    assert_same_rows(search(index, items).drop("text_hash"), [(7000, "1", 5, 18)])
    posting_lists = select_posting_lists(index, items)
    assert len(posting_lists.collect()) == 14
    scan = posting_lists._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < index.count() / 15


def test_drops_docs_at_five_percent_threshold_with_edge_case_rows(spark):
    docs = make_corpus(
        spark, [*EDGE_CASE_ROWS, (7, "leak " + "x " * 19), (8, "leak " + "x " * 20)]
    )
    benchmark = spark.createDataFrame(
        [(1, "Leak."), (2, "row twice"), (3, "other words"), (4, "w50020 w0")],
        ITEMS_SCHEMA,
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "segment"),
        [(doc_id, "extra") for doc_id in (1, 2, 3, 4, 6, 8, None)],
    )


def test_empty_inputs_report_no_contamination(spark):
    result = find_contamination(
        make_corpus(spark, [(1, "some text"), (2, None)]),
        spark.createDataFrame([], ITEMS_SCHEMA),
    )
    assert_same_rows(
        result.drop("text_hash"), [(1, 2, 0, [], False), (2, 0, 0, [], False)]
    )
    assert find_contamination(
        make_corpus(spark, []), spark.createDataFrame([(1, "text")], ITEMS_SCHEMA)
    ).isEmpty()
