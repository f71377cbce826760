import re
from collections import Counter
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from rentyield.llm import jobs, transducer
from rentyield.llm.filter_audit import (
    SYMBOLS,
    audit_filters,
    compute_text_stats,
    rank_filter_orders,
    evaluate_filter_subsets,
)
from rentyield.llm.transducer import compute_text_counts, build_transition_table
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_words
from tests.support import assert_same_rows, query

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def _text_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (
        len(words),
        len(set(words)),
        len(re.findall("[A-Z]", text)),
        len(text),
        len(re.findall("[#$%&*|]", text)),
    )


def _brute_force_filter_audit(rows, labels):
    """Compute the expected audit by applying every filter order to every document."""
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    rows_with_id = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    )
    min_id_by_text = {text or "": doc_id for doc_id, text, _ in rows_with_id}
    docs_by_part, expected = {}, []
    for doc_id, text, lang in rows:
        n_words, n_distinct, n_uppercase, n_chars, n_symbols = _text_stats(text or "")
        fail_flags = [
            n_words < 100,
            100 * n_distinct < 80 * n_words,
            100 * n_uppercase > 10 * n_chars,
            n_symbols > 0,
        ]
        fail_flags.append(doc_id is not None and doc_id > min_id_by_text[text or ""])
        docs_by_part.setdefault(lang or "", []).append(
            (
                doc_id,
                {filter_id for filter_id, flag in zip("ABCDE", fail_flags) if flag},
            )
        )
    for part, docs in docs_by_part.items():
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, filter_id in enumerate(order, 1):
                removed_ids = [
                    doc_id
                    for doc_id, failed_filters in remaining
                    if filter_id in failed_filters
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                shapley[filter_id] += len(removed_ids)
                failure_sets = [
                    failed_filters
                    for _, failed_filters in docs
                    if filter_id in failed_filters
                ]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({filter_id}),
                )
                removed_per_label = (
                    sum(doc_id in labeled_ids for doc_id in removed_ids)
                    for labeled_ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (filter_id, (part, order, step, *counts, *removed_per_label))
                )
        expected += [(*row, shapley[filter_id]) for filter_id, row in steps]
    return expected


@pytest.mark.parametrize(("hash_bits", "lane_bytes"), [(64, 128), (1, 1), (3, 5)])
def test_transducer_counts_match_regex_despite_hash_collisions(
    monkeypatch, hash_bits, lane_bytes
):
    monkeypatch.setattr(transducer, "LANE_BYTES", lane_bytes)
    rng = Random(hash_bits)
    fragments = [
        *"aAZ#| \t\n\r\v\f\x00\x1c\x85\xa0é語😀",
        " ",
        " ",
        "eightbyt",
        "sixteen-bytes-ok",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([0, 1, 5, 60]))) for _ in range(300)
    ]
    for batch in (texts, [""], [" "], ["a a\x00 a"]):
        counts = compute_text_counts(
            [text.encode() for text in batch],
            build_transition_table(SYMBOLS),
            hash_bits,
        )
        assert list(zip(*counts)) == list(map(_text_stats, batch))


def test_invalid_utf8_does_not_affect_adjacent_texts():
    # The malformed byte sequences are synthetic.
    counts = compute_text_counts(
        [b"A\xf0\x9f", b"\x80\x80 \xe2 B"], build_transition_table(SYMBOLS)
    )
    assert list(zip(*counts)) == [(1, 1, 1, 2, 0), (3, 3, 1, 6, 0)]


def test_audit_matches_brute_force_for_every_filter_order(spark):
    rng = Random(4)
    rows = [
        (doc_id, text, rng.choice([None, "", "en"])) for doc_id, text in EDGE_CASE_ROWS
    ]
    # Boundary cases: exactly at the thresholds of the first three filters.
    rows += [
        (7, " ".join(f"w{n % 80}" for n in range(100)), "en"),
        (8, "Aaaaaaaaa語", "de"),
    ]
    for doc_id in range(10, 200):
        text = " ".join(
            random_words(rng, rng.choice([99, 100, 150]), rng.choice([100, 5000]))
        )
        text = rng.choice(
            [
                text,
                text,
                text.upper(),
                f"{text} #",
                rng.choice(rows[4:])[1],
                rows[10][1],
            ]
        )
        rows.append((doc_id, text, rng.choice(["en", "en", "de", None])))
    labels = [
        (rng.choice([None, *range(220)]), *rng.choices([0, 1, None], k=2))
        for _ in range(300)
    ]
    audit_df = audit_filters(
        compute_text_stats(make_corpus(spark, rows, DOCS)),
        make_corpus(spark, labels, LABELS),
    )
    assert_same_rows(audit_df, _brute_force_filter_audit(rows, labels))


def test_audit_matches_brute_force_on_sample_corpus(spark, sample_dir):
    statements = (
        "SELECT doc_id, text, lang FROM documents",
        "SELECT doc_id, quality, toxic FROM labels",
    )
    tables = (
        [tuple(row.values()) for row in query(sample_dir, statement)]
        for statement in statements
    )
    assert_same_rows(
        jobs.filter_interactions(spark, sample_dir), _brute_force_filter_audit(*tables)
    )


def test_custom_filters_and_empty_tables(spark):
    empty_labels_df = make_corpus(spark, [], LABELS)
    assert audit_filters(
        compute_text_stats(make_corpus(spark, [], DOCS)), empty_labels_df
    ).isEmpty()
    stats_df = compute_text_stats(
        make_corpus(spark, [(1, "a@", "en"), (2, "a b", "de")], DOCS),
        part="NULL",
        symbols="@",
    )
    audit_df = audit_filters(
        stats_df, empty_labels_df, {"m": "symbols > 0", "s": "words < 2"}
    )
    expected = [("ms", 1, 1, 1), ("ms", 2, 0, 1), ("sm", 1, 1, 1), ("sm", 2, 0, 1)]
    assert_same_rows(
        audit_df.select("filter_order", "step", "removed", "shapley"), expected
    )
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(stats_df, empty_labels_df, {"short": "words < 2"})


@pytest.fixture(scope="module")
def overlapping(spark):
    """Return ``(part, failed filter IDs, quality, toxic)`` documents and the equivalent stats, labels and filters."""
    rng = Random(8)
    failures = ["", "", "a", "ab", "ab", "abc", "bc", "c"]
    docs = [
        (rng.choice("xy"), rng.choice(failures), *rng.choices([0, 1, None], k=2))
        for _ in range(120)
    ]
    schema = "doc_id long, part string, fails string, quality int, toxic int"
    docs_df = make_corpus(
        spark, [(doc_id, *doc) for doc_id, doc in enumerate(docs)], schema
    )
    return docs, (
        docs_df,
        docs_df,
        {filter_id: f"contains(fails, '{filter_id}')" for filter_id in "abcd"},
    )


def test_efficient_subsets_are_pareto_optimal(overlapping):
    (docs, (stats_df, *other_args)), expected = overlapping, []
    for part in "xy":
        outcomes = {}
        for subset in (
            "".join(filter_ids)
            for size in range(5)
            for filter_ids in combinations("abcd", size)
        ):
            doc_flags = [
                (set(subset).isdisjoint(doc[1]), doc[2] == 1, doc[3] == 1)
                for doc in docs
                if doc[0] == part
            ]
            indicators = [
                (is_kept, is_good and not is_kept, is_toxic and is_kept)
                for is_kept, is_good, is_toxic in doc_flags
            ]
            outcomes[subset] = tuple(map(sum, zip(*indicators)))
        error_counts = {outcome[1:] for outcome in outcomes.values()}
        for subset, (n_kept, good_removed, toxic_kept) in outcomes.items():
            is_dominated = any(
                other[0] <= good_removed and other[1] <= toxic_kept
                for other in error_counts - {(good_removed, toxic_kept)}
            )
            expected.append(
                (part, subset, n_kept, good_removed, toxic_kept, not is_dominated)
            )
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(evaluate_filter_subsets(stats_df, *other_args), expected)
    assert evaluate_filter_subsets(stats_df.limit(0), *other_args).isEmpty()


def test_filter_order_costs_match_sequential_evaluation(overlapping):
    (docs, audit_args), filter_costs, expected = (
        overlapping,
        {"a": 1, "b": 1, "c": 2.5, "d": 0},
        [],
    )

    def compute_cost(order, failed_filters):
        return sum(
            filter_costs[filter_id]
            for i, filter_id in enumerate(order)
            if set(order[:i]).isdisjoint(failed_filters)
        )

    for part in "xy":
        orders = map("".join, permutations("abcd"))
        ranked = sorted(
            (sum(compute_cost(order, doc[1]) for doc in docs if doc[0] == part), order)
            for order in orders
        )
        expected += [
            (part, order, cost, rank) for rank, (cost, order) in enumerate(ranked, 1)
        ]
    audit_df = audit_filters(*audit_args)
    assert_same_rows(rank_filter_orders(audit_df, filter_costs), expected)
    with pytest.raises(SparkRuntimeException, match="no cost for filter"):
        rank_filter_orders(audit_df, {"a": 1}).collect()
