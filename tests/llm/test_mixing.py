from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from rentyield.llm import jobs
from rentyield.llm.mixing import (
    balanced_sample,
    run_flight_phase,
    run_landing_phase,
    measure_documents,
    compute_source_targets,
    materialize_sample,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, spaced_words
from tests.support import assert_same_rows, collect_as_map, query, collect_records

SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    "sizes",
    [
        [90, 40, 22, 9, 9, 3, 1, 0],
        [5] * 8,
        [10**9, *[7] * 7],
        range(10**9 + 8, 10**9, -1),
    ],
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    sizes, inclusion_probs = np.array(sizes, float), np.array(
        [0.5, 0.2, 0.9, 0.4, 1.0, 0.3, 0.6, 0.0]
    )
    trials = np.array(
        [
            run_flight_phase(inclusion_probs, sizes, np.random.default_rng(seed))
            for seed in range(1500)
        ]
    )
    assert trials.sum(axis=1) == pytest.approx(inclusion_probs.sum())
    assert trials @ sizes == pytest.approx(inclusion_probs @ sizes)
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= 2
    assert trials.min() >= 0 and trials.max() <= 1
    assert trials.mean(axis=0) == pytest.approx(inclusion_probs, abs=0.05)


def test_landing_phase_selects_nearest_vertex():
    assert run_landing_phase(
        np.array([1, 0.45, 0, 0.4]), np.array([50.0, 10, 7, 8])
    ).tolist() == [1, 0, 0, 1]


def test_excess_is_redistributed_until_targets_are_within_cap(spark):
    units_df = spark.createDataFrame(
        [("a", 1), ("b", 10), ("c", 80), (None, 9), ("d", 0)],
        "source string, size long",
    )
    weights_df = spark.createDataFrame(
        [("a", 2), ("b", 1), ("c", 1), ("d", 5), ("e", 9)], "source string, weight long"
    )
    expected = {"a": 3, "b": 30, "c": 67, "d": 0, None: 0}
    assert collect_as_map(
        compute_source_targets(units_df, weights_df), "source", "target"
    ) == pytest.approx(expected)
    assert collect_as_map(
        compute_source_targets(units_df, weights_df, share=50), "source", "target"
    ) == expected | {"c": 240}


def test_skewed_source_meets_target_regardless_of_partitioning(spark):
    rng = Random(2)
    rows = [
        (doc_id, None, rng.choice("aaaaaabbc"), rng.randint(1, 60))
        for doc_id in range(300)
    ]
    units_df = measure_documents(
        make_corpus(spark, rows, f"{SCHEMA}, tokens long"), size="tokens"
    )
    targets_df = compute_source_targets(
        units_df,
        spark.createDataFrame(
            [("a", 3), ("b", 2), ("c", 1)], "source string, weight long"
        ),
    )
    sample = collect_records(balanced_sample(units_df, targets_df, block_size=16))
    assert sorted(row["doc_id"] for row in sample) == list(range(300))
    for source in "abc":
        source_rows = [row for row in sample if row["source"] == source]
        rate = source_rows[0]["target"] / source_rows[0]["source_size"]
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= 30
        )
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows)) < 2
        )
        assert {row["copies"] for row in source_rows} == {int(rate), int(rate) + 1}
    assert_same_rows(
        balanced_sample(units_df.repartition(5), targets_df, block_size=16), sample
    )


def test_upsampling_edge_case_rows_preserves_all_columns(spark):
    sources = ["Z", "Z", "Z", "a", None, None, "é", "é", "é", "é"]
    docs_df = make_corpus(
        spark,
        [(*row, source) for row, source in zip(EDGE_CASE_ROWS, sources, strict=True)],
        SCHEMA,
    )
    sample_df = jobs.plan_mix(docs_df)
    # Z, a, é and null have weights 1, 2, 3 and 1. Every source except the long text's hits the 3x upsampling cap.
    targets = {"Z": 0, "a": 250_022 - 48 - 18, "é": 48, None: 18}
    assert collect_as_map(
        sample_df.select("source", "target").distinct(), "source", "target"
    ) == pytest.approx(targets)
    mixed_df = materialize_sample(docs_df, sample_df)
    assert mixed_df.columns == [*docs_df.columns, "copy_2"]
    rows = collect_records(mixed_df)
    assert Counter(row["doc_id"] for row in rows) == {4: 1, 5: 6, 6: 6, None: 6}
    assert {(row["size"], row["copy"], row["copy_2"]) for row in rows} == {
        ("extra", "extra", n) for n in (1, 2, 3)
    }
    assert_same_rows(materialize_sample(docs_df, sample_df, covers_docs=True), rows)


def test_default_mix_targets_match_iterative_redistribution(spark, sample_dir):
    docs = query(sample_dir, "FROM documents")
    source_sizes = Counter()
    word_counts = {doc["doc_id"]: len(spaced_words(doc["text"])) for doc in docs}
    for doc in docs:
        source_sizes[doc["source"]] += word_counts[doc["doc_id"]]
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(
            sorted(source_sizes, key=lambda name: (name is None, name))
        )
    }
    targets = Counter()
    excess = Fraction(source_sizes.total())
    while excess:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if targets[source] < 3 * source_sizes[source]
        }
        for source, weight in uncapped_weights.items():
            targets[source] = min(
                targets[source] + excess * weight / sum(uncapped_weights.values()),
                3 * source_sizes[source],
            )
        excess = Fraction(source_sizes.total() - targets.total())

    mix_df = jobs.source_mix(spark, sample_dir)
    source_by_doc = {doc["doc_id"]: doc["source"] for doc in docs}
    expected = [
        (doc_id, word_counts[doc_id], source_sizes[source], float(targets[source]))
        for doc_id, source in source_by_doc.items()
    ]
    assert_same_rows(
        mix_df.where("taken <= 3 * size").select(
            "doc_id", "size", "source_size", "target"
        ),
        expected,
    )
    source_stats_df = mix_df.groupBy("source", "target").agg(
        {"taken": "sum", "size": "max"}
    )
    assert source_stats_df.where("abs(`sum(taken)` - target) > `max(size)`").isEmpty()


def test_empty_corpus_returns_empty_mix(spark):
    docs_df = make_corpus(spark, [], SCHEMA)
    assert materialize_sample(docs_df, jobs.plan_mix(docs_df)).isEmpty()
