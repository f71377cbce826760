from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

import corpus_pipeline
from rentyield.llm import components, near_dedup
from rentyield.llm.components import connected_components
from rentyield.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from rentyield.llm.shingles import MinHash
from rentyield.session import unless_set
from rentyield.sources.workspace import materialize
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    random_words,
    spaced_words,
    capture_broadcast_keys,
)
from tests.support import assert_same_rows, collect_as_map


def _shingles(text):
    words = spaced_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def _connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted(
            [component_by_node[src], component_by_node[dst]], key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in component_by_node.items()}


def _apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return words


def _make_near_duplicate_texts():
    """Generate variants of one text, edit chains, shared boilerplate and pairs on either side of the similarity threshold."""
    rng = Random(8)
    original = random_words(rng, 120)
    boilerplate = random_words(rng, 100)
    chain_words = random_words(rng, 90)
    texts = [_apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(120)]
    for _ in range(25):
        texts.append(chain_words := _apply_random_edits(rng, chain_words, 2))
    # Pairs that match only each other and collide mostly in LSH buckets dominated by the boilerplate.
    for _ in range(60):
        suffix = random_words(rng, 18)
        texts += [
            boilerplate + suffix,
            boilerplate + suffix[:3] + random_words(rng, 15),
        ]
    for n_extra in (10, 11):
        texts += [words := random_words(rng, 34), words + random_words(rng, n_extra)]
    return [
        *map(" ".join, texts),
        "a b",
        "A\tB ",
        "a b c",
        "É",
        "é",
        "x " * 5,
        "x " * 9,
        "x " * 4,
        "",
        " ",
        None,
    ]


def test_components_match_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 20)
    texts = _make_near_duplicate_texts()
    shingle_sets = list(map(_shingles, texts))
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    root_by_node = _connected_components(range(len(shingle_sets)), edges)
    assert (265, 266) in edges and (267, 268) not in edges
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in root_by_node.items()
    ]
    docs_df = make_corpus(spark, enumerate(texts))
    assert_same_rows(find_near_duplicates(docs_df).drop("text_hash"), expected)


def test_tiled_comparison_finds_edges_missed_by_pivots(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 9)
    texts = _make_near_duplicate_texts()[100:200]
    shingle_sets = list(map(_shingles, texts))
    roots = [0 if node < 30 else node for node in range(100)]
    members_df = spark.createDataFrame(
        [(7, *pair) for pair in enumerate(roots)], "bucket long, node long, root long"
    )
    nodes = [(node, len(shingle_sets[node]), text) for node, text in enumerate(texts)]
    nodes_df = spark.createDataFrame(nodes, "node long, n_shingles long, text string")
    candidates_df = near_dedup._prune_candidates(members_df, nodes_df, MinHash())
    actual_edges = near_dedup._compare_in_tiles(
        candidates_df, nodes_df, MinHash()
    ).collect()

    expected_edges = [
        (a, b)
        for a, b in combinations(range(100), 2)
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    known_edges = list(enumerate(roots))
    assert _connected_components(
        range(100), known_edges + actual_edges
    ) == _connected_components(range(100), known_edges + expected_edges)


def test_candidates_sharing_only_boilerplate_are_pruned(spark):
    rng, nodes = Random(11), []
    boilerplate = random_words(rng, 20)
    for pair in range(40):
        # Each pair is exactly at the similarity threshold, where the longer text's prefix is a single shingle.
        words = boilerplate + random_words(rng, 14)
        nodes += [
            (2 * pair, 30, " ".join(words)),
            (2 * pair + 1, 40, " ".join(words + random_words(rng, 10))),
        ]
    nodes_df = spark.createDataFrame(nodes, "node long, n_shingles long, text string")
    candidates_df = near_dedup._prune_candidates(
        nodes_df.selectExpr("7L AS bucket", "node", "node AS root"), nodes_df, MinHash()
    )
    buckets_df = (
        candidates_df.groupBy("bucket").agg(F.min("node"), F.max("node")).drop("bucket")
    )
    assert_same_rows(buckets_df, [(2 * pair, 2 * pair + 1) for pair in range(40)])


def test_tile_input_is_under_twice_corpus_size_for_templated_pages(spark, monkeypatch):
    rng = Random(12)
    template = random_words(rng, 200)
    slots = np.array([rng.choices(range(80), k=8) for _ in range(8000)])
    texts = [
        " ".join(
            f"v{row[i // 25]}" if i % 25 == 12 else word
            for i, word in enumerate(template)
        )
        for row in slots
    ]
    # Each slot affects five of the 196 shingles, so pages are near duplicates if at least three slots match.
    edges = [
        (a, b)
        for a, row in enumerate(slots)
        for b in np.flatnonzero((slots[:a] == row).sum(axis=1) >= 3)
    ]

    original_apply = GroupedData.applyInArrow
    tile_bytes = spark.sparkContext.accumulator(0)

    def apply_and_count_bytes(tiles, compare, schema):
        return original_apply(
            tiles, lambda tile: tile_bytes.add(tile.nbytes) or compare(tile), schema
        )

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_and_count_bytes)
    result_df = find_near_duplicates(make_corpus(spark, enumerate(texts)))
    assert collect_as_map(result_df, "doc_id", "component_id") == _connected_components(
        range(len(texts)), edges
    )
    assert 0 < tile_bytes.value < 2 * sum(map(len, texts))


def test_clustering_broadcasts_only_bounded_filter_words(spark, monkeypatch):
    # Each text matches only its neighbors, so resolving the chain requires pivots, tiles and star contraction.
    words = random_words(Random(13), 400)
    texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    broadcast_keys = capture_broadcast_keys(monkeypatch)
    result_df = find_near_duplicates(make_corpus(spark, enumerate(texts)))
    assert collect_as_map(result_df, "doc_id", "component_id") == dict.fromkeys(
        range(30), 0
    )
    assert broadcast_keys == {"word"}


def test_pipeline_drops_near_duplicates_without_broadcasting_their_keys(
    spark, monkeypatch, tmp_path
):
    text = " ".join(random_words(Random(14), 100))
    docs_df = make_corpus(
        spark,
        [
            (1, text),
            (2, text + " and more"),
            (3, "one row twice"),
            (3, "one row twice"),
        ],
    )
    broadcast_keys = capture_broadcast_keys(monkeypatch)
    deduped_df = materialize(
        corpus_pipeline.remove_near_copies(spark, docs_df, str(tmp_path))
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(1, text), (3, "one row twice")]
    )
    assert broadcast_keys == {"word"}


def test_minhash_signatures_estimate_jaccard_similarity():
    words = random_words(Random(9), 904)
    minhash = MinHash(bands=200)
    shingle_sets = minhash.hashed_sets(
        [" ".join(doc_words).encode() for doc_words in (words[:704], [], words[200:])]
    )
    left_sig, empty_sig, right_sig = minhash.signatures(shingle_sets)
    assert empty_sig is None
    assert np.mean(
        np.frombuffer(left_sig, "<u2") == np.frombuffer(right_sig, "<u2")
    ) == pytest.approx(5 / 9, abs=0.06)
    assert 60 < MinHash().least_agreement() < 70


def test_star_contraction_finds_components_of_paths_and_hubs(spark):
    rng = Random(10)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((150, leaf) for leaf in range(100, 200)),
        (-5, -9),
        (-9, -5),
    ]
    root_by_node = _connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert_same_rows(
        result_df, [(node, root) for node, root in root_by_node.items() if node != root]
    )


def test_large_star_uses_skew_join_for_high_degree_node(spark):
    edges_df = spark.range(1, 90_000).selectExpr(
        "xxhash64(id) AS node", "if(id % 10 < 9, 0, id) AS root"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with unless_set(spark, skew_join_conf):
        result_df = components._large_star(edges_df)
        assert len(result_df.toArrow()) == 89_999
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_keeps_one_row_per_component_on_edge_case_rows(spark):
    docs_df = make_corpus(spark, [*EDGE_CASE_ROWS, (7, LONG_TEXT + " and more")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "node"),
        [(doc_id, "extra") for doc_id in (1, 2, 3, 4, 5, 6, 6, None)],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert find_near_duplicates(make_corpus(spark, [])).isEmpty()
