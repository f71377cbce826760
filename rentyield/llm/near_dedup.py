"""Near-duplicate detection with MinHash LSH, verified by exact Jaccard similarity on the shingle sets.

Documents with identical shingle sets form one *node*. Nodes whose signatures match in a band share a *bucket*.
Near-duplicates and shared boilerplate can make a bucket huge, so its pairs are never materialized:

1. Compare every member with one *pivot*, first by signature and then by full shingle set. This connects
   almost all near-duplicates in linear time.
2. Skip buckets whose non-pivot members are now in one connected component. In the rest, prune nodes that
   share too few shingles with other components to reach the threshold. Split the remaining nodes by
   their rarest shingles (prefix filtering), which separates those that share only boilerplate.
3. Compare the remaining candidates in bounded-size tiles, emitting only edges that merge components. Tiles receive
   no text, only the few shingles in which a node differs from its family's *core* (the majority shingles).

Steps 2 and 3 are exact on the 64-bit shingle hashes, so no connection within a bucket is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rentyield.functions.expressions import column_map, aliased_columns, window_clause
from rentyield.llm.components import connected_components, with_roots
from rentyield.llm.corpus import (
    ROW_KEY,
    fetch_texts,
    null_safe_join,
    select_kept_documents,
    select_keyed_texts,
    with_shuffle_hint,
)
from rentyield.llm.shingles import MinHash
from rentyield.llm.words import PIECE_BYTES, as_bytes, counts_to_offsets, pieces, runs
from rentyield.operators.ordered import top_n_per_group
from rentyield.sources.workspace import materialize, materialize_with_cleanup

# Target shingle count and approximate maximum node count per block (one side of a tile).
BLOCK_SHINGLES = 128_000
BLOCK_NODES = 4000


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``component_id`` (the lowest id in its connected component) and ``kept``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size becomes
    a single shingle; a text with no words matches nothing. ``component_id`` is null only if the component
    has no non-null id. Duplicate rows get the same result.
    """

    def assign_components() -> DataFrame:
        sketches = materialize(_compute_sketches(docs, minhash))
        unique_sketches = top_n_per_group(
            sketches.where("n_shingles > 0"),
            ["digest"],
            ["doc_id NULLS LAST", "text_hash"],
            1,
        )
        nodes = materialize(
            unique_sketches.drop("place").withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        node_roots = with_roots(
            nodes.select("node", "digest", *ROW_KEY), _link_nodes(docs, nodes, minhash)
        )
        leaders = node_roots.groupBy("root").agg(
            *aliased_columns(leader="min(struct(doc_id IS NULL, doc_id, text_hash))")
        )
        digest_leaders = null_safe_join(
            node_roots, with_shuffle_hint(leaders), ["root"]
        ).select("digest", "leader")
        return sketches.join(
            with_shuffle_hint(digest_leaders), "digest", "left"
        ).selectExpr(
            *ROW_KEY,
            "n_shingles",
            "coalesce(leader.doc_id, doc_id) AS component_id",
            "leader IS NULL OR doc_id <=> leader.doc_id AND text_hash = leader.text_hash AS kept",
        )

    return materialize_with_cleanup(docs.sparkSession, assign_components)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the lowest ``doc_id`` in each near-duplicate group."""
    return select_kept_documents(docs, find_near_duplicates(docs, minhash))


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            shingle_sets = minhash.hashed_sets(as_bytes(chunk["text"]))
            yield (
                chunk.select(ROW_KEY)
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column(
                    "digest", pa.array(map(xxh3_128_digest, shingle_sets), pa.binary())
                )
                .append_column(
                    "signature", pa.array(minhash.signatures(shingle_sets), pa.binary())
                )
            )

    schema = (
        "doc_id long, text_hash long, n_shingles long, digest binary, signature binary"
    )
    return select_keyed_texts(docs).mapInArrow(sketch_batches, schema)


def _link_nodes(docs: DataFrame, nodes: DataFrame, minhash: MinHash) -> DataFrame:
    members = _find_candidate_buckets(nodes, minhash)
    candidates = nodes.drop("digest").join(
        with_shuffle_hint(members), "node", "left_semi"
    )
    with_text = top_n_per_group(
        fetch_texts(docs, candidates), ["node"], ["text_hash"], 1
    )
    texts = materialize(with_text.select("node", "n_shingles", "signature", "text"))

    non_pivots = members.where("node != pivot")
    pairs = non_pivots.selectExpr(
        "greatest(node, pivot) AS node", "least(node, pivot) AS other"
    ).distinct()
    components = connected_components(
        _filter_by_jaccard(_filter_by_signature(pairs, texts, minhash), texts, minhash)
    )

    unresolved = materialize(
        _filter_cross_component_keys(
            with_roots(non_pivots.drop("pivot"), components), "bucket"
        )
    )
    if not unresolved.isEmpty():
        unresolved = materialize(_prune_candidates(unresolved, texts, minhash))
    if unresolved.isEmpty():
        return components
    merged_roots = connected_components(_compare_in_tiles(unresolved, texts, minhash))
    relabeled = with_roots(components.toDF("member", "node"), merged_roots)
    return merged_roots.union(relabeled.select("member", "root"))


def _find_candidate_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``bucket``, ``node`` and ``pivot`` for LSH buckets with more than one node.

    The pivot is the member with the most collisions across all its buckets. Among variants of a text, this is
    the one closest to the original, so it matches most of them.
    """
    band_bytes = 2 * minhash.rows
    banded = nodes.selectExpr(
        "node", "signature", f"explode(sequence(0, {minhash.bands - 1})) AS band"
    ).selectExpr(
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        "node",
    )
    bucket_sizes = (
        banded.groupBy("bucket")
        .agg(*aliased_columns(size="count(*)"))
        .where("size > 1")
    )
    members = materialize(
        null_safe_join(banded, with_shuffle_hint(bucket_sizes), ["bucket"])
    )
    collision_counts = members.groupBy("node").agg(
        *aliased_columns(meetings="sum(size - 1)")
    )
    candidates = members.join(with_shuffle_hint(collision_counts), "node")
    pivots = candidates.groupBy("bucket").agg(
        *aliased_columns(pivot="max(struct(meetings, node)).node")
    )
    return materialize(
        null_safe_join(members.drop("size"), with_shuffle_hint(pivots), ["bucket"])
    )


def _join_pair_column(pairs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """Join ``column`` onto both sides of each pair, as ``<column>`` for ``node`` and ``other_<column>`` for ``other``."""
    lookup = with_shuffle_hint(texts.select("node", column))
    return pairs.join(lookup, "node").join(
        lookup.toDF("other", f"other_{column}"), "other"
    )


def _filter_by_signature(
    pairs: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep pairs whose signatures match in at least ``minhash.least_agreement()`` positions."""
    offsets_expr = f"sequence(1, {2 * minhash.bands * minhash.rows}, 2)"
    matches_expr = f"filter({offsets_expr}, i -> substring(signature, i, 2) = substring(other_signature, i, 2))"
    with_signatures = _join_pair_column(pairs, texts, "signature")
    return with_signatures.where(
        f"size({matches_expr}) >= {minhash.least_agreement()}"
    ).select("node", "other")


def _filter_by_jaccard(
    pairs: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep pairs whose exact Jaccard similarity meets the threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_bytes = sum(
                pc.binary_length(batch[name]).to_numpy().astype(int)
                for name in ("text", "other_text")
            )
            for start, end in runs(pair_bytes, PIECE_BYTES):
                chunk = batch.slice(start, end - start)
                shingle_sets = minhash.exact_sets(
                    as_bytes(chunk["text"]) + as_bytes(chunk["other_text"])
                )
                is_similar = [
                    minhash.links(
                        len(np.intersect1d(left, right, assume_unique=True)),
                        len(left),
                        len(right),
                    )
                    for left, right in zip(shingle_sets, shingle_sets[len(chunk) :])
                ]
                yield chunk.select(["node", "other"]).filter(pa.array(is_similar))

    return _join_pair_column(pairs, texts, "text").mapInArrow(
        verify_pairs, "node long, other long"
    )


def _filter_cross_component_keys(
    df: DataFrame, key: str, **aggregates: str
) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one component, adding the given per-key ``aggregates``."""
    shared_keys = (
        df.groupBy(key)
        .agg(*aliased_columns(mixed="min(root) < max(root)", **aggregates))
        .where("mixed")
    )
    return null_safe_join(df, with_shuffle_hint(shared_keys.drop("mixed")), [key])


def _compute_prefixes(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest it shares with a match in another component.

    Only shingles that occur in multiple components can be shared. ``overlap`` counts these for a node, from
    the current shingle through its most frequent one, and must meet the threshold.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            shingle_sets = minhash.hashed_sets(as_bytes(chunk["text"]))
            node_rows = chunk.drop_columns("text").take(
                np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
            )
            yield node_rows.append_column(
                "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    candidates = texts.select("node", "text").join(with_shuffle_hint(nodes), "node")
    shingles = materialize(
        candidates.mapInArrow(explode_shingles, "node long, root long, shingle long")
    )
    return materialize(
        _filter_cross_component_keys(shingles, "shingle", holders="count(*)")
        .join(with_shuffle_hint(texts.select("node", "n_shingles")), "node")
        .selectExpr(
            "* EXCEPT (holders)",
            f"bigint(row_number() {window_clause(['node'], ['-holders', 'shingle'])}) AS overlap",
        )
        .where(f"100 * overlap >= {minhash.percent} * n_shingles")
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Split buckets by family, drop members that cannot match another component, and add ``n_shingles``.

    A ``family`` is a group of nodes connected by shared prefix shingles. Matching nodes always share one, so no
    edge crosses families. Within each split bucket, the smallest member gives a lower bound on a match's size.
    """
    prefixes = _compute_prefixes(
        members.select("node", "root").distinct(), texts, minhash
    )
    families = connected_components(
        _filter_cross_component_keys(prefixes, "shingle", other="min(node)").select(
            "node", "other"
        )
    )
    node_stats = with_roots(
        prefixes.groupBy("node", "n_shingles").agg(
            *aliased_columns(overlap="max(overlap)")
        ),
        families,
    )
    with_family = members.join(
        with_shuffle_hint(node_stats.withColumnRenamed("root", "family")), "node"
    )
    rebucketed = with_family.withColumns(column_map(bucket="xxhash64(bucket, family)"))
    can_match = (
        f"100 * overlap >= {minhash.percent} * (n_shingles + smallest - overlap)"
    )
    return (
        _filter_cross_component_keys(rebucketed, "bucket", smallest="min(n_shingles)")
        .where(can_match)
        .drop("overlap", "smallest")
    )


def _diff_against_core(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the symmetric ``difference`` between each node's shingle set and its family's core.

    Diffing against the core preserves the symmetric difference between any two sets. The core holds the shingles
    found in more than half of a family, so it is less than twice the size of the largest member, and the total
    size of the differences never exceeds that of the original sets.
    """

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in minhash.hashed_sets(as_bytes(chunk["text"]))
            ]
            yield chunk.drop_columns("text").append_column(
                "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
            )

    node_texts = texts.select("node", "text").join(with_shuffle_hint(nodes), "node")
    node_sets = materialize(
        node_texts.mapInArrow(
            hash_shingles, "node long, family long, shingles array<long>"
        )
    )
    counts = (
        node_sets.selectExpr("family", "explode(shingles) AS shingle")
        .groupBy("family", "shingle")
        .count()
    )
    frequencies = null_safe_join(
        counts,
        with_shuffle_hint(
            node_sets.groupBy("family").agg(*aliased_columns(members="count(*)"))
        ),
        ["family"],
    )
    cores = (
        frequencies.where("2 * count > members")
        .groupBy("family")
        .agg(*aliased_columns(core="collect_list(shingle)"))
    )
    difference_expr = "if(core IS NULL, shingles, array_except(shingles, core) || array_except(core, shingles))"
    with_cores = null_safe_join(node_sets, with_shuffle_hint(cores), ["family"], "left")
    return materialize(
        with_cores.selectExpr("node", f"{difference_expr} AS difference")
    )


def _merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Merge a family's buckets when that does not increase the pair count, to avoid repeating comparisons."""
    bucket_pairs = (
        members.groupBy("family", "bucket")
        .count()
        .groupBy("family")
        .agg(*aliased_columns(pairs="sum(pow(count, 2))"))
    )
    merged_pairs = members.groupBy("family").agg(
        *aliased_columns(pairs_as_one="pow(count(DISTINCT node), 2)")
    )
    columns = [
        "if(pairs_as_one <= pairs, family, bucket) AS bucket",
        "node",
        "root",
        "n_shingles",
    ]
    pair_counts = bucket_pairs.join(with_shuffle_hint(merged_pairs), "family")
    return (
        null_safe_join(members, with_shuffle_hint(pair_counts), ["family"])
        .selectExpr(*columns)
        .distinct()
    )


def _compare_in_tiles(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges between the roots of components that have matching nodes in the same bucket.

    Each bucket is split into blocks, and a tile is a pair of blocks. The bucket's largest component gets its own
    blocks, which need not be compared with each other. Buckets with identical members are deduplicated.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        differences = tile["difference"].combine_chunks()
        sizes = tile["n_shingles"].to_numpy()
        lengths = differences.value_lengths().to_numpy()
        diff_sets = np.split(
            differences.flatten().dictionary_encode().indices.to_numpy(),
            counts_to_offsets(lengths)[1:-1],
        )
        roots = tile["root"].to_numpy().copy()
        blocks = tile["block"].to_numpy()
        right = np.flatnonzero(blocks == tile["high"][0].as_py())
        shingles = np.concatenate(
            [diff_sets[0][:0], *(diff_sets[member] for member in right)]
        )
        shingle_rows = np.repeat(np.arange(len(right)), lengths[right])
        last_seen_in = np.full(lengths.sum(), -1, np.int32)
        edges = []
        for member in np.flatnonzero(blocks == tile["low"][0].as_py()):
            disconnected = roots[right] != roots[member]
            if disconnected.any():
                last_seen_in[diff_sets[member]] = member
                diff_overlap = np.bincount(
                    shingle_rows[last_seen_in.take(shingles) == member],
                    minlength=len(right),
                )
                overlap = (
                    sizes[member] + sizes[right] - lengths[member] - lengths[right]
                ) // 2 + diff_overlap
                for root in set(
                    roots[
                        right[
                            disconnected
                            & minhash.links(overlap, sizes[member], sizes[right])
                        ]
                    ].tolist()
                ):
                    edges.append({"node": root, "root": roots[member]})
                    roots[roots == root] = roots[member]
        return pa.Table.from_pylist(
            edges, pa.schema({"node": pa.int64(), "root": pa.int64()})
        )

    differences = _diff_against_core(
        members.select("node", "family").distinct(), texts, minhash
    )
    lengths = differences.selectExpr("node", "size(difference) AS length")
    members = materialize(
        _merge_overlapping_buckets(members).join(with_shuffle_hint(lengths), "node")
    )
    load_expr = f"sum(greatest(length, {BLOCK_SHINGLES // BLOCK_NODES}))"
    component_stats = members.groupBy("bucket", "root").agg(
        *aliased_columns(load=load_expr, roster="bit_xor(xxhash64(node))")
    )
    layouts = component_stats.groupBy("bucket").agg(
        *aliased_columns(
            roster="bit_xor(roster)",
            largest="max(struct(load, root)).root",
            large_blocks=f"ceil(max(load) / {BLOCK_SHINGLES})",
            loose_blocks=f"ceil((sum(load) - max(load)) / {BLOCK_SHINGLES})",
        )
    )
    unique_layouts = top_n_per_group(
        layouts.where("loose_blocks > 0"), ["roster"], ["bucket"], 1
    )
    with_layout = members.join(with_shuffle_hint(unique_layouts), "bucket")
    tiles = (
        with_layout.join(with_shuffle_hint(differences), "node")
        .withColumns(
            column_map(
                draw="xxhash64(node)",
                block="if(root = largest, loose_blocks + pmod(draw, large_blocks), pmod(draw, loose_blocks))",
                partners="loose_blocks + if(root = largest, 0, large_blocks)",
            )
        )
        .selectExpr("*", "explode(sequence(0, partners - 1)) AS partner")
        .withColumns(
            column_map(low="least(block, partner)", high="greatest(block, partner)")
        )
        .select("bucket", "low", "high", "root", "block", "n_shingles", "difference")
    )
    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        compare_tile, "node long, root long"
    )
