"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

The *directory* maps the leading bits of a text's hash key to a *bucket*, which is a range of keys. A
bucket over capacity splits on its next bit, and the directory doubles when that bit exceeds its
depth. Each bucket is processed by one task, which compares the texts that share a key, merges the
duplicates and chains the collisions. A persisted index supports incremental batches.

Equal hashes do not prove equal texts, so texts that share a key are compared byte by byte and the result
is correct even with a one-bit key. Duplicates are salted and pre-aggregated before the bucket shuffle and
count as one key, so a huge group neither skews a task nor splits a bucket. Everything runs in Spark SQL.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame

from rentyield.functions.expressions import column_map, aliased_columns, window_clause
from rentyield.llm.corpus import (
    ROW_KEY,
    fetch_texts,
    select_kept_documents,
    select_keyed_texts,
)
from rentyield.sources.store import publish, read_published
from rentyield.sources.workspace import (
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
)

# Lowercases A-Z only. ``lower`` is much faster, but is equivalent only on ASCII text.
FOLD_ASCII_CASE = f"if(length(text) = octet_length(text), lower(text), translate(text, '{ascii_uppercase}', '{ascii_lowercase}'))"
MAX_HASH_KEY_BITS = 60
# Number of salt values: a text's duplicates reach the bucket's task as at most this many partial aggregates.
SHARES = 16
_SINGLE_ROW_GROUP = {"keeper": "struct(doc_id, text_hash)", "group_size": "1L"}
_MERGE_AGGREGATES = {"keeper": "max(keeper)", "group_size": "sum(group_size)"}


class HashDirectory(NamedTuple):
    """A directory whose ``slots`` map each ``depth``-bit prefix to a ``bucket`` (its first key) and ``local_depth``."""

    slots: DataFrame
    depth: int
    key_bits: int

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` of each ``key``."""
        with_slot = df.withColumns(
            column_map(slot=f"shiftright(key, {self.key_bits - self.depth})")
        )
        return with_slot.join(self.slots.select("slot", "bucket"), "slot").drop("slot")


def find_exact_duplicates(
    docs: DataFrame,
    normalize_expr: str = FOLD_ASCII_CASE,
    index_dir: str | None = None,
    bucket_capacity: int = 8192,
    key_bits: int = MAX_HASH_KEY_BITS,
    indexed: DataFrame | None = None,
) -> DataFrame:
    """Group rows whose text is identical after ``normalize_expr``, marking each group's largest ``doc_id`` as kept.

    Returns each row's row key, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its normalized
    text. Null ids sort lowest. Rows with the same row key each count toward the group size and get the same
    result. If ``index_dir`` is set, the index is persisted there as the tables ``directory`` and ``buckets``.

    To add ``docs`` to an existing index, use the same ``normalize_expr`` and ``key_bits`` and pass its documents
    (or just the kept ones) as ``indexed``. Their texts are fetched only when a new row has the same hash key.
    """
    if not 1 <= key_bits <= MAX_HASH_KEY_BITS or bucket_capacity < 1:
        raise ValueError(
            f"key_bits lies between 1 and {MAX_HASH_KEY_BITS}, and bucket_capacity is at least 1"
        )
    if indexed is not None and not index_dir:
        raise ValueError("adding to an index needs its index_dir")
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    body_expr = f"CAST({normalize_expr} AS BINARY)"
    key_expr = f"shiftright(CAST(conv(left(text_sha256, 15), 16, 10) AS BIGINT), {MAX_HASH_KEY_BITS - key_bits})"

    def resolve_duplicates() -> DataFrame:
        index_path = index_dir or new_scratch_path(spark)
        digests = materialize(
            texts.selectExpr(*ROW_KEY, f"sha2({body_expr}, 256) AS text_sha256")
        )
        hashed_rows = digests.withColumns(column_map(key=key_expr))
        entries = hashed_rows.select("key", *aliased_columns(**_SINGLE_ROW_GROUP))
        if indexed is not None:
            existing_entries = read_published(spark, f"{index_path}/buckets").select(
                entries.columns
            )
            entries = entries.union(existing_entries)
        keys = materialize(
            entries.groupBy("key").agg(
                *aliased_columns(**_MERGE_AGGREGATES, contested="count(*) > 1")
            )
        )
        directory = build_hash_directory(
            keys, f"{index_path}/directory", bucket_capacity, key_bits
        )

        colliding_keys = keys.where("contested")
        candidate_texts = fetch_texts(
            docs,
            hashed_rows.join(colliding_keys, "key", "left_semi").drop("key").distinct(),
        )
        candidates = materialize(
            candidate_texts.select(
                *digests.columns, *aliased_columns(key=key_expr, body=body_expr)
            )
        )
        salted_rows = candidates.select(
            "key",
            "body",
            *aliased_columns(
                **_SINGLE_ROW_GROUP, share=f"pmod(xxhash64(doc_id), {SHARES})"
            ),
        )
        partial_groups = (
            salted_rows.groupBy("key", "body", "share")
            .agg(*aliased_columns(**_MERGE_AGGREGATES))
            .drop("share")
        )
        if indexed is not None:
            partial_groups = partial_groups.unionByName(
                _with_text_bytes(
                    existing_entries.join(colliding_keys, "key", "left_semi"),
                    indexed,
                    body_expr,
                )
            )
        partial_groups = partial_groups.unionByName(
            keys.where("NOT contested").drop("contested"), allowMissingColumns=True
        )
        buckets = publish(
            _merge_buckets(directory.locate(partial_groups)), f"{index_path}/buckets"
        )

        matched_by_key = directory.locate(hashed_rows).join(
            buckets.where("chain_length = 1"), ["bucket", "key"]
        )
        matched_by_bytes = candidates.join(
            buckets.where("chain_length > 1"), ["key", "body"]
        )
        return _select_dedup_results(matched_by_key).union(
            _select_dedup_results(matched_by_bytes)
        )

    return materialize_with_cleanup(spark, resolve_duplicates)


def drop_exact_duplicates(
    docs: DataFrame, normalize_expr: str = FOLD_ASCII_CASE
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per normalized text, keeping the largest ``doc_id``."""
    return select_kept_documents(docs, find_exact_duplicates(docs, normalize_expr))


def build_hash_directory(
    keys: DataFrame, output_path: str, capacity: int, key_bits: int
) -> HashDirectory:
    """Build and persist the directory that inserting the distinct ``key`` values one by one would produce.

    Insertion order does not matter: a prefix is split if and only if more than ``capacity`` keys share it.
    The directory therefore doubles until no slot exceeds capacity, and all splits are then computed at once.
    """
    depth = ((max(keys.count(), 1) - 1) // capacity).bit_length()
    while True:
        slot = aliased_columns(slot=f"shiftright(key, {key_bits - depth})")
        slot_counts = materialize(
            keys.groupBy(*slot).agg(*aliased_columns(keys="count(*)"))
        )
        if slot_counts.where(f"keys > {capacity}").isEmpty():
            break
        depth += 1

    def explode_prefixes(slots: DataFrame) -> DataFrame:
        prefix_lengths = slots.selectExpr("*", f"explode(sequence(0, {depth})) AS bits")
        return prefix_lengths.selectExpr(
            "*", f"shiftright(slot, {depth} - bits) AS prefix"
        )

    splits = (
        explode_prefixes(slot_counts)
        .groupBy("bits", "prefix")
        .agg(*aliased_columns(split=f"sum(keys) > {capacity}"))
        .where("split")
    )
    slots = (
        explode_prefixes(keys.sparkSession.range(2**depth).toDF("slot"))
        .join(splits, ["bits", "prefix"], "left")
        .groupBy("slot")
        .agg(*aliased_columns(local_depth="CAST(count(split) AS INT)"))
        .selectExpr(
            "*",
            f"shiftleft(shiftright(slot, {depth} - local_depth), {key_bits} - local_depth) AS bucket",
        )
    )
    return HashDirectory(publish(slots, output_path), depth, key_bits)


def _with_text_bytes(
    entries: DataFrame, indexed: DataFrame, body_expr: str
) -> DataFrame:
    """Convert existing index entries to partial aggregates by adding the text bytes of each kept document."""
    kept_texts = fetch_texts(indexed, entries.select("*", "keeper.*"))
    partial_groups = materialize(
        kept_texts.select(*entries.columns, *aliased_columns(body=body_expr)).distinct()
    )
    if partial_groups.count() < entries.count():
        raise ValueError(
            "the index keeps documents that are not among the indexed ones that were passed"
        )
    return partial_groups


def _merge_buckets(partial_groups: DataFrame) -> DataFrame:
    """Range-partition by bucket, merge partial aggregates with identical bytes, and chain hash collisions.

    Bytes are stored only for chains with multiple texts, where a lookup has to compare them.
    """
    chain_keys = ["bucket", "key"]
    return (
        partial_groups.repartitionByRange("bucket")
        .groupBy(*chain_keys, "body")
        .agg(*aliased_columns(**_MERGE_AGGREGATES))
        .selectExpr(
            "*",
            f"row_number() {window_clause(chain_keys, ['body'])} AS link",
            f"count(*) {window_clause(chain_keys)} AS chain_length",
        )
        .withColumns(column_map(body="if(chain_length > 1, body, NULL)"))
    )


def _select_dedup_results(matched_rows: DataFrame) -> DataFrame:
    return matched_rows.selectExpr(
        *ROW_KEY,
        "keeper.doc_id AS keep_id",
        "group_size",
        "doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash AS kept",
        "text_sha256",
    )
