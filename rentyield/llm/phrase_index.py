"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document: a *segment* covers a few megabytes of consecutive texts and has
a posting list for each of its terms. Building it therefore needs no shuffle, and postings for even the
most frequent word are spread across segments. Each segment's lists are sorted by term and stored in small
pages, so Parquet can skip most of the index when a query has few terms.

A search scans the index once, reading only the query terms' posting lists. Their frequencies determine each
phrase's *anchor*, its rarest term in the corpus. Only segments containing an anchor are searched. Each checks
only the phrases whose anchors it contains, intersecting their posting lists from rarest to most frequent.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched
from math import ceil
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentyield.llm.corpus import ROW_KEY, TEXT, select_keyed_texts
from rentyield.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    as_bytes,
    counts_to_offsets,
    pieces,
    concat_ranges,
    runs,
    split_words,
)
from rentyield.operators.lookup import join_lookup
from rentyield.sources.workspace import materialize

# A posting list stores a term's delta-encoded positions within its segment. The empty term marks
# a sentinel row that instead lists the segment's documents in order.
INDEX_SCHEMA = """segment long, term binary, frequency long, postings binary,
    documents array<struct<doc_id: long, text_hash: long, n_words: long>>"""
MATCH_SCHEMA = "doc_id long, text_hash long, item_id string, start long, end long"
GAP = np.dtype("<u4")
SEGMENT_BYTES = 4 * 2**20
LISTS_PER_PAGE = 1000
# Maximum number of terms for predicate pushdown; larger queries use a semi join.
PUSHED_TERMS = 500
# Approximate size of each block of query text sent to all tasks.
QUERY_BLOCK_BYTES = 8 * 2**20
CANDIDATES_PER_STEP = 2**19


class _Phrases(NamedTuple):
    """Query phrases, grouped by anchor term.

    Phrase ``i`` is ``terms[starts[i]:][:lengths[i]]`` and belongs to ``item_ids[items[i]]``.
    Phrases anchored on term ``t`` have indices from ``anchored[t]`` to ``anchored[t + 1]`` (exclusive).
    """

    anchored: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


class _Postings(NamedTuple):
    """Concatenated posting lists for a segment's ``terms``, as sorted ``term << 32 | position`` keys.

    ``firsts`` and ``frequencies`` hold each list's start offset and length, indexed by term id.
    """

    keys: np.ndarray
    terms: np.ndarray
    firsts: np.ndarray
    frequencies: np.ndarray

    def next_position(self, terms: np.ndarray, earliest: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``earliest``, or a value far past the segment end if none."""
        return self.keys.take(
            np.searchsorted(self.keys, (terms << 32) + earliest), mode="clip"
        ) - (terms << 32)


def build_index(
    docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word in ``docs``, write the index to ``folder`` (which must not exist) and return it."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, chunk in enumerate(
            pieces(batches, segment_bytes), TaskContext.get().partitionId() << 32
        ):
            yield _build_postings(segment, chunk)

    options = {
        "parquet.enable.dictionary": False,
        "parquet.page.row.count.limit": LISTS_PER_PAGE,
    }
    select_keyed_texts(docs).mapInArrow(index_partition, INDEX_SCHEMA).write.options(
        **options
    ).parquet(folder, compression="zstd")
    return open_index(docs.sparkSession, folder)


def open_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an existing index from ``folder``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(folder)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the row key and ``n_words`` of every indexed document."""
    return index.where("term = X''").selectExpr("inline(documents)")


def select_posting_lists(index: DataFrame, items: DataFrame) -> DataFrame:
    """Filter the index to the terms in ``items``, plus the empty-term sentinel rows."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            yield pa.record_batch(
                {
                    "term": _prepend_empty_term(
                        split_words(
                            as_bytes(chunk["text"]), NOT_ALPHANUMERIC
                        ).vocabulary
                    )
                }
            )

    terms = materialize(
        items.selectExpr(TEXT).mapInArrow(extract_terms, "term binary").distinct()
    )
    pushdown_terms = [row.term for row in terms.take(PUSHED_TERMS + 1)]
    if len(pushdown_terms) > PUSHED_TERMS:
        return join_lookup(index, terms, ["term"], "semi")
    # Keep each IN list short: for longer lists, Parquet page skipping uses only the min and max values.
    return index.where(
        reduce(
            or_,
            (
                F.col("term").isin(*term_batch)
                for term_batch in batched(pushdown_terms, 10)
            ),
            F.lit(False),
        )
    )


def search(
    index: DataFrame, items: DataFrame, window: int | None = None, slop: int = 0
) -> DataFrame:
    """Search all documents for each item's ``text``, or for its n-grams of ``window`` words if ``window`` is set.

    A match contains the phrase's words in order, with at most ``slop`` intervening words in total. An item
    shorter than the window is a single phrase; an item with no words matches nothing. Returns the row key,
    ``item_id`` as a string (empty for null) and the zero-based word offsets ``start`` and ``end`` (exclusive).
    Overlapping matches for the same item may be merged.
    """
    if slop < 0 or (window is not None and window < 1):
        raise ValueError("slop cannot be negative, and a window has at least one word")
    queries = items.selectExpr(
        "coalesce(CAST(item_id AS STRING), '') AS item_id", TEXT
    ).distinct()
    query_bytes = queries.selectExpr(
        "sum(octet_length(item_id) + octet_length(text))"
    ).first()[0]
    n_blocks = ceil((query_bytes or 1) / QUERY_BLOCK_BYTES)
    posting_lists = materialize(select_posting_lists(index, queries))
    results = []
    for block in range(n_blocks):
        block_queries = queries.where(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}"
        ).toArrow()
        results.append(
            materialize(_search_block(posting_lists, block_queries, window, slop))
        )
    return reduce(DataFrame.union, results)


def _prepend_empty_term(vocabulary: pa.Array) -> pa.Array:
    """Return the vocabulary as a binary array with the empty sentinel term first."""
    return pa.concat_arrays([pa.array([b""]), vocabulary.cast(pa.binary())])


def _build_postings(segment: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(as_bytes(batch["text"]), NOT_ALPHANUMERIC)
    term_order = pc.sort_indices(words.vocabulary).to_numpy()
    ranks = np.argsort(term_order).take(words.ids)
    positions = np.sort(ranks << 32 | np.arange(len(ranks))).astype(GAP)
    offsets = counts_to_offsets(np.bincount(ranks))
    gaps = np.diff(positions, prepend=GAP.type(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    n_rows = len(words.vocabulary) + 1
    byte_offsets = pa.py_buffer(np.append(0, offsets * GAP.itemsize).astype(np.int32))
    documents = batch.select(ROW_KEY).append_column("n_words", pa.array(words.counts()))
    doc_structs = pa.StructArray.from_arrays(documents.columns, documents.column_names)
    return pa.record_batch(
        {
            "segment": np.full(n_rows, segment),
            "term": _prepend_empty_term(words.vocabulary.take(term_order)),
            "frequency": np.diff(offsets, prepend=0),
            "postings": pa.Array.from_buffers(
                pa.binary(), n_rows, [None, byte_offsets, pa.py_buffer(gaps)]
            ),
            "documents": pa.ListArray.from_arrays(
                np.append(0, np.full(n_rows, len(batch))), doc_structs
            ),
        }
    )


def _build_phrases(
    words: TokenizedTexts,
    item_ids: pa.Array,
    frequencies: np.ndarray,
    window: int | None,
) -> _Phrases:
    """Extract the query phrases from the items and sort them by anchor term."""
    counts = words.counts()
    terms = words.ids.astype(np.int64)
    lengths = np.minimum(counts, window) if window else counts
    phrase_counts = np.where(counts > 0, counts - lengths + 1, 0)
    item_idx = np.repeat(np.arange(len(counts)), phrase_counts)
    starts = concat_ranges(words.offsets[:-1], phrase_counts)
    by_frequency = np.argsort(frequencies)
    bounds = np.column_stack([starts, starts + lengths[item_idx]]).ravel()
    anchors = by_frequency[
        np.minimum.reduceat(np.append(np.argsort(by_frequency)[terms], 0), bounds)[::2]
    ]
    order = np.argsort(anchors)
    anchor_offsets = counts_to_offsets(np.bincount(anchors, minlength=len(frequencies)))
    return _Phrases(
        anchor_offsets,
        terms,
        starts[order],
        lengths[item_idx[order]],
        item_idx[order],
        item_ids,
    )


def _search_block(
    posting_lists: DataFrame, items: pa.Table, window: int | None, slop: int
) -> DataFrame:
    spark = posting_lists.sparkSession
    words = split_words(as_bytes(items["text"]), NOT_ALPHANUMERIC)
    terms = pa.table(
        {
            "term": _prepend_empty_term(words.vocabulary),
            "number": np.arange(-1, len(words.vocabulary)),
        }
    )
    postings = posting_lists.join(
        F.broadcast(spark.createDataFrame(terms)), "term"
    ).drop("term")
    term_counts = (
        postings.where("number >= 0").groupBy("number").sum("frequency").toArrow()
    )
    frequencies = np.bincount(
        *(column.to_numpy() for column in term_counts.columns), len(words.vocabulary)
    )
    phrases = _build_phrases(
        words, items["item_id"].combine_chunks(), frequencies, window
    )

    def search_segment(rows: pa.Table) -> pa.Table:
        documents = pc.list_flatten(rows["documents"]).combine_chunks()
        doc_offsets = counts_to_offsets(documents.field("n_words").to_numpy())
        spans = np.empty((3, 0), np.int64)
        for matches in _match_phrases(
            _decode_postings(rows, len(phrases.anchored) - 1), phrases, slop
        ):
            within_doc = (
                matches[2]
                <= doc_offsets[np.searchsorted(doc_offsets, matches[1], "right")]
            )
            spans = _merge_overlaps(np.hstack([spans, matches[:, within_doc]]))
        items, starts, ends = spans
        doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
        keys = {name: documents.field(name).take(doc_idx) for name in ROW_KEY}
        positions = {
            "start": starts - doc_offsets[doc_idx],
            "end": ends - doc_offsets[doc_idx],
        }
        return pa.table({**keys, "item_id": phrases.item_ids.take(items), **positions})

    anchors = spark.createDataFrame(
        pa.table({"number": np.flatnonzero(np.diff(phrases.anchored))})
    )
    anchor_segments = (
        postings.join(F.broadcast(anchors), "number", "semi")
        .select("segment")
        .distinct()
    )
    return (
        join_lookup(postings, anchor_segments, ["segment"], "semi")
        .groupBy("segment")
        .applyInArrow(search_segment, MATCH_SCHEMA)
    )


def _decode_postings(rows: pa.Table, n_terms: int) -> _Postings:
    term_rows = rows.filter(pc.field("number") >= 0).sort_by("number")
    terms = term_rows["number"].to_numpy()
    counts = term_rows["frequency"].to_numpy()
    offsets = counts_to_offsets(counts)
    gap_sums = counts_to_offsets(
        np.frombuffer(b"".join(as_bytes(term_rows["postings"])), GAP)
    )
    keys = gap_sums[1:] + np.repeat((terms << 32) - gap_sums[offsets[:-1]], counts)
    list_starts, frequencies = np.zeros((2, n_terms), np.int64)
    list_starts[terms], frequencies[terms] = offsets[:-1], counts
    return _Postings(np.append(keys, n_terms << 32), terms, list_starts, frequencies)


def _match_phrases(
    postings: _Postings, phrases: _Phrases, slop: int
) -> Iterator[np.ndarray]:
    """Yield the item, start and end of every match in a segment, processing candidates in bounded batches."""
    anchor_starts = phrases.anchored[postings.terms]
    candidate_phrases = concat_ranges(
        anchor_starts, phrases.anchored[postings.terms + 1] - anchor_starts
    )
    for batch_start, batch_end in runs(
        phrases.lengths[candidate_phrases], CANDIDATES_PER_STEP
    ):
        phrase_batch = candidate_phrases[batch_start:batch_end]
        starts = phrases.starts[phrase_batch]
        lengths = phrases.lengths[phrase_batch]
        words = concat_ranges(starts, lengths)
        offsets = counts_to_offsets(lengths)[:-1]
        by_frequency = words[
            np.lexsort(
                [
                    postings.frequencies[phrases.terms[words]],
                    np.repeat(phrase_batch, lengths),
                ]
            )
        ]
        rarest = by_frequency[offsets]
        min_frequencies = postings.frequencies[phrases.terms[rarest]]
        for begin, end in runs(min_frequencies * (slop + 1), CANDIDATES_PER_STEP):
            # A candidate is a (phrase, start position) pair derived from one posting of the phrase's rarest term.
            counts = min_frequencies[begin:end]
            phrase_idx = np.repeat(np.arange(begin, end), counts)
            rarest_positions = (
                postings.keys[
                    concat_ranges(
                        postings.firsts[phrases.terms[rarest[begin:end]]], counts
                    )
                ]
                % 2**32
            )
            match_starts = (
                (rarest_positions - (rarest - starts)[phrase_idx])[:, None]
                - np.arange(slop + 1)
            ).ravel()
            phrase_idx = np.repeat(phrase_idx, slop + 1)[match_starts >= 0]
            match_starts = match_starts[match_starts >= 0]
            for step in range(1, lengths[begin:end].max()):
                word_idx = by_frequency[
                    offsets[phrase_idx] + np.minimum(step, lengths[phrase_idx] - 1)
                ]
                earliest = match_starts + word_idx - starts[phrase_idx]
                within_slop = (
                    postings.next_position(phrases.terms[word_idx], earliest)
                    <= earliest + slop
                )
                phrase_idx = phrase_idx[within_slop]
                match_starts = match_starts[within_slop]
            match_ends = match_starts + lengths[phrase_idx]
            is_match = np.ones(len(match_starts), bool)
            if slop:
                actual_ends = _find_phrase_ends(
                    postings,
                    phrases.terms,
                    starts[phrase_idx],
                    lengths[phrase_idx],
                    match_starts,
                )
                is_match = actual_ends <= match_ends + slop
                match_ends = actual_ends
            yield np.array(
                [phrases.items[phrase_batch[phrase_idx]], match_starts, match_ends]
            )[:, is_match]


def _find_phrase_ends(
    postings: _Postings,
    terms: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    places: np.ndarray,
) -> np.ndarray:
    """Return the earliest end of an in-order match of each phrase that starts exactly at its position in ``places``."""
    ends = np.where(
        postings.next_position(terms[starts], places) == places, places + 1, 2**32
    )
    for step in range(1, lengths.max(initial=0)):
        active = (step < lengths) & (ends < 2**32)
        ends[active] = (
            postings.next_position(terms[starts[active] + step], ends[active]) + 1
        )
    return ends


def _merge_overlaps(spans: np.ndarray) -> np.ndarray:
    items, starts, ends = spans[:, np.argsort(spans[0] << 32 | spans[1])]
    running_max_end = np.maximum.accumulate(items << 32 | ends)
    group_starts = np.flatnonzero(
        items << 32 | starts >= np.append(0, running_max_end)[:-1]
    )
    return np.array(
        [
            items[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
        ]
    )
