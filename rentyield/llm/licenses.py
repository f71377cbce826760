"""License detection as an exact set-similarity join of text blocks with templates (based on Xiao et al., 2008).

A template's *stride* is its length rounded up to a power of two. Blocks are two strides long and start
at every stride, so any passage as long as the template is fully contained in a block. *Tokens* (words and
word bigrams) are ranked by corpus frequency, rarest first, and each token set is sorted by rank.
If a block contains ``needed`` tokens of a template, then:

- it has at least that many tokens (the length filter);
- the two sets share a token before the last ``needed - 1`` of either (the prefix filter);
- enough tokens follow their last such match in both (the positional filter).

The filters produce no false negatives, and the remaining candidate pairs are verified against the full sets.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentyield.functions.expressions import column_map, aliased_columns
from rentyield.llm.corpus import DOC_ID, TEXT
from rentyield.llm.license_templates import TEMPLATES, LicenseTemplate
from rentyield.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    as_bytes,
    counts_to_offsets,
    pieces,
    concat_ranges,
    sorted_distinct,
    split_words,
)
from rentyield.sources.workspace import materialize

MIN_STRIDE = 8
# Limit the combined size of the templates, since they are sent to every task.
MAX_TEMPLATE_WORDS = 2_000_000
# Sentinel ID for tokens that appear in no template.
UNKNOWN_TOKEN = -1
CATALOGUE_SCHEMA = "template int, label string, stride long, needed int, wanted array<int>, phrase array<int>"
BLOCKS_SCHEMA = """doc_id long, n_words long,
    blocks array<struct<stride: long, start: long, words: array<int>, pairs: array<int>>>"""


class LicenseScan(NamedTuple):
    """The result of a license scan.

    ``documents`` has ``row``, ``doc_id`` and ``n_words`` for every input row. ``matches`` lists the matching blocks
    with ``row``, ``doc_id``, ``template`` (its index), ``label``, the word range [``start``, ``end``), ``containment``
    and ``places`` (the positions of a literal template's exact matches, each reported by only one block).
    """

    documents: DataFrame
    matches: DataFrame


class _TemplateVocabulary(NamedTuple):
    """The template tokens in ID order: ``words``, followed by ``pairs`` (sorted bigrams of word indices)."""

    words: pa.Array
    pairs: np.ndarray

    def of_pairs(self, codes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.pairs, codes)
        return np.where(
            np.append(self.pairs, -1)[indices] == codes,
            len(self.words) + indices,
            UNKNOWN_TOKEN,
        )

    def find(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of template words and a two-row array of the word and bigram IDs starting at each.

        Bigrams never span two texts.
        """
        indices = (
            pc.index_in(words.vocabulary, self.words)
            .fill_null(UNKNOWN_TOKEN)
            .to_numpy()
            .take(words.ids)
        )
        positions = np.flatnonzero(indices != UNKNOWN_TOKEN)
        token_ids = np.array(
            [indices[positions], np.full(len(positions), UNKNOWN_TOKEN)]
        )
        is_adjacent = (np.diff(positions) == 1) & (
            np.diff(np.searchsorted(words.offsets, positions, "right")) == 0
        )
        token_ids[1, :-1][is_adjacent] = self.of_pairs(
            _encode_bigrams(token_ids[0])[is_adjacent]
        )
        return positions, token_ids


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> LicenseScan:
    """Scan the full text of each document for blocks that meet a template's containment threshold.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Positions are zero-based.
    Rows are scanned independently, so duplicate rows get identical results. An empty text matches nothing.
    """
    words = split_words(
        [template.text.encode() for template in templates], NOT_ALPHANUMERIC
    )
    if (
        not templates
        or not words.counts().all()
        or not all(0 < template.percent <= 100 for template in templates)
    ):
        raise ValueError(
            "there must be templates, each with a word and a percent between 1 and 100"
        )
    if len(words.ids) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_WORDS} words; scan for them in groups"
        )
    texts = docs.selectExpr(DOC_ID, TEXT)
    phrases = [
        words.ids[start:end].astype(np.int64) for start, end in pairwise(words.offsets)
    ]
    bigrams = [
        _encode_bigrams(phrase if template.paired else phrase[:0])
        for template, phrase in zip(templates, phrases)
    ]
    vocab = _TemplateVocabulary(
        words.vocabulary, sorted_distinct(np.concatenate(bigrams))
    )
    token_ranks = np.append(
        np.argsort(np.argsort(_corpus_frequencies(texts, vocab), kind="stable")),
        UNKNOWN_TOKEN,
    )

    catalogue_rows, prefixes = [], {}
    for index, template in enumerate(templates):
        phrase = token_ranks[phrases[index]].tolist()
        tokens = sorted(
            set(token_ranks[vocab.of_pairs(bigrams[index])].tolist() or phrase)
        )
        stride = max(MIN_STRIDE, 2 ** (len(phrase) - 1).bit_length())
        min_overlap = -(-len(tokens) * template.percent // 100)
        catalogue_rows.append(
            (
                index,
                template.label,
                stride,
                min_overlap,
                tokens,
                phrase if template.literal else None,
            )
        )
        prefixes.setdefault(stride, []).extend(tokens[: len(tokens) - min_overlap + 1])
    catalogue = docs.sparkSession.createDataFrame(catalogue_rows, CATALOGUE_SCHEMA)

    doc_blocks = _split_into_blocks(texts, vocab, token_ranks, prefixes)
    scanned = materialize(doc_blocks.withColumn("row", F.monotonically_increasing_id()))
    return LicenseScan(
        scanned.drop("blocks"),
        _match_templates(
            scanned.selectExpr("row", "doc_id", "inline(blocks)"), catalogue
        ),
    )


def label_documents(scan: LicenseScan) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``labels`` and ``score`` (the highest containment) for each scanned row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` give the count, first and last start positions,
    and labels of the literal template matches. Labels are distinct, sorted and comma-separated.
    Rows without a match get empty labels and a score of 0.
    """
    match_stats = scan.matches.groupBy("row").agg(
        *aliased_columns(
            n_base="sum(size(places))",
            first_word="min(array_min(places))",
            last_word="max(array_max(places))",
            base_labels="array_join(array_sort(collect_set(label) FILTER (WHERE size(places) > 0)), ',')",
            labels="array_join(array_sort(collect_set(label)), ',')",
            score="max(containment)",
        )
    )
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return scan.documents.join(match_stats, "row", "left").drop("row").fillna(defaults)


def _encode_bigrams(word_ids: np.ndarray) -> np.ndarray:
    return word_ids[:-1].astype(np.int64) << 32 | word_ids[1:]


def _corpus_frequencies(texts: DataFrame, vocab: _TemplateVocabulary) -> np.ndarray:
    """Count the occurrences of each template token across all texts."""
    vocab_size = len(vocab.words) + len(vocab.pairs)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size, np.int64)
        for chunk in pieces(batches):
            _, token_ids = vocab.find(
                split_words(as_bytes(chunk["text"]), NOT_ALPHANUMERIC)
            )
            totals += np.bincount(
                token_ids[token_ids != UNKNOWN_TOKEN], minlength=vocab_size
            )
        yield pa.record_batch(
            {"token": np.flatnonzero(totals), "occurrences": totals[totals > 0]}
        )

    partial_counts = texts.mapInArrow(count_tokens, "token long, occurrences long")
    counts = (
        partial_counts.groupBy("token")
        .agg(*aliased_columns(occurrences="sum(occurrences)"))
        .toArrow()
    )
    return np.bincount(
        counts["token"].to_numpy(), counts["occurrences"].to_numpy(), vocab_size
    )


def _split_into_blocks(
    texts: DataFrame,
    vocab: _TemplateVocabulary,
    token_ranks: np.ndarray,
    prefixes: Mapping[int, Sequence[int]],
) -> DataFrame:
    """Split each text into blocks of token ranks, skipping blocks that contain no template prefix token."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            words = split_words(as_bytes(chunk["text"]), NOT_ALPHANUMERIC)
            (positions, token_ids), encoded, stride_blocks = (
                vocab.find(words),
                np.full((2, len(words.ids)), UNKNOWN_TOKEN, np.int32),
                [],
            )
            encoded[:, positions] = token_ranks[token_ids]
            for stride, prefix in prefixes.items():
                hits = positions[np.isin(token_ranks[token_ids], prefix).any(axis=0)]
                doc_idx = np.searchsorted(words.offsets, hits, "right") - 1
                aligned_starts = (hits - words.offsets[doc_idx]) // stride * stride
                block_keys = sorted_distinct(
                    (
                        doc_idx << 32
                        | np.array(
                            [np.maximum(aligned_starts - stride, 0), aligned_starts]
                        )
                    ).ravel()
                )
                stride_blocks.append(
                    [*np.divmod(block_keys, 2**32), np.full(len(block_keys), stride)]
                )
            blocks = np.hstack(stride_blocks)
            doc_idx, starts, strides = blocks[:, np.argsort(blocks[0], kind="stable")]
            lengths = np.minimum(2 * strides, words.counts()[doc_idx] - starts)
            token_lists = (
                pa.ListArray.from_arrays(
                    counts_to_offsets(counts),
                    ranks[concat_ranges(words.offsets[doc_idx] + starts, counts)],
                )
                for ranks, counts in zip(encoded, (lengths, lengths - 1))
            )
            structs = pa.StructArray.from_arrays(
                [strides, starts, *token_lists], ["stride", "start", "words", "pairs"]
            )
            blocks_by_doc = pa.ListArray.from_arrays(
                np.searchsorted(doc_idx, np.arange(len(chunk) + 1)), structs
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": words.counts(),
                    "blocks": blocks_by_doc,
                }
            )

    return texts.mapInArrow(build_blocks, BLOCKS_SCHEMA)


def _match_templates(blocks: DataFrame, catalogue: DataFrame) -> DataFrame:
    block_key = ["row", "stride", "start"]
    token_sets = blocks.withColumns(
        column_map(
            held=f"sort_array(array_distinct(array_remove(words || pairs, {UNKNOWN_TOKEN})))"
        )
    )
    prefix_index = catalogue.selectExpr(
        "template",
        "stride",
        "needed",
        "size(wanted) AS n_wanted",
        "posexplode(wanted) AS (wanted_at, word)",
    ).where("wanted_at <= n_wanted - needed")
    max_overlap_expr = (
        "count(*) + min(least(n_held - held_at, n_wanted - wanted_at)) - 1"
    )
    candidates = (
        token_sets.selectExpr(*block_key, "size(held) AS n_held", "held")
        .selectExpr(*block_key, "n_held", "posexplode(held) AS (held_at, word)")
        .join(F.broadcast(prefix_index), ["stride", "word"])
        .where("n_held >= needed")
        .where("held_at <= n_held - needed")
        .groupBy(*block_key, "template", "needed")
        .agg(*aliased_columns(reachable=max_overlap_expr))
        .where("reachable >= needed")
    )
    offsets_expr = "filter(sequence(0, stride - 1), at -> slice(words, at + 1, size(phrase)) = phrase)"
    return (
        candidates.join(token_sets, block_key)
        .join(F.broadcast(catalogue.drop("stride", "needed")), "template")
        .withColumns(column_map(shared="size(array_intersect(held, wanted))"))
        .where("shared >= needed")
        .selectExpr(
            "row",
            "doc_id",
            "template",
            "label",
            "start",
            "start + size(words) AS end",
            "shared / size(wanted) AS containment",
            f"if(phrase IS NULL, array(), transform({offsets_expr}, at -> start + at)) AS places",
        )
    )
