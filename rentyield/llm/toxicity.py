"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The strongest features count matches against a lexicon that is itself learned from the labels. To avoid
target leakage from an example's own label, the examples are split into folds and each fold's features
are computed with a lexicon fitted on the other folds.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentyield.functions.expressions import aliased_columns, rows
from rentyield.llm.boosting import CalibratedClassifier, fit_classifier
from rentyield.llm.corpus import DOC_ID
from rentyield.llm.toxicity_features import (
    EVIDENCE_TIERS,
    Lexicon,
    dense_features,
    normalize_words,
    extract_lexicon_terms,
)
from rentyield.llm.words import (
    WHITESPACE,
    as_bytes,
    pieces,
    sorted_distinct,
    split_words,
)
from rentyield.sources.workspace import materialize, short_lived_scratch

NUM_FOLDS = 5
DEFAULT_THRESHOLD = 0.3
# Minimum fraction of a term's matches that must be in toxic examples for it to be included in the lexicon.
MIN_PRECISION = 0.6
# Capped because the lexicons are serialized with the tasks.
MAX_LEXICON_BYTES = 64 * 2**20
VALID_TEXT = "make_valid_utf8(coalesce(text, ''))"


class ToxicityModel(NamedTuple):
    """The lexicon and classifier that tasks use for scoring. Model size is independent of corpus size."""

    lexicon: Lexicon
    classifier: CalibratedClassifier


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their IDs.

    ``labels`` has columns ``doc_id`` and ``toxic``; rows with a null in either are ignored. Identical texts are
    deduplicated into one example, which is toxic if any of its labels is. With only one class in the training
    data, the model always predicts that class; with no training data, every score is 0.
    """
    labelled = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").selectExpr(
        DOC_ID, "boolean(toxic) AS toxic"
    )
    # Prefilter on the same hash so that few labels reach the single task that applies the limit.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    labelled = labelled.distinct()
    sampled = (
        labelled.where(sample_key * labelled.count() <= 2 * max_examples)
        .orderBy(sample_key, "toxic")
        .limit(max_examples)
    )
    texts = docs.selectExpr(DOC_ID, f"{VALID_TEXT} AS text").join(
        F.broadcast(sampled), "doc_id"
    )
    with short_lived_scratch(docs.sparkSession):
        deduped = texts.groupBy("text").agg(*aliased_columns(toxic="bool_or(toxic)"))
        examples = materialize(
            deduped.selectExpr(
                "*", "xxhash64(text) AS draw", f"pmod(draw, {NUM_FOLDS}) AS fold"
            )
        )
        *out_of_fold_lexicons, lexicon = _fit_lexicons(examples)
        table = (
            _extract_features(examples, out_of_fold_lexicons)
            .orderBy("draw")
            .limit(max_examples)
            .toArrow()
        )
    features = np.array(table["features"].to_pylist())
    return ToxicityModel(
        lexicon,
        fit_classifier(
            features, table["toxic"].to_numpy() * 1.0, table["fold"].to_numpy()
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) for every row.

    The score depends only on the full text, so duplicate rows get the same score. Empty texts are scored too.
    """
    scored = docs.select(F.expr(DOC_ID), _score_column(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``. No shuffle is needed."""
    return docs.where(_score_column(model) < threshold)


def _score_column(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        matrices = (
            _build_feature_matrix(chunk["text"], model.lexicon)
            for chunk in pieces([pa.record_batch({"text": texts})])
        )
        return pa.array(
            np.concatenate([[], *map(model.classifier.probabilities, matrices)])
        )

    return toxicity(F.expr(VALID_TEXT))


def _build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    return np.column_stack(list(dense_features(as_bytes(texts), lexicon).values()))


def _fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all examples.

    A term's evidence is the log-likelihood ratio of its toxic rate against the base rate.
    Every term that meets the evidence threshold is kept.
    """
    base_rate = examples.selectExpr("(count_if(toxic) + 1) / (count(*) + 2)").first()[0]
    aggs = {label: f"sum({label})" for label in ("toxic", "clean")}
    aggs |= {
        f"{label}_{fold}": f"sum(if(fold = {fold}, {label}, 0))"
        for label in list(aggs)
        for fold in range(NUM_FOLDS)
    }
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, fold long, toxic long, clean long"
    )
    term_counts = (
        partial_counts.groupBy("term").agg(*aliased_columns(**aggs)).where("toxic > 1")
    )
    # Scale up the out-of-fold counts so that evidence is comparable between training and inference.
    scale = f"{NUM_FOLDS} / {NUM_FOLDS - 1}"
    fold_exprs = [
        (fold, f"(toxic - toxic_{fold}) * {scale}", f"(clean - clean_{fold}) * {scale}")
        for fold in range(NUM_FOLDS)
    ]
    toxic_rate = F.try_divide("toxic", F.col("toxic") + F.col("clean"))
    clean_llr = F.coalesce(
        F.col("clean") * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    selected_terms = materialize(
        term_counts.selectExpr(
            "term",
            rows(
                [*fold_exprs, (NUM_FOLDS, "toxic * 1D", "clean * 1D")],
                "left_out",
                "toxic",
                "clean",
            ),
        )
        .where(toxic_rate >= max(MIN_PRECISION, base_rate))
        .select(
            "term",
            "left_out",
            (F.col("toxic") * F.log(toxic_rate / base_rate) + clean_llr).alias(
                "evidence"
            ),
        )
        .where(f"evidence >= {min(EVIDENCE_TIERS)}")
    )
    if (
        size := selected_terms.selectExpr(
            "nvl(sum(octet_length(term) + 24), 0)"
        ).first()[0]
    ) > MAX_LEXICON_BYTES:
        raise ValueError(
            f"the learned lexicons take {size} bytes, too many to send to every task; lower max_examples"
        )
    table = selected_terms.toArrow().sort_by("term")
    fold_tables = (
        table.filter(pc.field("left_out") == fold) for fold in range(NUM_FOLDS + 1)
    )
    return [
        Lexicon(fold_table["term"].to_pylist(), fold_table["evidence"].to_numpy())
        for fold_table in fold_tables
    ]


def _iter_fold_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for fold in range(NUM_FOLDS):
            for chunk in pieces([batch.filter(pc.equal(batch["fold"], fold))]):
                yield fold, chunk


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term's matches in toxic and clean examples per fold. Words are deduplicated within an example."""
    for fold, chunk in _iter_fold_batches(batches):
        tokenized = split_words(as_bytes(chunk["text"]), WHITESPACE)
        normalized = normalize_words(tokenized.vocabulary)[0].dictionary_encode()
        text_indices, word_ids = np.divmod(
            sorted_distinct(
                tokenized.owners() << 32 | normalized.indices.to_numpy()[tokenized.ids]
            ),
            2**32,
        )
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        for terms in map(
            pc.dictionary_encode, extract_lexicon_terms(normalized.dictionary)
        ):
            term_ids, num_terms = terms.indices.to_numpy()[word_ids], len(
                terms.dictionary
            )
            toxic_counts, clean_counts = (
                np.bincount(term_ids[is_toxic == label], minlength=num_terms)
                for label in (True, False)
            )
            yield pa.record_batch(
                {
                    "term": terms.dictionary,
                    "fold": np.full(num_terms, fold),
                    "toxic": toxic_counts,
                    "clean": clean_counts,
                }
            )


def _extract_features(
    examples: DataFrame, out_of_fold_lexicons: list[Lexicon]
) -> DataFrame:
    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fold, chunk in _iter_fold_batches(batches):
            features = pa.array(
                list(_build_feature_matrix(chunk["text"], out_of_fold_lexicons[fold])),
                pa.list_(pa.float64()),
            )
            yield chunk.select(["draw", "fold", "toxic"]).append_column(
                "features", features
            )

    return examples.mapInArrow(
        featurize_batches, "draw long, fold long, toxic boolean, features array<double>"
    )
