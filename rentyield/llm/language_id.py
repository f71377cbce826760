"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent letter n-grams of a language or a document, most frequent first.
A document is assigned the language whose profile has the smallest out-of-place distance to its own.

N-grams are one to three characters long and come from lowercased, space-padded words. Each is
packed losslessly into one integer, which also breaks ties between n-grams of equal frequency.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentyield.functions.expressions import aliased_columns
from rentyield.llm.corpus import DOC_ID, TEXT
from rentyield.llm.words import as_strings, pieces, concat_ranges
from rentyield.operators.ordered import top_n_per_group
from rentyield.sources.workspace import materialize

UNDETERMINED = "und"
CHARACTER_BITS = 21
CHARACTERS_PER_STEP = 2**17
# Limit the combined size of the language profiles, since they are sent to every task.
MAX_PROFILE_ROWS = 2_000_000

NgramCounts = tuple[np.ndarray, np.ndarray]


class LanguageProfiles(NamedTuple):
    """N-gram ranks by language, sorted by ``grams``.

    N-gram ``grams[i]`` has rank ``ranks[i]`` in the language ``languages[owners[i]]``.
    """

    languages: list[str]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance to each language, normalized by the maximum possible distance."""
        starts = np.searchsorted(self.grams, profile, "left")
        n_matches = np.searchsorted(self.grams, profile, "right") - starts
        indices = concat_ranges(starts, n_matches)
        rank_diffs = np.minimum(
            np.abs(self.ranks[indices] - np.repeat(np.arange(len(profile)), n_matches)),
            self.size,
        )
        similarities = np.bincount(
            self.owners[indices], self.size - rank_diffs, len(self.languages)
        )
        return 1 - similarities / (self.size * len(profile))


def fit_language_profiles(
    labelled_docs: DataFrame, size: int = 1000
) -> LanguageProfiles:
    """Build a profile of the top ``size`` n-grams for each non-null ``lang``, using the full ``text`` of every row."""
    texts = labelled_docs.where("lang IS NOT NULL").selectExpr(
        "CAST(lang AS STRING) AS lang", TEXT
    )
    partial_counts = texts.mapInArrow(
        _count_by_language, "lang string, gram long, occurrences long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(
        *aliased_columns(occurrences="sum(occurrences)")
    )
    ranked = materialize(
        top_n_per_group(counts, ["lang"], ["occurrences DESC", "gram"], size).drop(
            "occurrences"
        )
    )
    if ranked.count() > MAX_PROFILE_ROWS:
        raise ValueError(
            f"the profiles exceed {MAX_PROFILE_ROWS} n-grams; does lang hold language codes?"
        )
    table = ranked.toArrow().sort_by("gram")
    languages, lang_ids = np.unique(
        np.array(table["lang"].to_pylist(), object), return_inverse=True
    )
    return LanguageProfiles(
        languages.tolist(),
        table["gram"].to_numpy(),
        lang_ids,
        table["place"].to_numpy() - 1,
        size,
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, size: int = 300
) -> DataFrame:
    """Predict each row's language from the ``size`` most frequent n-grams in its full text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (1 minus the normalized distance) and ``margin`` (the score gap to
    the second-best language). Ties go to the language that sorts first. Texts without letters get ``und``
    with score 0, as do all texts if ``profiles`` has no languages.
    """

    def predict(text: str, is_letter: np.ndarray) -> tuple[str, float, float]:
        ngrams, counts = _count_ngrams(text, is_letter)
        if not len(ngrams) or not profiles.languages:
            return UNDETERMINED, 0.0, 0.0
        distances = profiles.distances(
            ngrams[np.argsort(-counts, kind="stable")[:size]]
        )
        nearest, second_nearest = sorted([*distances.tolist(), 1.0])[:2]
        return (
            profiles.languages[distances.argmin()],
            1 - nearest,
            second_nearest - nearest,
        )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_letter = _build_letter_table()
        for chunk in pieces(batches):
            languages, scores, margins = zip(
                *(predict(text, is_letter) for text in as_strings(chunk["text"]))
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "lang_pred": languages,
                    "score": scores,
                    "margin": margins,
                }
            )

    schema = "doc_id long, lang_pred string, score double, margin double"
    return docs.selectExpr(DOC_ID, TEXT).mapInArrow(predict_batches, schema)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_letter = _build_letter_table()
    for batch in batches:
        totals = defaultdict(list)
        for chunk in pieces([batch]):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                as_strings(chunk["lang"]), as_strings(chunk["text"])
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                totals[language] = [
                    _merge_counts(
                        [*totals[language], _count_ngrams(" ".join(texts), is_letter)]
                    )
                ]
        for language, ((ngrams, counts),) in totals.items():
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "occurrences": counts,
                }
            )


def _build_letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _count_ngrams(text: str, is_letter: np.ndarray) -> NgramCounts:
    """Return the distinct n-grams of a text in ascending order, with their counts."""
    padded = f" {text.lower()}  "
    totals = None
    for start in range(0, len(padded) - 2, CHARACTERS_PER_STEP):
        code_points = np.frombuffer(
            padded[start : start + CHARACTERS_PER_STEP + 2].encode("utf-32-le"),
            np.uint32,
        )
        letter_mask = is_letter.take(code_points)
        unigrams = np.where(letter_mask, code_points, ord(" ")).astype(np.int64)
        bigrams = unigrams[:-2] << CHARACTER_BITS | unigrams[1:-1]
        trigrams = bigrams << CHARACTER_BITS | unigrams[2:]
        mid_mask = letter_mask[1:-1]
        ngrams = np.concatenate(
            [
                unigrams[1:-1][mid_mask],
                bigrams[mid_mask | letter_mask[:-2]],
                trigrams[mid_mask],
            ]
        )
        chunk_counts = np.unique(ngrams, return_counts=True)
        totals = (
            chunk_counts if totals is None else _merge_counts([totals, chunk_counts])
        )
    return totals


def _merge_counts(partial_counts: Sequence[NgramCounts]) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)
