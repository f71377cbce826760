from collections import Counter
from itertools import groupby

from rentyield.llm import language_id
from rentyield.llm.language_id import identify_languages, fit_language_profiles
from tests.llm.support import EDGE_CASE_ROWS, make_corpus
from tests.support import assert_same_rows, collect_records

TRAINING = [
    (
        "en",
        "The weather was fine, and they thought that the three of them would walk there.",
    ),
    ("en", "What is the thing with which you wash?"),
    ("de", "Die schöne Müllerin schreibt einen Brief und schließt die Tür."),
    ("ru", "Съешь ещё этих мягких французских булок, да выпей чаю."),
    ("de", None),
    (None, "zzz zzz zzz"),
]


def _ngram_profile(text, size):
    counts = Counter()
    for word in (
        f" {''.join(chars)} "
        for is_letter, chars in groupby(text.lower(), str.isalpha)
        if is_letter
    ):
        counts.update(
            word[i : i + length]
            for length in (1, 2, 3)
            for i in range(len(word) - length + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def _brute_force_language_id(text, lang_profile_size, doc_profile_size):
    doc_profile = _ngram_profile(text or "", doc_profile_size)
    distances = []
    if not doc_profile:
        return "und", 0, 0
    for language in ("de", "en", "ru"):
        lang_profile = _ngram_profile(
            " ".join(sample or "" for label, sample in TRAINING if label == language),
            lang_profile_size,
        )
        rank_diffs = (
            (
                abs(lang_profile.index(ngram) - rank)
                if ngram in lang_profile
                else lang_profile_size
            )
            for rank, ngram in enumerate(doc_profile)
        )
        distances.append(
            (sum(rank_diffs) / (lang_profile_size * len(doc_profile)), language)
        )
    (best_distance, language), (second_distance, _), _ = sorted(distances)
    return language, 1 - best_distance, second_distance - best_distance


def test_distances_match_brute_force_with_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(language_id, "CHARACTERS_PER_STEP", 7)
    texts = [
        "they think",
        "SCHÖNE Tür",
        "выпей ещё",
        "日本語",
        "12 + 3!",
        "x",
        None,
        "the 7 Briefe",
    ]
    profiles = fit_language_profiles(
        make_corpus(spark, TRAINING, "lang string, text string"), size=60
    )
    expected = [
        (doc_id, *_brute_force_language_id(text, 60, 20))
        for doc_id, text in enumerate(texts)
    ]
    assert [row[1] for row in expected[:5]] == ["en", "de", "ru", "de", "und"]
    assert_same_rows(
        identify_languages(make_corpus(spark, enumerate(texts)), profiles, size=20),
        expected,
    )


def test_edge_case_rows_are_classified_using_full_text(spark):
    profiles = fit_language_profiles(
        make_corpus(spark, TRAINING, "lang string, text string")
    )
    rows = [
        *EDGE_CASE_ROWS,
        (7, "the thing " * 20_000 + "schöne Müllerin schreibt " * 60_000),
    ]
    predictions = collect_records(
        identify_languages(make_corpus(spark, rows), profiles)
    )
    assert [row["doc_id"] for row in predictions] == [doc_id for doc_id, _ in rows]
    assert [row["lang_pred"] for row in predictions[:3] + predictions[-1:]] == [
        "und",
        "und",
        "und",
        "de",
    ]
    assert predictions[4] == predictions[5] and all(
        0 <= row["score"] <= 1 for row in predictions
    )


def test_language_is_undetermined_without_training_data(spark):
    profiles = fit_language_profiles(make_corpus(spark, [], "lang string, text string"))
    assert_same_rows(
        identify_languages(make_corpus(spark, [(1, "words")]), profiles),
        [(1, "und", 0, 0)],
    )
    assert identify_languages(make_corpus(spark, []), profiles).isEmpty()
