"""Dense text features for the toxicity model."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentyield.llm.words import WHITESPACE, split_words

# Common abusive terms in English. Other abusive terms, in any language, are learned from the labels.
KEYWORDS_BY_CATEGORY = {
    "insult": "dumb fool idiot idiots imbecile jerk loser moron pathetic stupid ugly worthless".split(),
    "profanity": "asshole bastard bitch bullshit crap damn dick fuck fucking piss shit".split(),
    "threat": "choke die hurt kill murder punch shoot stab strangle".split(),
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself you're u ur du dich dir dein deine tu toi vous votre tú usted ustedes".split()
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")

OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL"
ELONGATION_PATTERN = "|".join(letter * 3 for letter in ascii_lowercase)
STRIP_CHARS = punctuation + "«»„“”‘’¡¿…"
CHARACTER_CLASSES = {
    "capitals": ascii_uppercase.encode(),
    "exclamations": b"!?",
    "punctuation": punctuation.encode(),
}
# Prefix stems let the evidence for a word generalize to its inflected forms.
STEM_LENGTHS = (4, 5, 6)
# Learned words and stems are each counted at several evidence thresholds, and the trees select among them.
EVIDENCE_TIERS = (5, 12, 30, 100)
NEARBY_WORDS = 5


class Lexicon(NamedTuple):
    """Learned words and stems (marked by a trailing hyphen), each with its evidence of toxicity in nats."""

    terms: list[str]
    evidence: np.ndarray


def normalize_words(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, trim punctuation and decode leetspeak. Also return a mask of the obfuscated words."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary.cast(pa.string())), STRIP_CHARS)
    is_obfuscated = pc.match_substring_regex(normalized, OBFUSCATION_PATTERN)
    decoded = pa.array(
        [
            word.translate(LEETSPEAK_MAP)
            for word in normalized.filter(is_obfuscated).to_pylist()
        ],
        pa.string(),
    )
    return pc.replace_with_mask(normalized, is_obfuscated, decoded), _to_numpy_mask(
        is_obfuscated
    )


def extract_lexicon_terms(words: pa.Array) -> list[pa.Array]:
    """Return the candidate lexicon terms for each normalized word: the word itself and its stem of each length."""
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)
    return [words, *(pc.binary_join_element_wise(stem, "-", "") for stem in stems)]


def dense_features(texts: Sequence[bytes], lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute features over each full text, keyed by name. All values are finite, and zero for empty texts."""
    tokenized = split_words(texts, WHITESPACE)
    normalized, is_obfuscated = normalize_words(tokenized.vocabulary)
    text_indices = tokenized.owners()
    word_counts = np.maximum(tokenized.counts(), 1)

    def find_positions(vocab_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(vocab_mask.take(tokenized.ids))

    def compute_density(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[positions], minlength=len(texts)) / word_counts

    lexicon_terms = pa.array(lexicon.terms, pa.string())
    weights = np.append(lexicon.evidence, 0.0)
    word_evidence, *stem_evidence = (
        weights[pc.index_in(terms, lexicon_terms).fill_null(-1).to_numpy()]
        for terms in extract_lexicon_terms(normalized)
    )
    vocab_masks = {
        name: _to_numpy_mask(pc.is_in(normalized, pa.array(keywords)))
        for name, keywords in KEYWORDS_BY_CATEGORY.items()
    }
    for term_type, evidence in (
        ("word", word_evidence),
        ("stem", np.max(stem_evidence, axis=0)),
    ):
        vocab_masks |= {
            f"{term_type}_{tier}": evidence >= tier for tier in EVIDENCE_TIERS
        }
    is_abusive = np.any(list(vocab_masks.values()), axis=0)

    features = {}
    for name, vocab_mask in vocab_masks.items():
        features[f"{name}_density"] = compute_density(find_positions(vocab_mask))
        features[f"{name}_hits"] = (features[f"{name}_density"] * word_counts).round()

    abuse_positions = find_positions(is_abusive)
    pronoun_positions = find_positions(
        _to_numpy_mask(pc.is_in(normalized, pa.array(SECOND_PERSON)))
    )
    distances = _distances_to_nearest(abuse_positions, pronoun_positions, text_indices)
    features["second_person_density"] = compute_density(pronoun_positions)
    features["aimed_density"] = compute_density(
        abuse_positions[distances <= NEARBY_WORDS]
    )
    features["aimed_closeness"] = np.zeros(len(texts))
    np.maximum.at(
        features["aimed_closeness"], text_indices[abuse_positions], 1 / (1 + distances)
    )

    features["disguised_rate"] = compute_density(find_positions(is_obfuscated))
    features["disguised_abuse_rate"] = compute_density(
        find_positions(is_obfuscated & is_abusive)
    )
    features["stretched_rate"] = compute_density(
        find_positions(
            _to_numpy_mask(pc.match_substring_regex(normalized, ELONGATION_PATTERN))
        )
    )
    for name, chars in CHARACTER_CLASSES.items():
        ratios = [
            1 - len(text.translate(None, chars)) / len(text) if text else 0.0
            for text in texts
        ]
        features[f"{name}_share"] = np.array(ratios)
    return features


def _distances_to_nearest(
    positions: np.ndarray, targets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text, or infinity if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    next_indices = np.searchsorted(targets, positions)
    neighbours = targets.take([next_indices - 1, next_indices], mode="clip")
    return np.where(
        text_indices[neighbours] == text_indices[positions],
        np.abs(neighbours - positions),
        np.inf,
    ).min(axis=0)


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
