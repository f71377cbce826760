"""Encode full texts to token IDs with a ``tokenizers`` vocabulary.

A byte-level BPE can also run as a merge rank table in tiktoken, which is about six times as fast. This fast path
is used only when the IDs are provably identical. Both engines must pre-tokenize the same way, which is checked for
every code point. Also, tiktoken merges any adjacent pair whose bytes form a token, while ``tokenizers`` merges only
the listed pairs: the two agree if token IDs follow merge order and every token's text encodes to that same token.
"""

import json
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np

from rentyield.llm.token_counts import Tokenizer, build_rank_encoder

# Byte-level vocabularies map these bytes to themselves, and all others to characters starting at U+0100.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHARACTER_CLASSES = (r"\p{L}", r"\p{N}", r"\s")


class IdEncoder(NamedTuple):
    """Serializable state for encoding texts in a task. ``ranks`` is set only if the tiktoken fast path is safe."""

    content: bytes
    size: int
    added: list[str]
    ranks: dict[bytes, int] | None
    specials_as_text: bool

    @property
    def dtype(self) -> np.dtype:
        """The narrowest dtype that holds every token ID."""
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")

    def start(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes a text to token IDs."""
        rank_encoder = build_rank_encoder(self.ranks) if self.ranks else None
        get_engine = cache(lambda: _load_engine(self.content, self.specials_as_text))

        def encode(text: str) -> np.ndarray:
            if rank_encoder and not any(token in text for token in self.added):
                return rank_encoder(text)
            return np.array(
                get_engine().encode(text, add_special_tokens=False).ids, np.uint32
            )

        return encode


def build_id_encoder(tokenizer: Tokenizer, specials_as_text: bool = False) -> IdEncoder:
    """Build a serializable encoder from a ``.json`` vocabulary.

    No special tokens are added. Any in the input are encoded as their IDs unless ``specials_as_text`` is set.
    """
    if tokenizer.suffix != ".json":
        raise ValueError(
            f"token ids need a .json vocabulary, got a {tokenizer.suffix} file"
        )
    engine = _load_engine(tokenizer.content, specials_as_text)
    config = json.loads(engine.to_str())
    added_tokens = [token["content"] for token in config["added_tokens"]]
    ranks = (
        _extract_merge_ranks(engine, config["model"])
        if _is_plain_byte_level(config) and _engines_split_identically()
        else None
    )
    return IdEncoder(
        tokenizer.content,
        max(engine.get_vocab().values()) + 1,
        added_tokens,
        ranks,
        specials_as_text,
    )


def _load_engine(content: bytes, specials_as_text: bool):
    import tokenizers

    engine = tokenizers.Tokenizer.from_buffer(content)
    engine.encode_special_tokens = specials_as_text
    engine.no_truncation()
    engine.no_padding()
    return engine


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if pre_tokenizer.get("type") != "ByteLevel" or model["type"] != "BPE":
        return False
    options = [
        model[name]
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
    ]
    return pre_tokenizer["use_regex"] and not any(
        [*options, pre_tokenizer["add_prefix_space"], config["normalizer"]]
    )


def _engines_split_identically() -> bool:
    import tiktoken
    import tokenizers

    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([code]): code for code in range(256)}

    def matches_same_chars(char_class: str) -> bool:
        encoding = tiktoken.Encoding(
            "class",
            pat_str=f"{char_class}+",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        class_filter = tokenizers.decoders.Replace(
            tokenizers.Regex(f"[^{char_class}]+"), ""
        )
        return encoding.decode(
            encoding.encode_ordinary(all_chars)
        ) == class_filter.decode([all_chars])

    return all(map(matches_same_chars, CHARACTER_CLASSES))


def _extract_merge_ranks(engine, model: dict) -> dict[bytes, int] | None:
    non_printable = sorted(set(range(256)).difference(VISIBLE_BYTES))
    unicode_to_byte = {code: code for code in VISIBLE_BYTES} | dict(
        enumerate(non_printable, start=0x100)
    )
    vocab = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    tokens = [*map(chr, unicode_to_byte), *merged_tokens]
    if (
        not set(tokens) <= vocab.keys()
        or (np.diff([vocab[token] for token in merged_tokens]) <= 0).any()
    ):
        return None
    if any(len(engine.model.tokenize(token)) != 1 for token in merged_tokens):
        return None
    return {
        token.translate(unicode_to_byte).encode("latin-1"): vocab[token]
        for token in tokens
    }
