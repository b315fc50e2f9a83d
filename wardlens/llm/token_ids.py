"""Encode text with a ``tokenizers`` vocabulary into token ids packed as little-endian uint32."""

import re
import struct
from collections.abc import Sequence
from functools import lru_cache

from tokenizers import Tokenizer

from wardlens.llm.tasks import WordCache

ID_BYTES = 4

# Latin letters, optionally followed by ASCII punctuation that cannot start a contraction or a special token.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!\"#$%&()*+,./:;=?@-]*)")

# Covers whitespace, case and punctuation to detect tokenizers that do not encode words independently.
_PROBE_TEXT = " Two  Words,\tÉCOLE straße!?\n\nisn't 2024-01 (x) İ 漢字 é end. "


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian uint32."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Produces the same ids as the wrapped tokenizer, without special tokens, truncation or padding.

    A tokenizer that lowercases, drops whitespace and splits off punctuation encodes each word independently. In that
    case ids are cached per word, which is several times faster. Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._splitter = (
            self._tokenizer.model,
            self._tokenizer.pre_tokenizer,
        )
        self._words = WordCache(self._encode_word)
        self._spelling = (
            [self._spelled(chr(code_point)) for code_point in range(256)]
            if self._splitter
            else []
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [_PROBE_TEXT, *added_tokens, *(f"a{token}" for token in added_tokens)]
        ).encode()
        self.word_by_word = self._splitter is not None and self._encode_words(
            probe
        ) == self._encode_whole(probe)

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text into packed token ids."""
        return (
            self._encode_words(text) if self.word_by_word else self._encode_whole(text)
        )

    def _encode_whole(self, text: bytes) -> bytes:
        return ids_to_bytes(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def _encode_words(self, text: bytes) -> bytes:
        return b"".join(map(self._words.__getitem__, text.split()))

    def _encode_word(self, word: bytes) -> bytes:
        word_match = _PLAIN_WORD.fullmatch(word.decode(errors="replace"))
        if not word_match:
            return self._encode_whole(word)
        letters, punctuation = word_match.groups()
        if punctuation or not letters.islower():
            return (
                self._words[letters.lower().encode()]
                + self._words[punctuation.encode()]
            )
        pretokenized = (
            letters if letters.isascii() else letters.translate(self._spelling)
        )
        return ids_to_bytes([token.id for token in self._model.tokenize(pretokenized)])

    def _spelled(self, character: str) -> str:
        """Return the pre-tokenized form of a character. Byte-level tokenizers emit one character per byte."""
        return "".join(part for part, _ in self._splitter.pre_tokenize_str(character))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process so later tasks reuse its word cache."""
    return TextEncoder(definition)
