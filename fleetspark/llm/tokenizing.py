"""Token ids of whole texts by a stored tokenizer, with a bounded memory of words already seen."""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Split rule of tokenizers that treat runs of letters, single digits and runs of symbols apart.
LETTER_DIGIT_SYMBOL = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Symbols that such a rule always parts from the letters beside them.
SYMBOLS = ',.;:!?()"#$%&*'
REMEMBERED_WORDS = 500_000
WORDS_AT_ONCE = 50_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _treats_words_alone(tokenizer: Tokenizer) -> bool:
    """Whether white space always ends a token and is itself dropped, so words encode alone."""
    steps = json.loads(tokenizer.to_str())
    splits = (steps.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    return splits[0].get("pattern") == {"Regex": LETTER_DIGIT_SYMBOL} and splits[0].get("invert") is True


class _ByteNames(dict):
    """Translation table from a character to the names a byte-level vocabulary gives its bytes."""

    _steps = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self._steps.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class TextEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids, as the tokenizer library does.

    Where the tokenizer treats words alone, the ids of each word are remembered, which saves most
    of the work on natural text. After ``remembered_words`` words a new memory begins; the one before
    is kept to refill it with words still in use, and older ones are forgotten.
    """

    def __init__(self, path: str, remembered_words: int = REMEMBERED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._by_word = _treats_words_alone(self.tokenizer)
        self._most = remembered_words
        self._words: dict[bytes, bytes] = {}
        self._words_before: dict[bytes, bytes] = {}
        self._letters: dict[str, bytes] = {}
        self._names = _ByteNames()

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self._by_word:
            return self._encode([text])[0]
        words = text.encode().split()
        parts = []
        for start in range(0, len(words), WORDS_AT_ONCE):
            part = words[start : start + WORDS_AT_ONCE]
            try:
                parts.append(b"".join(map(self._words.__getitem__, part)))
            except KeyError:
                self._learn(part)
                parts.append(b"".join(map(self._words.__getitem__, part)))
        return b"".join(parts)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in found]

    def _tokenize(self, part: str) -> bytes:
        """Ids of lower-case letters, which normalising and splitting would leave as they are."""
        return b"".join([token.id.to_bytes(4, "little") for token in self.tokenizer.model.tokenize(part)])

    def _part(self, part: str) -> bytes:
        """Ids of a word, or of the letters or symbols in it."""
        if not part:
            return b""
        known = self._letters.get(part)
        if known is None:
            if part.isascii() and part.isalpha():
                known = self._tokenize(part)
            elif part.isalpha() and part.islower() and unicodedata.is_normalized("NFC", part):
                known = self._tokenize(part.translate(self._names))
            else:
                known = self._encode([part])[0]
            self._letters[part] = known
        return known

    def _learn(self, words: list[bytes]) -> None:
        if len(self._words) > self._most:
            self._words_before, self._words = self._words, {}
        if len(self._letters) > self._most:
            self._letters = {}
        before, remembered, letters = self._words_before.get, self._words, self._letters
        for word in words:
            if word in remembered:
                continue
            known = before(word)
            if known is None:
                text = word.decode()
                known = letters.get(text)
                if known is None:
                    known = self._word(text)
            remembered[word] = known

    def _word(self, text: str) -> bytes:
        inner = text.strip(SYMBOLS)
        # Lower-casing first shares an entry; these two letters depend on their neighbours.
        if not inner.isalpha() or "Σ" in inner or "İ" in inner:
            return self._encode([text])[0]
        known = self._part(inner.lower())
        if len(inner) == len(text):
            return known
        at = text.index(inner)
        return self._part(text[:at]) + known + self._part(text[at + len(inner) :])


@lru_cache(maxsize=2)
def encoder(path: str, remembered_words: int = REMEMBERED_WORDS) -> TextEncoder:
    """One encoder per worker process and vocabulary, kept between tasks."""
    return TextEncoder(path, remembered_words)
