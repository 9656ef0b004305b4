"""Per-worker caches that turn the words of a text into hashes or token ids.

Most words of a corpus repeat, so each task looks up a word it has met before
and only works on new ones.  The caches live as long as the Python worker and
are emptied when they reach ``CACHE_ENTRIES``.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash

CACHE_ENTRIES = 1_200_000

#: How the byte-level tokenizer cuts a text, and how the one that lowers the case and drops white space does.
BYTE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_PIECES = r"(?i:'s|'t|'re|'ve|'m|'ll|'d)|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level tokenizers write each byte: itself if it prints, else one from U+0100 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {b: chr(b) for b in printed} | {b: chr(0x100 + n) for n, b in enumerate(others)}


class WordHashes(dict):
    """White-space-separated piece -> 64-bit hash of its letters and digits in lower case; 0 if it has none."""

    def __missing__(self, piece: str) -> int:
        word = "".join(filter(str.isalnum, piece.lower()))
        value = self[piece] = xxhash.xxh3_64_intdigest(word) | 1 if word else 0
        return value

    def of(self, text: str | None) -> np.ndarray:
        """The hashes of the words of ``text``, in order; pieces of punctuation alone are left out."""
        if not text:
            return np.empty(0, np.uint64)
        if len(self) > CACHE_ENTRIES // 4:
            self.clear()
        hashes = np.array(list(map(self.__getitem__, text.split())), np.uint64)
        return hashes[hashes != 0]


class _WideSpace(Exception):
    """A text has white space beside a space."""


class TokenIds(dict):
    """Text between two single spaces -> its token ids, with those of the space before it.

    Ids are little-endian unsigned 32-bit integers.  Between characters that aren't
    white space the tokenizers cut before every space, so the ids of a text are
    those of its words in order.  A text that holds the string of an added token,
    such as an end mark, goes to the tokenizer whole, which gives that token's id.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.lowers = self.tokenizer.normalizer is not None
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [t.content for t in added]
        self.added_normal = [self.tokenizer.normalizer.normalize_str(t.content) for t in added if t.normalized] if self.lowers else []
        self.pieces = regex.compile(WORD_PIECES if self.lowers else BYTE_PIECES)
        self.letters, self.find = _byte_letters(), self.tokenizer.model.tokenize
        self.others: dict[str, bytes] = {}

    def _changes(self, text: str) -> bool:
        """Whether normalisation may change what is a letter in ``text``."""
        return self.lowers and not text.isascii() and (
            "\u0130" in text or "\u03a3" in text or not unicodedata.is_normalized("NFC", text))

    def _holds_added(self, text: str) -> bool:
        """Whether the string of an added token occurs in ``text``, or in its normal form where the token asks for that."""
        if any(t in text for t in self.added):
            return True
        return bool(self.added_normal) and any(t in self.tokenizer.normalizer.normalize_str(text) for t in self.added_normal)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if self._changes(word):
            value = self._whole(" " + word)
        elif word.isalpha():
            # Letters alone need no further cutting: the model takes their bytes as printed characters.
            data = word.lower() if self.lowers else " " + word
            value = array("I", [t.id for t in self.find(data.encode().decode("latin-1").translate(self.letters))]).tobytes()
        elif not word or word[0].isspace() or word[-1].isspace():
            raise _WideSpace
        else:
            value = self._of(" " + word)
        self[word] = value
        return value

    def _of(self, text: str) -> bytes:
        """The ids of a text piece by piece."""
        found = []
        for piece in self.pieces.findall(text):
            word = piece if self.lowers else piece[1:] if piece[0] == " " else ""
            if word.isalpha():
                found.append(self[word])
            else:
                if piece not in self.others:
                    self.others[piece] = self._whole(piece)
                found.append(self.others[piece])
        return b"".join(found)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        for cache in (self, self.others):
            if len(cache) > CACHE_ENTRIES:
                cache.clear()
        out = []
        for text in texts:
            if text and self._holds_added(text):
                out.append(self._whole(text))
                continue
            first, *words = (text or "").split(" ")
            try:
                if words and first[-1:].isspace():
                    raise _WideSpace
                out.append((self._whole if self._changes(first) else self._of)(first) + b"".join(map(self.__getitem__, words)))
            except _WideSpace:
                out.append((self._whole if self._changes(text) else self._of)(text))
        return out


@lru_cache(maxsize=1)
def _cache(kind: type, *arguments: str) -> dict:
    """This worker's only cache: asking for another one drops it, so that memory holds one at a time."""
    return kind(*arguments)


def release_cache() -> None:
    """Drop this worker's cache.

    Stages with several Python steps leave more workers than an executor has cores.
    Jobs that may follow such stages call this at the end of each task, so that idle
    workers hold no memory.
    """
    _cache.cache_clear()
    pa.default_memory_pool().release_unused()


def word_hashes() -> WordHashes:
    """The cache of word hashes."""
    return _cache(WordHashes)


def token_ids(path: str) -> TokenIds:
    """The cache of token ids for one tokenizer file."""
    return _cache(TokenIds, path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
