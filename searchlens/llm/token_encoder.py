"""Encode texts with a byte-level BPE tokenizer, each distinct word once per worker."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# A text may be cut before each single space and around each line break. Not so inside longer runs of white space, or
# at their end, where the tokenizer looks ahead.
LONG_SPACE = re.compile(r"[\s\x1c-\x1f\x85᠎​]{2}(?:[\s\x1c-\x1f\x85᠎​]|$)")
# How the tokenizer cuts text into parts that never merge with each other, and the texts for which this pattern
# surely sees the same letters, digits and spaces as the tokenizer: Latin, Greek and Cyrillic.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CERTAIN = re.compile(r"[\t\n\r -~\xa1-\u052f]*")
# The tokenizer writes each byte as a letter: the visible ones as themselves, the others as letters from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
MARKS = frozenset(",.;:!?")
BYTE_LETTERS = {byte: chr(byte) for byte in VISIBLE} | {
    byte: chr(256 + i) for i, byte in enumerate(sorted(set(range(256)) - set(VISIBLE)))}
# Words remembered by a worker: about 150 MB. Beyond that it starts afresh.
MAX_WORDS = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Remembered(dict):
    """Token ids, as little-endian 32-bit integers, of the texts asked for so far."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[text] = encoded = self.encode(text)
        return encoded


class TextEncoder:
    """Gives the same ids as encoding the whole text at once. A special token's name in a text is that token."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize
        self.parts, self.words, self.starts = _Remembered(self._part), _Remembered(self._word), _Remembered(self._start)
        split = json.loads(tokenizer_json)
        self.added = [token["content"] for token in split.get("added_tokens") or ()]
        rule = split.get("pre_tokenizer") or {}
        self.by_word = (rule.get("type") == "ByteLevel" and rule.get("use_regex", True)
                        and not rule.get("add_prefix_space") and not split.get("normalizer"))

    def _part(self, part: str) -> bytes:
        return self._ids(part.encode().decode("latin-1").translate(BYTE_LETTERS))

    def _ids(self, letters: str) -> bytes:
        """The ids of one part, in the tokenizer's letters."""
        ids = [token.id for token in self.merge(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        """The ids of a word behind a space."""
        if word.isascii() and word.isalpha():  # One part, as most words are; no need to look for others.
            return self._ids("Ġ" + word)
        if not CERTAIN.fullmatch(word):
            return self.whole(" " + word)
        if word.isalpha():
            return self._part(" " + word)
        if word[:-1].isalpha() and word[-1] in MARKS:
            return self.words[word[:-1]] + self.parts[word[-1]]
        first, *rest = PARTS.findall(" " + word)
        return (self.words[first[1:]] if first[1:].isalpha() else self.parts[first]) + b"".join(map(self.parts.__getitem__, rest))

    def _start(self, word: str) -> bytes:
        """The ids of a word that begins a line, so that no space is before it."""
        if not CERTAIN.fullmatch(word):
            return self.whole(word)
        return self._part(word) if word.isalpha() else b"".join(map(self.parts.__getitem__, PARTS.findall(word)))

    def _line(self, line: str) -> bytes:
        first, *rest = line.split(" ")
        return self.starts[first] + b"".join(map(self.words.__getitem__, rest))

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of a text (none for NULL)."""
        if not text:
            return b""
        if not self.by_word or has_long_space(text) or any(token in text for token in self.added):
            return self.whole(text)
        return self.parts["\n"].join(map(self._line, text.split("\n")))


def has_long_space(text: str) -> bool:
    """Whether LONG_SPACE is in the text. Most texts have single spaces and line breaks alone, which is quicker to see."""
    spaced = text.replace("\n", " ")
    return ("  " in spaced or not spaced.isprintable()) and LONG_SPACE.search(text) is not None


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> TextEncoder:
    """The worker's encoder, kept from task to task."""
    return TextEncoder(tokenizer_json)
