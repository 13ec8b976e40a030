"""Byte-level BPE of whole texts by way of their words.

A byte-level BPE tokenizer first splits a text and then merges inside each split. A
space with a non-space character on both sides always starts a new split, and a line
break between two such characters is a split of its own. So a text cut there and encoded
word by word has exactly the ids of the whole text. Words repeat, so
each process keeps the ids of the words that it met first and asks the tokenizer only
for the rest. Texts that hold an added token's string go to the tokenizer whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np

# Words kept per process, about 100 MB. Rarer words are encoded each time they occur.
MEMO_WORDS = 600_000
MEMO_WORD_CHARS = 64

# White space that is not a single space or line break between two words.
_OTHER_SPACE = re.compile(r"\s\s|[^\S \n]")
_WORD_START = re.compile(r"(?<=\S)(?= \S)")
# Latin letters, then punctuation that never joins them in one split.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]*)([!-&(-/:-@\[-`{-~]*)")


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the others numbered from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder(dict):
    """Maps a word, without the space before it, to the bytes of its ids. A word that
    starts a line has its line break in place of the space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.dtype = id_dtype(max(vocabulary.values(), default=0) + 1)
        self.code = "H" if self.dtype == "<u2" else "I"
        with open(path, encoding="utf-8") as file:
            layout = json.load(file)
        added = [t["content"] for t in layout["added_tokens"]]
        self.added = added
        split = layout.get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or layout.get("normalizer"):
            raise ValueError("only byte-level BPE without normalizer or prefix space is supported")
        self.letters = _byte_characters()
        to_byte = {c: b for b, c in self.letters.items()}
        self.pieces = [b""] * (max(vocabulary.values(), default=0) + 1)
        for token, i in vocabulary.items():
            self.pieces[i] = token.encode() if token in added else bytes(to_byte[c] for c in token)
        self.marks: dict[str, bytes] = {}
        self.line_break = self._split("\n")

    def _pack(self, ids) -> bytes:
        return array(self.code, ids).tobytes()

    def _whole(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _split(self, text: str) -> bytes:
        mapped = text.encode().decode("latin-1").translate(self.letters)
        return self._pack([t.id for t in self.tokenizer.model.tokenize(mapped)])

    def __missing__(self, word: str) -> bytes:
        space, rest = ("", word[1:]) if word[:1] == "\n" else (" ", word)
        plain = _PLAIN_WORD.fullmatch(rest)
        if not plain or not rest:
            ids = self._whole(space + rest)
        elif plain[1] and plain[2]:
            ids = self[word[: -len(plain[2])]] + self._marks(plain[2])
        else:
            ids = self._split(space + rest)
        if word[:1] == "\n" and not (plain and plain[1] and plain[2]):
            ids = self.line_break + ids
        if len(self) < MEMO_WORDS and len(word) <= MEMO_WORD_CHARS:
            self[word] = ids
        return ids

    def _marks(self, marks: str) -> bytes:
        ids = self.marks.get(marks)
        if ids is None:
            ids = self._split(marks)
            if len(marks) <= 8:
                self.marks[marks] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``Tokenizer.encode(text, add_special_tokens=False)``; null is empty."""
        return np.frombuffer(self.encode_bytes(text), dtype=self.dtype)

    def encode_bytes(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(token in text for token in self.added):
            return self._whole(text)
        if _OTHER_SPACE.search(text):
            first, *rest = _WORD_START.split(text)
            return self._whole(first) + b"".join([self._whole(w) if "\n" in w else self[w[1:]] for w in rest])
        first, *rest = text.replace("\n", " \n").split(" ")
        return self._whole(first) + b"".join(map(self.__getitem__, rest))

    def decode(self, ids) -> str:
        """The text of ``Tokenizer.decode(ids, skip_special_tokens=False)``."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", errors="replace")


def id_dtype(vocabulary_size: int) -> str:
    """Little-endian unsigned integers, as small as the vocabulary allows."""
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file; tasks that follow each other share it."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
