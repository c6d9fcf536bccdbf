"""Fast, exact token ids of whole texts under a lower-casing word-level BPE tokenizer.

Such a tokenizer never joins what white space separates, so a text's ids are those of its
stretches between white space, most of which have been seen before. Ids of stretches and words are
remembered as packed unsigned 32-bit little-endian numbers, which join without further work.
"""

from __future__ import annotations

import re
import struct

import numpy as np
from tokenizers import Tokenizer

#: Bytes that a memory of ids may take before it starts afresh, and the longest text that it keeps.
MEMORY_BYTES = 160_000_000
LONGEST = 100

#: What the fast way takes: printable ASCII and Latin-1 letters, which lower-case one by one and have no other form.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_WORD = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
#: Separators to str.split() that the tokenizer takes for characters of a word.
_UNLIKE_SPACE = re.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if it is printable Latin-1, else the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Memory(dict):
    """Packed ids by text, in bounded memory."""

    size = 0

    def keep(self, text: str, packed: bytes) -> bytes:
        if len(text) <= LONGEST:
            self.size += 4 * len(text) + len(packed) + 250  # at most; the rest is Python's own
            if self.size > MEMORY_BYTES:
                self.clear()
                self.size = 0
            self[text] = packed
        return packed


class _Words(_Memory):
    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model, self.letters = tokenizer.model, _byte_letters()

    def __missing__(self, word: str) -> bytes:
        spelled = word if word.isascii() else "".join(map(self.letters.__getitem__, word.encode()))
        ids = [t.id for t in self.model.tokenize(spelled)]
        return self.keep(word, struct.pack(f"<{len(ids)}I", *ids))


class WordIds(_Memory):
    """Packed ids by stretch; ``ids(text)`` joins those of a text."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.words = tokenizer, _Words(tokenizer)

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, stretch: str) -> bytes:
        if stretch.isascii() and stretch.isalpha():
            packed = self.words[stretch.lower()]
        elif _PLAIN.fullmatch(stretch) and "<|" not in stretch:
            packed = b"".join(map(self.words.__getitem__, _WORD.findall(stretch.lower())))
        else:
            packed = self._encoded(stretch)
        return self.keep(stretch, packed)

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _UNLIKE_SPACE.search(text):
            return self._encoded(text)
        return b"".join(map(self.__getitem__, text.split()))


_of_worker: dict[str, WordIds] = {}


def worker_ids(tokenizer_file: str) -> WordIds:
    """The ids that this Python worker remembers for a tokenizer. Spark gives a worker many tasks, which share them."""
    if tokenizer_file not in _of_worker:
        _of_worker[tokenizer_file] = WordIds(Tokenizer.from_file(tokenizer_file))
    return _of_worker[tokenizer_file]
