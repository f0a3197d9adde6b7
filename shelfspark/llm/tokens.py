"""Token ids of whole texts with a byte-level BPE vocabulary.

A byte-level BPE tokenizer first cuts a text into words and never merges
across their borders; a single space belongs to the word after it.  So a text
may be cut before every space that stands in front of a visible character, and
the parts encoded on their own give the ids of the whole text.  Natural text
repeats its words, which makes it several times faster to encode each part
once per worker and to look it up from then on.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"

# Longer parts are rare, so they are not remembered.
LONGEST_KNOWN = 40

# Marks that often close a word; an apostrophe may start a word ("'s"), so it is not among them.
CLOSING = '.,;:!?)"*#$%&|<>-'

_BEFORE_PART = re.compile(r" (?=\S)")


def tokenizer_file(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a vocabulary file; ``folder`` defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    letters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _IrregularSpace(Exception):
    """The text has white space that a plain split at spaces would misplace."""


class _Parts(dict):
    """Ids of text parts, encoded when first asked for.

    ``lead`` (a space or nothing) is put before each part.  ``firsts`` holds the
    parts that stand without a space; it is this object itself where lead is "".
    """

    def __init__(self, tokenizer: Tokenizer, lead: str, limit: int, firsts: _Parts | None = None):
        super().__init__()
        self._tokenizer, self._model, self._lead = tokenizer, tokenizer.model, lead
        self._limit, self._firsts = limit, self if firsts is None else firsts
        self._letters = byte_letters()
        self._word_lead = self._letters[0x20] if lead else ""
        self._bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def __missing__(self, part: str) -> bytes:
        if self._lead and (not part or part[0].isspace()):
            raise _IrregularSpace
        ids = self._encode(part)
        if len(self) < self._limit and len(part) <= LONGEST_KNOWN:
            self[part] = ids
        return ids

    def _encode(self, part: str) -> bytes:
        if part.isalpha():  # one word: the merges can be run on it directly
            spelled = part if part.isascii() else part.encode().decode("latin-1").translate(self._letters)
            return b"".join([self._bytes[t.id] for t in self._model.tokenize(self._word_lead + spelled)])
        word = part.rstrip(CLOSING)
        if word != part and word.isalpha():  # a run of closing marks is a word of its own
            return self[word] + self._firsts[part[len(word):]]
        line, _, rest = part.partition("\n")
        if line and rest and not line[-1].isspace() and not rest[0].isspace():  # so is a single line end
            return self[line] + self._firsts["\n"] + self._firsts[rest]
        encoded = self._tokenizer.encode(self._lead + part, add_special_tokens=False)
        return b"".join([self._bytes[i] for i in encoded.ids])


class PartEncoder:
    """Encodes texts into little-endian unsigned 32-bit ids, those that the library gives for the whole text.

    ``known_parts`` bounds the memory: frequent parts come early, so once that
    many are known, further ones are encoded each time.
    """

    def __init__(self, path: str, known_parts: int = 1_200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(path)
        self.tokenizer = tokenizer
        self._first = _Parts(tokenizer, "", known_parts // 4)
        self._later = _Parts(tokenizer, " ", known_parts, self._first)

    def __call__(self, text: str | None) -> bytes:
        """The ids of a text, four bytes an id; a null text has none."""
        if not text:
            return b""
        try:
            first, *later = text.split(" ")
            return self._first[first] + b"".join(map(self._later.__getitem__, later))
        except _IrregularSpace:
            first, *later = _BEFORE_PART.split(text)
            return self._first[first] + b"".join(map(self._later.__getitem__, later))


@lru_cache(maxsize=2)
def part_encoder(path: str) -> PartEncoder:
    """The encoder of this Python worker, which later tasks use again."""
    return PartEncoder(path)
