"""Token ids of whole texts, with repeated words encoded only once."""

from __future__ import annotations

import re
import sys
from array import array
from operator import attrgetter

import numpy as np
from tokenizers import Tokenizer

from quarry.session import ship_by_value

ship_by_value(sys.modules[__name__])

MEMO_WORDS = 500_000
#: Byte-level vocabularies write each byte as one character: printable Latin-1 stands for itself, the rest is numbered from U+0100 on.
PRINTED = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(PRINTED)))}
TOKEN_ID = attrgetter("id")
SPACE_SIGN = chr(BYTE_SIGNS[32])
MARKS = ".,;:!?#*$%&|"
#: White space after a space, or a space at the end: such runs are split by what surrounds them.
RUNS = re.compile(r" \s| $")


class TextEncoder(dict):
    """Ids of texts under a byte-level vocabulary, the same as the library gives for the whole text.

    Byte-level vocabularies never join characters across the start of a
    ``" word"``, so a text is cut at its spaces and each different word is
    encoded once.  A text with runs of white space is encoded as a whole.
    Ids are bytes of ``dtype``.  The memory holds up to ``MEMO_WORDS`` new words and
    as many older ones, so that frequent words stay.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.older: dict[str, bytes] = {}
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()

    def __missing__(self, word: str) -> bytes:
        if (ids := self.older.get(word)) is None:
            ids = self.new_ids(word)
        if len(word) <= 64:
            if len(self) >= MEMO_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def new_ids(self, word: str) -> bytes:
        """Ids of a word after a space."""
        head, _, tail = word.partition("\n")
        if tail[:1].isalpha() and head and not head[-1].isspace() and (own := self.unit(tail, "")):
            return self[head] + self.marks("\n") + own  # a line break between two words is a unit of its own
        return self.unit(word, " ") or self.encoded(" " + word)

    def unit(self, word: str, before: str) -> bytes | None:
        """Ids of letters with marks after them, from the model alone; None for any other word."""
        if not word.isalpha():
            core = word.rstrip(MARKS)
            if core == word or not core.isalpha():
                return None
            return (self[core] if before else self.unit(core, before)) + self.marks(word[len(core) :])
        signs = (SPACE_SIGN if before else "") + word if word.isascii() else (before + word).encode().decode("latin-1").translate(BYTE_SIGNS)
        return array(self.dtype.char, map(TOKEN_ID, self.model.tokenize(signs))).tobytes()

    def marks(self, run: str) -> bytes:
        """Ids of marks that directly follow a word (kept under a key that no word has)."""
        if (key := run + " ") not in self:
            self[key] = self.encoded(run)
        return self[key]

    def ids(self, text: str | None) -> np.ndarray:
        """All ids of one whole text; none for null."""
        if not text:
            return np.empty(0, dtype=self.dtype)
        if RUNS.search(text):
            return np.frombuffer(self.encoded(text), dtype=self.dtype)
        first, *words = text.split(" ")
        return np.frombuffer(self.encoded(first) + b"".join(map(self.__getitem__, words)), dtype=self.dtype)


def encoder(shared: dict) -> TextEncoder:
    """The encoder of a worker: made from ``shared["json"]`` once and kept there for later tasks."""
    if "encoder" not in shared:
        shared["encoder"] = TextEncoder(shared["json"])
    return shared["encoder"]
