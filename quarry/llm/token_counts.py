"""Word-piece counts by a linear longest-match automaton.

Greedy longest-match tokenisation normally backs up after every piece.  Here
the vocabulary is a trie whose nodes also know where to go on when no longer
piece fits (failure link) and how many pieces that closes (popped count), so a
word is read once, left to right, and its number of pieces comes out without
building a piece.

Pieces are byte strings; one that starts a word carries a leading space.  A
word with a byte sequence that no piece covers counts as one unknown piece.
Words are separated by ASCII white space.  Null and empty texts have no words.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_by_value

ship_by_value(sys.modules[__name__])

MEMO_WORDS = 400_000


def byte_level_pieces(vocabulary_file: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary file (JSON with ``model.vocab``) as bytes.

    Such files write each byte as one printable character: printable Latin-1
    bytes stand for themselves, the others are numbered from U+0100 on.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocab = json.load(f)["model"]["vocab"]
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(own)]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}
    return [bytes(byte[c] for c in piece) for piece in vocab if all(c in byte for c in piece)]


def build_automaton(pieces: Iterable[bytes]) -> tuple[dict[int, int], list[int], list[int]]:
    """Transitions (node * 256 + byte -> node), failure links and popped counts.

    Node 0 is the root.  A failure link of -1 means that no piece can close
    what has been read.
    """
    step: dict[int, int] = {}
    ends, parent = [False], [(0, 0)]
    for piece in pieces:
        node = 0
        for b in piece:
            if (new := step.get(node << 8 | b)) is None:
                new = step[node << 8 | b] = len(ends)
                ends.append(False)
                parent.append((node, b))
            node = new
        ends[node] = node != 0
    depth = [0] * len(ends)
    for n in range(1, len(ends)):  # parents are numbered before their children
        depth[n] = depth[parent[n][0]] + 1
    fail, popped = [-1] * len(ends), [0] * len(ends)
    for n in sorted(range(1, len(ends)), key=depth.__getitem__):
        if ends[n]:
            fail[n], popped[n] = 0, 1
            continue
        above, b = parent[n]
        at, count = fail[above], popped[above]
        while at >= 0 and (at << 8 | b) not in step:
            count += popped[at]
            at = fail[at]
        if at >= 0:
            fail[n], popped[n] = step[at << 8 | b], count
    return step, fail, popped


def count_pieces(automaton: tuple[dict[int, int], list[int], list[int]], word: bytes) -> int:
    """Number of greedy longest-match pieces of one word; 1 if it can't be covered."""
    step, fail, popped = automaton
    node = count = 0
    for b in word:
        while (new := step.get(node << 8 | b)) is None:
            count += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        node = new
    while node > 0:
        count += popped[node]
        node = fail[node]
    return count if node == 0 else 1


def count_tokens(spark: SparkSession, pieces: Iterable[bytes], text: Column) -> Column:
    """A struct with ``n_words`` and ``n_tokens`` of each whole text.

    The automaton is as large as the vocabulary and is broadcast once.  Each
    task remembers the counts of up to ``MEMO_WORDS`` different words.
    """
    shared = spark.sparkContext.broadcast(build_automaton(pieces))

    @F.pandas_udf("n_words long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = shared.value

        class Counts(dict):
            def __missing__(self, word: bytes) -> int:
                n = count_pieces(automaton, b" " + word)
                if len(word) <= 64:
                    if len(self) >= MEMO_WORDS:
                        self.clear()
                    self[word] = n
                return n

        counts = Counts()
        for texts in batches:
            words = [(t or "").encode("utf-8", "replace").split() for t in texts]
            yield pd.DataFrame({"n_words": [len(w) for w in words], "n_tokens": [sum(map(counts.__getitem__, w)) for w in words]})

    return counted(text)
