"""Align the tokens that two tokenizers give the same text.

Vocabulary A is byte-level, vocabulary B a piece model that puts a space before
the text, so A encodes the text with a space too.  Both token lists then cover
the same bytes.  The shorter list of token ends gallops through the longer one:
an exponential search finds a stretch that must hold the next ends, a binary
search finds them in it.  Ends that both have cut the tokens into groups, and
the difference between neighbouring ranks is the range of tokens that a token
overlaps.

How often a pair of tokens is linked is counted in documents of the whole
corpus.  Encoded documents are written in blocks of bounded size that number
their own pairs.  Only the pairs of a block are shuffled and counted, each once
per block, and each block gets the counts of its own pairs back: nothing is
broadcast, and a frequent pair is no heavier than others.

A text that is null or empty, or that one of the vocabularies does not give back
byte by byte, has no tokens and counts in no pair.  Rows with equal ids are
separate documents.  Only doc_id and text are read.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.llm.tokens import BYTE_SIGNS, PRINTED, TextEncoder
from quarry.session import ship_by_value

ship_by_value(sys.modules[__name__])

STRIDE = 1024
#: A block ends with the document that brings it to this many different links.
BLOCK_LINKS = 2_000_000
ALIGNED = "block string, doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary, dictionary binary"


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short`` the number of smaller values in ``long``; both ascend."""
    found = np.empty(len(short), dtype=np.int64)
    low = 0
    for start in range(0, len(short), STRIDE):
        part = short[start : start + STRIDE]
        step = len(part)
        while low + step < len(long) and long[low + step] < part[-1]:
            step *= 2
        found[start : start + STRIDE] = low + np.searchsorted(long[low : low + step + 1], part)
        low = found[start + len(part) - 1]
    return found


@dataclass
class Alignment:
    """Groups and links of two token lists over the same bytes."""

    a_closes: np.ndarray  # for each token: is it the last of its group?
    b_closes: np.ndarray
    a_linked: np.ndarray  # token numbers of all links
    b_linked: np.ndarray


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> Alignment:
    """Align two ascending lists of token ends with the same last end."""
    swap = len(a_ends) > len(b_ends)
    short, long = (b_ends, a_ends) if swap else (a_ends, b_ends)
    rank = gallop(short, long)
    common = long[rank] == short
    closes = np.zeros(len(long), dtype=bool)
    closes[rank[common]] = True
    # a token overlaps the others from the one after its start up to the one that reaches its end
    first = np.r_[0, (rank + common)[:-1]]
    count = rank - first + 1
    one = np.repeat(np.arange(len(short)), count)
    other = np.arange(len(one)) - np.repeat(np.cumsum(count) - count - first, count)
    return Alignment(closes, common, other, one) if swap else Alignment(common, closes, one, other)


class Aligner:
    """Both vocabularies, with the bytes and the decimal name of every token."""

    def __init__(self, byte_json: str, piece_model: bytes):
        self.a = TextEncoder(byte_json)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        signs = {chr(b): b for b in PRINTED} | {chr(sign): b for b, sign in BYTE_SIGNS.items()}
        entries = self.a.tokenizer.get_vocab()
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.a_bytes[i] = bytes(map(signs.__getitem__, entry)) if all(c in signs for c in entry) else entry.encode()
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.get_piece_size())
        ]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        # names of A's tokens, then of B's, each followed by a comma or by the mark that ends its part of a group
        self.names = [f"{i}{mark}" for table, end in ((self.a_bytes, "|"), (self.b_bytes, ";")) for i in range(len(table)) for mark in (",", end)]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of A and B, or nothing where they don't give the text back."""
        if not text:
            return None
        whole = " " + text
        a, b = self.a.ids(whole), self.b.encode(text)
        raw = whole.encode("utf-8", "replace")
        if b"".join(map(self.b_bytes.__getitem__, b)) != raw or b"".join(map(self.a_bytes.__getitem__, a.tolist())) != raw:
            return None
        return a.astype(np.int64), np.array(b, dtype=np.int64)

    def align(self, a: np.ndarray, b: np.ndarray) -> Alignment:
        return align(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))

    def groups(self, a: np.ndarray, b: np.ndarray, found: Alignment) -> str:
        """All groups in order, as ``a1,a2|b1;a3|b2,b3``."""
        a_group, b_group = (np.cumsum(closes) - closes for closes in (found.a_closes, found.b_closes))
        a_of_group, b_of_group = np.cumsum(np.bincount(a_group)), np.r_[0, np.cumsum(np.bincount(b_group))]
        names = np.empty(len(a) + len(b), dtype=np.int64)
        names[np.arange(len(a)) + b_of_group[a_group]] = 2 * a + found.a_closes
        names[np.arange(len(b)) + a_of_group[b_group]] = 2 * (b + len(self.a_bytes)) + found.b_closes
        return "".join(map(self.names.__getitem__, names.tolist()))[:-1]


def align_documents(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Aligned ``docs`` (doc_id, text) in blocks.

    ``pairs`` numbers the different links of a document within its block and
    ``times`` says how often it has each.  The first row of a block also has the
    block's ``dictionary``: id in A, id in B and number of documents of each pair.
    """
    with open(byte_vocabulary, encoding="utf-8") as a, open(piece_vocabulary, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def finish(block: str, rows: list[tuple]) -> pd.DataFrame:
        codes, number = np.unique(np.concatenate([r[6] for r in rows]), return_inverse=True)
        documents = np.bincount(number, minlength=len(codes))
        dictionary = np.stack([codes >> 32, codes & 0xFFFFFFFF, documents], axis=1).astype("<u4").tobytes()
        cuts = np.cumsum([len(r[6]) for r in rows])[:-1]
        own = [part.astype("<u4").tobytes() for part in np.split(number, cuts)]
        return pd.DataFrame({
            "block": block, **{c: [r[i] for r in rows] for i, c in enumerate(("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"))},
            "pairs": own, "times": [r[7].astype("<u4").tobytes() for r in rows], "dictionary": [dictionary] + [None] * (len(rows) - 1),
        })

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*files.value)
        part, blocks, rows, held = TaskContext.get().partitionId(), 0, [], 0
        none = np.empty(0, dtype=np.int64)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                tokens = aligner.tokens(text)
                if tokens is None:
                    rows.append((doc_id, 0, 0, 0, 0, "", none, none))
                else:
                    a, b = tokens
                    found = aligner.align(a, b)
                    pairs, times = np.unique(a[found.a_linked] << 32 | b[found.b_linked], return_counts=True)
                    digest = hashlib.sha256(aligner.groups(a, b, found).encode()).hexdigest()
                    rows.append((doc_id, len(a), len(b), int(found.a_closes.sum()), len(found.a_linked), digest, pairs, times))
                    held += len(pairs)
                if held >= BLOCK_LINKS:
                    yield finish(f"{part}-{blocks}", rows)
                    blocks, rows, held = blocks + 1, [], 0
        if rows:
            yield finish(f"{part}-{blocks}", rows)

    return docs.select("doc_id", "text").mapInPandas(run, ALIGNED.format(id=docs.schema["doc_id"].dataType.simpleString()))


def block_pairs(aligned: DataFrame) -> DataFrame:
    """block, number, a, b and documents of every pair of every block."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, packed in zip(batch["block"], batch["dictionary"]):
                a, b, documents = np.frombuffer(packed, dtype="<u4").reshape(-1, 3).T.astype(np.int64)
                yield pd.DataFrame({"block": block, "number": np.arange(len(a)), "a": a, "b": b, "documents": documents})

    return aligned.where("dictionary is not null").select("block", "dictionary").mapInPandas(unpack, "block string, number int, a int, b int, documents long")


def pair_counts(pairs: DataFrame) -> DataFrame:
    """How many documents hold each pair (a, b) linked, and whether no other b is linked with a in more."""
    counts = pairs.groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    return counts.join(highest, "a").select("a", "b", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def alignment_report(spark: SparkSession, docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """One row per document: token, group and link counts, how its links rank in the corpus, and its groups' checksum."""
    aligned = stored(align_documents(docs, byte_vocabulary, piece_vocabulary), "token-alignment")
    pairs = block_pairs(aligned)
    counts = stored(pair_counts(pairs), "token-pairs")
    known = pairs.select("block", "number", "a", "b").join(counts, ["a", "b"]).select("block", "number", "documents", "best")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def look_up(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        documents, best = np.zeros(len(known), dtype=np.int64), np.zeros(len(known), dtype=np.int64)
        documents[known["number"]], best[known["number"]] = known["documents"], known["best"]
        links = [(np.frombuffer(p, dtype="<u4"), np.frombuffer(t, dtype="<u4").astype(np.int64)) for p, t in zip(docs["pairs"], docs["times"])]
        return docs.assign(n_best=[int(best[p] @ t) for p, t in links], count_sum=[int(documents[p] @ t) for p, t in links])[columns]

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return aligned.drop("dictionary").groupBy("block").cogroup(known.groupBy("block")).applyInPandas(look_up, schema)
