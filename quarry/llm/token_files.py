"""Token files: patched frame-of-reference blocks of token ids.

Documents are written in ascending order of their id.  A row of the files is a
segment: some whole documents with their ids in one binary value,

    header          number of ids, number of blocks            2 x uint32
    block minimum   subtracted from every id of the block      uint32 each
    block width     bits per packed id                         uint8 each
    exceptions      how many ids of the block don't fit        uint8 each
    block start     offset of its packed words                 uint32 each
    packed words    128 ids of ``width`` bits in a block       uint64
    exceptions      position in the block, then full ids       uint8, uint32

The width covers a percentile of the block's ids, not its largest one; ids
beyond it are exceptions.  Block starts let a reader unpack any block alone.

Segments are Parquet rows, so any store that Spark writes to can hold them and
a lost task leaves no half file.  Null texts are empty documents (the end id
alone).  Rows with equal ids are ordered by a hash of their text.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import encoder
from quarry.session import ship_by_value

ship_by_value(sys.modules[__name__])

BLOCK = 128
FIT_SHARE = 0.95
SEGMENT_IDS = 1 << 18
SCHEMA = "part int, segment int, first long, doc_ids array<bigint>, lengths array<bigint>, payload binary"


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 128 numbers below 2**width as rows of 2 * width words."""
    words, columns = np.zeros((2 * width, len(values)), dtype=np.uint64), np.ascontiguousarray(values.T)
    for i in range(BLOCK if width else 0):
        word, shift = divmod(i * width, 64)
        words[word] |= columns[i] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= columns[i] >> np.uint64(64 - shift)
    return words.T


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``_pack``."""
    columns, out = np.ascontiguousarray(words.T), np.zeros((BLOCK, len(words)), dtype=np.uint64)
    mask = np.uint64((1 << width) - 1)
    for i in range(BLOCK if width else 0):
        word, shift = divmod(i * width, 64)
        out[i] = columns[word] >> np.uint64(shift)
        if shift + width > 64:
            out[i] |= columns[word + 1] << np.uint64(64 - shift)
        out[i] &= mask
    return out.T


def encode_ids(ids: np.ndarray) -> bytes:
    """Token ids (below 2**32) as one segment payload."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return np.array([0, 0], dtype="<u4").tobytes()
    full = np.full(blocks * BLOCK, ids[-1], dtype=np.uint64)
    full[:n] = ids
    full = full.reshape(blocks, BLOCK)
    low = full.min(axis=1)
    rest = full - low[:, None]
    fits = np.partition(rest, int(FIT_SHARE * (BLOCK - 1)), axis=1)[:, int(FIT_SHARE * (BLOCK - 1))]
    width = np.ceil(np.log2(fits + np.uint64(1))).astype(np.uint8)
    outlier = (rest >> width.astype(np.uint64)[:, None]) > 0
    where = np.nonzero(outlier)
    packed = np.where(outlier, np.uint64(0), rest)
    starts = np.concatenate([[0], np.cumsum(2 * width.astype(np.int64))])
    words = np.zeros(starts[-1], dtype="<u8")
    for w in np.unique(width):
        own = np.nonzero(width == w)[0]
        words[starts[own][:, None] + np.arange(2 * int(w))] = _pack(packed[own], int(w))
    return b"".join([
        np.array([n, blocks], dtype="<u4").tobytes(), low.astype("<u4").tobytes(), width.tobytes(),
        outlier.sum(axis=1).astype(np.uint8).tobytes(), starts[:-1].astype("<u4").tobytes(), words.tobytes(),
        where[1].astype(np.uint8).tobytes(), full[where].astype("<u4").tobytes(),
    ])


def decode_ids(payload: bytes) -> np.ndarray:
    """All ids of a segment payload."""
    n, blocks = (int(x) for x in np.frombuffer(payload, "<u4", 2))
    if not n:
        return np.empty(0, dtype="<u4")
    at = 8

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(payload, kind, count, at)
        at += found.nbytes
        return found

    low, width, exceptions, starts = take("<u4", blocks), take("u1", blocks), take("u1", blocks), take("<u4", blocks).astype(np.int64)
    words = take("<u8", int(2 * width.astype(np.int64).sum()))
    out = np.empty((blocks, BLOCK), dtype=np.uint64)
    for w in np.unique(width):
        own = np.nonzero(width == w)[0]
        out[own] = _unpack(words[starts[own][:, None] + np.arange(2 * int(w))], int(w))
    out += low[:, None]
    total = int(exceptions.sum())
    places = take("u1", total)
    out[np.repeat(np.arange(blocks), exceptions), places] = take("<u4", total)
    return out.reshape(-1)[:n].astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text), add ``end_id``, write the files to ``path``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"json": f.read()})

    def segments(batches):
        encode, part = encoder(shared.value), TaskContext.get().partitionId()
        ids, keys, number, first = [], [], 0, 0

        def row():
            return pd.DataFrame({
                "part": [part], "segment": [number], "first": [first], "doc_ids": [keys],
                "lengths": [[len(x) for x in ids]], "payload": [encode_ids(np.concatenate(ids))],
            })

        size = 0
        for pdf in batches:
            for key, text in zip(pdf["doc_id"], pdf["text"]):
                ids.append(np.append(encode.ids(text).astype("<u4"), np.array([end_id], dtype="<u4")))
                keys.append(None if pd.isna(key) else int(key))
                size += len(ids[-1])
                if size >= SEGMENT_IDS:
                    yield row()
                    ids, keys, number, first, size = [], [], number + 1, first + size, 0
        if ids:
            yield row()

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInPandas(segments, SCHEMA).write.option("compression", "none").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: doc_id, start (ids before it), n_tokens, ids_crc32.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = sizes.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def documents(batches):
        for pdf in batches:
            for part, first, keys, lengths, payload in zip(pdf["part"], pdf["first"], pdf["doc_ids"], pdf["lengths"], pdf["payload"]):
                raw, ends = decode_ids(payload).tobytes(), np.cumsum(lengths)
                starts = ends - lengths
                yield pd.DataFrame({
                    "part": part, "doc_id": pd.array([None if pd.isna(k) else int(k) for k in keys], dtype="Int64"), "start": first + starts,
                    "n_tokens": lengths, "ids_crc32": [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts, ends)],
                })

    found = files.select("part", "first", "doc_ids", "lengths", "payload").mapInPandas(documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    # one row for each written partition
    return found.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
