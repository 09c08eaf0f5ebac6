"""Packing documents into fixed-length training sequences.

Every document is encoded whole, with an end id.  Full sequences are cut from
its start; the rest, its tail, shares a sequence with other tails.  Which tail
lengths go together is a cutting-stock problem over the histogram of tail
lengths (``cutting_stock``), solved on the driver for 128 length classes
whatever the number of documents.  Tails are then ranked within their class,
and the rank decides the sequence.

Tails that no good pattern takes are laid end to end in chunks and cut where a
sequence is full; the end of a chunk is cut into powers of two, which need no
padding.  Null texts count as empty (the end id alone).  Repeated documents
are packed each time they occur.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import encoder
from quarry.llm.common import stored
from quarry.llm.cutting_stock import plan_patterns
from quarry.session import ship_by_value

ship_by_value(sys.modules[__name__])

CLASSES = 128
CHUNK = 4096
TOKENIZED = "part int, row long, doc_id long, doc_tokens long, full_before long, full_crcs array<long>, tail_length int, tail_crc long, tail binary"
PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, length: int) -> DataFrame:
    """Per document: checksums of its full sequences, and its tail with the tail's ids."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"json": f.read()})

    def encode(batches):
        texts, part = encoder(shared.value), TaskContext.get().partitionId()
        row, full = part << 33, 0
        for pdf in batches:
            out = []
            for key, text in zip(pdf["doc_id"], pdf["text"]):
                ids = np.append(texts.ids(text), np.array([end_id], dtype=texts.dtype))
                crcs = [_crc(ids[a : a + length]) for a in range(0, len(ids) - length + 1, length)]
                tail = ids[len(crcs) * length :]
                out.append((part, row, None if pd.isna(key) else int(key), len(ids), full, crcs, len(tail), _crc(tail), tail.tobytes()))
                row, full = row + 1, full + len(crcs)
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in TOKENIZED.split(", ")])
            yield frame.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(encode, TOKENIZED)


def _ranked(tails: DataFrame) -> DataFrame:
    """``rank`` of each row within its ``size``, from 0: rank within a partition plus what earlier partitions hold."""
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = tails.groupBy("size", "part").count()
    before = counts.select("size", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("size", "part").orderBy("row")) - 1
    return tails.withColumn("own", own).join(before, ["size", "part"]).withColumn("rank", F.col("before") + F.col("own")).drop("own", "before")


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 0, length: int = 1024) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``length`` ids (a power of two from 128).

    Returns a row per piece: doc_id, start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id and offset within the sequence.
    """
    spark = docs.sparkSession
    done = stored(tokenize(docs, tokenizer_file, end_id, length), "packing-tokens")
    unit = length // CLASSES
    tails = done.where("tail_length > 0").select("part", "row", "doc_id", "doc_tokens", "tail_length", "tail_crc", F.ceil(F.col("tail_length") / unit).cast("int").alias("size"))
    demand = np.zeros(CLASSES, dtype=np.int64)
    for r in tails.groupBy("size").count().collect():  # at most CLASSES rows
        demand[r["size"] - 1] = r["count"]
    patterns, left = plan_patterns(demand, CLASSES)

    runs, used, sequences = [(0, 0, 0, 0, 1)], np.zeros(CLASSES, dtype=np.int64), 0
    for pattern, times in patterns:
        for k in np.nonzero(pattern)[0]:
            n = int(pattern[k])
            runs.append((int(k) + 1, int(used[k]), int(used[k]) + n * times, sequences, n))
            used[k] += n * times
        sequences += times
    loose_before = np.concatenate([[0], np.cumsum(left)])
    loose_first = spark.createDataFrame([(k + 1, int(used[k]), int(loose_before[k])) for k in range(CLASSES)], "size int, used long, loose long")
    chunk_sequences = 2 * CHUNK
    full_first = sequences + (int(loose_before[-1]) // CHUNK + 1) * chunk_sequences

    ranked = _ranked(tails).join(F.broadcast(loose_first), "size")
    plan = F.broadcast(spark.createDataFrame(runs, "run_size int, low long, high long, first long, per long"))
    together = Window.partitionBy("sequence_id").orderBy("size", "row").rowsBetween(Window.unboundedPreceding, -1)
    shared = (
        ranked.where("rank < used")
        .join(plan, (F.col("size") == F.col("run_size")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
        .withColumn("sequence_id", F.col("first") + F.expr("(rank - low) div per"))
        .select(
            "doc_id", (F.col("doc_tokens") - F.col("tail_length")).alias("start"), F.col("tail_length").cast("long").alias("length"),
            F.col("tail_crc").alias("ids_crc32"), "doc_tokens", "sequence_id", F.coalesce(F.sum("tail_length").over(together), F.lit(0)).alias("offset"),
        )
    )

    def lay_out(pdf: pd.DataFrame) -> pd.DataFrame:
        """Tails of one chunk end to end; cuts at full sequences, then at powers of two."""
        pdf = pdf.sort_values("position")
        ends = np.cumsum(pdf["tail_length"].to_numpy())
        total = int(ends[-1])
        cuts = list(range(0, total - total % length + 1, length))
        for bit in reversed(range(length.bit_length())):
            if total % length >> bit & 1:
                cuts.append(cuts[-1] + (1 << bit))
        cuts, out = np.array(cuts), []
        base = sequences + int(pdf["chunk"].iloc[0]) * chunk_sequences
        kind = np.dtype(f"<u{len(pdf['tail'].iloc[0]) // int(pdf['tail_length'].iloc[0])}")
        for doc_id, n, size, tail, end in zip(pdf["doc_id"], pdf["doc_tokens"], pdf["tail_length"], pdf["tail"], ends):
            ids, at = np.frombuffer(tail, dtype=kind), int(end - size)
            while at < end:
                k = int(np.searchsorted(cuts, at, side="right")) - 1
                stop = int(min(end, cuts[k + 1]))
                own = ids[at - end + size : stop - end + size]
                out.append((None if pd.isna(doc_id) else int(doc_id), n - (end - at), stop - at, _crc(own), n, base + k, at - cuts[k]))
                at = stop
        return pd.DataFrame(out, columns=PIECE).astype({"doc_id": "Int64"})

    loose = ranked.where("rank >= used").select("row", (F.col("loose") + F.col("rank") - F.col("used")).alias("position"))
    cut = (
        done.select("row", "doc_id", "doc_tokens", "tail_length", "tail")
        .join(loose, "row")
        .withColumn("chunk", F.expr(f"position div {CHUNK}"))
        .groupBy("chunk")
        .applyInPandas(lay_out, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    )

    fulls = done.groupBy("part").agg(F.sum(F.size("full_crcs")).alias("n"))
    before = fulls.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    whole = (
        done.select("part", "doc_id", "doc_tokens", "full_before", F.posexplode("full_crcs").alias("k", "ids_crc32"))
        .join(F.broadcast(before), "part")  # one row for each partition
        .select(
            "doc_id", (F.col("k") * F.lit(length).cast("long")).alias("start"), F.lit(length).cast("long").alias("length"), "ids_crc32", "doc_tokens",
            (F.lit(full_first) + F.col("before") + F.col("full_before") + F.col("k")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        )
    )
    return whole.unionByName(shared).unionByName(cut)
