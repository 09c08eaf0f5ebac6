"""Cheapest repair of conversations whose turns are damaged.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Each edit has a letter and a cost: K keeps a
turn (0), R gives it the role user or assistant (2), D deletes it (3), I
inserts an empty user or assistant turn (2).  Blank and repeated turns must be
deleted; a turn that ends without a full stop, question or exclamation mark
costs one more if it stays.

Costs come from a dynamic program over (turn, last role) nodes, from the end
to the start.  Many audits (the letters in order) can be equally cheap.  Nodes
are ranked by the first letter of their least optimal audit, then by two, four
and more letters: the rank of a node for twice the length is its own rank
followed by that of the node its pointer leads to, and pointers double too.
The ranks pick the ASCII-least audit.

What is held for a conversation is a few narrow columns per turn, as its audit
is one value anyway.  Texts are joined to the edits afterwards and never
gathered.

Null roles and texts count as empty.  Turns without a number come first; equal
numbers are ordered by role and a hash of the text.  Turns without a conversation id form one
conversation.  Columns beyond conv_id, turn, role and text are ignored.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import SPACES, stored
from quarry.session import ship_by_value

ship_by_value(sys.modules[__name__])

LETTERS = np.frombuffer(b"DIKR", dtype=np.uint8)
DELETE, INSERT, KEEP, REROLE = range(4)
PRICES = np.array([3, 2, 0, 2])
#: What a conversation may have had last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL = ("su", "ua", "au")
NEVER = 1 << 40

EDITS = "conversation string, step long, edit string, new_role string, turn_key string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
SUMMARY = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup sorted ``batches`` so that no value of ``key`` is spread over two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        values = batch[key].to_numpy()
        last = int(np.argmax(values == values[-1]))
        if held and (last or held[-1][key].iat[-1] != values[0]):
            yield pd.concat([*held, batch.iloc[:last]], ignore_index=True)
            held = []
        elif last:
            yield batch.iloc[:last].reset_index(drop=True)
        held.append(batch.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def costs_to_go(roles: list[int], locked: list[bool], extra: list[int], ends: list[bool]) -> np.ndarray:
    """Least cost from each (place, last role) to the end of its conversation.

    ``ends`` marks the place after the last turn of each conversation.
    """
    out = [None] * len(roles)
    n = s = u = a = NEVER
    for i in range(len(roles) - 1, -1, -1):
        if ends[i]:
            n, s, u, a = 0, NEVER, NEVER, 0
        elif locked[i]:
            n, s, u, a = n + 3, s + 3, u + 3, a + 3
        else:
            role, user, assistant = roles[i], u + extra[i], a + extra[i]
            as_user = user if role == USER else user + 2
            as_assistant = assistant if role == ASSISTANT else assistant + 2
            as_first = min(as_user, s + extra[i]) if role == SYSTEM else as_user
            n, s, u, a = min(n + 3, as_first), min(s + 3, as_user), min(u + 3, as_assistant), min(a + 3, as_user)
        u, a = min(u, a + 2), min(a, u + 2)
        n, s = min(n, u + 2), min(s, u + 2)
        out[i] = (n, s, u, a)
    return np.array(out, dtype=np.int64).reshape(-1, 4)


def optimal_arcs(to_go: np.ndarray, roles: np.ndarray, locked: np.ndarray, extra: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node and letter: where the edit leads, and whether it lies on a cheapest path."""
    place, last = np.arange(len(roles))[:, None], np.arange(4)[None, :]
    answer = np.where(last == USER, ASSISTANT, USER)  # the role that must come next
    fits = (roles[:, None] == answer) | ((roles[:, None] == SYSTEM) & (last == NOTHING))
    following = np.minimum(place + 1, len(roles) - 1)
    target = np.stack(
        [4 * following + last, 4 * place + answer, 4 * following + np.where(fits, roles[:, None], answer), 4 * following + answer], axis=2
    )
    stays = np.array([False, False, True, True])
    price = PRICES + extra[:, None, None] * stays
    allowed = np.stack([~ends[:, None] & (last >= 0), (last >= 0) & (place >= 0), fits & ~(ends | locked)[:, None], ~(ends | locked)[:, None] & (last >= 0)], axis=2)
    best = allowed & (to_go.ravel()[target] + price == to_go[:, :, None]) & (to_go[:, :, None] < NEVER)
    return target.reshape(-1, 4), best.reshape(-1, 4)


def least_paths(starts: np.ndarray, target: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The least audit from each start: (start number, node, letter) of every edit, in order."""
    nodes = np.arange(len(target))
    done = ~best.any(axis=1)

    def pointers(order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        letter = np.where(best, order, np.iinfo(np.int64).max).argmin(axis=1)
        return letter, np.where(done, nodes, target[nodes, letter])

    letter, hop = pointers(np.arange(4)[None, :])
    rank, jump = np.where(done, 0, letter + 1), hop
    while not done[jump].all():
        rank = np.unique(rank * (len(nodes) + 5) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
    # the first letter decides, then the rank of what follows
    letter, hop = pointers(np.arange(4)[None, :] * (len(nodes) + 5) + rank[target])

    owner, node, step = np.arange(len(starts)), starts, np.zeros(len(starts), dtype=np.int64)
    jump, length = hop, 1
    while not done[jump[starts]].all():
        owner, node, step = np.tile(owner, 2), np.concatenate([node, jump[node]]), np.concatenate([step, step + length])
        live = ~done[node]
        owner, node, step = owner[live], node[live], step[live]
        jump, length = jump[jump], 2 * length
    order = np.lexsort((step, owner))
    return owner[order], node[order], letter[node[order]]


def repair_batch(turns: pd.DataFrame) -> pd.DataFrame:
    """Edits of whole conversations (conversation, turn, initial, blank, complete, turn_key), sorted by place."""
    name = turns["conversation"].to_numpy()
    first = np.flatnonzero(np.r_[True, name[1:] != name[:-1]])
    sizes = np.diff(np.r_[first, len(name)])
    blank = turns["blank"].to_numpy(dtype=bool)
    duplicate = turns.duplicated(["conversation", "turn_key"]).to_numpy() & ~blank
    truncated = ~turns["complete"].to_numpy(dtype=bool) & ~blank & ~duplicate

    # each conversation gets one more place, its end
    places = len(name) + len(first)
    at = np.arange(len(name)) + np.repeat(np.arange(len(first)), sizes)
    ends = np.ones(places, dtype=bool)
    ends[at] = False
    roles, locked, extra = np.zeros(places, dtype=np.int64), np.zeros(places, dtype=bool), np.zeros(places, dtype=np.int64)
    roles[at] = turns["initial"].map(INITIALS).fillna(NOTHING).to_numpy(dtype=np.int64)
    locked[at], extra[at] = blank | duplicate, truncated
    roles[roles == NOTHING] = -1
    to_go = costs_to_go(roles.tolist(), locked.tolist(), extra.tolist(), ends.tolist())
    starts = 4 * (first + np.arange(len(first)))
    owner, node, letter = least_paths(starts, *optimal_arcs(to_go, roles, locked, extra, ends))

    begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    step = np.arange(len(owner)) - np.repeat(begins, np.diff(np.r_[begins, len(owner)]))
    row = np.zeros(places, dtype=np.int64)
    row[at] = np.arange(len(name))
    key = turns["turn_key"].to_numpy(dtype=object)[row[node // 4]]
    key[letter == INSERT] = None
    made = np.where(node % 4 == USER, "assistant", "user").astype(object)
    made[(letter == KEEP) | (letter == DELETE)] = None
    letters = LETTERS[letter].tobytes().decode()
    edits = pd.DataFrame({"conversation": name[first][owner], "step": step, "edit": list(letters), "new_role": made, "turn_key": key})

    initial = turns["initial"].to_numpy(dtype=object)
    pairs = np.array([x + y not in LEGAL for x, y in zip(initial[:-1], initial[1:])], dtype=np.int64)
    illegal = np.r_[0, pairs] if len(name) else pairs
    illegal[first] = 0
    number = turns.groupby(np.repeat(np.arange(len(first)), sizes))["turn"].agg(["min", "max", "nunique"])
    summary = {
        "gaps": (number["max"] - number["min"] + 1 - number["nunique"]).fillna(0).to_numpy(dtype=np.int64),
        "blank": np.add.reduceat(blank.astype(np.int64), first),
        "duplicate": np.add.reduceat(duplicate.astype(np.int64), first),
        "truncated": np.add.reduceat(truncated.astype(np.int64), first),
        "illegal": np.add.reduceat(illegal, first),
        "cost": to_go.ravel()[starts],
        "audit": [letters[a:b] for a, b in zip(begins, np.r_[begins[1:], len(letters)])],
    }
    for column, values in summary.items():
        edits[column] = pd.Series(values, index=begins, dtype=object)
    return edits


def conversation_name(conv_id: Column) -> Column:
    """How ``find_edits`` and ``apply_edits`` name the conversation of an id."""
    return F.coalesce(F.concat(F.lit("="), conv_id.cast("string")), F.lit(""))


def _keyed(turns: DataFrame) -> DataFrame:
    """conversation (a text that is never null), turn, role, text, turn_key."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.select(
        conversation_name(F.col("conv_id")).alias("conversation"),
        F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("turn_key"),
    )


def find_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits of ``turns`` (conv_id, turn, role, text), one row per edit.

    ``step`` counts the edits of a conversation from 0.  The row of step 0 also
    holds the conversation's counts (gaps, blank, duplicate, truncated and
    illegal neighbours), cost and audit.
    """
    last = F.rtrim(F.col("text"), F.lit(SPACES))
    narrow = _keyed(turns).select(
        "conversation", "turn", F.substring("role", 1, 1).alias("initial"), (last == "").alias("blank"),
        F.right(last, F.lit(1)).isin(".", "!", "?").alias("complete"), "turn_key", "role", F.xxhash64("text").alias("text_hash"),
    )

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for turns in whole_groups(batches, "conversation"):
            yield repair_batch(turns)

    order = ["conversation", F.col("turn").asc_nulls_first(), "role", "text_hash"]
    return narrow.repartition("conversation").sortWithinPartitions(*order).mapInPandas(repair, EDITS)


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: conversation, step (order of the turns), role, text."""
    texts = _keyed(turns).select("conversation", "turn_key", "role", "text").dropDuplicates(["conversation", "turn_key"])
    left = edits.where("edit <> 'D'").select("conversation", "step", "new_role", "turn_key")
    return left.join(texts, ["conversation", "turn_key"], "left").select(
        "conversation", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def checksums(repaired: DataFrame) -> DataFrame:
    """conversation and the SHA-256 of its ``role:text`` lines, read as a stream in order."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, running = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch["conversation"], batch["line"]):
                if conversation != name:
                    if running:
                        done.append((name, running.hexdigest()))
                    name, running = conversation, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield pd.DataFrame(done, columns=["conversation", "repaired_sha256"])
        if running:
            yield pd.DataFrame([(name, running.hexdigest())], columns=["conversation", "repaired_sha256"])

    lines = repaired.select("conversation", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conversation").sortWithinPartitions("conversation", "step").mapInPandas(digest, "conversation string, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its name, counts, cost, audit, and the checksum of the repaired turns."""
    edits = stored(find_edits(turns), "conversation-edits")
    sums = checksums(apply_edits(turns, edits))
    return (
        edits.where("step = 0").select("conversation", *SUMMARY).join(sums, "conversation", "left")
        .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
    )
