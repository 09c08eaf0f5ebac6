"""Conversation repair against a search through all audits; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pandas as pd

from quarry.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        body = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append(fault)
    return out


def plain_audit(turns):
    """(cost, audit, lines) of the least repair, by trying every audit with at most one inserted turn per gap."""
    faults, best = plain_faults(turns), None
    options = ["D" if f in ("blank", "duplicate") else "DKR" for f in faults]
    for gaps in itertools.product(("", "I"), repeat=len(turns) + 1):
        for chosen in itertools.product(*options):
            audit = "".join(g + c for g, c in zip(gaps, [*chosen, ""]))
            cost, i, lines, roles = 0, 0, [], ""
            for letter in audit:
                cost += {"D": 3, "K": 0, "R": 2, "I": 2}[letter]
                role, text = turns[i] if letter != "I" else ("", "")
                if letter in "KR" and faults[i] == "truncated":
                    cost += 1
                if letter in "RI":
                    role = "assistant" if roles.endswith("u") else "user"
                if letter != "D":
                    roles += role[:1] or "?"
                    lines.append(f"{role}:{text}")
                i += letter != "I"
            if re.fullmatch(r"(s?(ua)+)?", roles) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, lines)
    return best


def random_conversation(rng):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No?", "Go on", " \n", "", "Well!", "Fine. \t", "é…"]
    return [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 5))]


def test_repairs_are_the_least_of_all_audits(spark):
    rng = random.Random(5)
    talks = [random_conversation(rng) for _ in range(150)]
    rows = [(c, t, role, text) for c, talk in enumerate(talks) for t, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    got = {r["conversation"]: r for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert len(got) == len(talks)
    for c, talk in enumerate(talks):
        r, faults = got[f"={c}"], plain_faults(talk)
        cost, audit, lines = plain_audit(talk)
        assert (r.cost, r.audit) == (cost, audit), talk
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:])) and r.gaps == 0


def test_nulls_repeated_turns_and_gaps(spark):
    rows = [
        (1, None, "system", "Be kind."), (1, 2, "user", "Hi."), (1, 7, "assistant", "Hello."), (1, 7, "assistant", "Hello."),
        (2, None, None, None), (None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", step string")
    got = {r["conversation"]: (r.gaps, r.blank, r.duplicate, r.audit) for r in repair.repair_report(frame).collect()}
    assert got == {"=1": (4, 0, 1, "KKKD"), "=2": (0, 1, 0, "D"), "": (0, 0, 0, "KK")}
    assert repair.repair_report(frame.limit(0)).count() == 0


def test_long_conversation_keeps_its_order(spark):
    frame = spark.range(3000).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    frame = frame.where("turn <> 1001").unionByName(frame.where("turn = 5").selectExpr("conv_id", "turn", "role", "'' as text"))
    (r,) = repair.repair_report(frame.repartition(6)).collect()
    assert (r.gaps, r.blank, r.illegal, r.cost) == (1, 1, 2, 5) and len(r.audit) == 3001


def test_groups_are_never_cut():
    frame = pd.DataFrame({"k": np.repeat(np.arange(7), [1, 9, 2, 2, 5, 1, 1])})
    for size in range(1, 22):
        parts = list(repair.whole_groups((frame.iloc[i : i + size] for i in range(0, 21, size)), "k"))
        assert pd.concat(parts)["k"].tolist() == frame["k"].tolist()
        assert len({k for p in parts for k in p["k"].unique()}) == sum(p["k"].nunique() for p in parts) == 7
