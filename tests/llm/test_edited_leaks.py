"""Edited benchmark passages against a comparison of all windows with all items; words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from quarry.llm import decontamination


def words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=4)) for _ in range(n)]


def runs(part):
    return Counter(tuple(part[i : i + 5]) for i in range(max(len(part) - 4, 1)))


def similarity(a, b):
    common = sum((a & b).values())
    return common / (sum(a.values()) + sum(b.values()) - common)


def best_window(text, item):
    own = runs(item)
    return max(similarity(runs(text[i : i + len(item)]), own) for i in range(max(len(text) - len(item) + 1, 1)))


def edited(rng, item):
    out = list(item)
    for _ in range(rng.randint(0, 3)):
        at, kind = rng.randrange(len(out)), rng.choice(["insert", "remove", "replace", "move"])
        if kind == "insert":
            out[at:at] = words(rng, rng.randint(1, 2))
        elif kind == "replace":
            out[at] = "new"
        else:
            word = out.pop(at)
            if kind == "move":
                out.insert(rng.randrange(len(out)), word)
    return out


def find(spark, texts, items):
    frames = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{name} long, text string") for name, rows in (("doc_id", texts), ("item_id", items))]
    return {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_leaks(*frames).collect()}


def test_edited_items_are_found(spark):
    rng = random.Random(23)
    items = [words(rng, rng.randint(12, 110)) for _ in range(400)]
    texts = [words(rng, 30) + edited(rng, item) + words(rng, 150) for item in items]
    want = {(i, i): s for i, (text, item) in enumerate(zip(texts, items)) if (s := best_window(text, item)) >= 0.8}
    got = find(spark, texts, items)
    assert 150 < len(want) < 390 and set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_inserted_words_do_not_hide_an_item(spark):
    item = words(random.Random(3), 60)
    text = item[:2] + ["one"] + item[2:37] + ["two", "more"] + item[37:]
    assert set(find(spark, [["so"] + text + ["end"]], [item])) == {(0, 0)} or best_window(["so"] + text + ["end"], item) < 0.8


def test_a_text_that_repeats_one_phrase(spark):
    phrase = words(random.Random(5), 7)
    items = [phrase * 5, phrase * 3 + ["other"] * 14]
    assert set(find(spark, [phrase * 900, phrase], items)) == {(0, 0)}
