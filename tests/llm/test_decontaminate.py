"""Containment search against a comparison of every document with every item."""

import random

from rillet.llm import decontaminate
from rillet.llm.decontaminate import contained_items


def words(text):
    return "".join(c.lower() if c.isalnum() else " " for c in text or "").split()


def shingles(text, size=5):
    found = words(text)
    return {tuple(found[k : k + size]) for k in range(len(found) - size + 1)}


def made_up_tables(rng):
    """Made-up items of 3 to 300 words, some of them placed whole or edited into documents."""
    text = lambda n: [f"{rng.choice('abcé')}{rng.randrange(900)}" for _ in range(n)]
    items = [(k, " ".join(text(rng.choice([3, 5, 9, 30, 60, 300])))) for k in range(40)]
    docs = []
    for k in range(150):
        words = text(rng.choice([0, 4, 60, 900]))
        if k % 3 == 0:
            item = rng.choice(items)[1].upper().split()
            for _ in range(rng.randrange(4)):
                item[rng.randrange(len(item))] = "edited"
            at = rng.randrange(len(words) + 1)
            words[at:at] = item
        docs.append((k, ", ".join(words)))
    return docs, items


def test_matches_brute_force(spark, monkeypatch):
    docs, items = made_up_tables(random.Random(3))
    docs += [(200, None), (201, ""), docs[0], (None, items[9][1])]
    items += [(77, None), (78, ""), items[5]]
    expected = {
        (d, i, round(len(a & b) / len(b), 6))
        for d, text in docs
        for i, item in items
        for size in [min(5, len(words(item)))]
        for a, b in [(shingles(text, size), shingles(item, size) if size else set())]
        if b and len(a & b) >= 0.8 * len(b) - 1e-9
    }
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS words", "3 AS label")
    items = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS doc_id", "3 AS label")
    got = [(r.doc_id, r.item_id, round(r.containment, 6)) for r in contained_items(docs, items).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 20
    monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", 9000)
    again = [(r.doc_id, r.item_id, round(r.containment, 6)) for r in contained_items(docs, items).collect()]
    assert len(again) == len(got) and set(again) == expected


def test_items_of_few_words_are_found(spark):
    docs = spark.createDataFrame([(1, "So the answer is: Paris."), (2, "the answer isn't Paris"), (3, "Paris")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "The answer is Paris"), (2, "paris"), (3, "answer is"), (4, "a b c d e")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(docs, items).collect()} == {(1, 1), (1, 2), (1, 3), (2, 2), (3, 2)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert contained_items(docs, items.limit(0)).collect() == []
    assert contained_items(docs.limit(0), items).collect() == []
