"""The near-duplicate join against a comparison of all pairs."""

import random

import pytest

from rillet.llm.ngram_join import SIMILARITY, ngram_join, prefix_length


def shingles(text):
    words = "".join(c.lower() if c.isalnum() else " " for c in text or "").split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Class and links of each row, by comparing every pair."""
    sets = [shingles(text) for _, text in rows]
    linked = [
        [j for j, b in enumerate(sets) if i != j and ((rows[i][1] or "") == (rows[j][1] or "") or (a and b and len(a & b) >= SIMILARITY * len(a | b)))]
        for i, a in enumerate(sets)
    ]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        reached, new = {i}, [i]
        while new:
            new = [j for k in new for j in linked[k] if j not in reached and not reached.add(j)]
        out.append((doc_id, min((rows[k][0] for k in reached if rows[k][0] is not None), default=None), len(linked[i])))
    return out


def made_up_rows(seed):
    """Made-up texts: copies, edited copies, chains of edits, and unrelated ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}é" if k % 9 == 0 else f"w{k}" for k in range(400)]
    texts = []
    for _ in range(12):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([3, 5, 40, 150, 400]))]
        texts.append(" ".join(text))
        for _ in range(rng.randrange(12)):
            if rng.random() < 0.7:
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", " ", ", ", "\n"]).join(text))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(spark, seed):
    rows = [*made_up_rows(seed), (900, None), (901, ""), (902, "... !"), (None, "one two"), (None, "one two"), (903, "One, TWO")]
    rows += [rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS copy", "3 AS grp", "4 AS block")
    got = [(r.doc_id, r.class_id, r.links) for r in ngram_join(docs).collect()]
    order = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(got, key=order) == sorted(expected(rows), key=order)


def test_group_in_many_blocks(spark, monkeypatch):
    """One group that is dealt into several blocks loses no link."""
    from rillet.llm import set_links

    monkeypatch.setattr(set_links, "BLOCK_WEIGHT", 3000)
    base = [f"word{k}" for k in range(120)]
    rows = [(k, " ".join([*base[:k], "edited", *base[k + 1 :]])) for k in range(60)]
    got = {r.doc_id: (r.class_id, r.links) for r in ngram_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: (c, n) for k, c, n in expected(rows)}


def test_empty_table(spark):
    assert ngram_join(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_prefix_is_shortened_until_the_recall_is_reached():
    assert prefix_length(0.8, 0.999, trees=24) == 6
    assert prefix_length(0.8, 0.999, trees=4) == 1
    assert prefix_length(1.0, 0.999) == 12
