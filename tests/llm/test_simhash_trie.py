"""Fingerprints and their links against plain loops."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rillet.llm import simhash_trie
from rillet.llm.simhash_trie import agreeing_bits, fingerprint, linked_fingerprints, simhash_components


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words, word = [], ""
    for c in lowered + " ":
        if c in " \t\n\v\f\r":
            words += [word] if word else []
            word = ""
        else:
            word += c
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The smallest member that each number reaches over links, by comparing every pair."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


TEXTS = [None, "", " \t\n", "One", "one two\x0bthree", "ONE  two three\tfour", "É É é x y z ß a b", "a b c d " * 50, "word " * 9]


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_fingerprints_of_whole_texts(monkeypatch, piece):
    monkeypatch.setattr(simhash_trie, "PIECE_BYTES", piece)
    for text in TEXTS:
        assert fingerprint((text or "").encode()) % (1 << 64) == plain_fingerprint(text)


def made_up_prints(seed, count):
    """Random numbers, chains and stars of close ones."""
    rng = random.Random(seed)
    found = [0, (1 << 64) - 1]
    while len(found) < count:
        base = rng.choice(found) if rng.random() < 0.7 else rng.getrandbits(64)
        for _ in range(rng.randrange(7)):
            base ^= 1 << rng.randrange(64)
        found.append(base)
    return list(dict.fromkeys(found))


@pytest.mark.parametrize("seed, blocks, rows", [(1, 5, 1 << 15), (2, 6, 1 << 15), (3, 7, 1 << 15), (4, 5, 50)])
def test_links_match_all_pairs(spark, monkeypatch, seed, blocks, rows):
    """Also with longer masks, few pairs at a time, and subtrees dealt out over tasks."""
    monkeypatch.setattr(simhash_trie, "TASK_ROWS", rows)
    monkeypatch.setattr(simhash_trie, "PAIRS", 100)
    prints = made_up_prints(seed, 400)
    masks = agreeing_bits({5: 1, 6: 1 << 25, 7: 1 << 34}[blocks])
    assert len(masks) == {5: 5, 6: 15, 7: 35}[blocks]
    signed = {p - (1 << 64) if p >> 63 else p: i for i, p in enumerate(prints)}
    table = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    group = list(range(len(prints)))
    for a, b in linked_fingerprints(table, masks).collect():
        low, high = sorted((group[signed[a]], group[signed[b]]))
        group = [low if g == high else g for g in group]
    assert group == plain_groups(prints)


def test_components_of_documents(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(3000)]
    texts = list(TEXTS)
    for _ in range(6):
        text = [words[i] for i in rng.integers(0, 3000, 900)]
        texts += [" ".join(text), " ".join(text).upper(), " ".join([*text[:400], "edited", *text[401:]])]
    rows = [(i + 10, t) for i, t in enumerate(texts)] + [(3, texts[-1]), (3, texts[-1]), (None, texts[-1]), (None, "alone here now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit(1).alias("mask"), F.lit("x").alias("fingerprint"))
    prints = [plain_fingerprint(t) for _, t in rows]
    groups = plain_groups(prints)
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if groups[i] == g and rows[i][0] is not None), default=None) for g in groups}
    expected = [(rows[i][0], f"{prints[i]:016x}", smallest[groups[i]]) for i in range(len(rows))]
    got = [tuple(r) for r in simhash_components(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
