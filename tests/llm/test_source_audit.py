"""Distances and leading terms of sources against a plain count."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rillet.llm import source_audit
from rillet.llm.source_audit import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, least):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
        sources[lang or ""].add(source or "")
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in names}
        q = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in names if o != s]
            terms = [(t, p[s][t] - q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found) if part == "pair" or i < 50]
    return sorted(out)


def made_up_rows(seed, count=300):
    """Made-up texts in which sources prefer different words; one source holds a third of them."""
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in "abcdé" for b in "XYZß" for c in ("q", "中", "\x85")]
    rows = [(None, None, None), ("", "en", "silent"), ("12 34", "de", "odd"), ("a_b`c@D[e", "en", "s1"), ("word " * 500, "en", "s1")]
    for _ in range(count):
        k = rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 6])
        chosen = rng.choices(words, weights=[1 + (i % 7 == k) * 5 for i in range(len(words))], k=rng.randrange(30))
        rows.append((rng.choice([" ", "\n", "-", " 1,"]).join(chosen), rng.choice(["en", "en", "de"]), f"s{k}"))
    return rows + rows[-5:]


def table(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string, source string").select("*", F.lit(1).alias("count"), F.lit("x").alias("term"))


@pytest.mark.parametrize("sources, terms, held", [(256, 4096, 1 << 19), (3, 16, 50)])
def test_matches_plain_count(spark, monkeypatch, sources, terms, held):
    """Also with several blocks of sources and terms, and counts handed on early."""
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", sources)
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", terms)
    monkeypatch.setattr(source_audit, "HELD_TERMS", held)
    rows = made_up_rows(1)
    got = sorted(tuple(r) for r in divergence(table(spark, rows), 8).select("lang", "source", "part", "item", "value", "rank").collect())
    assert got == expected(rows, 8)


def test_terms_that_share_a_digest_are_split(spark):
    rows = made_up_rows(2)
    got = divergence(table(spark, rows), 8, digest=F.xxhash64("term") % 20)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 8)


@pytest.mark.parametrize("piece", [1, 5])
def test_long_texts_are_read_in_pieces(monkeypatch, piece):
    monkeypatch.setattr(source_audit, "PIECE_BYTES", piece)
    text = "Alpha beta1gamma É\x00ß__Z"
    found = [t.decode() for words in source_audit._pieces(memoryview(text.encode())) for t in words]
    assert found == [t.translate(LOWER) for t in TERM.findall(text)]


def test_empty_table(spark):
    assert divergence(table(spark, [])).collect() == []


def test_terms_are_stored_without_their_digests(spark, monkeypatch):
    columns, stored = {}, source_audit.stored
    monkeypatch.setattr(source_audit, "stored", lambda df, name, *codec: (columns.update({name: df.columns}), stored(df, name, *codec))[1])
    divergence(spark.createDataFrame([("one two", "en", "web")], "text string, lang string, source string"), 1).collect()
    assert columns["terms"] == ["lang", "source", "term", "count", "documents"]
