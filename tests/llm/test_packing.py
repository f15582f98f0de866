"""Packing and token lengths, by exact round trips."""

import os
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from rillet.llm.cutting_stock import best_pattern, cutting_plan, relaxed_patterns
from rillet.llm.packing import packed_sequences
from rillet.llm.tokens import TokenEncoder, length_histogram


def made_up_texts(seed, n=300):
    rng = random.Random(seed)
    words = ["It's", "one", "WÖRD,", "café", "12,5", "***", "<|endoftext|>", "naïve", " x", "a\tb", "Yes!?", "<|STARTOFTEXT|>", "ΟΔΟΣ,", "İx.", "e\u0301.", "x.,y;", "...", "日本語", "don't"]
    words += ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 12))) for _ in range(500)]
    return [" \n"[rng.random() < 0.1].join(rng.choice(words) for _ in range(rng.choice([0, 3, 50, 700]))) for _ in range(n)]


def plain_ids(text):
    from tokenizers import Tokenizer

    plain_ids.tokenizer = getattr(plain_ids, "tokenizer", None) or Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return plain_ids.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_remembered_words_give_the_same_ids():
    own = TokenEncoder()
    assert own.by_word
    for text in made_up_texts(1):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain_ids(text)


def test_other_tokenizers_encode_whole_texts():
    own = TokenEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert not own.by_word
    text = "Two  words\n here"
    assert np.frombuffer(own.encode(text), "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_round_trip(spark):
    rows = [*enumerate(made_up_texts(2)), (900, None), (901, ""), (None, "no id"), (None, "no id"), (5, "same id, other text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS length", "2 AS offset", "3 AS rank")
    capacity = 512
    got = packed_sequences(docs, capacity).collect()
    expected = []
    for doc_id, text in rows:
        ids = np.array([*plain_ids(text), 1], "<u4")
        expected += [(doc_id, k, len(ids[k : k + capacity]), zlib.crc32(ids[k : k + capacity].tobytes()), len(ids)) for k in range(0, len(ids), capacity)]
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(expected, key=key)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= capacity
    total = sum(r.length for r in got)
    assert len(sequences) <= total / capacity * 1.03 + 1
    assert packed_sequences(docs.limit(0)).collect() == []


@pytest.mark.parametrize("seed", range(6))
def test_relaxed_patterns_reach_the_optimum(seed):
    """The duals of the final basis price no possible pattern above one sequence."""
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(12, 30))
    lengths = np.sort(rng.choice(np.arange(3, capacity), 5, replace=False))
    demand = rng.integers(1, 60, 5)
    basis, amount = relaxed_patterns(lengths, demand, capacity, gap=0, slack=0)
    assert np.allclose(basis @ amount, demand) and (lengths @ basis <= capacity).all()
    if amount.sum() > lengths @ demand / capacity + 1e-6:
        prices = np.linalg.solve(basis.T, np.ones(5))
        every = [p for p in product(*(range(capacity // n + 1) for n in lengths)) if np.dot(p, lengths) <= capacity]
        assert max(np.dot(p, prices) for p in every) <= 1 + 1e-6
        assert abs(prices @ best_pattern(lengths, prices, capacity) - max(np.dot(p, prices) for p in every)) < 1e-6


def test_plan_cuts_exactly_what_is_wanted():
    rng = random.Random(4)
    counts = {n: rng.randrange(40) for n in range(1, 2049)}
    cut = defaultdict(int)
    plan = cutting_plan(counts, 2048)
    for pattern, times in plan:
        assert sum(n * c for n, c in pattern.items()) <= 2048 and times > 0
        for n, c in pattern.items():
            cut[n] += c * times
    assert cut == {n: c for n, c in counts.items() if c}
    lengths = np.array([n for n, c in counts.items() if c and n < 2048])
    _, amount = relaxed_patterns(lengths, np.array([counts[n] for n in lengths]), 2048)
    assert sum(t for _, t in plan) <= (amount.sum() + counts[2048]) * 1.002 + 2


def test_length_histogram(spark):
    rows = [*enumerate(made_up_texts(3, 80)), (900, None), (901, ""), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS length", "2 AS block")
    lengths = [len(plain_ids(text)) for _, text in rows]
    got = {r.length: r for r in length_histogram(docs).collect()}
    assert set(got) == set(lengths)
    for n, r in got.items():
        within = [x for x in lengths if x <= n]
        assert (r.documents, r.documents_within, r.tokens_within) == (lengths.count(n), len(within), sum(within))
        assert r.documents_over == len(lengths) - len(within) and r.tokens_kept == sum(min(x, n) for x in lengths)
        assert r.share_within == len(within) / len(lengths)
    assert length_histogram(docs.limit(0)).collect() == []
