"""The text classifiers on texts that they didn't learn from. All texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from rillet.llm import quality_net, toxicity_net

PLAIN = [a + b + c for a in ("ba", "do", "ke", "li", "mu") for b in ("ra", "te", "vi", "no") for c in ("n", "l", "s")]
RUDE = ["zogrot", "vexnik", "grulth"]


def plain(rng, words):
    return [rng.choice(PLAIN) for _ in range(words)]


def quality_text(rng, good):
    """Plain words, or the same words with their letters replaced by signs."""
    text = " ".join(plain(rng, rng.randrange(5, 90)))
    return text if good else "".join(c if rng.random() < 0.5 else rng.choice("#$%|~^<>_=") for c in text)


def toxic_text(rng, toxic):
    """Plain words, some with a rude one among them."""
    words = plain(rng, rng.randrange(5, 90))
    if toxic:
        words.insert(rng.randrange(len(words)), rng.choice(RUDE))
    return " ".join(words)


NETWORKS = {
    "quality": (quality_text, quality_net.quality_network, quality_net.score_quality, quality_net.THRESHOLD),
    "toxic": (toxic_text, toxicity_net.toxicity_network, toxicity_net.score_toxicity, toxicity_net.THRESHOLD),
}


@pytest.fixture(scope="module", params=NETWORKS)
def trained(spark, request):
    """A network fitted to the even rows, its scoring function, and the odd rows."""
    write, fit, score, threshold = NETWORKS[request.param]
    rng = random.Random(5)
    rows = [(k, write(rng, k % 3 == 0), int(k % 3 == 0)) for k in range(900)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(901, None), (None, "x")], "doc_id long, text string")
    labels = [(k, label) for k, _, label in rows] + [(901, 1), (None, 1), (902, 0), (5, None)]
    network = fit(docs, spark.createDataFrame(labels, f"doc_id long, {request.param} int"), F.col("doc_id") % 2 == 0)
    return request.param, network, score, threshold, [r for r in rows if r[0] % 2]


def test_held_out_texts_are_told_apart(spark, trained):
    _, network, score, threshold, rows = trained
    found = score(spark.createDataFrame(rows, "doc_id long, text string, truth int"), network).collect()
    assert len(found) == len(rows)
    assert sum((r.score >= threshold) == bool(r.truth) for r in found) >= 0.95 * len(rows)


def test_odd_rows_have_a_score(spark, trained):
    _, network, score, _, _ = trained
    rows = [(1, None, 7.0), (1, "", 7.0), (None, "é 中 ß", None), (2, "bran", 7.0), (2, "bran", 7.0), (3, "ban " * 200_000, 7.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double").selectExpr("*", "'kept' AS label")
    found = score(docs, network).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.label == "kept" for r in found)
    null, empty, _, first, second, _ = (r.score for r in found)
    assert null == pytest.approx(empty) and first == pytest.approx(second)
    assert score(docs.limit(0), network).collect() == []


def test_the_end_of_a_long_text_counts(spark, trained):
    name, network, score, threshold, _ = trained
    if name == "quality":
        pytest.skip("quality is a matter of the whole text")
    text = " ".join(plain(random.Random(8), 20_000))
    found = score(spark.createDataFrame([(1, text), (2, f"{text} zogrot")], "doc_id long, text string"), network).collect()
    scores = {r.doc_id: r.score for r in found}
    assert scores[1] < threshold <= scores[2]


@pytest.mark.parametrize("name", NETWORKS)
def test_without_labels_every_text_scores_one_half(spark, name):
    _, fit, score, _ = NETWORKS[name]
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    network = fit(docs, spark.createDataFrame([], f"doc_id long, {name} int"))
    assert [r.score for r in score(docs, network).collect()] == [0.5, 0.5]


def test_samples_hold_whole_texts(spark, monkeypatch):
    """Fewer texts are taken where they don't fit, and none is cut."""
    from rillet.llm import training

    texts = {k: f"start{k} " + "filler " * (9000 if k % 5 == 0 else 300) + f"end{k}" for k in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in texts], "doc_id long, quality int")
    whole = training.labelled_sample(docs, labels, "quality", F.lit(True), 100)
    assert sorted(whole.texts.to_pylist()) == sorted(texts.values())
    monkeypatch.setattr(training, "SAMPLE_BYTES", 150_000)
    fewer = training.labelled_sample(docs, labels, "quality", F.lit(True), 100).texts.to_pylist()
    assert set(fewer) < set(texts.values()) and sum(map(len, fewer)) <= 300_000 and len(fewer) > 8
