"""What each stage keeps, and that the stages run one after the other. All texts are made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
BENCHMARK = " ".join(f"question{k}" for k in range(30))
SECRET = "AKIA" + "Q7" * 10


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join(rng.choice("barn tell vista norm pine lake mural sand dome kettle".split()) + rng.choice("aeiou") for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame([(k, text, "en", "web", len(text or "")) for k, text in rows], DOCUMENTS)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """A folder of small tables: prose, and junk that is labelled as such."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    junk = ["".join(random.Random(k).choices("#$%|~^<>_= ", k=400)) for k in range(100)]
    rows = [*enumerate(prose(k) for k in range(100)), *enumerate(junk, 100)]
    rows += [(200, prose(3) + " more"), (201, prose(500) + " " + BENCHMARK + " " + prose(501)), (202, f"{prose(502)} {SECRET} {prose(503)}")]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k < 100), 0) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, BENCHMARK), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_junk_copies_and_leaks_go(spark, base):
    pieces = pipeline.run(spark, base).collect()
    assert {r.doc_id for r in pieces} == {*range(100), 202}


def test_one_document_of_each_group_stays(spark, base):
    rows = [(4, prose(1)), (2, prose(1) + " end"), (9, prose(2)), (9, prose(2)), (5, None), (6, ""), (None, prose(3)), (None, prose(3))]
    kept = pipeline.keep_one_of_each(spark, documents(spark, rows), base)
    assert kept.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
    assert sorted((r.doc_id or -1, r.text or "") for r in kept.collect()) == [(-1, prose(3)), (2, prose(1) + " end"), (5, ""), (9, prose(2))]


def test_only_leaked_documents_go(spark, base):
    rows = [(1, BENCHMARK), (1, prose(1)), (None, BENCHMARK), (None, None), (2, BENCHMARK[:100])]
    kept = pipeline.drop_benchmark_leaks(spark, documents(spark, rows), base).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in kept) == [(-1, ""), (1, prose(1)), (2, BENCHMARK[:100])]


def test_secrets_are_replaced(spark, base):
    rows = [(1, f"id {SECRET} end"), (2, "plain"), (3, None)]
    found = {r.doc_id: r for r in pipeline.redact(spark, documents(spark, rows), base).collect()}
    assert {k: r.text for k, r in found.items()} == {1: "id [secret] end", 2: "plain", 3: None}
    assert found[1].n_chars == len("id [secret] end")


def test_stages_take_an_empty_table(spark, base):
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents(spark, []), base).collect() == []
