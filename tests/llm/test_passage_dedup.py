"""Shared passages, held against passages that the test places itself."""

import random

from rillet.llm.passage_dedup import repeated_passages, tuned_bands


def text_of(rng, n):
    return [f"{rng.choice('abcdefgh')}{rng.randrange(5000)}" for _ in range(n)]


def test_finds_passages_wherever_they_stand(spark):
    """Made-up documents: some share a passage of 51 words at odd places, some a line with an
    edited word, and the others share nothing."""
    rng = random.Random(5)
    passage, line = text_of(rng, 51), text_of(rng, 60)
    rows, shared = [], set()
    for k in range(120):
        text = text_of(rng, rng.choice([20, 80, 400]))
        if k % 4 == 0:
            at = rng.randrange(len(text))
            text[at:at] = passage
            shared.add(k)
        if k % 10 == 3:
            edited = list(line)
            edited[rng.choice([0, 59])] = f"edit{k}"
            text = [*text, "\n", *edited, "\n", *text_of(rng, 9)]
            shared.add(k)
        rows.append((k, " ".join(text)))
    rows += [(500, None), (501, ""), (502, "\n\n"), (None, " ".join(passage)), (rows[1][0], rows[1][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS owner", "0 AS begin", "0 AS digest")
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == shared | {None}
    assert not [r for r in found if r.finish - r.begin < 51]
    kept = {r.doc_id for r in found if not r.removed}
    assert 0 in kept and None not in kept
    by_doc = {r.doc_id: r for r in found if r.removed}
    words = rows[4][1].split()
    assert set(words[by_doc[4].begin : by_doc[4].finish]) <= set(passage)


def test_copies_are_one_span(spark):
    text = "\n".join(" ".join(text_of(random.Random(9), 30)) for _ in range(1)) + "\n" + " ".join(text_of(random.Random(10), 90))
    found = repeated_passages(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.begin, r.finish, r.removed) for r in found) == [(1, 0, 120, False), (2, 0, 120, True)]


def test_joined_passages_keep_the_ids_of_all(spark):
    """Two neighbouring paragraphs of one document, each of which another document repeats."""
    one, two = (" ".join(text_of(random.Random(seed), 30)) for seed in (11, 12))
    docs = spark.createDataFrame([(1, f"{one}\n{two}"), (2, one), (3, two)], "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert (found[1].begin, found[1].finish, found[1].removed) == (0, 60, False)
    assert found[2].removed and found[3].removed and not set(found[2].passage_ids) & set(found[3].passage_ids)
    assert set(found[1].passage_ids) >= {*found[2].passage_ids, *found[3].passage_ids}
    assert all(r.passage_id == min(r.passage_ids) for r in found.values())


def test_passages_reach_their_ends(spark):
    """Made-up passages of 50 to 90 words in the middle of longer lines come back whole, whatever
    the order and the number of partitions of the rows. The words around them keep the lines
    themselves from being near copies."""
    rng = random.Random(21)
    rows, expected = [], []
    for k in range(40):
        passage = text_of(rng, rng.randrange(50, 90))
        for copy in range(2 + k % 3):
            before, behind = text_of(rng, rng.choice([0, 30, 200])), text_of(rng, rng.choice([0, 30, 90]))
            doc_id = 10 * k + copy
            rows.append((doc_id, " ".join([*before, *passage, *behind])))
            expected.append((doc_id, len(before), len(before) + len(passage), copy > 0))
    for parts in (1, 5):
        rng.shuffle(rows)
        found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)).collect()
        assert sorted((r.doc_id, r.begin, r.finish, r.removed) for r in found) == sorted(expected)


def test_edited_word_does_not_part_a_passage(spark):
    """A made-up passage of 140 words inside longer lines, with its middle word edited."""
    rng = random.Random(22)
    passage = text_of(rng, 140)
    edited = [*passage[:70], "edited", *passage[71:]]
    rows = [(1, " ".join([*text_of(rng, 300), *passage, *text_of(rng, 300)])), (2, " ".join([*text_of(rng, 250), *edited, *text_of(rng, 400)]))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.begin, r.finish, r.removed) for r in found) == [(1, 300, 440, False), (2, 250, 390, True)]


def test_a_line_is_compared_though_an_earlier_document_holds_it_inside_another(spark):
    """Made-up texts: a line of 24 words, its copy without the last word, and an earlier text that
    goes on around the same words."""
    rng = random.Random(1)  # one of its stretches begins where the line does
    line = text_of(rng, 24)
    rows = [(1, " ".join([*text_of(rng, 60), *line, *text_of(rng, 60)])), (2, " ".join(line)), (3, " ".join(line[:-1]))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {1, 2, 3}


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_bands_reach_the_recall():
    assert tuned_bands(0.8, 0.995) == 6
    assert tuned_bands(1.0, 0.995) == 1
