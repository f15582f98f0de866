"""Toxicity by a bidirectional gated recurrent network over words, trained and applied in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import words
from rillet.llm.store import table, with_column
from rillet.llm.training import Adam, Sample, epochs_for, fold, labelled_sample, sigmoid

#: Words of a window and how far the next one moves on.
WINDOW = 32
STRIDE = 24
WORD_BITS = 18
CHARACTER_BITS = 14
WIDTH = 8
STATE = 8
#: Labelled documents that the network learns from, at most.
SAMPLE_ROWS = 5000
EPOCHS = 8
STEPS = 300
FOLDS = 3
HELD_OUT = 1
THRESHOLD = 0.7
#: Words and word parts of fewer texts are not learned.
LEAST_TEXTS = 4
#: Windows that run through the network together.
WINDOWS_AT_ONCE = 2048


def word_inputs(part: words.Text) -> tuple[np.ndarray, np.ndarray]:
    """Per word the numbers of the word, of its first three bytes and of its last three; and
    where each text's words begin."""
    found = words.split_words(part)
    held = np.concatenate([words.lower_bytes(part.data).astype(np.uint64), np.zeros(3, np.uint64)])
    size = found.end - found.start
    ids = [found.hashes >> np.uint64(64 - WORD_BITS)]
    for from_end in (False, True):
        key = np.full(len(size), from_end, np.uint64)
        for k in range(3):
            code = held[found.end - 1 - k if from_end else found.start + k]
            key = key * np.uint64(257) + np.where(k < size, code + np.uint64(1), np.uint64(0))
        ids.append(words.mix(key) >> np.uint64(64 - CHARACTER_BITS))
    return np.stack(ids, axis=1).astype(np.int32), found.first


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and length of overlapping windows over every text, and where each text's
    windows begin. A text without words has one empty window."""
    sizes = np.diff(first)
    counts = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
    begin = np.concatenate([[0], np.cumsum(counts)])
    start = first[:-1].repeat(counts) + (np.arange(begin[-1]) - begin[:-1].repeat(counts)) * STRIDE
    return start, np.minimum(WINDOW, first[1:].repeat(counts) - start), begin


class RecurrentNetwork:
    """Word and character embeddings, one gated recurrent layer in each direction, attention
    over the words of a window. A document scores as its most toxic window."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape, dtype=np.float32) * np.float32(scale))
        self.values = {
            "word": draw(1 << WORD_BITS, WIDTH, scale=0.02),
            "head": draw(1 << CHARACTER_BITS, WIDTH, scale=0.02),
            "tail": draw(1 << CHARACTER_BITS, WIDTH, scale=0.02),
            "attention": draw(2 * STATE, scale=0.3),
            "out": draw(2 * STATE, scale=0.3),
            "out_bias": np.full(1, -1, np.float32),
        }
        for side in ("ahead", "back"):
            self.values |= {
                f"{side}_in": draw(WIDTH, 3 * STATE, scale=WIDTH**-0.5),
                f"{side}_state": draw(STATE, 3 * STATE, scale=STATE**-0.5),
                f"{side}_bias": np.zeros(3 * STATE, np.float32),
            }

    def learn_only(self, texts: pa.Array, least: int = LEAST_TEXTS) -> None:
        """Keep the embeddings of what occurs in ``least`` texts or more; the rest stay zero, so
        that words of a single text aren't learned by heart."""
        names = ("word", "head", "tail")
        seen = [np.zeros(len(self.values[n]), np.int32) for n in names]
        for part in words.text_slices(texts):
            ids, first = word_inputs(part)
            row = np.repeat(np.arange(len(first) - 1), np.diff(first))
            for k, count in enumerate(seen):
                np.add.at(count, np.unique(row * len(count) + ids[:, k]) % len(count), 1)
        self.known = [count >= least for count in seen]
        for name, known in zip(names, self.known, strict=True):
            self.values[name][~known] = 0

    def embedded(self, ids: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs by place and window, with zeros after a window's end."""
        places = np.arange(WINDOW)[:, None]
        inside = places < size
        at = np.where(inside, start + places, 0)
        held = ids[at] if len(ids) else np.zeros((*at.shape, 3), np.int32)
        v = self.values
        x = v["word"][held[..., 0]] + v["head"][held[..., 1]] + v["tail"][held[..., 2]]
        x *= inside[..., None]
        return x, inside, held

    def layer(self, side: str, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States of one direction, by place and window; ``keep`` also holds what training needs."""
        v, steps = self.values, []
        given = x @ v[f"{side}_in"] + v[f"{side}_bias"]
        states = np.empty((*x.shape[:2], STATE), np.float32)
        state = np.zeros((x.shape[1], STATE), np.float32)
        for t in range(WINDOW) if side == "ahead" else reversed(range(WINDOW)):
            fed = state @ v[f"{side}_state"]
            gates = sigmoid(given[t, :, : 2 * STATE] + fed[:, : 2 * STATE])
            update, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(given[t, :, 2 * STATE :] + reset * fed[:, 2 * STATE :])
            if keep:
                steps.append((t, state, update, reset, new, fed[:, 2 * STATE :]))
            state = new + update * (state - new)
            states[t] = state
        return states, steps

    def pooled(self, states: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention over places, what it gathers, and each window's evidence of toxicity."""
        weight = np.where(inside, states @ self.values["attention"], np.float32(-30))
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        gathered = np.einsum("tb,tbs->bs", weight, states)
        return weight, gathered, gathered @ self.values["out"] + self.values["out_bias"]

    def evidence(self, ids: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        out = np.empty(len(start), np.float32)
        for k in range(0, len(start), WINDOWS_AT_ONCE):
            own = slice(k, k + WINDOWS_AT_ONCE)
            x, inside, _ = self.embedded(ids, start[own], size[own])
            states = np.concatenate([self.layer(side, x)[0] for side in ("ahead", "back")], axis=2)
            out[own] = self.pooled(states, inside)[2]
        return out

    def scores(self, part: words.Text) -> np.ndarray:
        ids, first = word_inputs(part)
        start, size, begin = windows(first)
        return sigmoid(np.maximum.reduceat(self.evidence(ids, start, size).astype(np.float64), begin[:-1]))

    def slopes(self, part: words.Text, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray | tuple[np.ndarray, np.ndarray]]:
        """The slope of the loss; it runs through each document's most toxic window."""
        v = self.values
        ids, first = word_inputs(part)
        start, size, begin = windows(first)
        evidence = self.evidence(ids, start, size)
        top = np.array([a + evidence[a:b].argmax() for a, b in zip(begin[:-1], begin[1:], strict=True)])
        x, inside, held = self.embedded(ids, start[top], size[top])
        (ahead, ahead_steps), (back, back_steps) = self.layer("ahead", x, True), self.layer("back", x, True)
        states = np.concatenate([ahead, back], axis=2)
        weight, gathered, found = self.pooled(states, inside)
        error = ((sigmoid(found) - labels) * weights / len(labels)).astype(np.float32)
        d_gathered = error[:, None] * v["out"]
        d_weight = np.einsum("bs,tbs->tb", d_gathered, states)
        d_weight = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_states = weight[..., None] * d_gathered + d_weight[..., None] * v["attention"]
        slopes = {"attention": np.einsum("tb,tbs->s", d_weight, states), "out": gathered.T @ error, "out_bias": error.sum(keepdims=True)}
        d_x = np.zeros_like(x)
        for side, steps, d_side in (("ahead", ahead_steps, d_states[..., :STATE]), ("back", back_steps, d_states[..., STATE:])):
            d_in, d_own, d_bias = (np.zeros_like(v[f"{side}_{k}"]) for k in ("in", "state", "bias"))
            d_state = np.zeros_like(steps[0][1])
            for t, before, update, reset, new, fed in reversed(steps):
                d_state = d_state + d_side[t]
                d_new = d_state * (1 - update) * (1 - new * new)
                d_update = d_state * (before - new) * update * (1 - update)
                d_reset = d_new * fed * reset * (1 - reset)
                given = np.concatenate([d_update, d_reset, d_new], axis=1)
                own = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                d_own += before.T @ own
                d_in += x[t].T @ given
                d_bias += given.sum(axis=0)
                d_x[t] += given @ v[f"{side}_in"].T
                d_state = d_state * update + own @ v[f"{side}_state"].T
            slopes |= {f"{side}_in": d_in, f"{side}_state": d_own, f"{side}_bias": d_bias}
        for k, name in enumerate(("word", "head", "tail")):
            rows = held[inside][:, k]
            slopes[name] = rows[self.known[k][rows]], d_x[inside][self.known[k][rows]]
        return slopes


def train(sample: Sample, epochs: int = EPOCHS, batch: int = 64, seed: int = 3) -> RecurrentNetwork:
    """Fit the network. Without any labels every text scores one half."""
    network = RecurrentNetwork(seed)
    if not len(sample.labels):
        network.values["out"][:] = network.values["out_bias"][:] = 0
        return network
    network.learn_only(sample.texts)
    epochs = epochs_for(len(sample.labels), batch, epochs, STEPS)
    steps, rng = Adam(network.values, 0.01), np.random.default_rng(seed)
    for epoch in range(epochs):
        steps.rate = 0.01 * (1 - epoch / epochs)
        order = rng.permutation(len(sample.labels))
        for k in range(0, len(order), batch):
            own = order[k : k + batch]
            part = next(words.text_slices(sample.texts.take(pa.array(own)), 1 << 40))
            steps.step(network.slopes(part, sample.labels[own], sample.weights[own]))
    return network


def score_toxicity(docs: DataFrame, network: RecurrentNetwork) -> DataFrame:
    """``docs`` with the column ``score``: how likely a text is toxic, from 0 to 1.

    Every window of a text is read. Null texts are empty, and an empty text has a score too. Other columns stay,
    but for one named score, which is replaced. Rows are scored by themselves, so repeated rows score alike."""
    shared = docs.sparkSession.sparkContext.broadcast(network.values)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = RecurrentNetwork.__new__(RecurrentNetwork)
        own.values = shared.value
        for batch in batches:
            found = [own.scores(part) for part in words.text_slices(batch["text"])]
            scores = pa.array(np.concatenate([np.empty(0), *found]), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(score, with_column(docs, "score double"))


def toxicity_network(docs: DataFrame, labels: DataFrame, use: Column | None = None, rows: int = SAMPLE_ROWS) -> RecurrentNetwork:
    """A network trained on at most ``rows`` documents with a toxicity label, for which ``use`` holds."""
    return train(labelled_sample(docs, labels, "toxic", F.lit(True) if use is None else use, rows))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score of every document by a network that never saw the labels of the held-out fold."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    network = toxicity_network(docs, table(spark, base, "labels"), fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    scored = score_toxicity(docs, network)
    held_out = (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
