"""Text quality by a convolutional network over bytes, trained and applied in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import words
from rillet.llm.store import table, with_column
from rillet.llm.training import Adam, Sample, epochs_for, fold, labelled_sample, sigmoid

#: A filter spans six bytes and moves by two. Chunks overlap by what a filter spans beyond them.
PAIRS = 3
CHUNK_BYTES = 256
FILTERS = 24
HIDDEN = 12
#: Labelled documents that the network learns from, at most.
SAMPLE_ROWS = 5000
EPOCHS = 10
STEPS = 600
FOLDS = 5
THRESHOLD = 0.3


def chunks(part: words.Text) -> tuple[np.ndarray, np.ndarray]:
    """Byte pairs of every chunk of every text, and where each text's chunks begin. Zeros fill
    the last chunk; an empty text has one chunk of zeros."""
    sizes = np.diff(part.offsets)
    counts = np.maximum(1, -(-sizes // CHUNK_BYTES))
    begin = np.concatenate([[0], np.cumsum(counts)])
    start = part.offsets[:-1].repeat(counts) + (np.arange(begin[-1]) - begin[:-1].repeat(counts)) * CHUNK_BYTES
    at = start[:, None] + np.arange(CHUNK_BYTES + 2 * PAIRS - 2)
    held = np.append(part.data, np.uint8(0))[np.minimum(at, len(part.data))]
    held[at >= part.offsets[1:].repeat(counts)[:, None]] = 0
    return held.view(np.uint16), begin


class ByteNetwork:
    """Filters over bytes, max-pooled per chunk; a hidden layer per chunk; the mean and the
    maximum over a document's chunks give its probability."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.values = {
            "filters": draw(2 * PAIRS, 256, FILTERS, scale=0.3),
            "bias": np.zeros(FILTERS, np.float32),
            "mixed": draw(FILTERS, HIDDEN, scale=FILTERS**-0.5),
            "mixed_bias": np.zeros(HIDDEN, np.float32),
            "out": draw(2 * HIDDEN, scale=0.1),
            "out_bias": np.zeros(1, np.float32),
        }

    def tables(self) -> np.ndarray:
        """What each byte pair adds to each filter, for the three places of a pair."""
        filters = self.values["filters"]
        pairs = filters[1::2, :, None, :] + filters[0::2, None, :, :]  # little-endian: the second byte is the high one
        return pairs.reshape(PAIRS, 65536, FILTERS)

    def pooled(self, tables: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter in each chunk, and its place."""
        size = pairs.shape[1] - PAIRS + 1
        answers = tables[0][pairs[:, :size]]
        for k in range(1, PAIRS):
            answers += tables[k][pairs[:, k : k + size]]
        return answers.max(axis=1), answers

    def heads(self, pooled: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, ...]:
        v = self.values
        shown = np.maximum(pooled + v["bias"], 0)
        hidden = np.maximum(shown @ v["mixed"] + v["mixed_bias"], 0)
        counts = np.diff(begin)[:, None]
        joined = np.concatenate([np.add.reduceat(hidden, begin[:-1]) / counts, np.maximum.reduceat(hidden, begin[:-1])], axis=1)
        return shown, hidden, joined, sigmoid(joined @ v["out"] + v["out_bias"])

    def scores(self, tables: np.ndarray, part: words.Text) -> np.ndarray:
        pairs, begin = chunks(part)
        pooled = np.concatenate([self.pooled(tables, pairs[k : k + 256])[0] for k in range(0, len(pairs), 256)])
        return self.heads(pooled, begin)[-1]

    def slopes(self, part: words.Text, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        v = self.values
        pairs, begin = chunks(part)
        pooled, answers = self.pooled(self.tables(), pairs)
        place = answers.argmax(axis=1)
        shown, hidden, joined, scores = self.heads(pooled, begin)
        error = ((scores - labels) * weights / len(labels)).astype(np.float32)
        back = error[:, None] * v["out"]
        counts = np.diff(begin)
        top = hidden == joined[:, HIDDEN:].repeat(counts, axis=0)
        d_hidden = (back[:, :HIDDEN] / counts[:, None]).repeat(counts, axis=0) + back[:, HIDDEN:].repeat(counts, axis=0) * top
        d_hidden *= hidden > 0
        d_shown = (d_hidden @ v["mixed"].T) * (shown > 0)
        filters = np.empty_like(v["filters"])
        held = pairs.view(np.uint8)
        for k in range(2 * PAIRS):
            codes = np.take_along_axis(held, 2 * place + k, axis=1).astype(np.int64) * FILTERS + np.arange(FILTERS)
            filters[k] = np.bincount(codes.ravel(), d_shown.ravel(), 256 * FILTERS).reshape(256, FILTERS)
        return {
            "filters": filters,
            "bias": d_shown.sum(axis=0),
            "mixed": shown.T @ d_hidden,
            "mixed_bias": d_hidden.sum(axis=0),
            "out": joined.T @ error,
            "out_bias": error.sum(keepdims=True),
        }


def train(sample: Sample, epochs: int = EPOCHS, batch: int = 64, seed: int = 7) -> ByteNetwork:
    """Fit the network. Without any labels every text scores one half."""
    network = ByteNetwork(seed)
    if not len(sample.labels):
        network.values["out"][:] = 0
        return network
    epochs = epochs_for(len(sample.labels), batch, epochs, STEPS)
    steps, rng = Adam(network.values, 0.004), np.random.default_rng(seed)
    for epoch in range(epochs):
        steps.rate = 0.004 * (1 - epoch / epochs)
        order = rng.permutation(len(sample.labels))
        for k in range(0, len(order), batch):
            own = order[k : k + batch]
            part = next(words.text_slices(sample.texts.take(pa.array(own)), 1 << 40))
            steps.step(network.slopes(part, sample.labels[own], sample.weights[own]))
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with the column ``score``: how likely a text is good, from 0 to 1.

    Every byte of a text is read. Null texts are empty, and an empty text has a score too. Other columns stay, but
    for one named score, which is replaced. Rows are scored by themselves, so repeated rows score alike."""
    shared = docs.sparkSession.sparkContext.broadcast(network.values)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ByteNetwork()
        own.values = shared.value
        tables = own.tables()
        for batch in batches:
            found = [own.scores(tables, part) for part in words.text_slices(batch["text"])]
            scores = pa.array(np.concatenate([np.empty(0), *found]), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(score, with_column(docs, "score double"))


def quality_network(docs: DataFrame, labels: DataFrame, use: Column | None = None, rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """A network trained on at most ``rows`` documents with a quality label, for which ``use`` holds."""
    return train(labelled_sample(docs, labels, "quality", F.lit(True) if use is None else use, rows))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score of every document by a network that never saw the labels of the held-out fold."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    network = quality_network(docs, table(spark, base, "labels"), fold(F.col("doc_id"), FOLDS) != 0)
    scored = score_quality(docs, network)
    held_out = (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
