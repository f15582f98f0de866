"""Labelled samples and the optimizer that the text classifiers share."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.store import stored

#: Bytes of text that a sample may hold for each label. Whole texts are taken as long as they fit.
SAMPLE_BYTES = 1 << 25
#: Documents whose text is longer than this aren't learned from; scoring reads them whole.
LONGEST_BYTES = 1 << 18


@dataclass
class Sample:
    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, use: Column, rows: int) -> Sample:
    """At most ``rows`` labelled texts, half of them of either label where there are enough.

    Weights restore the shares that the labels have among all rows that may be used. Texts are learned from
    whole; fewer are taken if they don't fit into ``SAMPLE_BYTES``. Labels other than 0 and 1, documents without
    a text and texts of over ``LONGEST_BYTES`` are left out."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1) & use)
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2) for k in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    texts = stored(texts.select("doc_id", "label", "text", F.octet_length("text").alias("bytes")).where(F.col("bytes") <= LONGEST_BYTES), "sample")
    so_far = F.sum("bytes").over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
    fitting = texts.drop("text").withColumn("so_far", so_far).where(F.col("so_far") <= SAMPLE_BYTES)
    found = texts.join(F.broadcast(fitting.select("doc_id").distinct()), "doc_id", "left_semi").select("doc_id", "label", "text").toArrow()
    found = found.sort_by([("doc_id", "ascending")])
    y = found["label"].to_numpy().astype(np.float32)
    share = [counts.get(k, 0) / max(1, sum(counts.values())) for k in (0, 1)]
    taken = [max(1, int((y == k).sum())) for k in (0, 1)]
    weights = np.where(y == 1, share[1] / taken[1], share[0] / taken[0]).astype(np.float32) * len(y)
    return Sample(found["text"].combine_chunks() if len(y) else pa.array([], pa.string()), y, weights)


class Adam:
    """Adaptive moments for a dictionary of arrays, changed in place."""

    def __init__(self, values: dict[str, np.ndarray], rate: float):
        self.values, self.rate, self.steps = values, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in values.items()}
        self.square = {k: np.zeros_like(v) for k, v in values.items()}

    def step(self, slopes: dict[str, np.ndarray | tuple[np.ndarray, np.ndarray]]) -> None:
        """Follow the slopes. A pair of row numbers and slopes changes those rows alone."""
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for k, slope in slopes.items():
            rows = slice(None)
            if isinstance(slope, tuple):
                rows, at = np.unique(slope[0], return_inverse=True)
                total = np.zeros((len(rows), slope[1].shape[1]), np.float32)
                np.add.at(total, at, slope[1])
                slope = total
            self.mean[k][rows] += 0.1 * (slope - self.mean[k][rows])
            self.square[k][rows] += 0.01 * (slope * slope - self.square[k][rows])
            self.values[k][rows] -= (rate * self.mean[k][rows] / (np.sqrt(self.square[k][rows]) + 1e-7)).astype(np.float32)


def epochs_for(rows: int, batch: int, epochs: int, steps: int) -> int:
    """``epochs``, or as many as a small sample needs for ``steps`` steps."""
    return max(epochs, -(-steps * batch // max(1, rows)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
