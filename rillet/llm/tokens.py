"""Token ids of whole texts, and exact statistics of encoded lengths."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.store import stored, table

TOKENIZER = "word_bpe_49k.json"
#: Words whose ids are remembered; then the memory starts anew.
REMEMBERED_WORDS = 1_000_000
#: Different lengths that one task sums up.
BLOCK_LENGTHS = 1024


class TokenEncoder:
    """Encodes texts with a tokenizer file.

    A tokenizer that drops white space gives a text the ids of its words in a row, so each word
    is encoded once and remembered; other tokenizers encode each text as a whole."""

    def __init__(self, path: str | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
        self.known: dict[str, bytes] = {"": b""}
        whole = self._ids(" It's  one\nword, \n and 12 ")
        self.by_part = self._ids("Word,") == self._ids("word") + self._ids(",")
        self.by_word = whole == b"".join(map(self._ids, ["It's", "one", "word,", "and", "12"]))

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if not self.by_word:
            return self._ids(text)
        found = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, found))
        except KeyError:
            if len(self.known) > REMEMBERED_WORDS:
                self.known = {"": b""}
            new = {w: self._parts(w) for w in found if w not in self.known}
            parts = list({p for own in new.values() for p in own if p not in self.known})
            for k in range(0, len(parts), 1000):
                self._remember(parts[k : k + 1000])
            for word, own in new.items():
                self.known[word] = b"".join(map(self.known.__getitem__, own))
            return b"".join(map(self.known.__getitem__, found))

    def _parts(self, word: str) -> tuple[str, ...]:
        """A word of letters and the punctuation after it, if they are encoded apart. Case
        doesn't matter then, so many words share their parts."""
        core = word.rstrip(".,;:!?")
        if not self.by_part or not core.isalpha():
            return (word,)
        return (core.lower() if core.isascii() else core, word[len(core) :])

    def _remember(self, new: list[str]) -> None:
        """Encode many words as one text and cut its ids where each word begins."""
        encoded = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        places = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(ids))
        begin = np.cumsum([0, *(len(w) + 1 for w in new)])
        cuts = np.searchsorted(places, begin)
        for word, a, b in zip(new, cuts[:-1], cuts[1:], strict=True):
            self.known[word] = ids[a:b].tobytes()


_encoders: dict[str | None, TokenEncoder] = {}


def encoder(path: str | None) -> TokenEncoder:
    """The encoder of a worker process, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = TokenEncoder(path)
    return _encoders[path]


def token_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per row of ``docs``: length, the number of ids of its whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(own.encode(x.as_py() or "")) // 4 for x in batch["text"]], pa.int64())], ["length"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "length long")


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """What every context limit means for a collection, from one row per encoded length.

    Returns, per length that occurs: length, documents (of that length), documents_within and
    share_within (up to that length), tokens_within (theirs), documents_over, and tokens_kept:
    the total if every text were cut at that length. For a limit between two lengths, the row
    of the smaller one holds its counts, and each longer document adds what lies between.
    The length of quantile q is the first whose share_within reaches q.

    ``docs`` needs the column text, ``tokenizer`` is a tokenizer file or the default one of
    TOKENIZER_DIR. Null texts are empty and have length 0; repeated rows count each; an empty
    table gives an empty result."""
    counts = stored(token_lengths(docs, tokenizer).groupBy("length").agg(F.count("*").alias("documents")), "lengths")
    counts = counts.withColumn("tokens", F.col("length") * F.col("documents")).withColumn("block", F.floor(F.col("length") / BLOCK_LENGTHS))
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum("tokens").alias("block_tokens"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_documents").over(earlier), F.lit(0)).alias("earlier_documents"),
        F.coalesce(F.sum("block_tokens").over(earlier), F.lit(0)).alias("earlier_tokens"),
        F.sum("block_documents").over(Window.partitionBy()).alias("all_documents"),
    )
    so_far = Window.partitionBy("block").orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = counts.join(blocks, "block").select(
        "length",
        "documents",
        (F.col("earlier_documents") + F.sum("documents").over(so_far)).alias("documents_within"),
        (F.col("earlier_tokens") + F.sum("tokens").over(so_far)).alias("tokens_within"),
        "all_documents",
    )
    over = F.col("all_documents") - F.col("documents_within")
    return summed.select(
        "length",
        "documents",
        "documents_within",
        (F.col("documents_within") / F.col("all_documents")).alias("share_within"),
        "tokens_within",
        over.alias("documents_over"),
        (F.col("tokens_within") + over * F.col("length")).alias("tokens_kept"),
    )


def token_length_table(spark: SparkSession, base: str) -> DataFrame:
    """The encoded lengths of all documents."""
    return length_histogram(table(spark, base, "documents"))
