"""How far the vocabulary of each source lies from other sources and from its language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.store import stored, table

#: Documents of a language that a term must occur in to be kept.
LEAST_DOCUMENTS = 30
#: Terms of each source that are reported.
REPORTED_TERMS = 50
SCALE = 1_000_000_000
SMOOTHING = 5
#: Terms that a task counts before it hands them on.
HELD_TERMS = 1 << 19
PIECE_BYTES = 1 << 20
#: Terms whose shares one task compares between sources at once.
BLOCK_TERMS = 1 << 12
#: Sources that are compared with as many others at once.
BLOCK_SOURCES = 256

#: ASCII letters in lower case, and spaces for every other ASCII character; the rest stays.
_FOLD = bytes(ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)) + bytes(range(128, 256))


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, digest: Column | None = None) -> DataFrame:
    """Compare the term shares of every source with those of the other sources and of the language.

    ``docs`` has text, lang and source; other columns are ignored. A term is a run of ASCII letters and
    non-ASCII characters, ASCII letters in lower case. A language keeps the terms of at least
    ``least_documents`` of its documents. The share of a kept term is
    1 + floor(10^9 * (count + 5) / (all counts + 5 * kept terms)), worked out exactly.

    Returns lang, source, part, item, value (long) and rank (int):

    * part ``pair``: item is another source of the language, value the sum of the differences of their shares;
    * part ``term``: item is a term that the source uses more than the language does, value the
      difference; the ``REPORTED_TERMS`` largest.

    Ranks count from 1 in each source and part, by falling value, then item in UTF-8 order.

    Only 64-bit digests of terms are shuffled and counted. The smallest and the largest spelling of
    each kept digest tell whether two terms share it; those are then counted by their spelling.
    Spellings are joined back to the reported terms alone. ``digest`` replaces the hash of the column term.

    Null text, lang and source read as empty. A source without terms is compared like any other; in a language
    without kept terms every value is 0. Repeated rows count each time. An empty table gives an empty result."""
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Digests are made again at each reading, which takes less than keeping them on disk.
    found = stored(_counted(rows), "terms", "zstd").withColumn("digest", F.xxhash64("term") if digest is None else digest)
    groups = stored(rows.select("lang", "source").distinct(), "sources")
    counts = stored(_kept_counts(found, least_documents), "counts")
    languages = counts.groupBy("lang", "digest", "spelling").agg(F.sum("count").alias("count"))
    kept = languages.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = groups.join(kept.select("lang", "terms"), "lang", "left").join(totals, ["lang", "source"], "left").fillna(0, ["terms", "total"])
    groups = stored(groups.withColumn("absent", _share(F.lit(0))), "totals")
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("count")))
    terms = _leading_terms(shares.select("lang", "source", "digest", "spelling", "p"), languages.join(kept, "lang"), found)
    return _distances(shares, groups).unionByName(terms)


def _share(count: Column) -> Column:
    exact = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = (F.col("total") + SMOOTHING * F.col("terms")).cast("decimal(20,0)")
    # What is left after taking off the remainder divides without rounding.
    return F.when(whole > 0, 1 + ((exact - exact % whole) / whole).cast("long")).otherwise(0)


def _counted(rows: DataFrame) -> DataFrame:
    """Occurrences of each term and documents with it, by lang and source, added up in each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple, Counter] = defaultdict(Counter)
        documents: dict[tuple, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
                own: set[bytes] = set()
                for words in _pieces(memoryview(text.as_buffer())):
                    uses[lang, source].update(words)
                    own.update(words)
                documents[lang, source].update(own)
            if sum(map(len, uses.values())) > HELD_TERMS:
                yield from _handed_on(uses, documents)
        yield from _handed_on(uses, documents)

    return rows.mapInArrow(count, "lang string, source string, term string, count long, documents long")


def _pieces(text: memoryview) -> Iterator[list[bytes]]:
    """The terms of a text, piece by piece; a term at the end of a piece waits for the next one."""
    rest = b""
    for start in range(0, len(text), PIECE_BYTES):
        folded = rest + bytes(text[start : start + PIECE_BYTES]).translate(_FOLD)
        cut = folded.rfind(b" ") + 1
        rest = folded[cut:]
        yield folded[:cut].split()
    yield rest.split()


def _handed_on(uses: dict[tuple, Counter], documents: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
    for group, counts in uses.items():
        own = documents[group]
        terms = pa.array(list(counts), pa.binary()).cast(pa.string())
        columns = [pa.array([name] * len(terms), pa.string()) for name in group]
        columns += [terms, pa.array(counts.values(), pa.int64()), pa.array([own[t] for t in counts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])
    uses.clear()
    documents.clear()


def _kept_counts(found: DataFrame, least_documents: int) -> DataFrame:
    """lang, source, digest, spelling and count of the kept terms; spelling is null but for terms whose
    digest is another term's too."""
    counts = stored(found.groupBy("lang", "source", "digest").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")), "digests")
    frequent = _frequent(counts, ["lang", "digest"], least_documents)
    spellings = found.join(frequent.select("digest").distinct(), "digest", "left_semi").groupBy("digest")
    shared = spellings.agg(F.min("term").alias("first"), F.max("term").alias("last")).where("first <> last").select("digest")
    shared = stored(shared, "shared_digests")
    alone = counts.join(frequent, ["lang", "digest"], "left_semi").join(shared, "digest", "left_anti")
    alone = alone.select("lang", "source", "digest", F.lit(None).cast("string").alias("spelling"), "count")
    split = found.join(shared, "digest", "left_semi").groupBy("lang", "source", "digest", F.col("term").alias("spelling"))
    split = split.agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    keys = ["lang", "digest", "spelling"]
    split = split.join(_frequent(split, keys, least_documents), keys, "left_semi")
    return alone.unionByName(split.select(*alone.columns))


def _frequent(counts: DataFrame, keys: list[str], least_documents: int) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents).select(*keys)


def _leading_terms(shares: DataFrame, languages: DataFrame, found: DataFrame) -> DataFrame:
    """The terms that a source uses more than its language, the spelling joined back to those that may be reported."""
    usual = languages.select("lang", "digest", "spelling", _share(F.col("count")).alias("q"))
    same = (F.col("s.lang") == F.col("u.lang")) & (F.col("s.digest") == F.col("u.digest")) & F.col("s.spelling").eqNullSafe(F.col("u.spelling"))
    above = shares.alias("s").join(usual.alias("u"), same).where("p > q").select("s.*", (F.col("p") - F.col("q")).alias("value"))
    top = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    leading = stored(above.withColumn("place", F.rank().over(top)).where(F.col("place") <= REPORTED_TERMS), "leading")
    needed = leading.where("spelling IS NULL").select("digest").distinct()
    terms = found.join(needed, "digest", "left_semi").groupBy("digest").agg(F.min("term").alias("term"))
    named = leading.join(terms, "digest", "left").withColumn("item", F.coalesce("spelling", "term"))
    ranked = _ranked(named.select("lang", "source", F.lit("term").alias("part"), "item", "value"))
    return ranked.where(F.col("rank") <= REPORTED_TERMS)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed difference of shares between every two sources of a language.

    Terms are dealt into blocks, and sources too where a language has many. Each task adds up the differences
    over a block of terms; a term that neither source uses differs by what absent terms differ."""
    number = Window.partitionBy("lang").orderBy("source")
    numbered = groups.withColumn("number", F.row_number().over(number) - 1).withColumn("side", F.floor(F.col("number") / BLOCK_SOURCES).cast("int"))
    last = numbered.groupBy("lang").agg(F.max("side").alias("last_side"))
    numbered = stored(numbered.join(last, "lang").withColumn("blocks", F.ceil(F.col("terms") / BLOCK_TERMS).cast("int")), "numbered")
    used = shares.select("lang", "source", "digest", "spelling", "p").join(numbered, ["lang", "source"])
    used = used.withColumn("block", F.pmod(F.xxhash64("digest"), "blocks").cast("int"))
    # Every source is in every block, also if it uses none of the terms there.
    there = numbered.where("blocks > 0").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    there = there.withColumns({"digest": F.lit(None).cast("long"), "spelling": F.lit(None).cast("string"), "p": F.col("absent")})
    columns = ["lang", "number", "absent", "side", "last_side", "digest", "spelling", "p", "block"]
    dealt = used.select(*columns).unionByName(there.select(*columns))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last_side"))))
    dealt = dealt.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("last_side", "other")

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        return _compared(key[0].as_py(), key[2].as_py(), key[3].as_py(), rows)

    used = dealt.groupBy("lang", "block", "low", "high").applyInArrow(compare, "lang string, a int, b int, value long")
    used = used.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    names = ["lang", "source", "number", "absent", "terms"]
    left = numbered.select(*names)
    right = numbered.select("lang", *[F.col(c).alias(f"other_{c}") for c in ("source", "number", "absent")])
    pairs = left.join(right, "lang").where("number <> other_number")
    pairs = pairs.withColumn("a", F.least("number", "other_number")).withColumn("b", F.greatest("number", "other_number"))
    unused = F.col("terms") * F.abs(F.col("absent") - F.col("other_absent"))
    value = (unused + F.coalesce("value", F.lit(0))).alias("value")
    return _ranked(
        pairs.join(used, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), F.col("other_source").alias("item"), value)
    )


def _compared(lang: str, low: int, high: int, rows: pa.Table) -> pa.Table:
    """By how much the terms of a block change the distance between two sources, against sources that use none of
    them. Pairs go from the side ``low`` to the side ``high``."""
    number, side, absent, share = (rows[c].to_numpy() for c in ("number", "side", "absent", "p"))
    spelling = rows["spelling"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    digest = rows["digest"].fill_null(0).to_numpy()
    _, place = np.unique(np.column_stack([digest, spelling]), axis=0, return_inverse=True)
    sources, first, column = np.unique(number, return_index=True, return_inverse=True)
    without, side = absent[first], side[first]
    table = np.tile(without, (place.max() + 1, 1))
    table[place, column] = share
    a, b, value = [], [], []
    for i in np.flatnonzero(side == low):
        others = np.flatnonzero((side == high) & (sources > sources[i]))
        apart = np.abs(table[:, i : i + 1] - table[:, others]) - np.abs(without[i] - without[others])
        a.append(np.full(len(others), sources[i]))
        b.append(sources[others])
        value.append(apart.sum(axis=0))
    a, b, value = (np.concatenate(x) for x in (a, b, value))
    columns = [pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(value, pa.int64())]
    return pa.Table.from_arrays(columns, ["lang", "a", "b", "value"])


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """The distances and leading terms of every source of the documents."""
    return divergence(table(spark, base, "documents"))
