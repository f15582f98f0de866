"""Credentials in texts, also below nested URL, Unicode, base64 and compressed layers."""

from __future__ import annotations

import binascii
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.store import table, with_column

#: Kinds in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex")
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Base64 may go on over line breaks, with indented lines. The first and last line may be short,
#: but a short word at the start of a line of prose is not a last line.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*(?:[A-Za-z0-9+/_-]{16,}|[A-Za-z0-9+/_-]++(?![ \t]+\S)))*={0,2}")
_SHORT_LINE = re.compile(r"[A-Za-z0-9+/_-]+\r?\n[ \t]*\Z")
_BASE64_PART = re.compile(r"[A-Za-z0-9+/_-]+")
_STANDARD = str.maketrans("-_", "+/")
#: The shortest credential has 12 characters.
_READABLE = re.compile(rb"[\t-\r\x20-\x7e]{12,}")
_COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
#: Runs of escapes: what marks one, the run, characters for each escape, and how it is read.
_ESCAPES = (
    ("url", "%", re.compile(r"(?:%[0-9A-Fa-f]{2})+"), 3, lambda run: bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")),
    ("unicode", "\\u", re.compile(r"(?:\\u[0-9A-Fa-f]{4})+"), 6, lambda run: bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")),
    ("unicode", "\\x", re.compile(r"(?:\\x[0-9A-Fa-f]{2})+"), 4, lambda run: bytes.fromhex(run.replace("\\x", "")).decode("utf-8", "replace")),
)
#: A compressed layer is read in pieces of this many bytes, each after the end of the one before.
PIECE_BYTES = 1 << 22
OVERLAP = 1 << 14

Place = Callable[[int, int], tuple[int, int]]
FINDING = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layers", pa.string())])
_FINDINGS = "findings array<struct<kind: string, start: long, end: long, layers: string>>"


def plain_findings(text: str) -> list[tuple[int, int, int]]:
    """Start, end and number of the kind of what stands in the text itself."""
    lowered = text.lower()
    found = []
    if any(word in lowered for word in _KEYWORDS):
        found = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return found


def findings(text: str) -> list[dict]:
    """Everything found in a text, by place. ``layers`` names the decoding steps, outermost
    first, and is empty for what the text shows itself. Places are characters of the text; a finding in a
    compressed layer takes the whole of it. What an outer layer already shows whole is not repeated.

    Each different layer is read once. What it shows is then carried, one step at a time, to
    every place where the layer stands, so layers that hold themselves end too."""
    root = _mark(text)
    above: dict[bytes, list[tuple[bytes, str, Place]]] = {root: []}
    work, now = [(root, text)], []
    while work:
        mark, layer = work.pop()
        now += [(mark, start, end, kind, "") for start, end, kind in plain_findings(layer)]
        for name, inner, place in _unwrapped(layer):
            if (below := _mark(inner)) not in above:
                above[below] = []
                work.append((below, inner))
            above[below].append((mark, name, place))
    found, spans = [], defaultdict(list)
    while now:
        after = []
        for mark, start, end, kind, path in sorted(now, key=lambda x: x[1] - x[2]):
            if not _widens(spans[mark, kind], start, end):
                continue
            if mark == root:
                found.append((start, kind, end, path))
            after += [(up, *place(start, end), kind, f"{name}/{path}".rstrip("/")) for up, name, place in above[mark]]
        now = after
    return [{"kind": KINDS[kind], "start": start, "end": end, "layers": path} for start, kind, end, path in sorted(found)]


def _widens(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Add a span unless one of ``spans`` covers it. They are in order, and none covers another."""
    at = bisect_right(spans, start, key=lambda x: x[0])
    if at and spans[at - 1][1] >= end:
        return False
    first = stop = bisect_left(spans, start, key=lambda x: x[0])
    while stop < len(spans) and spans[stop][1] <= end:
        stop += 1
    spans[first:stop] = [(start, end)]
    return True


def _mark(text: str) -> bytes:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def _unwrapped(text: str) -> Iterator[tuple[str, str, Place]]:
    """Each layer right below a text, with a function from its places to those of the text."""
    for name, sign, runs, width, read in _ESCAPES:
        if sign in text:
            yield from ((name, *part) for part in _unescaped(text, runs, width, read))
    done = 0
    # Lines may be one wrapped value or a value each, so they are read both ways.
    for m in _BASE64.finditer(text):
        short = _SHORT_LINE.search(text, max(done, m.start() - 100), m.start())
        begin, done = short.start() if short else m.start(), m.end()
        parts = [part.span() for part in _BASE64_PART.finditer(text, begin, done)]
        runs = [[part] for part in parts] if len(parts) > 1 else []
        values = [k for k, (a, b) in enumerate(parts) if not k or _opens(text[a:b])]
        runs += [parts[a:b] for a, b in pairwise([*values, len(parts)])]
        for run in runs:
            yield from _decoded(text, run, done if run[-1] == parts[-1] else run[-1][1])


def _opens(line: str) -> bool:
    """Whether a credential begins with this line of base64, and so doesn't go on from the line before."""
    return any(start == 0 for start, _, _ in plain_findings(_bytes(line).decode("latin-1")))


def _bytes(run: str) -> bytes:
    """What base64 characters encode, as far as they go, with or without padding."""
    whole = run[: len(run) - (len(run) % 4 == 1)].translate(_STANDARD)
    return binascii.a2b_base64(whole + "=" * (-len(whole) % 4))


def _decoded(text: str, parts: list[tuple[int, int]], stop: int) -> Iterator[tuple[str, str, Place]]:
    """What base64 characters hold, whose lines are ``parts`` and whose padding ends at ``stop``.
    Other characters may stand before the encoded ones, so they are read from each of the
    first four on."""
    run = "".join(text[a:b] for a, b in parts)
    inner = list(accumulate((b - a for a, b in parts), initial=0))

    def outer(at: int) -> int:
        part = bisect_right(inner, at) - 1
        return parts[part][0] + at - inner[part]

    for skipped in range(4):
        data = _bytes(run[skipped:])

        def place(a: int, b: int, skipped=skipped) -> tuple[int, int]:
            return outer(skipped + a * 4 // 3), outer(min(len(run), skipped - (-b * 4 // 3)) - 1) + 1

        for m in _READABLE.finditer(data):
            yield "base64", m[0].decode(), lambda a, b, at=m.start(), place=place: place(at + a, at + b)
        at = 0
        while m := _COMPRESSED.search(data, at):
            span = [m.start(), m.start()]

            def whole(a: int, b: int, span=span, size=len(data), place=place) -> tuple[int, int]:
                start, end = place(*span)
                return start, stop if span[1] == size else end

            yield from (("base64/compressed", piece, whole) for piece in _inflated(data, span))
            at = max(span[1], m.start() + 1)


def _unescaped(text: str, runs: re.Pattern, width: int, read: Callable[[str], str]) -> Iterator[tuple[str, Place]]:
    """Each paragraph that holds escapes, without them; what is encoded may go on over its lines."""
    at = 0
    while first := runs.search(text, at):
        begin = max(at, text.rfind("\n\n", at, first.start()))
        stop = text.find("\n\n", first.end())
        stop = len(text) if stop < 0 else stop
        parts, inner, outer, size, done = [], [0], [begin], 0, begin
        for m in runs.finditer(text, begin, stop):
            value = read(m[0])
            steps = range(len(value)) if len(value) * width == len(m[0]) else range(min(1, len(value)))
            size += m.start() - done
            inner += [size + k for k in steps]
            outer += [m.start() + k * width for k in steps]
            parts += [text[done : m.start()], value]
            size, done = size + len(value), m.end()
            inner.append(size)
            outer.append(done)
        parts.append(text[done:stop])

        def place(a: int, b: int, inner=inner, outer=outer) -> tuple[int, int]:
            first, last = bisect_right(inner, a) - 1, bisect_right(inner, b - 1) - 1
            end = outer[last] + b - inner[last]
            return outer[first] + a - inner[first], max(end, outer[last + 1]) if last + 1 < len(inner) and b == inner[last + 1] else end

        yield "".join(parts), place
        at = stop


def _inflated(data: bytes, span: list[int]) -> Iterator[str]:
    """A compressed layer, piece by piece. ``span`` has its start and gets its end."""
    reader, tail, rest = zlib.decompressobj(zlib.MAX_WBITS | 32), b"", memoryview(data)[span[0] :]
    try:
        while rest and not reader.eof:
            piece = reader.decompress(rest, PIECE_BYTES)
            rest = reader.unconsumed_tail
            span[1] = len(data) - len(reader.unused_data or rest)
            yield (tail + piece).decode("utf-8", "replace")
            if not piece:
                return
            tail = piece[-OVERLAP:]
    except zlib.error:
        return


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``findings``: kind, start, end and layers of each credential.

    Kinds: ``assign``, a value of six or more characters given to a password, secret, token or
    key; ``access``, an access key identifier; ``hex``, 24 or more hexadecimal digits. Needs the column text, whole and of any length; null
    and empty texts have no findings. Other columns stay, but for one named findings, which is
    replaced. Each row is scanned by itself, so repeated rows and an empty table are nothing special."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [findings(x.as_py() or "") for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(FINDING))], [*batch.schema.names, "findings"])

    docs = docs.drop("findings")
    return docs.mapInArrow(scan, with_column(docs, _FINDINGS))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each finding in text replaced by ``mark``; overlapping ones as one."""

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if (text := x.as_py()) is None else _redacted(text, mark) for x in batch["text"]]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(redact, docs.schema)


def _redacted(text: str, mark: str) -> str:
    parts, done = [], 0
    for found in findings(text):
        if found["start"] >= done:
            parts += [text[done : found["start"]], mark]
        done = max(done, found["end"])
    return "".join([*parts, text[done:]])


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many credentials of each kind it shows, a digest of their places, and
    the places of all, with those below encoded layers."""
    found = scan_secrets(table(spark, base, "documents").select("doc_id", "text")).drop("text")

    def places(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def shown(kind: str) -> Column:
        return F.size(F.filter("shown", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    found = found.withColumn("shown", F.filter("findings", lambda x: x.layers == ""))
    counts = [shown(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(places(F.col("shown")), 256).alias("base_sha256"), places(F.col("findings")).alias("spans"))
