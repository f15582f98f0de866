"""Web archives written and read by Spark tasks, with payloads as streams of chunks."""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.store import stored, table
from rillet.session import work_dir

CHUNK_BYTES = 1 << 20
#: An archive is closed once it holds this much.
ARCHIVE_BYTES = 1 << 26
#: Equal payloads of at least this size are written once.
REVISIT_BYTES = 1000

_CHUNK = "record_id long, record_type string, refers_to long, chunk long, data binary, payload_bytes long, payload_digest string, last boolean"


def with_revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Records for ``pages`` (page_id, url, html): page_id, url, payload, digest and refers_to.

    Of equal payloads of at least ``least`` bytes, the largest page_id keeps the payload and the
    others refer to it. A null html is an empty payload. Rows that share the largest page_id all
    keep theirs, as do rows without a page_id."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= least)
    kept = large.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when(F.col("page_id") < F.col("keeper"), F.col("keeper"))
    return rows.join(kept, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a WARC record per row and return the archives: path and records.

    Each record is its own gzip member. A revisit keeps the head of the response with the payload's
    length, and not the payload. A task that runs again writes new archives; only those
    in the result count, which is therefore stored before anyone reads it."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, name, count = None, "", 0
        for batch in batches:
            payloads = batch["payload"].cast(pa.binary())
            for k, row in enumerate(batch.drop_columns(["payload"]).to_pylist()):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                for piece in _record(row, memoryview(payloads[k].as_buffer()), date):
                    out.write(piece)
                count += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": count}])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": count}])

    return stored(records.select("page_id", "url", "digest", "refers_to", "payload").mapInArrow(write, "path string, records long"), "archives")


def _record(row: dict, payload: memoryview, date: str) -> Iterator[bytes]:
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    size = len(http) + (0 if revisit else len(payload))
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((row["url"] or "").split()),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": size,
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{row['refers_to']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, zlib.MAX_WBITS | 16)
    yield packer.compress(head.encode() + http)
    if not revisit:
        for start in range(0, len(payload), CHUNK_BYTES):
            yield packer.compress(payload[start : start + CHUNK_BYTES])
    yield packer.compress(b"\r\n\r\n") + packer.flush()


#: Tasks that read archives; more archives share them.
MOST_TASKS = 10_000


def read_archives(archives: DataFrame, data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of archives (column path) as chunks of at most ``chunk_bytes``.

    Returns record_id, record_type, refers_to, chunk (from 0), data (null unless wanted),
    payload_bytes and payload_digest (SHA-1, lower-case hexadecimal) up to the end of the chunk, and last. An empty
    payload is one empty chunk. A revisit is one chunk without data, with the length and digest
    of the payload it refers to. No record is held as a whole."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                files, name = FileSystem.from_uri(path)
                with files.open_input_file(name) as raw, gzip.GzipFile(fileobj=raw) as archive:
                    rows, size = [], 0
                    for row in _chunks(archive, chunk_bytes):
                        size += len(row["data"] or b"")
                        rows.append(row if data else row | {"data": None})
                        if size >= CHUNK_BYTES or len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(n, kinds[t]) for n, t in (c.split() for c in _CHUNK.split(", "))])
    # Paths are few and short, so Spark would join them into one task if the number were left to it.
    tasks = max(1, min(archives.count(), MOST_TASKS))
    return archives.select("path").repartition(tasks).mapInArrow(read, _CHUNK)


def _fields(archive: gzip.GzipFile) -> dict[str, str]:
    """Header lines up to the empty one."""
    found = {}
    while (line := archive.readline().decode().strip()) != "":
        key, _, value = line.partition(":")
        found[key.lower()] = value.strip()
    return found


def _chunks(archive: gzip.GzipFile, chunk_bytes: int) -> Iterator[dict]:
    number = lambda value: int(digits) if (digits := value.rpartition(":")[2].rstrip(">")) else None
    while archive.readline():
        head = _fields(archive)
        archive.readline()
        length = int(_fields(archive)["content-length"])
        own = {"record_id": number(head["warc-record-id"]), "record_type": head["warc-type"], "refers_to": None}
        if head["warc-type"] == "revisit":
            digest = head["warc-payload-digest"].removeprefix("sha1:")
            own["refers_to"] = number(head["warc-refers-to"])
            yield own | {"chunk": 0, "data": None, "payload_bytes": length, "payload_digest": digest, "last": True}
        else:
            digest, done = sha1(), 0
            for chunk in range(max(1, -(-length // chunk_bytes))):
                data = archive.read(min(chunk_bytes, length - done))
                digest.update(data)
                done += len(data)
                yield own | {"chunk": chunk, "data": data, "payload_bytes": done, "payload_digest": digest.hexdigest(), "last": done == length}
        archive.read(4)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """All pages, written to archives and read back."""
    folder = work_dir(spark, "warc")
    chunks = read_archives(write_archives(with_revisits(table(spark, base, "pages")), folder), data=False)
    return chunks.where("last").select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
