"""WARC archives: writing pages as gzip members, and reading archives by byte range.

A writing task turns its pages into one archive file and reports it; only reported files
are read, so what a lost or repeated task leaves behind does no harm. A reading task
gets a range of bytes, looks for gzip magic in it, takes a find as a record if it
decodes to a WARC header, and owns the records that start in its range, following the
last one past the range's end.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm.corpus import keep, read_corpus, work_folder

MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 16 << 20
MOST_TASKS = 20_000
MAGIC = b"\x1f\x8b\x08"
ARCHIVE_SCHEMA = "path string, bytes long, records long"
RECORD_SCHEMA = ("record_type string, record_id string, refers_to_id string, url string, "
                 "payload_digest string, payload_bytes long, payload binary, intact boolean")
_CHUNK = 1 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or plain path (local, HDFS or an object store)."""
    path = re.sub(r"^file:/(?!/)", "file:///", path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def record_bytes(record_type: str, record_id: str, refers_to: str | None, url: str | None,
                 payload: bytes, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which states the payload's length,
    but not the payload."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if record_type == "response" else b"")
    header = ["WARC/1.1", f"WARC-Type: {record_type}", f"WARC-Record-ID: <{record_id}>",
              f"WARC-Date: {date}", f"WARC-Payload-Digest: {digest}",
              "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(block)}"]
    if url is not None:
        header.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        header += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/"
                   "1.1/revisit/identical-payload-digest"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write_archive(folder: str, date: str):
    """Task function: one archive from all rows of a partition, reported when complete."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, records = None, f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", 0
        store, local = open_store(path)
        for batch in batches:
            for i in range(len(batch)):
                kind, name, refers_to, url, text = (c[i].as_py() for c in batch.columns)
                if out is None:
                    out = store.open_output_stream(local, compression=None)
                out.write(gzip.compress(record_bytes(kind, name, refers_to, url,
                                                     (text or "").encode(), date), mtime=0))
                records += 1
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size],
                                              "records": [records]})
    return run


def _member(source: pa.NativeFile, start: int, known: bytes) -> tuple[bytes, int] | None:
    """Content and end offset of the gzip member at ``start``, if it is a WARC record."""
    inflate, parts, at = zlib.decompressobj(wbits=31), [], start
    data = known
    try:
        parts.append(inflate.decompress(data, 5))
        if parts[0] != b"WARC/"[:len(parts[0])]:
            return None
        data = inflate.unconsumed_tail
        at += len(known)
        while True:
            parts.append(inflate.decompress(data))
            if inflate.eof:
                content = b"".join(parts)
                return (content, at - len(inflate.unused_data)) if content[:5] == b"WARC/" else None
            source.seek(at)
            data = source.read(_CHUNK)
            at += len(data)
            if not data:
                return None                        # cut off
    except zlib.error:
        return None


def records_in_range(source: pa.NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """Content of every record whose gzip member starts in ``[start, stop)``."""
    at = start
    while at < stop:
        source.seek(at)
        data = source.read(min(_CHUNK, stop - at) + len(MAGIC) - 1)
        found, moved = data.find(MAGIC), False
        while found >= 0 and at + found < stop:
            member = _member(source, at + found, data[found:])
            if member is None:
                found = data.find(MAGIC, found + 1)
                continue
            content, end = member
            yield content
            if end - at >= len(data):
                at, moved = end, True
                break
            found = end - at if data.startswith(MAGIC, end - at) else data.find(MAGIC, end - at)
        if not moved:
            at += max(len(data) - len(MAGIC) + 1, 1)


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by name in small letters; a line that starts with space goes on the last."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines()[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _unchunked(body: bytes) -> bytes:
    """A body sent in chunks, put together; what doesn't follow the format stays as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = re.fullmatch(rb"([0-9A-Fa-f]+)[ \t]*(?:;.*)?", body[at:end])
        if size is None:
            return body
        length = int(size[1], 16)
        if length == 0:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + length])
        at = end + 2 + length + 2
    return b"".join(parts) if parts else body


def _sha1_of(stated: str | None) -> str | None:
    """A stated SHA-1 in hexadecimal, whichever of both customary ways it is written in."""
    name, _, value = (stated or "").partition(":")
    if name.lower() != "sha1":
        return None
    if re.fullmatch("[0-9A-Fa-f]{40}", value):
        return value.lower()
    return base64.b32decode(value.upper()).hex() if re.fullmatch("[A-Za-z2-7]{32}", value) else None


def parse_record(content: bytes) -> dict:
    """Fields of one record of any type.

    The payload is what an HTTP message carries, else the whole block. Its digest is computed;
    ``intact`` tells whether it is the stated one, null if none is stated. A revisit has no
    payload, so its digest and length are those stated, if any.
    """
    head, _, block = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = fields.get("content-length", "")
    payload = block[:int(size)] if size.isdecimal() else block
    stated, length = _sha1_of(fields.get("warc-payload-digest")), None
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(http_head)
        length = int(http["content-length"]) if http.get("content-length", "").isdecimal() else None
        if "chunked" in http.get("transfer-encoding", "").lower():
            sent = payload
            payload = _unchunked(sent)
            if stated == hashlib.sha1(sent).hexdigest():   # some writers digest the chunks
                stated = hashlib.sha1(payload).hexdigest()
    revisit = fields.get("warc-type") == "revisit"
    digest = stated if revisit else hashlib.sha1(payload).hexdigest()

    def name(field: str) -> str | None:
        return fields[field].strip("<>") if field in fields else None
    return {"record_type": fields.get("warc-type"), "record_id": name("warc-record-id"),
            "refers_to_id": name("warc-refers-to"), "url": name("warc-target-uri"),
            "payload_digest": digest, "payload_bytes": length if revisit else len(payload),
            "payload": None if revisit else payload,
            "intact": None if revisit or stated is None else digest == stated}


def _read_ranges(schema: pa.Schema):
    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, stop in zip(*(c.to_pylist() for c in batch.columns)):
                store, local = open_store(path)
                rows, size = [], 0
                with store.open_input_file(local) as source:
                    for content in records_in_range(source, start, stop):
                        rows.append(parse_record(content))
                        size += len(content)
                        if size >= _CHUNK:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)
    return run


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of WARC archives (gzip, one member each) given as ``path`` and ``bytes``.

    All record types are read; see ``parse_record`` for what their columns hold."""
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)),
                                  F.lit(split_bytes)))
    ranges = (archives.select("path", "bytes", starts.alias("start"))
              .select("path", "start", F.least(F.col("start") + split_bytes, "bytes").alias("stop")))
    schema = pa.schema([("record_type", pa.string()), ("record_id", pa.string()),
                        ("refers_to_id", pa.string()), ("url", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary()), ("intact", pa.bool_())])
    # The rows are tiny, so their number says nothing: a task for each range, up to a bound, is
    # asked for by count, which stays.
    count = archives.agg(F.sum(F.ceil(F.col("bytes") / split_bytes))).first()[0]
    return (ranges.repartition(min(max(count or 1, 1), MOST_TASKS), F.xxhash64("path", "start"))
            .mapInArrow(_read_ranges(schema), RECORD_SCHEMA))


def write_archives(pages: DataFrame, folder: str,
                   min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record for every page and return the archives: ``path, bytes, records``.

    Takes ``page_id, url, html`` and ignores other columns. Of pages with equal payloads of
    at least ``min_revisit_bytes`` bytes, the one with the largest id is stored and the
    others refer to it. A null page has an empty payload; pages without an id are stored
    in full, and rows that repeat the largest id are too.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"),
                         F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"))
    payloads = (pages.where(F.octet_length("html") >= min_revisit_bytes).where("page_id is not null")
                .select("page_id", F.sha1(F.encode("html", "UTF-8")).alias("digest")))
    latest = keep(payloads.groupBy("digest")
                  .agg(F.max("page_id").alias("latest"), F.count("*").alias("copies"))
                  .where("copies > 1"), "page-payloads")
    revisits = (payloads.join(latest, "digest").where("page_id < latest")
                .select("page_id", "latest").distinct())

    def name(column: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    rows = pages.join(revisits, "page_id", "left").select(
        F.when(F.col("latest").isNull(), "response").otherwise("revisit").alias("record_type"),
        name("page_id").alias("record_id"),
        F.when(F.col("latest").isNotNull(), name("latest")).alias("refers_to"), "url", "html")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, local = open_store(folder)
    store.create_dir(local, recursive=True)
    return keep(rows.mapInArrow(_write_archive(folder, date), ARCHIVE_SCHEMA), "archives")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page, read the archives back, and list what each record holds."""
    archives = write_archives(read_corpus(spark, data_dir, "pages"), work_folder(spark, "warc"))

    def page(column: str) -> Column:
        return F.expr(f"try_cast(substring({column}, 10) as long)")
    records = read_archives(archives).withColumn(
        "payload_digest", F.when(F.coalesce("intact", F.lit(True)), F.col("payload_digest")).otherwise(
            F.raise_error(F.concat(F.lit("payload doesn't match its digest: "), "record_id"))))
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to_id").alias("refers_to"))
