"""Web archives: a writer, and a reader that salvages damaged files.

The reader checks every record: its gzip member must decompress, its lengths
must agree and its payload must match its digest.  After a failed check it looks
for the next gzip member or version line, goes on from there, and logs the bytes
in between as a quarantined gap.  One damaged record never costs another.

Files are written by tasks under names of their own, and a manifest lists those
of the tasks that succeeded, so a task that is run again leaves no doubles.

Defined results: a null payload is archived as an empty one; records without a
URI or a digest are read with nulls there; an empty file or table gives no
records; a file that holds no record at all is one gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.text import read_table, shared_folder

FILE_BYTES = 64 << 20  # a written file is closed beyond this size
CHUNK = 1 << 18
HEADER_BYTES = 1 << 16
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."

RECORD = pa.struct([
    ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])
ENTRIES = pa.schema([("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("record", RECORD)])
ENTRY_COLUMNS = (
    "file string, start bigint, end bigint, record struct<record_id:string,record_type:string,uri:string,"
    "refers_to:string,payload_digest:string,payload_bytes:bigint,payload:binary>"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record with an HTTP response; a revisit leaves out the payload but keeps the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", "%20", uri) if uri else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> dict[str, Any] | None:
    """The record that ``data`` holds, or None if a check fails."""
    head, blank, body = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = fields.get("content-length", "")
    if not head.startswith(VERSION) or not blank or not length.isdigit() or len(body) != int(length) + 4:
        return None
    block = body[:-4]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    revisit = fields.get("warc-type") == "revisit"
    if not revisit and digest and digest != payload_digest(payload):
        return None
    stated = _fields(http).get("content-length", "")
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": fields.get("warc-type"),
        "uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": digest,
        "payload_bytes": (int(stated) if stated.isdigit() else None) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


class Entry(NamedTuple):
    start: int
    end: int
    record: dict[str, Any] | None  # None: a quarantined gap


class SalvageReader:
    """Records and gaps of one archive, read in chunks; memory holds one record."""

    def __init__(self, file: Any, size: int) -> None:
        self.file, self.size = file, size

    def at(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(min(length, self.size - start))

    def member(self, start: int) -> tuple[bytes, int] | None:
        """The content and end of the gzip member at ``start``."""
        unzip, out, at = zlib.decompressobj(31), [], start
        try:
            while not unzip.eof:
                chunk = self.at(at, CHUNK)
                if not chunk:
                    return None
                out.append(unzip.decompress(chunk))
                at += len(chunk)
        except zlib.error:
            return None
        return b"".join(out), at - len(unzip.unused_data)

    def plain(self, start: int) -> tuple[bytes, int] | None:
        """The bytes and end of the uncompressed record at ``start``."""
        head, blank, _ = self.at(start, HEADER_BYTES).partition(b"\r\n\r\n")
        length = _fields(head).get("content-length", "")
        if not blank or not length.isdigit():
            return None
        end = start + len(head) + 4 + int(length) + 4
        data = self.at(start, end - start) if end <= self.size else b""
        return (data, end) if data.endswith(b"\r\n\r\n") else None

    def next_start(self, start: int) -> int:
        """The next place where a gzip member or a version line begins."""
        while start < self.size:
            chunk = self.at(start, CHUNK)
            found = [i for mark in (MEMBER, VERSION) if (i := chunk.find(mark)) >= 0]
            if found:
                return start + min(found)
            start += max(1, len(chunk) - len(VERSION) + 1)
        return self.size

    def entries(self) -> Iterator[Entry]:
        at, gap = 0, None
        while at < self.size:
            first = self.at(at, len(VERSION))
            found = self.member(at) if first.startswith(MEMBER) else self.plain(at) if first == VERSION else None
            record = parse_record(found[0]) if found else None
            if record is None:
                gap = at if gap is None else gap
                at = self.next_start(at + 1)
                continue
            if gap is not None:
                yield Entry(gap, at, None)
                gap = None
            yield Entry(at, found[1], record)
            at = found[1]
        if gap is not None:
            yield Entry(gap, self.size, None)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write rows of ``(record_id, uri, payload, refers_to)`` as archives under ``folder``; returns their ``file`` names."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, size = None, "", 0
        for batch in batches:
            for row in zip(*(batch[k] for k in ("record_id", "uri", "payload", "refers_to"))):
                record_id, uri, payload, refers_to = (x.as_py() for x in row)
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                zipped = zlib.compress(record_bytes(record_id, uri, payload or b"", refers_to), 6, 31)
                out.write(zipped)
                size += len(zipped)
                if size > FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"]})

    return records.mapInArrow(write, "file string").checkpoint()


def read_archives(files: DataFrame) -> DataFrame:
    """Every record and gap of the archives named in the column ``file``.

    A row with a null ``record`` is a quarantined gap from ``start`` to ``end``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["file"].to_pylist():
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as source:
                    rows, size = [], 0
                    for entry in SalvageReader(source, source.size()).entries():
                        rows.append({"file": file, **entry._asdict()})
                        size += entry.end - entry.start
                        if size > CHUNK * 8:
                            yield pa.RecordBatch.from_pylist(rows, ENTRIES)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, ENTRIES)

    # A stated number of partitions: adaptive execution would merge file names, which are small, into one task.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks).mapInArrow(read, ENTRY_COLUMNS)


def with_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``first``: the smallest ``key`` of an equal payload, null for payloads below ``least_bytes``.

    Pages that share the smallest key are all archived in full.
    """
    digest = F.sha1(F.coalesce(payload, F.lit("").cast("binary")))
    firsts = pages.groupBy(digest.alias("_digest")).agg(F.min(key).alias("first"))
    joined = pages.withColumn("_digest", digest).join(firsts, "_digest").drop("_digest")
    return joined.withColumn("first", F.when(F.coalesce(F.octet_length(payload), F.lit(0)) >= least_bytes, F.col("first")))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, equal payloads once, then read the archives back."""
    name = "urn:page:"
    pages = read_table(spark, root, "pages").select("page_id", "url", F.encode("html", "UTF-8").alias("payload"))
    records = with_revisits(pages, "page_id", "payload").select(
        F.concat(F.lit(name), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("url").alias("uri"),
        "payload",
        F.when(F.col("first") != F.col("page_id"), F.concat(F.lit(name), F.col("first").cast("string"))).alias("refers_to"),
    )
    files = write_archives(records, shared_folder(spark, "pages"))
    number = lambda c: F.expr(f"try_cast(substring(record.{c}, {len(name) + 1}) as bigint)")
    return read_archives(files).filter("record is not null").select(
        number("record_id").alias("page_id"),
        F.col("record.payload_bytes").alias("payload_bytes"),
        F.col("record.payload_digest").alias("payload_digest"),
        F.col("record.record_type").alias("record_type"),
        number("refers_to").alias("refers_to"),
    )
