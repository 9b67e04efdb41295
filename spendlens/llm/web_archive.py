"""Deterministic WARC archives of web pages.

Pages are range-sorted by id, so the same pages always give the same files. Each task writes
gzip members to a temporary name and renames a file once it is full or the task ends; only files
that the manifest lists belong to the archive."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import open_storage, read_table
from spendlens.session import fresh_dir

FILE_BYTES = 128 << 20
CAPTURE_DATE = "1970-01-01T00:00:00Z"  # pages carry no capture time
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "file string, records long, compressed_bytes long, first_page long, last_page long"
_RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
            "url string, payload binary")


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(page: int, url: str | None, payload: bytes, first: int | None) -> bytes:
    """One record: its headers, then HTTP headers and, unless it repeats another page, the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if first is not None else http + payload
    headers = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page}>"),
               ("WARC-Date", CAPTURE_DATE), ("WARC-Payload-Digest", f"sha1:{_digest(payload)}"),
               ("WARC-Block-Digest", f"sha1:{_digest(block)}"), ("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(block)))]
    if url is not None:
        headers.insert(1, ("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=~")))
    if first is not None:
        headers[-2:-2] = [("WARC-Refers-To", f"<urn:page:{first}>"), ("WARC-Profile", PROFILE)]
    return "".join(["WARC/1.1\r\n", *[f"{k}: {v}\r\n" for k, v in headers], "\r\n"]).encode() + block + b"\r\n\r\n"


class _Roller:
    """Writes records to numbered files of one task, a new one whenever file_bytes is reached."""

    def __init__(self, folder: str, part: int, file_bytes: int):
        self.storage, self.path = open_storage(folder)
        self.part, self.file_bytes, self.number, self.out = part, file_bytes, 0, None

    def add(self, page: int, record: bytes) -> tuple | None:
        if self.out is None:
            self.name = f"part-{self.part:05d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.path}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.records, self.size, self.first = self.storage.open_output_stream(
                self.temporary, compression=None), 0, 0, page
        member = gzip.compress(record, 6, mtime=0)
        self.out.write(member)
        self.records, self.size, self.last = self.records + 1, self.size + len(member), page
        return self.close() if self.size >= self.file_bytes else None

    def close(self) -> tuple | None:
        if self.out is None:
            return None
        self.out.close()
        self.storage.move(self.temporary, f"{self.path}/{self.name}")
        self.out, self.number = None, self.number + 1
        return self.name, self.records, self.size, self.first, self.last


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page and return the manifest, one row per file.

    Of pages with equal payloads of at least revisit_bytes, the one with the smallest page_id holds
    the payload and the others refer to it. A null html is an empty payload; a null url leaves out
    the target header. Pages that repeat an id are all written. Other columns are ignored."""
    storage, path = open_storage(folder)
    storage.create_dir(path)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = rows.where(F.octet_length("html") >= revisit_bytes).select("page_id", F.sha1("html").alias("digest"))
    firsts = (digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
              .where("first < last").drop("last"))
    repeats = digests.join(firsts, "digest").where("page_id > first").select("page_id", "digest", "first")
    # Repeats travel as rows of their own, which sort right before their page: the payloads are
    # shuffled once, and not joined.
    both = (rows.select("*", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("first"))
            .unionByName(repeats.select("page_id", "digest", "first"), allowMissingColumns=True)
            .withColumn("is_page", F.col("html").isNotNull()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller, done = _Roller(folder, TaskContext.get().partitionId(), file_bytes), []
        current, refers = None, {}
        for batch in batches:
            for page, url, html, digest, first, is_page in zip(*(c.to_pylist() for c in batch.columns)):
                if page != current:
                    current, refers = page, {}
                if is_page:
                    payload = html.encode()
                    known = refers.get(hashlib.sha1(payload).hexdigest()) if refers else None
                    done.append(roller.add(page, _record(page, url, payload, known)))
                else:
                    refers[digest] = first
        done = [x for x in [*done, roller.close()] if x]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)],
                                             ["file", "records", "compressed_bytes", "first_page", "last_page"])

    manifest = f"{folder}/manifest"
    (both.repartitionByRange("page_id").sortWithinPartitions("page_id", "is_page", "url", "html")
     .mapInArrow(write, _MANIFEST).write.parquet(manifest))
    return pages.sparkSession.read.parquet(manifest)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of an uncompressed stream."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        yield headers, block


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the files that the manifest lists. Files are streamed, one per task."""
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    page = lambda urn: int(urn.removeprefix("<urn:page:").removesuffix(">"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = open_storage(folder)
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            rows, size = [], 0
            with storage.open_input_stream(f"{path}/{name}", compression=None) as raw, \
                    io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20) as stream:
                for headers, block in parse_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
                    refers = headers.get("WARC-Refers-To")
                    rows.append((page(headers["WARC-Record-ID"]), length,
                                 headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"],
                                 refers and page(refers), headers.get("WARC-Target-URI"), payload if payloads else None))
                    size += len(payload) if payloads else 100
                    if size > 4 << 20:
                        yield _batch(rows)
                        rows, size = [], 0
            if rows:
                yield _batch(rows)

    return files.repartition(max(1, files.count())).mapInArrow(read, _RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    names = [field.split(" ")[0] for field in _RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all crawled pages and list the records that the files hold."""
    folder = fresh_dir(spark, "web-archive")
    write_archive(read_table(spark, source_dir, "pages"), folder)
    return read_archive(spark, folder, payloads=False).drop("url", "payload")
