"""Token ids in ORC files, in document order or another.

ORC stores the ids run-length encoded in stripes that can be read in parallel, and keeps row
indexes and Bloom filters on the document ids, so a look-up by id skips most of a file."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.tables import read_table, text_slices
from spendlens.llm.vocabulary import load_vocabulary
from spendlens.session import fresh_dir

END_ID = 0
ORC_OPTIONS = {"compression": "zstd", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.row.index.stride": "1000", "orc.stripe.size": str(64 << 20)}
_FILE_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID,
                      order: Column | None = None) -> None:
    """Encode every text, append end_id, and write the ids to ORC files in ascending order of `order`,
    an expression over the columns of docs, by default doc_id.

    A null or empty text is end_id alone. Rows that share a place are all written, in order of doc_id
    and text; nulls come first. Other columns are ignored."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, shard, start = load_vocabulary(tokenizer_path), TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(4, "little")
        for batch in text_slices(batches, "text"):
            encoded = vocabulary.encode([t or "" for t in batch.column("text").to_pylist()])
            sizes = np.fromiter((len(ids) // 4 + 1 for ids in encoded), np.int64, len(encoded))
            ends = np.cumsum(sizes)
            ids = pa.ListArray.from_arrays(
                pa.array(np.append(0, ends).astype(np.int32)),
                pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(end.join([*encoded, b""]))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(batch), shard, np.int32)),
                 pa.array(start + ends - sizes), pa.array(sizes), ids],
                ["doc_id", "shard", "shard_start", "n_tokens", "ids"])
            start += int(ends[-1])

    place = [] if order is None else [order.alias("_place")]
    rows = docs.select("doc_id", "text", *place)
    (rows.repartitionByRange("_place" if place else "doc_id")
     .sortWithinPartitions(*rows.columns[2:], "doc_id", "text").select("doc_id", "text").mapInArrow(encode, _FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before this one), n_tokens and ids."""
    rows = spark.read.schema(_FILE_SCHEMA).orc(path)
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written file, so this window and the broadcast stay small.
    bases = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def token_checksums(rows: DataFrame) -> DataFrame:
    """The unsigned CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            offsets = ids.offsets.to_numpy()
            raw = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents' token ids and report, from the files, where each one's ids are."""
    return encode_documents(spark, read_table(spark, source_dir, "documents"), tokenizer_path)


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None,
                     order: Column | None = None) -> DataFrame:
    """The same for the given documents, in the given order."""
    path = fresh_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                      order=order)
    return token_checksums(read_token_files(spark, path))
