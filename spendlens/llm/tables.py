"""Helpers shared by the corpus jobs: reading tables, Arrow slices, and files on shared storage."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from spendlens.session import fresh_dir

# Text handled at once inside a task, so that numpy's working arrays stay small.
SLICE_BYTES = 1 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back: later steps don't compute them again,
    and they outlive lost executors."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most max_bytes of text, or one longer text."""
    for batch in batches:
        sizes = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
        start = 0
        while start < len(batch):
            stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), len(batch))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row begins, with the end last. Null: empty."""
    flat = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return everything[ends[0]:ends[-1]], ends - ends[0]


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path inside it of a shared folder or file."""
    if re.match(r"file:|/", uri):
        return fs.LocalFileSystem(), re.sub(r"^(file:)?/+", "/", uri)
    return fs.FileSystem.from_uri(uri)
