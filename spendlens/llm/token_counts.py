"""Token counts of documents, and of every prefix of them.

One dynamic program over prefixes gives a document's token count after each of its bytes, so
length limits and truncation points are read off the counts and nothing is encoded again."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.llm.tables import read_table, text_slices
from spendlens.llm.vocabulary import load_vocabulary

CONTEXT_TOKENS = 1024


def longest_fit(steps: bytes, text: bytes, budget: int) -> int:
    """Bytes of the longest prefix of whole characters that has at most `budget` tokens."""
    counts = np.cumsum(np.frombuffer(steps, "<i2"), dtype=np.int64)
    after = np.append(np.frombuffer(text, np.uint8)[1:], 0)
    fits = np.flatnonzero((counts <= budget) & ((after & 0xC0) != 0x80))
    return int(fits[-1]) + 1 if len(fits) else 0


def prefix_token_counts(docs: DataFrame, tokenizer_path: str, budgets: Sequence[int] = (),
                        keep_steps: bool = True, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_bytes, n_tokens, a column fit_<budget> for each budget with
    the bytes of the longest prefix within it, and, if keep_steps, prefix_steps: little-endian
    signed 16-bit changes of the count, whose sum over the first n bytes is the exact token count
    of that prefix.

    A null or empty text has no bytes and no tokens. Repeated rows each give a row. Other columns
    are ignored."""
    fits = [f"fit_{b}" for b in budgets]
    id_type = docs.schema[id_column].dataType
    schema = T.StructType([T.StructField(id_column, id_type), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType()),
                           *[T.StructField(name, T.LongType()) for name in fits],
                           *([T.StructField("prefix_steps", T.BinaryType())] if keep_steps else [])])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(tokenizer_path)
        for batch in text_slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            raw = [t.encode() for t in texts]
            steps = [vocabulary.prefix_steps(t) for t in texts]
            totals = [int(np.frombuffer(s, "<i2").sum(dtype=np.int64)) for s in steps]
            columns = [batch.column("id"), pa.array(map(len, raw), pa.int64()), pa.array(totals, pa.int64())]
            for budget in budgets:
                columns.append(pa.array([len(t) if n <= budget else longest_fit(s, t, budget)
                                         for s, t, n in zip(steps, raw, totals)], pa.int64()))
            if keep_steps:
                columns.append(pa.array(steps, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds the context of 1,024 tokens, and how
    many of its bytes fit there."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = prefix_token_counts(read_table(spark, source_dir, "documents"), path, (CONTEXT_TOKENS,), keep_steps=False)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
                         F.col(f"fit_{CONTEXT_TOKENS}").alias("context_bytes"))
