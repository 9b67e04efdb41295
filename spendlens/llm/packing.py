"""Packing documents into training sequences of bounded length.

Best-fit decreasing: from the longest piece to the shortest, each goes into the open sequence that
it fills most tightly, and a new one is opened only where none has room. Which pieces of equal length
go where doesn't matter, so the plan is made for all pieces of a length at once, from one count per
length. That makes it the exact best fit over the whole corpus, however large that is, while the
plan's size depends on the length of a sequence alone. A segment tree over the remaining capacities
finds the tightest one that is open in logarithmic time."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.tables import read_table, stored, text_slices
from spendlens.llm.vocabulary import load_vocabulary

MAX_TOKENS = 2048
END_ID = 0
_PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, shard int, "
                 "nth long")


class OpenCapacities:
    """A segment tree over remaining capacities that knows which of them some open sequence has."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._open = bytearray(2 * self._leaves)

    def mark(self, room: int, is_open: bool) -> None:
        node = self._leaves + room
        self._open[node] = is_open
        while node > 1:
            node >>= 1
            self._open[node] = self._open[2 * node] | self._open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open capacity of at least `length`."""
        node = self._leaves + length
        while not self._open[node]:
            while node & 1:  # a right child: go on beside its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        return node - self._leaves


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Where the pieces go, given how many there are of each length: rows of first piece, first
    sequence, pieces in each sequence, length, and offset of the first of them there.

    Pieces are numbered from the longest to the shortest, and a row holds up to the next row's first
    piece. A sequence's remaining capacity at least halves whenever it is filled up by pieces of one
    length, and each length splits at most one run of equal sequences, so there are at most about
    4 * capacity * log2(capacity) rows."""
    rows, number, sequences = [], 0, 0
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by capacity: first sequence and how many
    tree = OpenCapacities(capacity)

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            runs[room].append((first, count))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            else:
                first, count = runs[room].pop()
                tree.mark(room, bool(runs[room]))
            each = room // length
            full = min(count, left // each)
            rest = min(left - full * each, each) if full < count else 0
            rows.append((number, first, each, length, capacity - room))
            leave(room - each * length, first, full)
            used = full + bool(rest)
            leave(room - rest * length, first + full, used - full)
            leave(room, first + used, count - used)
            number += full * each + rest
            left -= full * each + rest
    return np.array(rows, np.int64).reshape(-1, 5)


def cut_pieces(sizes: np.ndarray, max_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and length of each document's pieces. Only documents of over max_tokens are cut; all
    their pieces but the first are full."""
    pieces = -(-sizes // max_tokens)
    row = np.repeat(np.arange(len(sizes)), pieces)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = sizes - (pieces - 1) * max_tokens
    start = np.where(piece, first[row] + (piece - 1) * max_tokens, 0)
    return row, start, np.where(piece, max_tokens, first[row])


def encode_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The token ids of every document, end_id last, in pieces. `nth` counts the pieces of the same
    length that the same task made before."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, shard, end = load_vocabulary(tokenizer_path), TaskContext.get().partitionId(), end_id.to_bytes(4, "little")
        made = np.zeros(max_tokens + 1, np.int64)
        for batch in text_slices(batches, "text"):
            encoded = [ids + end for ids in vocabulary.encode([t or "" for t in batch.column("text").to_pylist()])]
            row, start, length = cut_pieces(np.array([len(ids) // 4 for ids in encoded]), max_tokens)
            order = np.argsort(length, kind="stable")
            own, counts = np.unique(length, return_counts=True)
            nth = np.empty(len(row), np.int64)
            nth[order] = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + made[length[order]]
            made[own] += counts
            ids = [encoded[r][4 * a:4 * (a + n)] for r, a, n in zip(row.tolist(), start.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array((start + max_tokens - 1) // max_tokens, pa.int32()),
                 pa.array(start), pa.array(length), pa.array(map(zlib.crc32, ids), pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(np.full(len(row), shard, np.int32)), pa.array(nth)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "shard", "nth"])

    return docs.select("doc_id", "text").mapInArrow(encode, _PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Each document's pieces with their place: doc_id, piece, start, length, ids_crc32, ids,
    sequence_id and offset. A sequence holds at most max_tokens tokens, without gaps. ids are
    little-endian unsigned 32-bit integers.

    A null or empty text is end_id alone. Repeated rows and rows without a doc_id are packed like any
    other; other columns are ignored. An empty table gives no pieces."""
    pieces = stored(encode_pieces(docs, tokenizer_path, max_tokens, end_id), "pieces")
    made = stored(pieces.groupBy("length", "shard").count(), "piece-counts")
    counts = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # max_tokens rows at most
    plan = plan_best_fit(counts, max_tokens)
    before = dict(zip(sorted(counts, reverse=True), np.cumsum([0, *(counts[n] for n in sorted(counts, reverse=True))]).tolist()))
    firsts = np.array([before.get(n, 0) for n in range(max_tokens + 1)])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        number = firsts[length.to_numpy()] + nth.to_numpy()
        first, sequence, each, size, offset = plan[np.searchsorted(plan[:, 0], number, side="right") - 1].T
        turn, inside = np.divmod(number - first, each)
        return pd.DataFrame({"sequence_id": sequence + turn, "offset": offset + inside * size})

    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = made.select("length", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier"))
    placed = pieces.join(shards, ["length", "shard"]).withColumn("place", place("length", F.col("nth") + F.col("earlier")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "place.*")


def training_sequences(packed: DataFrame) -> DataFrame:
    """sequence_id, ids, and the lengths of the pieces in them, over which attention shouldn't reach."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids)).alias("ids"),
        F.col("parts.length").alias("lengths"))


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every document's tokens are in sequences of at most 2048."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, source_dir, "documents"), path).drop("ids")
