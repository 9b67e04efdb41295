"""Removal of byte strings that occur earlier in the corpus.

This is prefix doubling over sampled positions. A string of LENGTH bytes is represented by the
position in it whose SEED-byte start has the smallest hash, so equal strings are represented at
equal places and one position stands for a run of overlapping strings. Positions are ranked by
hash on growing strings: SEED bytes, then about two thirds of LENGTH, then LENGTH. After each
round those with a unique rank drop out, as a string can't repeat if a part of it doesn't; runs
that repeat as a whole are settled at once. What is left to sort shrinks with each round, and the
texts are read again rather than shuffled. The last round moves the bytes of what is left, which
take less room than a row for each string."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.filter_cascade import BITS_PER_KEY, MAX_FILTER_BITS, Level, build_level
from spendlens.llm.shingles import prefix_hashes, substring_hashes
from spendlens.llm.tables import read_table, stored, text_bytes, text_slices

LENGTH = 100
SEED = 32
# Text searched at once: the working arrays of so much stay in the processor's cache.
SCAN_BYTES = 128 << 10
# Parts of runs around the same bytes that one task compares; more of them are spread over all tasks.
CROWD = 100_000
_PART = "seed long, whole long, doc_id long, start long, strings long"
_REMOVED = "array<struct<start:long,stop:long>>"
_PIECES = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_PLACE_BITS = 28  # places in a slice of texts; the rest of a sampling key is hash


class Runs(NamedTuple):
    """Runs of strings with one representative, of all texts in a slice. Places count from the
    slice's first byte."""

    data: np.ndarray
    sums: np.ndarray
    row: np.ndarray
    origin: np.ndarray  # where the run's text begins
    first: np.ndarray   # the first and the last string of the run
    last: np.ndarray
    place: np.ndarray   # the representative
    seed: np.ndarray    # hash of the bytes there


def find_runs(texts: pa.Array, length: int, seed: int) -> Runs:
    data, offsets = text_bytes(texts)
    span = length - seed + 1
    sums = prefix_hashes(data)
    places = np.arange(max(len(data) - seed + 1, 0))
    hashes = substring_hashes(sums, places, places + seed)
    if len(data) >> _PLACE_BITS:
        raise ValueError(f"a text of over {1 << _PLACE_BITS} bytes")
    # Of equal hashes the leftmost counts, which again depends on the string alone.
    keys = (hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | places.astype(np.uint64)
    blocks = np.append(keys, np.full(-len(keys) % span, ~np.uint64(0))).reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    sizes = np.diff(offsets)
    starts = np.flatnonzero(np.arange(len(data)) <= np.repeat(offsets[1:] - length, sizes))
    place = (np.minimum(behind[starts], ahead[starts + span - 1]) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    begins = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else starts
    ends = np.append(begins[1:], len(place))[:len(begins)] - 1
    first, last, place = starts[begins], starts[ends], place[begins]
    row = np.searchsorted(offsets, first, side="right") - 1
    return Runs(data, sums, row, offsets[row], first, last, place, hashes[place])


def _scan(docs: DataFrame, emit: Callable[[Runs, np.ndarray], dict[str, np.ndarray]], columns: str,
          length: int, seed: int) -> DataFrame:
    """What `emit` makes of the runs, and their doc_ids, of every slice of the texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SCAN_BYTES):
            runs = find_runs(batch.column("text"), length, seed)
            made = {k: pa.array(v) for k, v in emit(runs, batch.column("doc_id").to_numpy()[runs.row]).items()}
            yield pa.RecordBatch.from_pydict({k: v.view(pa.int64()) if v.type == pa.uint64() else v for k, v in made.items()})

    return docs.mapInArrow(scan, columns)


def _second(h1: np.ndarray) -> np.ndarray:
    return (h1.view(np.uint64) >> np.uint64(21)).view(np.int64)


def _filter_of(keys: DataFrame) -> Level | None:
    """A Bloom filter of a table of hashes `h1`, for tasks to leave out most others; none if it were
    too large to send, when nothing is left out."""
    keys = keys.select("h1", F.shiftrightunsigned("h1", 21).alias("h2"))
    count = keys.count()
    return build_level(0, keys, count) if count * BITS_PER_KEY < MAX_FILTER_BITS else None


def _passes(level: Level | None, h1: np.ndarray) -> np.ndarray:
    h1 = h1.view(np.int64)
    return np.ones(len(h1), bool) if level is None else level.contains(h1, _second(h1))


# The same hash of a place in a document for numpy and for Spark: shifts don't overflow.
def _place_hash(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    x = (ids.astype(np.int64) << 24 ^ starts).view(np.uint64)
    for _ in range(2):
        x = x ^ x << np.uint64(13)
        x = x ^ x >> np.uint64(7)
        x = x ^ x << np.uint64(17)
    return x


def _place_hash_column(rows: DataFrame) -> DataFrame:
    rows = rows.select(F.shiftleft("doc_id", 24).bitwiseXOR(F.col("start")).alias("h1"))
    for _ in range(2):
        for shift in (F.shiftleft("h1", 13), F.shiftrightunsigned("h1", 7), F.shiftleft("h1", 17)):
            rows = rows.select(F.col("h1").bitwiseXOR(shift).alias("h1"))
    return rows


def _repeated(keys: DataFrame, name: str) -> Level | None:
    return _filter_of(stored(keys.groupBy("h1").count().where("count > 1").select("h1"), name))


def _after_first(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """The rows that an equal row at an earlier place has."""
    return rows.join(firsts.select("seed", "whole", "at"), ["seed", "whole"]).where(
        F.struct("doc_id", "start") != F.struct("at.doc_id", "at.start"))


def _pieces(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of several pieces of the data, which may overlap."""
    ends = np.cumsum(sizes)
    at = np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])


def _repeated_singly(parts: DataFrame, length: int) -> DataFrame:
    """The strings in the parts' bytes that also start earlier. Equal strings have an equal seed, so
    the parts meet by their seed and are taken apart only there. Where very many share a seed, their
    strings are spread over all tasks instead, to the same result."""

    def strings(parts: DataFrame) -> DataFrame:
        each = parts.select("*", F.explode(F.sequence(F.lit(0), F.octet_length("part") - length)).alias("i"))
        return each.select("seed", F.xxhash64(F.substring("part", F.col("i") + 1, F.lit(length))).alias("whole"),
                           "doc_id", (F.col("start") + F.col("i")).alias("start"))

    crowded = parts.groupBy("seed").count().where(F.col("count") > CROWD).select("seed")
    together = strings(parts.join(crowded, "seed", "left_anti").repartition("seed"))
    turn = F.rank().over(Window.partitionBy("seed", "whole").orderBy("doc_id", "start"))
    spread = strings(parts.join(crowded, "seed", "left_semi"))
    firsts = spread.groupBy("seed", "whole").agg(F.min(F.struct("doc_id", "start")).alias("at"), F.count("*").alias("n")).where("n > 1")
    return together.withColumn("turn", turn).where("turn > 1").drop("turn").unionByName(
        _after_first(spread, firsts).select("seed", "whole", "doc_id", "start"))


def _settle(runs: DataFrame, length: int) -> tuple[DataFrame, Level | None]:
    """What to remove of runs that repeat as a whole, which is all but the first; and the places of
    the first ones that may still share some of their strings, as their seed begins other runs too."""
    firsts = stored(runs.groupBy("seed", "whole").agg(F.min(F.struct("doc_id", "start")).alias("at"), F.count("*").alias("n")), "first-runs")
    contested = firsts.groupBy("seed").count().where("count > 1").select("seed")
    places = stored(firsts.join(contested, "seed").select("at.*"), "open-runs")
    later = _after_first(runs, firsts.where("n > 1")).select("doc_id", "start", (F.col("start") + F.col("strings") - 1 + length).alias("stop"))
    return later, _filter_of(_place_hash_column(places))


def repeated_strings(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """doc_id, start and stop of pieces covered by strings of `length` bytes that also start earlier:
    in a document with a smaller doc_id, or further ahead in the same one. Pieces may overlap.

    A null or short text has none. Rows without a doc_id are ignored, and rows that share one count
    as the same place, not as repeats of each other."""
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    before = (length - seed + 1) // 2
    after = length - seed - before + 1

    # Round 1: strings of `seed` bytes.
    level = _repeated(_scan(docs, lambda runs, ids: {"h1": runs.seed}, "h1 long", length, seed), "repeated-seeds")

    def whole_runs(runs: Runs, ids: np.ndarray) -> dict[str, np.ndarray]:
        keep = _passes(level, runs.seed)
        first, last, place = runs.first[keep], runs.last[keep], runs.place[keep]
        return {"seed": runs.seed[keep], "whole": substring_hashes(runs.sums, first, last + length)
                + (place - first).astype(np.uint64), "doc_id": ids[keep], "start": first - runs.origin[keep],
                "strings": last - first + 1}

    runs = stored(_scan(docs, whole_runs, _PART, length, seed), "runs")
    settled, open_runs = _settle(runs, length)

    def halves(runs: Runs, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """The open runs in two parts each, by a longer string around the seed that all strings of the
        part hold: run, first and last string, and the hash of the longer string."""
        run = np.flatnonzero(_passes(open_runs, _place_hash(ids, runs.first - runs.origin)))
        first, last, turn = runs.first[run], runs.last[run], runs.place[run] - before
        left, right = first <= turn, last > turn
        ahead = substring_hashes(runs.sums, turn[left], turn[left] + before + seed)
        behind = ~substring_hashes(runs.sums, turn[right] + before, turn[right] + before + seed + after)
        return (np.append(run[left], run[right]), np.append(first[left], np.maximum(turn + 1, first)[right]),
                np.append(np.minimum(turn, last)[left], last[right]), np.append(ahead, behind))

    def half_runs(runs: Runs, ids: np.ndarray) -> dict[str, np.ndarray]:
        run, first, last, core = halves(runs, ids)
        return {"seed": core, "whole": substring_hashes(runs.sums, first, last + length)
                + (runs.place[run] - first).astype(np.uint64), "doc_id": ids[run], "start": first - runs.origin[run],
                "strings": last - first + 1}

    # Round 2: strings of seed + before, or seed + after, bytes.
    half_settled, open_halves = _settle(stored(_scan(docs, half_runs, _PART, length, seed), "half-runs"), length)

    def open_parts(runs: Runs, ids: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        run, first, last, core = halves(runs, ids)
        keep = _passes(open_halves, _place_hash(ids[run], first - runs.origin[run]))
        run, first, last = run[keep], first[keep], last[keep]
        return {"seed": core[keep], "doc_id": ids[run], "start": first - runs.origin[run],
                "part": _pieces(runs.data, first, last - first + length)}

    # Round 3: strings of `length` bytes.
    parts = stored(_scan(docs, open_parts, "seed long, doc_id long, start long, part binary", length, seed), "parts")
    return settled.unionByName(half_settled).unionByName(_repeated_singly(parts, length).select(
        "doc_id", "start", (F.col("start") + length).alias("stop")))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's pieces in order, with those that overlap or touch made one."""
    for batch in batches:
        merged = []
        for starts, stops in zip(batch.column("starts"), batch.column("stops")):
            starts, stops = starts.values.to_numpy(), stops.values.to_numpy()
            order = np.argsort(starts)
            starts, reach = starts[order], np.maximum.accumulate(stops[order])
            gap = starts[1:] > reach[:-1]
            merged.append([{"start": a, "stop": b} for a, b in
                           zip(starts[np.append(True, gap)].tolist(), reach[np.append(gap, True)].tolist())])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(merged, _PIECES)], ["doc_id", "removed"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        removed = [pieces or [] for pieces in batch.column("removed").to_pylist()]
        kept = []
        for begin, end, pieces in zip(offsets, offsets[1:], removed):
            edges = [begin, *(begin + p[side] for p in pieces for side in ("start", "stop")), end]
            kept.append(b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, _PIECES),
                                          pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, removed (an array of start and stop of the removed pieces, none touching the
    next) and kept, the bytes left of the text, which may end inside a character.

    See repeated_strings for nulls and repeated rows; other columns are ignored."""
    spans = repeated_strings(docs, length).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    removed = stored(spans.mapInArrow(_merge, f"doc_id long, removed {_REMOVED}"), "removed")
    level = _filter_of(removed.select(F.xxhash64("doc_id").alias("h1")))

    @F.pandas_udf("boolean")
    def may_repeat(h1: pd.Series) -> pd.Series:
        return pd.Series(_passes(level, h1.to_numpy()))

    # Only texts that lose something have to meet their pieces.
    docs = docs.select("doc_id", "text", may_repeat(F.xxhash64("doc_id")).alias("cut"))
    text = F.coalesce("text", F.lit(""))
    untouched = docs.where(~F.col("cut")).select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.array().cast(_REMOVED).alias("removed"),
        text.cast("binary").alias("kept"))
    return docs.where("cut").drop("cut").join(removed, "doc_id", "left").mapInArrow(
        _cut, f"doc_id long, n_bytes long, removed {_REMOVED}, kept binary").unionByName(untouched)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once strings of 100 bytes that occur earlier are removed."""
    cut = remove_repeats(read_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
