"""Groups of documents whose word shingles overlap.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a threshold.
Sets of sizes that could be linked meet in size-banded tiles. Within a tile a set is cut by hash
into segments, more of them than linked sets can differ in, so linked sets agree in some whole
segments. Each set leaves out those that most other sets share, as many as it can without losing a
link, and is compared through the others; a passage that many documents hold so brings no unrelated
ones together. Hashed bitmaps then bound the overlap from above, and the sorted sets of the pairs
left are intersected exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.llm.shingles import mixed, shingle_sets
from spendlens.llm.tables import read_table, stored, text_slices

WIDTH, PERCENT = 5, 80
# Sets that are cut into more segments than this use only as many of them, and miss a link with a
# probability of at most MISSED. With a limit of None all are used, and no link is missed.
SEGMENTS = 64
MISSED = 1e-7
BITMAP_WORDS = 8
# Ids up to this number (8 MB) are sent to every task to pick documents; more are joined.
BROADCAST_IDS = 1_000_000


@lru_cache(maxsize=4)
def _bands(percent: int) -> np.ndarray:
    """The smallest set size of each band. A set links only to sets of its own and the next bands."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges)


@lru_cache(maxsize=1024)
def _tile(number: int, percent: int, limit: int | None) -> tuple[int, int, int]:
    """How many segments a tile's sets are cut into, in how many elements linked ones may differ, and,
    if only `limit` segments are used, how many of them a set can leave out."""
    smallest, largest = int(_bands(percent)[number]), int(_bands(percent)[number + 1]) - 1
    differ = (largest + largest * 100 // percent) * (100 - percent) // (100 + percent)
    segments, spare = differ * 5 // 4 + 1, 0
    if limit is not None and segments > limit:
        # Linked sets agree in a segment that none of the differing elements falls into, if any falls into it.
        agree = math.exp(-differ / segments) - math.exp(-smallest / segments)
        missed = lambda most: sum(math.comb(limit, k) * agree ** k * (1 - agree) ** (limit - k) for k in range(most + 1))
        while missed(spare + 1) <= MISSED:
            spare += 1
    return segments, differ, spare


def segment_keys(shingles: np.ndarray, percent: int, limit: int | None = SEGMENTS) -> tuple[np.ndarray, int]:
    """The keys of a set's segments, odd for one of its tiles and even for the other, and how many it can
    leave out in each tile: if two linked sets both leave out their first keys, in an order that is the
    same for all sets, they still share one."""
    if not len(shingles):
        return shingles, 0
    band = int(np.searchsorted(_bands(percent), len(shingles), side="right")) - 1
    keys, spares = [], []
    for tile in {band, max(band - 1, 0)}:
        segments, differ, spare = _tile(tile, percent, limit)
        sampled = limit is not None and segments > limit
        for cut in range(64):
            # An empty segment says nothing. If that leaves too few for a sure match, the set is cut
            # anew; so is any other set that depends on the next cut.
            values = mixed(shingles + np.uint64(cut * 0x5851F42D + 1))
            at = (values >> np.uint64(20)) % np.uint64(segments)
            if sampled:
                values, at = values[at < limit], at[at < limit]
            order = np.argsort(at, kind="stable")
            at, values = at[order], values[order]
            first = np.flatnonzero(np.append(True, at[1:] != at[:-1])[:len(at)])
            if len(at):
                key = mixed(np.add.reduceat(values, first) + at[first] * np.uint64(64) + np.uint64(cut) + np.uint64(tile << 40))
                keys.append((key | np.uint64(1)) ^ np.uint64(tile & 1))
            if sampled or len(first) > differ:
                # A set that was cut anew may share a single key of an earlier cut.
                spares.append(spare if sampled else len(first) - differ - 1 if cut == 0 else 0)
                break
        else:
            spares.append(0)
    return np.unique(np.concatenate(keys)) if keys else shingles[:0], min(spares)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """For each hash bucket whether it holds an odd number of shingles. Two sets differ in at least
    as many shingles as their bitmaps do in bits."""
    bits = np.bincount((shingles & np.uint64(64 * BITMAP_WORDS - 1)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _signatures(docs: DataFrame, width: int, percent: int, limit: int | None) -> DataFrame:
    """doc_id, size, two hashes of the whole set, bitmap, segment keys and how many of these to spare."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), width))
            keys, spares = zip(*[segment_keys(s, percent, limit) for s in sets])
            ends = np.append(0, np.cumsum([len(k) for k in keys])).astype(np.int32)
            bitmaps = np.concatenate([bitmap(s) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(np.array([mixed(s).sum() for s in sets], np.uint64).view(np.int64)),
                 pa.array(np.array([mixed(s + np.uint64(7)).sum() for s in sets], np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BITMAP_WORDS, bitmaps),
                 pa.ListArray.from_arrays(ends, np.concatenate(keys).view(np.int64)), pa.array(spares, pa.int32())],
                ["doc_id", "n", "h1", "h2", "bitmap", "keys", "spare"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n long, h1 long, h2 long, bitmap array<long>, keys array<long>, spare int")


def _may_link(percent: int) -> Column:
    """Whether sizes and bitmaps of sets a and b allow the threshold."""
    differ = sum((F.bit_count(F.col("a.bitmap")[i].bitwiseXOR(F.col("b.bitmap")[i])) for i in range(BITMAP_WORDS)), F.lit(0))
    total = F.col("a.n") + F.col("b.n")
    return ((100 + percent) * differ <= (100 - percent) * total) & (
        100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))


def _linked(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose exact similarity reaches the threshold."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "set"])

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = np.concatenate([left, right])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    contents = stored(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
                      .mapInArrow(sets, "doc_id long, set binary"), "candidate-sets")
    both = (pairs.join(contents.toDF("a", "left"), "a").join(contents.toDF("b", "right"), "b"))
    return both.mapInArrow(intersect, "a long, b long")


def similar_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, segments: int | None = SEGMENTS) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, itself included.

    Sets are distinct shingles of `width` words; a shorter text is one shingle. Documents without
    words are linked with nothing, as are those without a doc_id. Equal sets are one set to all
    steps but the last, so copies cost no comparisons. Repeated rows give a row each; other columns
    are ignored. With segments=None large sets are sure to find all links too, for more keys to shuffle."""
    signed = stored(_signatures(docs, width, percent, segments), "shingle-signatures")
    sets = stored(signed.where("n > 0 and doc_id is not null").groupBy("n", "h1", "h2").agg(
        F.min("doc_id").alias("id"), F.min_by(F.struct("bitmap", "keys", "spare"), "doc_id").alias("signature"))
        .select("id", "n", "h1", "h2", "signature.*"), "distinct-sets")

    keyed = sets.select("id", "spare", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("sets")).where("sets > 1")
    # A list holds one set's own keys in one tile, the most shared ones first.
    own = keyed.join(shared, "key").groupBy("id", F.col("key").bitwiseAND(1)).agg(
        F.sort_array(F.collect_list(F.struct("sets", "key", "first")), asc=False).alias("keys"), F.min("spare").alias("spare"))
    keyed = stored(own.select("id", F.explode(F.slice("keys", F.col("spare") + 1, F.size("keys"))).alias("k"))
                   .select("id", "k.key", "k.first"), "shared-keys")
    known = sets.select("id", "n", "bitmap")

    # First each set is compared with the first one of its tiles.
    first = keyed.where("id > first").select(F.col("first").alias("x"), F.col("id").alias("y")).distinct()
    pairs = (first.join(known.alias("a"), F.col("x") == F.col("a.id")).join(known.alias("b"), F.col("y") == F.col("b.id"))
             .where(_may_link(percent)).select(F.col("x").alias("a"), F.col("y").alias("b")))
    links = stored(_linked(stored(pairs, "candidate-pairs"), docs, width, percent), "links")
    parts = connected_components(links)

    # Then, in tiles that still hold several components, all sets of different components.
    rows = keyed.join(parts, keyed["id"] == parts["node"], "left").select("key", "id", F.coalesce("component", "id").alias("part"))
    counts = rows.groupBy("key", "part").count()
    open_keys = counts.groupBy("key").agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    rows = stored(rows.join(open_keys, "key").join(known, "id").select("key", "id", "part", "main", "n", "bitmap"), "open-tiles")
    a, b = rows.where("part != main").alias("a"), rows.alias("b")
    apart = (F.col("a.part") != F.col("b.part")) & ((F.col("b.part") == F.col("b.main")) | (F.col("a.id") < F.col("b.id")))
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & apart & _may_link(percent))
    pairs = stored(pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct(), "candidate-pairs")
    more = _linked(pairs, docs, width, percent)
    parts = connected_components(links.unionByName(more))

    groups = sets.select("n", "h1", "h2", "id").join(parts, F.col("id") == F.col("node"), "left").select(
        "n", "h1", "h2", F.coalesce("component", "id").alias("component_id"))
    return (signed.select("doc_id", "n", "h1", "h2").join(groups, ["n", "h1", "h2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without those of a group whose smallest doc_id is another's. Rows without a
    doc_id stay, and rows that share one stay or go together."""
    dropped = similar_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their distinct four-word shingles."""
    return similar_groups(read_table(spark, source_dir, "documents"), width=4, percent=85)
