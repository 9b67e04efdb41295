"""Finding benchmark items that leaked into documents, also when words were changed.

Texts are compared as words, in windows of an item's size. A random walk embeds a window so that
few edits change few places of the embedding; windows and items that agree in some sampled places
of one of several embeddings are candidates, and their edit distance is then computed exactly."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.shingles import mixed, running_hashes, substring_hashes, word_hashes
from spendlens.llm.tables import read_table, text_slices

# A leak differs from its item in at most this share of the item's words.
MAX_EDITS = 0.2
# Shorter items also occur in texts that never saw the benchmark. Pass 1 to search for all, such as
# items in a script without spaces, which are a single word.
MIN_WORDS = 8
# An unchanged item is always found. With these numbers so are over 99 in 100 of those with a tenth
# of the words changed.
EMBEDDINGS = 6
TABLES = 4
SAMPLED = 3
# Benchmarks are matched in blocks of about this many bytes, each sent to every task.
BLOCK_BYTES = 32 << 20


def edit_distance_within(pattern: np.ndarray, text: np.ndarray) -> int:
    """The smallest edit distance of the pattern to any stretch of the text.

    One column of the distance table is kept as two integers, whose bits say where it goes up and
    down by one from one word of the pattern to the next."""
    size, places = len(pattern), defaultdict(int)
    for i, word in enumerate(pattern.tolist()):
        places[word] |= 1 << i
    everything, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score = everything, 0, size
    best = size
    for word in text.tolist():
        same = places.get(word, 0)
        diagonal = ((((same & up) + up) ^ up) | same | down) & everything
        rises, falls = down | (everything & ~(diagonal | up)), up & diagonal
        score += bool(rises & top) - bool(falls & top)
        rises, falls = (rises << 1) & everything, (falls << 1) & everything
        up, down = falls | (everything & ~(diagonal | rises)), rises & diagonal
        best = min(best, score)
    return best


def sampled_places(size: int, embedding: int) -> np.ndarray:
    """For each table the places of the embedding it compares."""
    return np.random.default_rng([embedding, size]).integers(0, 2 * size, (TABLES, SAMPLED))


def embedding_keys(words: np.ndarray, starts: np.ndarray, stops: np.ndarray, size: int, embedding: int) -> np.ndarray:
    """TABLES keys for each stretch of words. Each step of the walk notes the current word and, by a
    coin that the step and the word decide, stays or goes on to the next."""
    sampled = sampled_places(size, embedding)
    notes = np.zeros((2 * size, len(starts)), np.uint64)
    at = starts.copy()
    padded = np.append(words, np.uint64(0))
    for step in range(2 * size):
        word = np.where(at < stops, padded[np.minimum(at, len(words))], np.uint64(0))
        notes[step] = word
        at += (mixed(word + np.uint64(embedding * 65_537 + step * 31 + 1)) >> np.uint64(63)).astype(np.int64)
    keys = np.zeros((TABLES, len(starts)), np.uint64)
    for table in range(TABLES):
        for place in sampled[table]:
            keys[table] = mixed(keys[table] + notes[place] + np.uint64(table + 1))
    return keys


@dataclass
class Band:
    """Items of about the same number of words, ready to be looked up."""

    size: int
    known_pairs: int  # how many of the items' pairs of neighbours a match has at least
    tables: list[tuple[np.ndarray, np.ndarray]]  # for each embedding and table sorted keys and their items


@dataclass
class Items:
    ids: list[int]
    words: list[np.ndarray]
    pairs: np.ndarray
    bands: list[Band]


def _pairs(words: np.ndarray) -> np.ndarray:
    return mixed(words[:-1] * np.uint64(3) + words[1:])


def _again(pairs: np.ndarray) -> np.ndarray:
    """Which pairs equal the one before."""
    return np.append(False, pairs[1:] == pairs[:-1])[:len(pairs)]


def index_items(ids: pa.Array, texts: pa.Array, max_edits: float, min_words: int) -> Items:
    hashes, offsets, _, _ = word_hashes(texts)
    known = [(i, hashes[a:b]) for i, a, b in zip(ids.to_pylist(), offsets, offsets[1:]) if b - a >= max(min_words, 1)]
    words, bands, size = [w for _, w in known], [], max(min_words, 1)
    while size <= max(map(len, words), default=0):
        following = max(size + 1, size * 6 // 5)
        members = np.array([k for k, w in enumerate(words) if size <= len(w) < following], np.int64)
        if len(members):
            flat = np.concatenate([words[k][:size] for k in members])
            starts = np.arange(len(members)) * size
            tables = []
            for embedding in range(EMBEDDINGS):
                for keys in embedding_keys(flat, starts, starts + size, size, embedding):
                    order = np.argsort(keys, kind="stable")
                    tables.append((keys[order], members[order]))
            # An edit spoils two pairs at most. A pair equal to the one before isn't counted.
            spoiled = 2 * math.floor(max_edits * (following - 1)) + 1 + max(int(_again(_pairs(words[k][:size])).sum()) for k in members)
            bands.append(Band(size, min(max(size - 1 - spoiled, 1), size - 1), tables))
        size = following
    pairs = np.unique(np.concatenate([_pairs(w) for w in words])) if words else np.zeros(0, np.uint64)
    return Items([i for i, _ in known], words, pairs, bands)


def _candidates(items: Items, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Distinct (window start, item) of windows whose embedding agrees with an item's."""
    found = [np.zeros((0, 2), np.int64)]
    ends = np.repeat(offsets[1:], np.diff(offsets))
    pairs, sums = _pairs(words), running_hashes(words)
    maybe = np.zeros(1 << 20, bool)
    maybe[items.pairs & np.uint64((1 << 20) - 1)] = True
    known = maybe[pairs & np.uint64((1 << 20) - 1)]
    near = np.flatnonzero(known)
    known[near] = np.isin(pairs[near], items.pairs) & ~_again(pairs)[near]
    counts = np.append(0, np.cumsum(known))
    for band in items.bands:
        stops = np.minimum(np.arange(len(words)) + band.size, ends)
        enough = counts[np.maximum(stops - 1, 0)] - counts[:len(words)] >= band.known_pairs
        starts = np.flatnonzero(enough)
        # Of equal windows of one document the first is enough.
        same = substring_hashes(sums, starts, stops[starts]) ^ mixed(ends[starts].astype(np.uint64))
        starts = starts[np.unique(same, return_index=True)[1]]
        for block in np.array_split(starts, len(starts) // 100_000 + 1) if len(starts) else ():
            for embedding in range(EMBEDDINGS):
                keys = embedding_keys(words, block, stops[block], band.size, embedding)
                for table, own in enumerate(keys):
                    listed, members = band.tables[embedding * TABLES + table]
                    low, high = np.searchsorted(listed, own, "left"), np.searchsorted(listed, own, "right")
                    hits = np.repeat(np.arange(len(own)), high - low)
                    at = np.arange(len(hits)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
                    found.append(np.stack([block[hits], members[low[hits] + at]], axis=1))
            found = [np.unique(np.concatenate(found), axis=0)]
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found), axis=0)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, item_id and edits (words to insert, delete or replace) for each item that a document
    holds.

    Upper and lower case of A-Z are the same. Null and empty texts, and items under min_words words,
    match nothing. An item that a document holds twice gives one row; repeated rows of documents or
    items count once. Other columns are ignored."""
    spark = docs.sparkSession
    benchmark = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        items = spark.sparkContext.broadcast(index_items(
            rows["item_id"].combine_chunks(), pa.concat_arrays(rows["text"].chunks) if len(rows) else pa.array([], pa.string()),
            max_edits, min_words))

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index: Items = items.value
            for batch in text_slices(batches, "text"):
                words, offsets, _, _ = word_hashes(batch.column("text"))
                if not len(words):
                    continue
                best: dict[tuple[int, int], int] = {}
                for start, item in _candidates(index, words, offsets).tolist():
                    row = int(np.searchsorted(offsets, start, side="right")) - 1
                    pattern = index.words[item]
                    allowed = math.floor(max_edits * len(pattern))
                    if best.get((row, item)) == 0:
                        continue
                    first = max(start - allowed, int(offsets[row]))
                    last = min(start + len(pattern) + allowed, int(offsets[row + 1]))
                    edits = edit_distance_within(pattern, words[first:last])
                    if edits <= allowed:
                        best[row, item] = min(best.get((row, item), edits), edits)
                if best:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array([row for row, _ in best])), pa.array([index.ids[i] for _, i in best], pa.int64()),
                         pa.array(best.values(), pa.int64())], ["doc_id", "item_id", "edits"])

        found.append(docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, edits long"))
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents that hold no benchmark item. Rows without a doc_id stay."""
    leaks = benchmark_leaks(docs, benchmark, min_words=min_words).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def leaked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much it was changed."""
    return benchmark_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
