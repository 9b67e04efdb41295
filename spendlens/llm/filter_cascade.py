"""URL filtering by rules held in a cascade of Bloom filters.

The first filter holds the listed keys; the second holds the corpus keys that the first wrongly
lets pass, the third the listed keys that the second lets pass, and so on until nothing is left.
Over the corpus's own keys membership is then exact, and needs a few kilobytes to megabytes in
every task in place of a join."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import read_table
from spendlens.session import shared_root

# (host, path, action). A rule covers its host and all subdomains, for paths that start with its path.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
DEFAULT_VERDICT = "allow"
HASHES = 7
BITS_PER_KEY = 10
# The largest filter that is sent to every task (128 MB, about 100 million keys).
MAX_FILTER_BITS = 1 << 30


@dataclass
class Level:
    number: int
    bits: np.ndarray

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        size = 64 * len(self.bits)
        start, step = first % size, second % size
        found = np.ones(len(first), bool)
        for k in _probes(self.number):
            at = (start + k * step) % size
            found &= (self.bits[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
        return found


def _probes(level: int) -> range:
    return range(level * HASHES + 1, (level + 1) * HASHES + 1)


def in_cascade(levels: Sequence[Level], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether each key, given by its two hashes, is listed."""
    listed = np.full(len(first), len(levels) % 2 == 1)
    undecided = np.arange(len(first))
    for i, level in enumerate(levels):
        passes = level.contains(first[undecided], second[undecided])
        listed[undecided[~passes]] = i % 2 == 1
        undecided = undecided[passes]
    return listed


def key_hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("second"), key).alias("h2")]


def build_level(number: int, keys: DataFrame, count: int) -> Level:
    """Set the keys' bits. Tasks combine them by 64-bit word before they are shuffled."""
    # A different size at each level also parts keys whose places agree at one.
    size = 64 * (max(16, math.ceil(count * BITS_PER_KEY / 64)) + number)
    if size > MAX_FILTER_BITS:
        raise ValueError(f"{count} keys need a filter over {MAX_FILTER_BITS} bits")
    places = F.array(*[F.pmod(F.pmod("h1", F.lit(size)) + k * F.pmod("h2", F.lit(size)), F.lit(size))
                       for k in _probes(number)])
    words = (keys.select(F.explode(places).alias("at"))
             .groupBy(F.shiftright("at", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")))
    bits = np.zeros(size // 64, np.uint64)
    table = words.toArrow()
    bits[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return Level(number, bits)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell listed keys (h1, h2) from all other keys of the universe."""
    shared_root(listed.sparkSession)
    include = listed.distinct()
    exclude = universe.join(include, ["h1", "h2"], "left_anti")
    levels: list[Level] = []
    while count := include.count():
        level = build_level(len(levels), include, count)
        levels.append(level)

        def passing(batches: Iterator[pa.RecordBatch], level: Level = level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                h1, h2 = (batch.column(c).to_numpy() for c in ("h1", "h2"))
                yield batch.filter(pa.array(level.contains(h1, h2)))

        include, exclude = exclude.mapInArrow(passing, "h1 long, h2 long").checkpoint(), include
    return levels


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for null or without ://."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def candidate_keys(host: Column, path: Column, label_counts: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """Every rule that could cover a URL: each suffix of its host with as many labels as some rule has,
    with each path prefix of a length that some rule has. Long hosts have no more of them than others."""
    labels = F.split(host, r"\.")
    counts = F.filter(F.array(*[F.lit(n) for n in label_counts]), lambda n: n <= F.size(labels))
    hosts = F.transform(counts, lambda n: F.array_join(F.slice(labels, -n, n), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length(path))
    return F.flatten(F.transform(hosts, lambda h: F.transform(lengths, lambda n: F.concat(h, path.substr(F.lit(1), n)))))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """page_id, host, path, the longest rule that covers the URL (null if none does), and its
    action or else the default.

    A null URL or one without :// has an empty host and path. Repeated pages each give a row, and
    other columns are ignored. If a rule is given with both actions, allow holds."""
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not rules:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    label_counts = sorted({h.count(".") + 1 for h, _, _ in rules}, reverse=True)
    keys = candidate_keys(F.col("host"), F.col("path"), label_counts, sorted({len(p) for _, p, _ in rules}))
    with_keys = urls.withColumn("keys", keys)
    universe = with_keys.select(F.explode("keys").alias("key")).select(*key_hashes(F.col("key"))).distinct()
    cascades = {}
    for action in ("block", "allow"):
        listed = [(h + p,) for h, p, a in rules if a == action]
        cascades[action] = build_cascade(
            spark.createDataFrame(listed, "key string").select(*key_hashes(F.col("key"))), universe)
    shared = spark.sparkContext.broadcast(cascades)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch.column("keys").offsets.to_numpy()
            names = batch.column("keys").flatten().to_pylist()
            first, second = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("h1", "h2"))
            allowed, blocked = (in_cascade(shared.value[a], first, second) for a in ("allow", "block"))
            rule, verdict = [], []
            offsets = offsets - offsets[0]
            for a, b in zip(offsets, offsets[1:]):
                hits = [i for i in range(a, b) if allowed[i] or blocked[i]]
                best = max(hits, key=lambda i: len(names[i]), default=None)
                rule.append(None if best is None else names[best])
                verdict.append(default if best is None else "allow" if allowed[best] else "block")
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("page_id", "host", "path")]
                                             + [pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                                             ["page_id", "host", "path", "rule", "verdict"])

    hashes = [F.transform("keys", lambda key: key_hashes(key)[0]).alias("h1"),
              F.transform("keys", lambda key: key_hashes(key)[1]).alias("h2")]
    id_type = pages.schema["page_id"].dataType.simpleString()
    return with_keys.select("*", *hashes).mapInArrow(
        judge, f"page_id {id_type}, host string, path string, rule string, verdict string")


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return judge_urls(read_table(spark, source_dir, "pages"))
