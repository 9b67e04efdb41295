"""How quality filters interact: what each removes alone, after others, and in every order.

Which subsets of the filters a document survives is a truth table of one bit per subset, a 32-bit
word for five filters. Counting the documents that survive each subset is then a positional popcount
of all words, made with carry-save adders: they add words bit by bit, three at a time, without
unpacking them. Every figure of the audit follows from these 32 counts, so no order of the filters
has to be run."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.quality import text_words
from spendlens.llm.tables import read_table, stored

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = r"[#$%&*|]"
# A: few words, B: repetitive words, C: many capitals, D: symbols, E: a copy of an earlier document.
FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
_AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                 "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> Column:
    """A bit for each of the filters A to D that the text fails."""
    words = text_words(text)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [F.size(words) < MIN_WORDS, 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
             100 * capitals > MAX_CAPITAL_PERCENT * F.length(text), text.rlike(SYMBOLS)]
    return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))


def survival_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each document its part, labels, and word: bit s is set if it fails no filter of subset s.

    A null text is an empty one, a null part the empty string. Of equal texts, those with the smallest
    doc_id aren't copies; rows without a doc_id never are. A document with several labels has each that
    one of them gives it; one without labels is neither good nor toxic."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("fails"),
                              F.unhex(F.sha1(text)).alias("digest")), "filter-failures")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    labels = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    survived = F.array(*[F.lit(sum(1 << s for s in range(ALL + 1) if not s & fails)) for fails in range(ALL + 1)])
    return rows.join(first, ["doc_id", "digest"], "left").join(labels, "doc_id", "left").select(
        "doc_id", "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
        F.get(survived, F.col("fails") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).cast("long").alias("word"))


def positional_counts(words: np.ndarray) -> np.ndarray:
    """For each of the 32 bits, how many of the words have it set."""
    totals, weight, columns = np.zeros(32, np.int64), 0, [words]
    while columns:
        words, carries = columns.pop(), []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = np.split(words, [third, 2 * third, 3 * third])
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.concatenate([odd ^ c, rest])
        for word in words:
            totals += (word >> np.arange(32, dtype=np.uint32) & np.uint32(1)).astype(np.int64) << weight
        columns, weight = [np.concatenate(carries)] if carries else [], weight + 1
    return totals


def subset_survivors(words: DataFrame) -> DataFrame:
    """part, subset, and how many documents, good ones and toxic ones survive it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            place = parts.indices.to_numpy()
            order = np.argsort(place, kind="stable")
            word, good, toxic = (batch.column(c).to_numpy(zero_copy_only=False)[order] for c in ("word", "good", "toxic"))
            word = word.astype(np.uint32)
            starts = np.searchsorted(place[order], np.arange(len(parts.dictionary) + 1))
            counts = [[positional_counts(w[keep]) for keep in (slice(None), good[a:b], toxic[a:b])]
                      for a, b in itertools.pairwise(starts) for w in [word[a:b]]]
            columns = np.array(counts, np.int64).reshape(-1, 3, ALL + 1).transpose(1, 0, 2).reshape(3, -1)
            names = parts.dictionary.take(pa.array(np.repeat(np.arange(len(parts.dictionary)), ALL + 1)))
            yield pa.RecordBatch.from_arrays(
                [names, pa.array(np.tile(np.arange(ALL + 1, dtype=np.int32), len(parts.dictionary))), *map(pa.array, columns)],
                ["part", "subset", "survivors", "good", "toxic"])

    counted = words.select("part", "good", "toxic", "word").mapInArrow(count, "part string, subset int, survivors long, good long, toxic long")
    return counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("survivors", "good", "toxic")])


def audit_orders(part: str, survivors: list[int], good: list[int], toxic: list[int]) -> Iterator[tuple]:
    """A row for every order of the filters and every step, from the survivors of each subset."""
    size = len(FILTERS)
    shares = {}
    for i, name in enumerate(FILTERS):
        others = [s for s in range(ALL + 1) if not s >> i & 1]
        shares[name] = sum(math.factorial(s.bit_count()) * math.factorial(size - 1 - s.bit_count())
                           * (survivors[s] - survivors[s | 1 << i]) for s in others)
    for order in itertools.permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            after = before | bit
            removed = survivors[before] - survivors[after]
            yield (part, "".join(order), step, survivors[after], removed, survivors[0] - survivors[bit] - removed,
                   survivors[ALL ^ bit] - survivors[ALL], good[before] - good[after], toxic[before] - toxic[after], shares[name])
            before = after


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: documents kept and removed, those that fail the
    step's filter but were removed earlier, those that fail only this filter, good and toxic ones
    removed, and the filter's removals summed over all orders. See survival_words for odd rows; an
    empty table gives no parts."""

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in _AUDIT_SCHEMA.split(", ")]
        for batch in batches:
            for row in batch.to_pylist():
                counts = [[c[k] for c in row["counts"]] for k in ("survivors", "good", "toxic")]
                columns = list(zip(*audit_orders(row["part"], *counts)))
                types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    counts = F.sort_array(F.collect_list(F.struct("subset", "survivors", "good", "toxic"))).alias("counts")
    return subset_survivors(survival_words(docs, labels)).groupBy("part").agg(counts).mapInArrow(audit, _AUDIT_SCHEMA)


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit of all documents, by language."""
    return filter_interactions(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
