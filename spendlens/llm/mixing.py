"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times whose mean is its source's target repetition
rate. The number is found by inverting the Poisson distribution at a hash of the document's id,
so a rerun, or a retried task, repeats the same documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import read_table, stored

SEED = 20240229
# Sources up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_SOURCES = 10_000
# A larger mean is drawn as a sum of equal parts, whose probabilities neither underflow nor need
# more than PART_TERMS terms to leave less than 2**-53 out.
PART_RATE = 8.0
PART_TERMS = 50


def hash_uniform(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") / float(1 << 53)


def poisson_table(rate: Column) -> list[Column]:
    """Into how many equal parts a rate is split, none above PART_RATE, and the cumulative Poisson
    probabilities of 0, 1, ... for one part."""
    parts = F.greatest(F.ceil(rate / PART_RATE), F.lit(1))
    mean = rate / parts
    start = F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("sums"))
    sums = F.aggregate(
        F.sequence(F.lit(1), F.lit(PART_TERMS)), start,
        lambda acc, k: F.struct((acc["term"] * mean / k).alias("term"), F.array_append(
            acc["sums"], F.element_at(acc["sums"], -1) + acc["term"] * mean / k).alias("sums")),
        lambda acc: acc["sums"])
    return [parts.cast("int").alias("parts"), sums.alias("cumulative")]


def poisson_count(parts: Column, cumulative: Column, *seed: Column) -> Column:
    """A Poisson number by inversion: for each part, how many cumulative probabilities its uniform
    number reaches."""
    draws = F.transform(F.sequence(F.lit(1), parts), lambda i: hash_uniform(*seed, i))
    return F.aggregate(draws, F.lit(0), lambda n, u: n + F.size(F.filter(cumulative, lambda c: c <= u)))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None,
                     total_chars: float | None = None) -> DataFrame:
    """How often each source's documents must be repeated, on average, for its share of the mixed
    characters to be its weight. Sources without a weight are left out; without weights all
    sources get equal shares. total_chars is the size of the mix, by default that of the input."""
    sizes = (docs.groupBy("source").agg(F.sum(F.char_length("text")).alias("chars"))
             .where("chars > 0").withColumn("weight", F.lit(1.0)))
    if weights is not None:
        listed = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        sizes = sizes.drop("weight").join(listed, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    sizes = stored(sizes, "source-sizes")
    sums = sizes.agg(F.sum("weight").alias("weight"), F.sum("chars").alias("chars")).first()
    total = float(total_chars if total_chars is not None else sums["chars"] or 0)
    return sizes.select("source", (F.col("weight") / (sums["weight"] or 1.0) * total / F.col("chars")).alias("rate"))


def mixed_order(seed: int = SEED) -> Column:
    """What the mixed documents are sorted by, from their columns doc_id and copy."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("copy"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = SEED,
                total_chars: float | None = None) -> DataFrame:
    """The documents, each repeated as its source requires, in random order over all partitions.
    `copy` numbers the repetitions of a document from 0.

    A null source is a source of its own. Rows that share a doc_id and text are repeated alike.
    Sources without any text are left out. All other columns are kept; one named `copy` is replaced."""
    docs = docs.drop("copy")
    rates = repetition_rates(docs, weights, total_chars)
    few = rates.count() <= BROADCAST_SOURCES
    rates = rates.select(F.col("source").alias("rated_source"), *poisson_table(F.col("rate")))
    # The documents travel whole, so that none of their columns meets one of these.
    rows = docs.select("source", "doc_id", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    counted = rows.join(F.broadcast(rates) if few else rates, F.col("source").eqNullSafe(F.col("rated_source")))
    copies = counted.withColumn("copies", poisson_count(F.col("parts"), F.col("cumulative"), F.lit(seed), F.col("doc_id")))
    copies = copies.where("copies > 0").select("row", "doc_id", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    return (copies.withColumn("place", mixed_order(seed)).repartition("place").sortWithinPartitions("place").select("row.*", "copy"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents mixed so that every source has an equal share of the characters."""
    return mix_sources(read_table(spark, source_dir, "documents"))
