"""All-relevant feature selection against shuffled "shadow" copies (Kursa and Rudnicki, 2010).

Each run copies every undecided or confirmed feature, shuffles the copies so they keep the
feature's level distribution but lose any link to the label, fits a random forest on
features plus shadows, and counts a hit for each feature whose importance beats the best
shadow. After each run a Bonferroni-corrected two-sided binomial test on the hits confirms
or rejects a feature; rejected features leave the forest. What is left after the last run
is tentative.

Shuffling is distributed: rows are hash-partitioned by (row id, run) and the shadow columns are
permuted inside each partition. The forest sees each level as a number, the smoothed positive rate
of that level among rows of other folds, so any number of levels takes part and a row's own label
doesn't. Shadows get their numbers in the same way, after they were shuffled."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHADOW_PREFIX = "shadow_"
ROWS_PER_RUN_PARTITION = 250_000
FOLDS = 5
# Numbers of levels that every executor may hold at once.
SMALL_NUMBERS = 1_000_000


@dataclass
class SelectionResult:
    decisions: DataFrame
    history: DataFrame


@dataclass
class _State:
    features: list[str]
    hits: dict[str, int] = field(default_factory=dict)
    runs: dict[str, int] = field(default_factory=dict)
    decision: dict[str, str] = field(default_factory=dict)
    history: list[tuple[int, str, float]] = field(default_factory=list)


def binomial_upper(hits: int, runs: int) -> float:
    """P(X >= hits) for X ~ Binomial(runs, 1/2)."""
    return sum(math.comb(runs, i) for i in range(hits, runs + 1)) / 2 ** runs


def binomial_lower(hits: int, runs: int) -> float:
    """P(X <= hits) for X ~ Binomial(runs, 1/2)."""
    return sum(math.comb(runs, i) for i in range(0, hits + 1)) / 2 ** runs


def level_numbers(rows: DataFrame, columns: list[str], prior: float, smoothing: float = 2.0) -> DataFrame:
    """(column, level, fold, number): the positive rate of each level of each column among the rows of the
    other folds, drawn towards the prior. A level that no other fold has gets the prior."""
    levels = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in columns]))
    counts = rows.select("label", "fold", levels).groupBy("column", "level", "fold").agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n"))
    # One entry for each fold at most.
    whole = counts.groupBy("column", "level").agg(F.sum("pos").alias("all_pos"), F.sum("n").alias("all_n"),
                                                  F.collect_list(F.struct("fold", "pos", "n")).alias("folds"))
    rate = (F.col("all_pos") - F.col("pos") + smoothing * prior) / (F.col("all_n") - F.col("n") + smoothing)
    return whole.select("column", "level", "all_pos", "all_n", F.inline("folds")).select("column", "level", "fold", rate.alias("number"))


def number_levels(rows: DataFrame, columns: list[str], numbers: DataFrame, small: bool) -> DataFrame:
    """The rows with each level of `columns` replaced by its number. If the numbers are `small`, every
    executor gets them and the rows stay where they are."""
    out = rows
    for c in columns:
        own = numbers.where(F.col("column") == c).select(F.col("level").alias(c), "fold", "number")
        out = out.join(F.broadcast(own) if small else own, [c, "fold"]).withColumn(c, F.col("number")).drop("number")
    return out.select(*rows.columns)


def _shuffler(columns: list[str], seed: int):
    def shuffle(batches):
        part = TaskContext.get().partitionId()
        rng = np.random.default_rng([seed, part])
        for pdf in batches:
            out = pdf.copy()
            for c in columns:
                out[SHADOW_PREFIX + c] = rng.permutation(pdf[f"level_{c}"].to_numpy())
            yield out
    return shuffle


def _with_shadows(indexed: DataFrame, features: list[str], run: int, seed: int, partitions: int) -> DataFrame:
    # Rows are permuted within one Arrow batch at a time, so they are first put in a random
    # order. It depends on the row ids alone, and stays the same if a lost task is recomputed.
    spread = (indexed.repartition(partitions, F.xxhash64("_row", F.lit(run), F.lit(seed)))
              .sortWithinPartitions(F.xxhash64("_row", F.lit(run), F.lit(seed), F.lit("order")), "_row"))
    schema = T.StructType(list(indexed.schema.fields) +
                          [T.StructField(SHADOW_PREFIX + f, T.LongType()) for f in features])
    return spread.mapInPandas(_shuffler(features, seed * 1_000 + run), schema)


def importance_summary(history: DataFrame) -> DataFrame:
    """Per attribute of a (run, feature, importance) history: the number of runs with a
    finite importance and the median, minimum and maximum of those importances."""
    finite = history.where(~F.col("importance").isin(float("inf"), float("-inf")) & ~F.isnan("importance"))
    return finite.groupBy("feature").agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.median("importance").alias("median_importance"),
        F.min("importance").alias("min_importance"),
        F.max("importance").alias("max_importance"))


def importance_ranking(history: DataFrame) -> DataFrame:
    """Attributes sorted by the median of their finite importances, ascending, with the
    minimum and maximum: the numbers behind an importance box plot."""
    return importance_summary(history).orderBy(F.col("median_importance").asc(), F.col("feature").asc())


def shadow_feature_selection(rows: DataFrame, features: list[str], label: str = "label",
                             max_runs: int = 100, alpha: float = 0.01, num_trees: int = 50,
                             max_depth: int = 8, seed: int = 7,
                             parallel_runs: int = 4, partitions: int | None = None) -> SelectionResult:
    """Confirm, reject or leave tentative each feature; returns per-feature decisions with
    the median, minimum and maximum of its finite importances, and the per-run history
    (features plus shadowMax, shadowMean and shadowMin, -infinity once decided).

    The binomial test is two-sided, at level alpha over the number of features. No decision is
    possible before twice the tail of a run of straight hits (or misses)
    drops below the corrected level, so the first batch runs that many forests at once;
    later batches run `parallel_runs` concurrent forests. Decisions made within a batch
    apply from the next batch on."""
    spark: SparkSession = rows.sparkSession
    # Levels as hashes; a null is a level of its own.
    levels = [F.xxhash64(F.col(f).isNull(), f).alias(f) for f in features]
    indexed = rows.select(*levels, F.col(label).cast("double").alias("label"), F.monotonically_increasing_id().alias("_row"))
    indexed = indexed.withColumn("fold", F.pmod(F.xxhash64("_row", F.lit(seed)), F.lit(FOLDS))).checkpoint(eager=True)
    prior = indexed.agg(F.avg("label")).first()[0] or 0.0
    numbered = indexed.withColumns({f"level_{f}": F.col(f) for f in features})
    numbers = level_numbers(numbered, features, prior).cache()
    # Shadows have the levels of their features, each in any fold.
    small = numbers.select("column", "level").distinct().count() * FOLDS <= SMALL_NUMBERS
    numbered = number_levels(numbered, features, numbers, small).checkpoint(eager=True)
    numbers.unpersist()
    # Several forests share the cores, so each run's rows use few partitions. The more those are, the fewer
    # forests grow at once, as each keeps all rows in memory.
    partitions = partitions or max(1, -(-indexed.count() // ROWS_PER_RUN_PARTITION))
    at_once = max(1, -(-2 * spark.sparkContext.defaultParallelism // partitions))
    state = _State(features, {f: 0 for f in features}, {f: 0 for f in features}, {f: "Tentative" for f in features})
    threshold = alpha / len(features)
    first_batch = next(n for n in range(1, max_runs + 1) if 2 * 0.5 ** n < threshold) if max_runs else 0

    def one_run(run: int, active: list[str]) -> dict[str, float]:
        shuffled = _with_shadows(numbered, active, run, seed, partitions).cache()
        shadows = [SHADOW_PREFIX + f for f in active]
        numbers = level_numbers(shuffled, shadows, prior).cache()
        inputs = active + shadows
        data = number_levels(shuffled, shadows, numbers, small).select("label", *inputs)
        data = (data if small else data.repartition(partitions)).cache()
        assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(data)
        forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees,
                                        maxDepth=max_depth, featureSubsetStrategy="sqrt", cacheNodeIds=True,
                                        seed=seed + run).fit(assembled)
        for frame in (data, numbers, shuffled):
            frame.unpersist()
        imp = forest.featureImportances.toArray()
        return dict(zip(inputs, (float(v) for v in imp)))

    run = 0
    while run < max_runs:
        active = [f for f in features if state.decision[f] != "Rejected"]
        undecided = [f for f in features if state.decision[f] == "Tentative"]
        if not undecided:
            break
        size = first_batch if run == 0 else parallel_runs
        batch = list(range(run + 1, min(max_runs, run + size) + 1))
        with ThreadPoolExecutor(max_workers=min(len(batch), at_once)) as pool:
            results = list(pool.map(lambda r: one_run(r, active), batch))
        for r, imp in zip(batch, results):
            shadows = [imp[SHADOW_PREFIX + f] for f in active]
            shadow_max = max(shadows)
            for f in features:
                if state.decision[f] != "Tentative" or f not in imp:
                    state.history.append((r, f, float("-inf")))
                    continue
                state.history.append((r, f, imp[f]))
                state.runs[f] += 1
                state.hits[f] += int(imp[f] > shadow_max)
            state.history.extend([(r, "shadowMax", shadow_max), (r, "shadowMean", float(np.mean(shadows))),
                                  (r, "shadowMin", min(shadows))])
            for f in features:
                if state.decision[f] != "Tentative":
                    continue
                n, h = state.runs[f], state.hits[f]
                if 2 * binomial_upper(h, n) < threshold:
                    state.decision[f] = "Confirmed"
                elif 2 * binomial_lower(h, n) < threshold:
                    state.decision[f] = "Rejected"
        run = batch[-1]

    history = spark.createDataFrame(pd.DataFrame(state.history, columns=["run", "feature", "importance"]),
                                    "run int, feature string, importance double")
    stats = importance_summary(history)
    decided = spark.createDataFrame([(f, state.decision[f]) for f in features], "feature string, decision string")
    decisions = decided.join(stats, "feature", "left").select(
        "feature", "decision", F.coalesce("runs", F.lit(0)).alias("runs"),
        "median_importance", "min_importance", "max_importance")
    return SelectionResult(decisions, history)
