"""Nearest-neighbour classification on categorical inputs with learned level numbers.

Each level of each feature gets a number, its smoothed positive rate in training (unseen
levels take the overall rate, a neutral value). The distance between two rows is the sum
over features of the absolute differences of their numbers. A row takes the majority label
of its k nearest training rows, every row tied at the k-th distance included; a tied vote
gives 0. k is chosen from candidates on held-out training rows.

The search is exact without pairing every query with every training row. Both sides are first
collapsed to distinct number tuples (training tuples carry positive and negative counts). Training
tuples are put into cells, and a cell that holds more than a set number of them is cut into smaller
ones, so cells stay small however tuples crowd. A query goes down from the cell that holds all to the
small ones: the cells that it has reached give a distance within which k rows surely lie, and cells
that are farther away are left behind."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import fresh_dir
from spendlens.sources.tables import write_table

CANDIDATE_K = (1, 3, 5, 7, 9)
# A cell with more tuples is cut into CUTS parts along each feature.
CELL_TUPLES = 256
CUTS = 4
# Numbers have 12 decimals, which so many cuts tell apart.
MAX_LEVELS = 20
# Sums of distances may differ in their last digits.
ROUNDING = 1e-9


@dataclass
class LevelNumbers:
    features: list[str]
    tables: dict[str, DataFrame]
    prior: float

    def apply(self, df: DataFrame) -> DataFrame:
        """Add s_<feature> columns; unseen or null levels take the prior."""
        out = df
        for f in self.features:
            t = self.tables[f]
            out = (out.join(t, out[f].eqNullSafe(t["_level"]), "left").drop("_level")
                   .withColumn(f"s_{f}", F.coalesce(F.col(f"s_{f}"), F.lit(self.prior))))
        return out


def fit_level_numbers(train: DataFrame, features: list[str], label: str = "label", smoothing: float = 2.0) -> LevelNumbers:
    """Smoothed positive rate per level: (positives + a * prior) / (rows + a), rounded so
    equal numbers compare equal after any shuffle."""
    prior = train.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    tables = {}
    for f in features:
        rate = (F.sum(F.col(label).cast("double")) + smoothing * prior) / (F.count(F.lit(1)) + smoothing)
        tables[f] = (train.where(F.col(f).isNotNull()).groupBy(F.col(f).alias("_level"))
                     .agg(F.round(rate, 12).alias(f"s_{f}")))
    return LevelNumbers(features, tables, round(prior, 12))


def _distance(features: list[str]) -> Column:
    total = None
    for f in features:
        d = F.abs(F.col(f"q_{f}") - F.col(f"t_{f}"))
        total = d if total is None else total + d
    return total


def _running_counts(head: Column) -> Column:
    """(dist, cum) for the first candidates: cum is the row count up to and including each."""
    return F.transform(head, lambda x, i: F.struct(
        x["dist"].alias("dist"),
        F.aggregate(F.slice(head, 1, i + 1), F.lit(0).cast("long"), lambda acc, y: acc + y["pos"] + y["neg"]).alias("cum")))


def _kth_distance(running: Column, k: int) -> Column:
    """The least distance whose running row count reaches k; null when fewer rows exist.
    Each candidate carries at least one row, so the first k candidates decide it."""
    return F.try_element_at(F.filter(running, lambda e: e["cum"] >= k), F.lit(1))["dist"]


def _votes_within(cands: Column, d_k: Column) -> Column:
    """(pos, neg) summed over candidates at distance at most d_k, ties included."""
    zero = F.struct(F.lit(0).cast("long").alias("pos"), F.lit(0).cast("long").alias("neg"))
    return F.aggregate(F.filter(cands, lambda x: x["dist"] <= d_k), zero,
                       lambda acc, x: F.struct((acc["pos"] + x["pos"]).alias("pos"),
                                               (acc["neg"] + x["neg"]).alias("neg")))


def _vote(cand: DataFrame, q_cols: list[str], ks) -> DataFrame:
    """Per query: its candidates gathered and sorted by distance, and the (pos, neg) votes of every k.
    With fewer than k candidates all of them vote."""
    k_max = max(ks)
    gathered = cand.groupBy(*q_cols).agg(F.sort_array(F.collect_list("cand")).alias("cands"))
    running = gathered.select(*q_cols, "cands", _running_counts(F.slice("cands", 1, k_max)).alias("running"))
    farthest = F.element_at("cands", -1)["dist"]
    return running.select(*q_cols, *[
        _votes_within(F.col("cands"), F.coalesce(_kth_distance(F.col("running"), k), farthest)).alias(f"v_{k}") for k in ks])


def _cell_path(t_cols: list[str]) -> Column:
    """The cell of a tuple at every level: its first n characters name the cell at level n."""
    def part(level: int) -> Column:
        cuts = CUTS ** level
        place = F.lit(0)
        for c in t_cols:
            place = place * CUTS + F.least(F.floor(F.col(c) * cuts), F.lit(cuts - 1)) % CUTS
        return F.char(place + ord("0"))
    return F.concat(*[part(level) for level in range(1, MAX_LEVELS + 1)])


def build_cells(train: DataFrame, features: list[str], cell_tuples: int = CELL_TUPLES) -> list[DataFrame]:
    """The cells of each level, from the one that holds all tuples (t_<f>, pos, neg, path) on: `cell`,
    the cell it was cut from, the number of rows, the tuples' range in each feature, and whether the cell
    is left whole."""
    levels: list[DataFrame] = []
    for level in range(MAX_LEVELS + 1):
        ranges = [f(f"t_{name}").alias(f"{end}_{name}") for name in features for f, end in ((F.min, "low"), (F.max, "high"))]
        cells = train.groupBy(F.substring("path", 1, level).alias("cell")).agg(
            (F.count(F.lit(1)) <= (cell_tuples if level < MAX_LEVELS else 1 << 62)).alias("whole"),
            F.sum(F.col("pos") + F.col("neg")).alias("rows"), *ranges)
        cells = cells.withColumn("parent", F.substring("cell", 1, max(level - 1, 0)))
        if levels:
            cut = levels[-1].where(~F.col("whole")).select(F.col("cell").alias("parent"))
            cells = cells.join(cut, "parent", "left_semi")
        levels.append(write_table(cells, fresh_dir(train.sparkSession, "knn-cells")))
        if levels[-1].where(~F.col("whole")).isEmpty():
            break
    return levels


def _nearest_cells(queries: DataFrame, levels: list[DataFrame], features: list[str], k: int) -> DataFrame:
    """For each query the whole cells that can hold one of its k nearest rows, or one tied with them.

    A cell's rows lie between the nearest and the farthest corner of the tuples' ranges. With cells
    sorted by the farthest corner, the first whose running row count reaches k gives a radius that
    surely holds k rows."""
    q_cols = [f"q_{f}" for f in features]
    low = lambda f: F.greatest(F.lit(0.0), F.col(f"low_{f}") - F.col(f"q_{f}"), F.col(f"q_{f}") - F.col(f"high_{f}"))
    high = lambda f: F.greatest(F.abs(F.col(f"q_{f}") - F.col(f"low_{f}")), F.abs(F.col(f"q_{f}") - F.col(f"high_{f}")))
    query = Window.partitionBy(*q_cols)
    reached = None
    for cells in levels:
        if reached is None:
            opened = queries.withColumn("parent", F.lit(""))
        else:
            opened = reached.where(~F.col("whole")).select(*q_cols, F.col("cell").alias("parent"))
        opened = opened.join(cells, "parent").select(*q_cols, "cell", "whole", "rows", sum(map(low, features), F.lit(0.0)).alias("nearest"),
                                                     sum(map(high, features), F.lit(0.0)).alias("farthest"))
        found = opened if reached is None else opened.unionByName(reached.where("whole"))
        held = found.withColumn("held", F.sum("rows").over(query.orderBy("farthest").rangeBetween(Window.unboundedPreceding, 0)))
        radius = F.coalesce(F.min(F.when(F.col("held") >= k, F.col("farthest"))).over(query), F.max("farthest").over(query))
        reached = held.withColumn("radius", radius).where(F.col("nearest") <= F.col("radius") + ROUNDING).drop("held", "radius")
        reached = write_table(reached, fresh_dir(queries.sparkSession, "knn-reached"))
    return reached.select(*q_cols, "cell")


def neighbour_votes(queries: DataFrame, train: DataFrame, features: list[str], ks=CANDIDATE_K,
                    cell_tuples: int = CELL_TUPLES) -> DataFrame:
    """For each distinct query tuple (columns q_<f>) and each k: positive and negative
    counts among its k nearest training tuples (columns t_<f>, pos, neg), ties included.
    Returns (q_<f>..., k, pos, neg)."""
    q_cols = [f"q_{f}" for f in features]
    train = write_table(train.withColumn("path", _cell_path([f"t_{f}" for f in features])), fresh_dir(train.sparkSession, "knn-tuples"))
    levels = build_cells(train, features, cell_tuples)
    near = _nearest_cells(queries.select(*q_cols).distinct(), levels, features, max(ks))
    # Each tuple is in one whole cell, at one of the levels.
    whole = reduce(DataFrame.unionByName, [c.where("whole").select("cell") for c in levels])
    placed = train.withColumn("cell", F.explode(F.array(*[F.substring("path", 1, n) for n in range(len(levels))]))).join(whole, "cell")
    cand = near.join(placed, "cell").select(*q_cols, F.struct(_distance(features).alias("dist"), "pos", "neg").alias("cand"))
    per_k = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"v_{k}.pos").alias("pos"),
                                         F.col(f"v_{k}.neg").alias("neg")) for k in ks]))
    return _vote(cand, q_cols, ks).select(*q_cols, per_k.alias("v")).select(*q_cols, "v.k", "v.pos", "v.neg")


def _query_tuples(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select(*[F.col(f"s_{f}").alias(f"q_{f}") for f in features])


def _train_tuples(df: DataFrame, features: list[str], label: str) -> DataFrame:
    return (df.groupBy(*[F.col(f"s_{f}").alias(f"t_{f}") for f in features])
            .agg(F.sum(F.col(label)).cast("long").alias("pos"),
                 F.sum(1 - F.col(label)).cast("long").alias("neg")))


def predict_all_k(train: DataFrame, queries: DataFrame, features: list[str], label: str = "label",
                  ks=CANDIDATE_K, cell_tuples: int = CELL_TUPLES) -> DataFrame:
    """Queries with s_<f> columns and a (k, predicted) row per candidate k."""
    numbers = fit_level_numbers(train, features, label)
    t = _train_tuples(numbers.apply(train), features, label).cache()
    q = numbers.apply(queries)
    votes = neighbour_votes(_query_tuples(q, features), t, features, ks, cell_tuples)
    keys = [F.col(f"s_{f}") == F.col(f"q_{f}") for f in features]
    joined = q.join(votes, keys).drop(*[f"q_{f}" for f in features])
    return joined.withColumn("predicted", (F.col("pos") > F.col("neg")).cast("int"))


def choose_k(train: DataFrame, features: list[str], key_cols: list[str], label: str = "label",
             ks=CANDIDATE_K, holdout: float = 0.2, seed: int = 23) -> int:
    """The candidate k with the best accuracy on held-out training rows (smallest k on ties)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(1000))
    held = bucket < F.lit(int(holdout * 1000))
    fit_rows, held_rows = train.where(~held), train.where(held)
    scored = predict_all_k(fit_rows, held_rows, features, label, ks)
    acc = (scored.groupBy("k").agg(F.avg((F.col("predicted") == F.col(label)).cast("double")).alias("acc"))
           .orderBy(F.desc("acc"), F.asc("k")).first())
    return int(acc["k"]) if acc else min(ks)


def _materialised(df: DataFrame) -> DataFrame:
    df = df.cache()
    df.count()
    return df


def knn_predict(train: DataFrame, scoring: DataFrame, features: list[str], key_cols: list[str],
                label: str = "label", ks=CANDIDATE_K) -> DataFrame:
    """Scoring rows with `predicted` and the chosen `k`. Scoring votes for every candidate k
    are computed while k is being chosen (concurrent Spark jobs); the chosen k's are kept."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        chosen = pool.submit(choose_k, train, features, key_cols, label, ks)
        scored = pool.submit(lambda: _materialised(predict_all_k(train, scoring, features, label, ks)))
        k, votes = chosen.result(), scored.result()
    return (votes.where(F.col("k") == F.lit(k))
            .select(*scoring.columns, "predicted", F.col("k").cast("int").alias("k")))
