"""A radial-kernel SVM on categorical inputs, approximated by random Fourier features
(Rahimi and Recht, 2007) and a linear SVM.

With one indicator per level, the random projection of a row is the sum of one Gaussian
vector per active level. Gaussians come from hashes of (seed, feature, level, dimension) via
Box-Muller, so they are the same on every executor and every run, and each row's are worked out
where the row is: no projection is stored, joined or shuffled. A level not seen in training
contributes nothing, like an all-zero indicator block."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct feature tuples per partition when fitting. A projected one takes 2 KB.
ROWS_PER_PARTITION = 10_000

_TWO_52 = float(2 ** 52)


def _uniform(*parts: Column) -> Column:
    """A uniform draw in (0, 1) from a hash of the parts."""
    return (F.pmod(F.xxhash64(*parts), F.lit(2 ** 52)).cast("double") + 0.5) / F.lit(_TWO_52)


def _gaussian(seed: int, feature: str, level: Column, dim: Column) -> Column:
    u1 = _uniform(F.lit(seed), F.lit(feature), level, dim, F.lit(1))
    u2 = _uniform(F.lit(seed), F.lit(feature), level, dim, F.lit(2))
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


@dataclass
class FourierMap:
    """Random features whose inner products approximate exp(-gamma * |x - x'|^2), and the levels of each
    input that training saw."""

    features: list[str]
    levels: dict[str, DataFrame]
    dims: int
    gamma: float
    seed: int

    def project(self, levels: dict[str, Column]) -> Column:
        """The feature vector of a row with these levels. A null has no part in it."""
        sd = math.sqrt(2.0 * self.gamma)
        scale = math.sqrt(2.0 / self.dims)

        def entry(i: Column) -> Column:
            parts = [F.when(level.isNotNull(), _gaussian(self.seed, f, level, i) * sd).otherwise(0.0)
                     for f, level in levels.items()]
            return F.cos(reduce(Column.__add__, parts) + 2.0 * math.pi * _uniform(F.lit(self.seed), F.lit("phase"), i)) * scale

        return array_to_vector(F.transform(F.sequence(F.lit(0), F.lit(self.dims - 1)), entry))

    def transform(self, df: DataFrame, output: str = "rff") -> DataFrame:
        """Rows with their feature vectors, in which levels that training didn't see have no part."""
        out = df
        for f in self.features:
            out = out.join(self.levels[f], out[f] == self.levels[f][f"_seen_{f}"], "left")
        # A fixed number of partitions: the rows are narrow, but each takes a while to project.
        spread = out.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *self.features)
        seen = {f: F.col(f"_seen_{f}") for f in self.features}
        return spread.withColumn(output, self.project(seen)).drop(*[f"_seen_{f}" for f in self.features])


@dataclass
class KernelSvm:
    fourier: FourierMap
    model: LinearSVCModel | None
    constant_label: int | None = None

    def predict(self, df: DataFrame, name: str = "predicted") -> DataFrame:
        """Predictions for rows; distinct feature tuples are scored once and joined back."""
        features = self.fourier.features
        if self.model is None:
            return df.withColumn(name, F.lit(self.constant_label).cast("int"))
        tuples = df.select(*features).distinct()
        mapped = self.fourier.transform(tuples)
        scored = self.model.transform(mapped).select(
            *[F.col(f).alias(f"_t_{f}") for f in features],
            (vector_to_array("rawPrediction")[1] > 0).cast("int").alias(name))
        cond = [F.col(f).eqNullSafe(F.col(f"_t_{f}")) for f in features]
        return df.join(scored, cond, "left").drop(*[f"_t_{f}" for f in features])


def fit_kernel_svm(train: DataFrame, features: list[str], label: str = "label", cost: float = 1.0,
                   dims: int = 256, gamma: float = 0.5, seed: int = 11, max_iter: int = 100,
                   tol: float = 1e-3) -> KernelSvm:
    """Fit on distinct (features, label) tuples weighted by row counts."""
    weighted = train.groupBy(*features, label).agg(F.count(F.lit(1)).cast("double").alias("weight")).cache()
    stats = weighted.agg(F.sum("weight").alias("n"), F.min(label).alias("lo"), F.max(label).alias("hi")).first()
    levels = {f: train.select(F.col(f).alias(f"_seen_{f}")).dropna().distinct() for f in features}
    fourier = FourierMap(features, levels, dims, gamma, seed)
    if stats.lo == stats.hi:
        return KernelSvm(fourier, None, int(stats.lo))
    # Iterations cost one job each; keep as few partitions as the tuple count needs. Training saw all its
    # levels, so tuples are shuffled into them once, narrow as they are, and projected there.
    placed = weighted.repartition(max(1, -(-weighted.count() // ROWS_PER_PARTITION)), *features)
    mapped = placed.select(fourier.project({f: F.col(f) for f in features}).alias("rff"), label, "weight").cache()
    svc = LinearSVC(featuresCol="rff", labelCol=label, weightCol="weight", regParam=1.0 / (cost * stats.n),
                    standardization=False, maxIter=max_iter, tol=tol)
    model = svc.fit(mapped)
    mapped.unpersist()
    weighted.unpersist()
    return KernelSvm(fourier, model)
