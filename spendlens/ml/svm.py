"""Linear support vector machines on categorical inputs, with sigmoid (Platt) probabilities.

The cost C of the usual primal (1/2)|w|^2 + C * sum(hinge) maps to MLlib's averaged
objective as regParam = 1 / (C * n), without standardisation, so C = 1 matches the common
default. Probabilities come from a logistic fit of the label on margins of rows held out
from the SVM that produced them (Platt 1999)."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LinearSVCModel, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.ml.encode import collapse, fit_indicators, indicator_pipeline

# Distinct feature tuples per partition when fitting.
ROWS_PER_PARTITION = 200_000


@dataclass
class LinearSvm:
    """A fitted encoder and SVM; `margins` scores any frame holding the feature columns."""

    features: list[str]
    encoder: PipelineModel
    model: LinearSVCModel | None
    constant_label: int | None = None

    def margins(self, df: DataFrame, name: str = "margin") -> DataFrame:
        if self.model is None:
            # Training held one class only: every row gets that class, with a unit margin.
            sign = 1.0 if self.constant_label == 1 else -1.0
            return df.withColumn(name, F.lit(sign))
        encoded = self.encoder.transform(df)
        scored = self.model.transform(encoded)
        keep = df.columns
        return scored.select(*keep, vector_to_array("rawPrediction")[1].alias(name))

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.encoder.save(f"{path}/encoder")
        if self.model is not None:
            self.model.save(f"{path}/svm")
        spark = SparkSession.active()
        spark.createDataFrame([(self.features, self.constant_label)], "features array<string>, constant_label int").write.json(f"{path}/inputs")


def load_linear_svm(path: str) -> LinearSvm:
    """A saved model, in any session."""
    inputs = SparkSession.active().read.schema("features array<string>, constant_label int").json(f"{path}/inputs").first()
    model = LinearSVCModel.load(f"{path}/svm") if inputs.constant_label is None else None
    return LinearSvm(list(inputs.features), PipelineModel.load(f"{path}/encoder"), model, inputs.constant_label)


def fit_linear_svm(df: DataFrame, features: list[str], label: str = "label", cost: float = 1.0,
                   weight: str | None = None, max_iter: int = 100, tol: float = 1e-3) -> LinearSvm:
    """Fit on the distinct (features, label) tuples weighted by their row counts (or by an
    existing `weight` column, for frames collapsed already): the same objective as the
    rows themselves, on far fewer rows."""
    if weight is None:
        weighted = collapse(df, features, label)
    else:
        weighted = df.groupBy(*features, label).agg(F.sum(weight).cast("double").alias("weight"))
    weighted = weighted.cache()
    stats = weighted.agg(F.sum("weight").alias("n"), F.count(F.lit(1)).alias("tuples"),
                         F.min(label).alias("lo"), F.max(label).alias("hi")).first()
    encoder = fit_indicators(weighted, features)
    if stats.lo == stats.hi:
        weighted.unpersist()
        return LinearSvm(features, encoder, None, int(stats.lo))
    svc = LinearSVC(featuresCol="features", labelCol=label, weightCol="weight", regParam=1.0 / (cost * stats.n),
                    standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    # Iterations cost one job each; keep as few partitions as the tuple count needs. They are shuffled,
    # not merged, or one task would aggregate the tuples of many.
    placed = weighted.repartition(max(1, -(-stats.tuples // ROWS_PER_PARTITION)), *features)
    encoded = encoder.transform(placed).select("features", label, "weight").cache()
    model = svc.fit(encoded)
    encoded.unpersist()
    weighted.unpersist()
    return LinearSvm(features, encoder, model)


@dataclass
class Sigmoid:
    """p = 1 / (1 + exp(a * margin + b))."""

    a: float
    b: float

    def apply(self, margin: str = "margin", name: str = "probability"):
        return (1.0 / (1.0 + F.exp(F.lit(self.a) * F.col(margin) + F.lit(self.b)))).alias(name)


def fit_sigmoid(held_out: DataFrame, margin: str = "margin", label: str = "label",
                weight: str | None = None) -> Sigmoid:
    """Logistic fit of the label on held-out margins, aggregated to (margin, label) counts."""
    mass = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = held_out.groupBy(margin, label).agg(mass.cast("double").alias("weight"))
    classes = counts.agg(F.min(label), F.max(label)).first()
    if classes[0] == classes[1]:
        # One class among held-out rows: a flat sigmoid at a smoothed rate of that class.
        rate = 0.99 if classes[0] == 1 else 0.01
        return Sigmoid(0.0, -math.log(rate / (1 - rate)))
    assembled = VectorAssembler(inputCols=[margin], outputCol="margin_vec").transform(counts)
    lr = LogisticRegression(featuresCol="margin_vec", labelCol=label, weightCol="weight", regParam=0.0,
                            standardization=False, maxIter=100)
    fit = lr.fit(assembled)
    return Sigmoid(-float(fit.coefficients[0]), -float(fit.intercept))


def holdout_split(df: DataFrame, key_cols: list[str], fraction: float = 0.2, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by a hash of the row identity: (fit rows, held-out rows)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(1000))
    cut = int(fraction * 1000)
    return df.where(bucket >= cut), df.where(bucket < cut)


@dataclass
class CalibratedSvm:
    svm: LinearSvm
    sigmoid: Sigmoid

    def probabilities(self, df: DataFrame) -> DataFrame:
        scored = self.svm.margins(df)
        return scored.withColumn("probability", self.sigmoid.apply())

    def save(self, path: str) -> None:
        """Write the model and its sigmoid to a new folder."""
        self.svm.save(path)
        SparkSession.active().createDataFrame([(self.sigmoid.a, self.sigmoid.b)], "a double, b double").write.json(f"{path}/sigmoid")


def load_calibrated_svm(path: str) -> CalibratedSvm:
    """A saved model with its sigmoid, in any session."""
    sigmoid = SparkSession.active().read.schema("a double, b double").json(f"{path}/sigmoid").first()
    return CalibratedSvm(load_linear_svm(path), Sigmoid(sigmoid.a, sigmoid.b))


def fit_calibrated_svm(df: DataFrame, features: list[str], key_cols: list[str], label: str = "label",
                       cost: float = 1.0, holdout: float = 0.2) -> CalibratedSvm:
    """SVM on all rows; sigmoid fitted on margins of held-out rows from an SVM that did not
    see them."""
    fit_rows, held = holdout_split(df, key_cols, holdout)
    with ThreadPoolExecutor(max_workers=2) as pool:
        final = pool.submit(fit_linear_svm, df, features, label, cost)
        inner = fit_linear_svm(fit_rows, features, label, cost)
        sigmoid = fit_sigmoid(inner.margins(held), label=label)
        return CalibratedSvm(final.result(), sigmoid)


def holdout_flag(key_cols: list[str], fraction: float = 0.2, seed: int = 17):
    """True for the deterministic held-out share of rows (by a hash of the row identity)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(1000))
    return bucket < F.lit(int(fraction * 1000))


# ---------------------------------------------------------------- k models in one fit

MODEL = "_model"


def stack_by_model(df: DataFrame, fold_col: str, folds: list[int]) -> DataFrame:
    """Each row once for every model that trains on it: all folds but its own."""
    models = F.filter(F.array(*[F.lit(f) for f in folds]), lambda m: m != F.col(fold_col))
    return df.withColumn(MODEL, F.explode(models))


@dataclass
class StackedSvm:
    """Several linear SVMs held as disjoint coefficient blocks of one MLlib model. Rows are
    scored by the block named in their `_model` column."""

    features: list[str]
    encoder: PipelineModel
    model: LinearSVCModel

    def margins(self, df: DataFrame, name: str = "margin") -> DataFrame:
        scored = self.model.transform(self.encoder.transform(df))
        return scored.select(*df.columns, vector_to_array("rawPrediction")[1].alias(name))


def fit_stacked_encoder(stacked: DataFrame, features: list[str], models: list[int],
                        intercept_scale: int = 10) -> PipelineModel:
    """One indicator for each model and level, plus an intercept indicator for each model, scaled up
    so that its L2 penalty is negligible, like the unpenalised intercept of a single fit."""
    return indicator_pipeline(features, model=MODEL, intercept=intercept_scale).fit(stacked.where(F.col(MODEL).isin(models)))


def fit_stacked_svm(stacked: DataFrame, features: list[str], encoder: PipelineModel, label: str = "label",
                    weight: str = "weight", cost: float = 1.0, max_iter: int = 200, tol: float = 1e-3) -> StackedSvm:
    """Fit every model of a stacked frame at once.

    With weights w and L2 parameter 1/(C W), W the total weight, MLlib's objective times W is
    the sum over models of (1/2)|w_m|^2 + C * sum(w * hinge) over that model's rows: the
    blocks separate, so each block is the SVM that model alone would fit."""
    rows = stacked.select(*features, label, weight, MODEL)
    stats = rows.agg(F.sum(weight).alias("w"), F.count(F.lit(1)).alias("n")).first()
    # Each partition holds few models, so its share of the gradient is zero but for their blocks, and
    # packs well.
    parts = max(1, -(-stats.n // ROWS_PER_PARTITION))
    placed = rows.repartitionByRange(parts, MODEL, F.xxhash64(*features))
    encoded = encoder.transform(placed).select("features", label, weight).cache()
    svc = LinearSVC(featuresCol="features", labelCol=label, weightCol=weight, regParam=1.0 / (cost * stats.w),
                    standardization=False, fitIntercept=False, maxIter=max_iter, tol=tol)
    model = svc.fit(encoded)
    encoded.unpersist()
    return StackedSvm(features, encoder, model)


def fit_stacked_sigmoids(held: DataFrame, models: list[int], margin: str = "margin", label: str = "label",
                         weight: str = "weight") -> dict[int, Sigmoid]:
    """One sigmoid per model from one unpenalised logistic fit whose features are the margin
    and an intercept indicator, both placed in the row's model block (the log-loss separates
    by block)."""
    counts = held.groupBy(MODEL, margin, label).agg(F.sum(weight).cast("double").alias("w"))
    cols = ([F.when(F.col(MODEL) == m, F.col(margin)).otherwise(F.lit(0.0)) for m in models] +
            [F.when(F.col(MODEL) == m, F.lit(1.0)).otherwise(F.lit(0.0)) for m in models])
    data = counts.select(array_to_vector(F.array(*cols)).alias("x"), F.col(label).cast("double").alias("y"), "w")
    fit = LogisticRegression(featuresCol="x", labelCol="y", weightCol="w", regParam=0.0, fitIntercept=False,
                             standardization=False, maxIter=100).fit(data)
    coef = fit.coefficients.toArray()
    k = len(models)
    return {m: Sigmoid(-float(coef[i]), -float(coef[k + i])) for i, m in enumerate(models)}
