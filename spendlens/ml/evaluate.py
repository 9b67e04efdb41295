"""Judging predictions: confusion counts, accuracy, precision, recall, F1 and ROC AUC.

Counts come from one conditional-sum aggregate. AUC is the probability that a random
positive scores above a random negative, ties counting half, which is the trapezoidal area
under the exact ROC curve (MLlib's evaluator with numBins=0 sorts scores distributedly)."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, predicted: str = "predicted", label: str = "label") -> DataFrame:
    """(prediction, label, count): the cross-tabulation of predictions against labels."""
    return df.groupBy(F.col(predicted).alias("prediction"), F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("count"))


def classification_summary(df: DataFrame, predicted: str = "predicted", label: str = "label") -> DataFrame:
    """One row: tp, fp, tn, fn, accuracy, precision_ratio, recall, f1 (null on a zero
    denominator)."""
    count = lambda p, y: F.sum(F.when((F.col("prediction") == p) & (F.col("label") == y), F.col("count")))
    counts = confusion_counts(df, predicted, label).agg(
        count(1, 1).alias("tp"), count(1, 0).alias("fp"), count(0, 0).alias("tn"), count(0, 1).alias("fn"))
    counts = counts.select(*[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ["tp", "fp", "tn", "fn"]])
    tp, fp, tn, fn = (F.col(c) for c in ["tp", "fp", "tn", "fn"])
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return counts.select(
        "tp", "fp", "tn", "fn",
        _ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision_ratio"),
        recall.alias("recall"),
        F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).alias("f1"))


def roc_auc(df: DataFrame, score: str = "probability", label: str = "label") -> float | None:
    """Exact ROC AUC; None when only one class is present."""
    classes = df.agg(F.countDistinct(label)).first()[0]
    if classes < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(df.select(F.col(score).cast("double").alias(score),
                                              F.col(label).cast("double").alias(label))))


def evaluate_probabilities(df: DataFrame, probability: str = "probability", predicted: str = "predicted",
                           label: str = "label") -> DataFrame:
    """Summary metrics plus AUC as one row."""
    auc = roc_auc(df, probability, label)
    return classification_summary(df, predicted, label).withColumn("auc", F.lit(auc).cast("double"))
