"""Categorical inputs as indicator vectors, and collapsing rows that share a feature tuple."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.folds import with_row_positions

# More than the coefficients that a model can hold, so no level is left out.
MOST_LEVELS = 2 ** 31 - 1


def level_vocabulary(df: DataFrame, features: list[str]) -> DataFrame:
    """(feature, level, level_index): each column's distinct non-null values with their
    0-based position in code-point order.

    Distinct levels are numbered by one range-partitioned sort over (feature, level), so no
    task has to hold all levels of a feature; a feature's index is its global position minus
    the position of its first level."""
    parts = [df.select(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level"))
             .where(F.col("level").isNotNull()).distinct() for f in features]
    levels = parts[0]
    for p in parts[1:]:
        levels = levels.unionByName(p)
    positioned = with_row_positions(levels, ["feature", "level"])
    first = positioned.groupBy("feature").agg(F.min("position").alias("_first"))
    return (positioned.join(first, "feature")
            .select("feature", "level", (F.col("position") - F.col("_first")).cast("int").alias("level_index")))


def indicator_pipeline(features: list[str], output: str = "features", model: str | None = None,
                       intercept: int = 0) -> Pipeline:
    """One indicator for each level of each feature; a null and a level unseen when fitting have none, so
    they score without error. With the column `model`, each of its values has indicators of its own,
    and one for the value itself, which counts `intercept`.

    Levels are counted as terms, since the vector column then carries its size only and not the name of
    every level, which each later step would copy."""
    scope = f"`{model}`, '|', " if model else ""
    levels = ", ".join(f"concat({scope}'{i}=', `{f}`)" for i, f in enumerate(features))
    terms = f"array_compact(array({levels}))"
    if model:
        terms = f"concat({terms}, array_repeat(string(`{model}`), {intercept}))"
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {terms} AS {output}__levels FROM __THIS__"),
        CountVectorizer(inputCol=f"{output}__levels", outputCol=output, vocabSize=MOST_LEVELS),
    ])


def fit_indicators(df: DataFrame, features: list[str]) -> PipelineModel:
    return indicator_pipeline(features).fit(df)


def collapse(df: DataFrame, features: list[str], label: str = "label", weight: str = "weight") -> DataFrame:
    """One row per distinct (features, label) with its row count as weight. Fits on the
    collapsed rows with weights equal fits on the original rows, on far fewer rows."""
    return df.groupBy(*features, label).agg(F.count(F.lit(1)).cast("double").alias(weight))
