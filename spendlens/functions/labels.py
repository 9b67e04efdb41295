"""Keyword labels and probability cut-offs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyword_label(text: str | Column, keyword: str = "VACCINE") -> Column:
    """1 when the text contains `keyword` (case-sensitive substring), else 0; null text gives 0."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.contains(keyword), F.lit(1)).otherwise(F.lit(0)).cast("int")


def probability_to_label(probability: str | Column, cutoff: float = 0.5) -> Column:
    """1 when the probability is strictly above the cut-off; exactly 0.5 gives 0."""
    col = F.col(probability) if isinstance(probability, str) else probability
    return (col > F.lit(cutoff)).cast("int")
