"""Amounts rendered for reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_currency(amount: str | Column) -> Column:
    """'$1,234.50' style text: '$', thousands grouped by commas, two decimals; negatives get a
    leading minus ('-$50.00'). Null stays null."""
    col = F.col(amount) if isinstance(amount, str) else amount
    body = F.concat(F.lit("$"), F.format_number(F.abs(col), 2))
    return F.when(col.isNull(), F.lit(None).cast("string")).when(col < 0, F.concat(F.lit("-"), body)).otherwise(body)
