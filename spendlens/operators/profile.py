"""Profiling an extract: distinct codes, date extents, per-fiscal-year extents, code lists,
and reassembling a table from per-column pieces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import fiscal_year


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, null included as one row."""
    return df.select(column).distinct()


def code_list_filter(df: DataFrame, column: str, codes: list[str]) -> DataFrame:
    """Rows whose code equals one of `codes` exactly; null never matches."""
    return df.where(F.col(column).isin(list(codes)))


def date_extent(df: DataFrame, date_col: str) -> DataFrame:
    """One row: earliest and latest date, from a single aggregate pass."""
    return df.agg(F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))


def fiscal_year_extents(df: DataFrame, date_col: str, years: range | list[int]) -> DataFrame:
    """Per fiscal year in `years` that has rows: first and last date and the row count,
    one grouped aggregate instead of a pass per year."""
    fy = fiscal_year(date_col)
    return (df.where(F.col(date_col).isNotNull())
              .withColumn("fiscal_year", fy)
              .where(F.col("fiscal_year").isin(list(years)))
              .groupBy("fiscal_year")
              .agg(F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"),
                   F.count(F.lit(1)).alias("row_count")))


def column_pieces(df: DataFrame, key: str) -> list[DataFrame]:
    """Split a table into (key, column) tables, one per non-key column."""
    return [df.select(key, c) for c in df.columns if c != key]


def assemble_columns(pieces: list[DataFrame], key: str) -> DataFrame:
    """Rebuild a wide table by left-joining (key, value) pieces on the key, in order.

    When the pieces come from one table already partitioned on the key, the joins need no
    further shuffle."""
    return reduce(lambda left, right: left.join(right, key, "left"), pieces)
