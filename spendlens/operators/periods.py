"""Date-range filters, the training/test split and fiscal-year slices."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import fiscal_year, fiscal_year_bounds


@dataclass(frozen=True)
class Period:
    """A date range with both ends included."""

    start: dt.date
    end: dt.date

    @classmethod
    def fiscal(cls, first_year: int, last_year: int | None = None) -> "Period":
        return cls(fiscal_year_bounds(first_year)[0], fiscal_year_bounds(last_year or first_year)[1])


# Signatures are learned on fiscal 2014-2016 and tested on fiscal 2017.
TRAINING = Period.fiscal(2014, 2016)
TEST = Period.fiscal(2017)
# The archive window, fiscal 2013-2017.
ARCHIVE_WINDOW = Period.fiscal(2013, 2017)


def in_period(date_col: str | Column, period: Period) -> Column:
    """Both ends included; a null date is in no period. Comparing a date column with date
    literals keeps the predicate pushable into the Parquet scan."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return col.between(F.lit(period.start), F.lit(period.end))


def date_range(df: DataFrame, period: Period, date_col: str = "date_signed") -> DataFrame:
    return df.where(in_period(date_col, period))


def split_periods(df: DataFrame, training: Period = TRAINING, test: Period = TEST,
                  date_col: str = "date_signed") -> tuple[DataFrame, DataFrame]:
    """The training rows and the test rows, as two lazily filtered tables."""
    return date_range(df, training, date_col), date_range(df, test, date_col)


def tag_periods(df: DataFrame, training: Period = TRAINING, test: Period = TEST,
                date_col: str = "date_signed", name: str = "period") -> DataFrame:
    """Rows of either period with a 'training' / 'test' tag; rows in neither are left out."""
    tag = (F.when(in_period(date_col, training), F.lit("training"))
           .when(in_period(date_col, test), F.lit("test")))
    return df.withColumn(name, tag).where(F.col(name).isNotNull())


def with_fiscal_year(df: DataFrame, date_col: str = "date_signed", name: str = "fiscal_year") -> DataFrame:
    return df.withColumn(name, fiscal_year(date_col))


def fiscal_year_slices(df: DataFrame, years: range | list[int], date_col: str = "date_signed") -> dict[int, DataFrame]:
    """One lazily filtered table per fiscal year."""
    return {y: date_range(df, Period.fiscal(y), date_col) for y in years}
