"""Federal fiscal years and strict date parsing.

Fiscal year n runs from 1 October of n-1 through 30 September of n."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a date: 'YYYY-MM-DD', optionally followed by ' HH:MM:SS'.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def fiscal_year(date_col: str | Column) -> Column:
    """Year of the date, plus one from October on; null for a null date."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(F.add_months(col, 3)).cast("int")


def fiscal_year_bounds(year: int) -> tuple[dt.date, dt.date]:
    """First and last day of a fiscal year, both inclusive."""
    return dt.date(year - 1, 10, 1), dt.date(year, 9, 30)


def parse_iso_date(text_col: str | Column) -> Column:
    """A date from 'YYYY-MM-DD' text (an optional ' HH:MM:SS' is ignored) naming a real
    calendar day; any other text or null gives null rather than an error."""
    col = F.col(text_col) if isinstance(text_col, str) else text_col
    day = F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")
    return F.when(col.rlike(ISO_DATE_PATTERN), day)
