"""Column functions on small edge cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spendlens.functions import (
    fiscal_year, format_currency, keyword_label, parse_iso_date, probability_to_label, recode_flags,
)
from spendlens.operators.awards import SCHEDULE_PATTERN


def _col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_recode_flags_is_case_sensitive(spark):
    df = spark.createDataFrame(
        [("Y", "YES", "yes", "TRUE", "Yes"), ("YES", None, "YES", "Y", "N"), ("y", "NO", None, "YES", "YES"),
         (None, "Y", "VO", "NO", None)],
        "sbg_flag string, women_owned_flag string, veteran_owned_flag string, "
        "minority_owned_business_flag string, foreign_government string")
    got = [tuple(r) for r in recode_flags(df).collect()]
    assert got == [("SBG", "WO", "FALSE", "FALSE", "FALSE"), ("FALSE", "FALSE", "VO", "FALSE", "FALSE"),
                   ("FALSE", "FALSE", "FALSE", "MB", "FG"), ("FALSE", "FALSE", "FALSE", "FALSE", "FALSE")]


def test_fiscal_year_boundary(spark):
    df = _col(spark, [dt.date(2016, 9, 30), dt.date(2016, 10, 1), None], "date")
    assert [r[0] for r in df.select(fiscal_year("v")).collect()] == [2016, 2017, None]


def test_schedule_pattern(spark):
    df = _col(spark, ["GS35F1", "GS10P1", "XGS35F1", "gs35f1", None, "GS00Q9", "GS07T2"], "string")
    got = [r[0] for r in df.where(F.col("v").rlike(SCHEDULE_PATTERN)).collect()]
    assert got == ["GS35F1", "GS00Q9", "GS07T2"]


def test_keyword_label(spark):
    df = _col(spark, ["FLU VACCINES", "vaccine", "VACCINATION", None, "Vaccine"], "string")
    assert [r[0] for r in df.select(keyword_label("v")).collect()] == [1, 0, 0, 0, 0]


def test_parse_iso_date(spark):
    df = _col(spark, ["2016-10-01", "2016-10-01 00:00:00", "not a date", None, "10/01/2016", "", "N/A",
                      "2016-02-30", "00/00/0000"], "string")
    got = [r[0] for r in df.select(parse_iso_date("v")).collect()]
    assert got == [dt.date(2016, 10, 1), dt.date(2016, 10, 1)] + [None] * 7


def test_format_currency(spark):
    df = _col(spark, [Decimal("1234.5"), Decimal("0"), Decimal("-50"), Decimal("1234567.891"), None], "decimal(18,3)")
    got = [r[0] for r in df.select(format_currency("v")).collect()]
    assert got == ["$1,234.50", "$0.00", "-$50.00", "$1,234,567.89", None]


def test_probability_cutoff(spark):
    df = _col(spark, [0.49, 0.5, 0.51], "double")
    assert [r[0] for r in df.select(probability_to_label("v")).collect()] == [0, 0, 1]


def test_date_text_that_ends_in_a_line_break_is_no_date(spark):
    from spendlens.functions.dates import parse_iso_date
    rows = spark.createDataFrame([("2016-01-01\n",), ("2016-01-01",)], "text string").select(parse_iso_date("text").alias("day")).collect()
    assert [r.day is None for r in rows] == [True, False]
