"""Schedule-award capture: transactions found by a pattern on the award or parent-award id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.keys import SIGNATURE, signature_key
from spendlens.operators.periods import TRAINING, Period, date_range
from spendlens.operators.reports import AMOUNT, MONEY

# Acquisition-service schedule award ids: 'GS', any two characters, then F, K, Q or T.
SCHEDULE_PATTERN = "^GS..[FKQT]"

CAPTURE_COLUMNS = [
    "date_signed", "reference_piid", "idv_ref_idv_piid", "managing_agency",
    "contracting_agency_name", *SIGNATURE, "dollars_obligated",
]


def capture_awards(df: DataFrame, id_column: str = "reference_piid", pattern: str = SCHEDULE_PATTERN,
                   period: Period = TRAINING) -> DataFrame:
    """Rows in the period whose id matches the case-sensitive regular expression (null ids
    never match), repeats kept, in the capture columns."""
    return date_range(df, period).where(F.col(id_column).rlike(pattern)).select(*CAPTURE_COLUMNS)


def award_transactions(df: DataFrame, awards: DataFrame, period: Period = TRAINING,
                       id_column: str = "reference_piid") -> DataFrame:
    """All rows in the period placed on a captured award id (semi-join, exact ids)."""
    ids = awards.select(id_column).where(F.col(id_column).isNotNull()).distinct()
    return date_range(df, period).join(ids, id_column, "left_semi")


def pattern_matrix(df: DataFrame, pattern: str = SCHEDULE_PATTERN, period: Period = TRAINING) -> DataFrame:
    """Distinct (contract_name, signature) of period rows whose award id matches the pattern,
    null names and parts kept as values.

    Every row on a captured id matches the pattern itself, and both use the same period, so
    the semi-join back onto captured ids adds nothing and is left out of the plan."""
    rows = date_range(df, period).where(F.col("reference_piid").rlike(pattern))
    return rows.select("contract_name", *SIGNATURE).distinct().withColumn("addkey", signature_key())


def award_rollup(df: DataFrame, pattern: str = SCHEDULE_PATTERN, period: Period = TRAINING) -> DataFrame:
    """For each award id that matches the pattern: rows and obligations placed on it directly, and
    through the awards that name it as their parent, with the number of these awards.

    A row counts for its own award and for its parent, but once if they are the same. It is counted
    under both in one pass, first for each dependent award, so that no task gets all rows of an award."""
    parent, own = F.col("idv_ref_idv_piid"), F.col("reference_piid")
    roles = F.array(F.struct(own.alias("award"), F.lit(True).alias("direct")),
                    F.struct(F.when(~parent.eqNullSafe(own), parent).alias("award"), F.lit(False).alias("direct")))
    rows = date_range(df, period).select("reference_piid", AMOUNT, F.inline(roles)).where(F.col("award").rlike(pattern))
    placed = rows.groupBy("award", "direct", F.when(~F.col("direct"), F.col("reference_piid")).alias("dependent")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(AMOUNT).alias("spend"))
    total = lambda value, direct, kind: F.coalesce(F.sum(F.when(F.col("direct") == direct, F.col(value))), F.lit(0)).cast(kind)
    return placed.groupBy(F.col("award").alias("schedule_piid")).agg(
        total("rows", True, "long").alias("direct_rows"), total("spend", True, MONEY).alias("direct_obligations"),
        F.count("dependent").alias("dependent_awards"), total("rows", False, "long").alias("dependent_rows"),
        total("spend", False, MONEY).alias("dependent_obligations"))
