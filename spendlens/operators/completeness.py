"""How a fiscal year's records grow and are corrected after it has ended."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import fiscal_year
from spendlens.operators.reports import AMOUNT, MONEY

MONTHS = 12


def recorded_after_year_end(versions: DataFrame, years: Sequence[int], months: int = MONTHS) -> DataFrame:
    """For each of the fiscal years and each number of months after its end, up to `months`: how many
    transactions were then recorded for that year, and their obligations, by the newest version known.

    Moments are starts of months in the session's time zone. Only the last version of a transaction
    within a month can count at one, so versions are first reduced to one for each month."""
    first = min(years) * 12 + 10
    # The number of the first moment after the version was recorded.
    known = F.greatest(F.year("last_modified") * 12 + F.month("last_modified") + 1 - first, F.lit(0))
    newest = versions.groupBy("action_id", known.alias("known")).agg(
        F.max(F.struct("last_modified", "date_signed", AMOUNT)).alias("version"))
    replaced = F.lead("known").over(Window.partitionBy("action_id").orderBy("known"))
    end = (F.col("fiscal_year") - min(years)) * 12
    spans = newest.select("known", replaced.alias("replaced"), fiscal_year("version.date_signed").alias("fiscal_year"), f"version.{AMOUNT}")
    cells = (spans.where(F.col("fiscal_year").isin(*years))
             .select("fiscal_year", F.greatest(F.col("known") - end, F.lit(0)).alias("start"),
                     F.least(F.col("replaced") - end - 1, F.lit(months)).alias("stop"), AMOUNT)
             .where("start <= stop").groupBy("fiscal_year", "start", "stop")
             .agg(F.count(F.lit(1)).alias("actions"), F.sum(AMOUNT).alias("spend")))
    totals = (cells.select("fiscal_year", F.explode(F.sequence("start", "stop")).alias("months_after"), "actions", "spend")
              .groupBy("fiscal_year", "months_after").agg(F.sum("actions").alias("actions"), F.sum("spend").alias("spend")))
    moments = versions.sparkSession.createDataFrame([(y, m) for y in years for m in range(months + 1)], "fiscal_year int, months_after int")
    return moments.join(totals, ["fiscal_year", "months_after"], "left").select(
        "fiscal_year", "months_after", F.coalesce("actions", F.lit(0)).cast("long").alias("action_count"),
        F.coalesce("spend", F.lit(0)).cast(MONEY).alias("obligations"))
