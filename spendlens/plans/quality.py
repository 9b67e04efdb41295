"""Archive hygiene jobs: current versions, repeated exports, validation and fiscal-year
partitioning. Each publishes its tables under `output_dir` (by default a fresh folder in the
shared checkpoint folder) and returns the written table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import fiscal_year
from spendlens.operators.versions import drop_repeats, latest_versions
from spendlens.session import fresh_dir
from spendlens.sources.archive import ACTION_COLUMNS, read_award_actions
from spendlens.sources.tables import write_table

# Dates a transaction can carry: the archive spans fiscal 2012 through fiscal 2018.
VALID_FIRST_DATE = dt.date(2011, 10, 1)
VALID_LAST_DATE = dt.date(2018, 9, 30)


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir.rstrip("/") if output_dir else fresh_dir(spark, name)


def merge_action_versions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per action_id, the version with the greatest last_modified, written as a table."""
    current = latest_versions(read_award_actions(spark, source_dir))
    return write_table(current, f"{_out(spark, output_dir, 'current_actions')}/current")


def drop_repeated_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct transaction row; versions that differ in any column all stay."""
    return drop_repeats(read_award_actions(spark, source_dir).select(*ACTION_COLUMNS))


def rejection_reason(first: dt.date = VALID_FIRST_DATE, last: dt.date = VALID_LAST_DATE):
    """Why a row cannot enter any fiscal period or spend total, first matching reason wins;
    null for a usable row."""
    date = F.col("date_signed")
    return (F.when(date.isNull(), F.lit("missing_date"))
            .when((date < F.lit(first)) | (date > F.lit(last)), F.lit("date_out_of_range"))
            .when(F.col("dollars_obligated").isNull(), F.lit("missing_amount")))


def validate_actions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Tag every row with its rejection reason (null when valid). Valid rows and quarantined
    rows with reasons are written as two tables; the result lists every row's reason."""
    tagged = read_award_actions(spark, source_dir).withColumn("reason", rejection_reason())
    out = _out(spark, output_dir, "validated_actions")
    valid = write_table(tagged.where(F.col("reason").isNull()).drop("reason"), f"{out}/valid")
    quarantined = write_table(tagged.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return (valid.select("action_id", "last_modified", F.lit(None).cast("string").alias("reason"))
            .unionByName(quarantined.select("action_id", "last_modified", "reason")))


def fiscal_year_partitions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every row with its fiscal year, written one folder per year (null years in their own
    folder); returns the partitioned table. Later reads that filter on fiscal_year prune
    whole folders."""
    tagged = read_award_actions(spark, source_dir).withColumn("fiscal_year", fiscal_year("date_signed"))
    return write_table(tagged, f"{_out(spark, output_dir, 'actions_by_fiscal_year')}/actions",
                       partition_by=["fiscal_year"])
