"""Keeping a contract report up to date by signed changes.

The report follows from cells: for each contract and signature, how many training rows there are,
how many of them the agency manages, and the test spend. A delivery takes the old version of each
transaction it touches out of its cell and puts the new one into its own, which may be another one.
Transactions that it doesn't touch are never summed again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.flags import recode_flags
from spendlens.functions.keys import SIGNATURE
from spendlens.operators.periods import TEST, TRAINING, in_period
from spendlens.operators.reports import AMOUNT, report_of_cells
from spendlens.operators.versions import latest_versions

# What a transaction version must have, flags as stored.
VERSION_COLUMNS = ["action_id", "last_modified", "date_signed", AMOUNT, "contract_name", "managing_agency", *SIGNATURE]
_COUNTS = ["training_rows", "managed_rows", "test_rows", "spend"]


def report_cells(versions: DataFrame, agency: str = "GSA") -> DataFrame:
    """The cells of the given versions. With a column `sign` of 1 and -1, those with -1 are taken out.
    Cells can be added up: see add_cells."""
    sign = F.col("sign") if "sign" in versions.columns else F.lit(1)
    training, test = in_period("date_signed", TRAINING), in_period("date_signed", TEST)
    count = lambda condition: F.sum(F.when(condition, sign).otherwise(0))
    return (recode_flags(versions).where(training | test).groupBy("contract_name", *SIGNATURE)
            .agg(count(training).alias("training_rows"), count(training & (F.col("managing_agency") == agency)).alias("managed_rows"),
                 count(test).alias("test_rows"), F.sum(F.when(test, sign * F.col(AMOUNT))).cast("decimal(28,2)").alias("spend")))


def add_cells(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """The cells with the changes in them, without those that became empty."""
    both = cells.unionByName(changes).groupBy("contract_name", *SIGNATURE)
    return both.agg(*[F.sum(c).cast(cells.schema[c].dataType).alias(c) for c in _COUNTS]).where("training_rows > 0 or test_rows > 0")


def delivered_versions(versions: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of the transactions that the records name: the current versions before and after the delivery.

    `versions` holds the current version of each transaction and may hold earlier ones, so new ones can
    be appended to it. A record that is older than the current version, or equal to it, changes nothing."""
    ids = records.select("action_id").distinct()
    before = latest_versions(versions.select(*VERSION_COLUMNS).join(ids, "action_id", "left_semi").select(*VERSION_COLUMNS))
    return before, latest_versions(before.unionByName(records.select(*VERSION_COLUMNS)))


def version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Both, with the `sign` by which they count."""
    return before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))


def report_from_cells(cells: DataFrame) -> DataFrame:
    """Actual and addressable test spend of every contract with a managed training row."""
    contracts = (cells.where(F.col("contract_name").isNotNull()).groupBy("contract_name")
                 .agg(F.sum("managed_rows").alias("managed")).where("managed > 0").select("contract_name"))
    matrix = cells.where("training_rows > 0").join(contracts, "contract_name", "left_semi")
    return report_of_cells(contracts, matrix, cells.where("test_rows > 0").withColumn("null_amounts", F.lit(0)))
