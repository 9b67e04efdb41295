"""Testing the signature method on past years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import fiscal_year
from spendlens.functions.keys import SIGNATURE, complete_signature
from spendlens.operators.periods import Period, date_range
from spendlens.operators.reports import AMOUNT, MONEY


def recognised_business(actions: DataFrame, years: Sequence[int], training_years: int = 3, agency: str = "GSA") -> DataFrame:
    """For each of the fiscal years and each contract that the agency managed in the training_years
    before it: the contract's rows and obligations in that year, and those of them whose signature it
    served in the years before.

    The years in which a contract served a signature are the bits of one number, so a single scan and
    aggregation answers all the overlapping periods."""
    first = min(years) - training_years
    earlier = {n: sum(1 << y - first for y in range(n - training_years, n)) for n in years}
    bit = F.expr(f"shiftleft(1, year - {first})")
    named = date_range(actions, Period.fiscal(first, max(years))).where(F.col("contract_name").isNotNull())
    cells = named.groupBy("contract_name", *SIGNATURE, fiscal_year("date_signed").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(AMOUNT).alias("spend"),
        F.coalesce(F.max(F.col("managing_agency") == agency), F.lit(False)).alias("managed"))
    served = cells.groupBy("contract_name", *SIGNATURE).agg(
        F.bit_or(bit).alias("served"), F.bit_or(F.when(F.col("managed"), bit).otherwise(0)).alias("managed"),
        F.collect_list(F.struct("year", "rows", "spend")).alias("cells"))  # one for each year at most
    rows = served.select("contract_name", "served", "managed", complete_signature().alias("complete"), F.inline("cells"))

    def total(value: str, kind: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast(kind)

    def result(n: int) -> Column:
        own = F.col("year") == n
        known = own & F.col("complete") & (F.col("served").bitwiseAND(earlier[n]) != 0)
        return F.struct(F.lit(n).alias("fiscal_year"), total("rows", "long", own).alias("row_count"),
                        total("rows", "long", known).alias("recognised_rows"), total("spend", MONEY, own).alias("obligations"),
                        total("spend", MONEY, known).alias("recognised_obligations"), F.lit(earlier[n]).alias("earlier"))

    totals = rows.groupBy("contract_name").agg(F.bit_or("managed").alias("managed"), F.array(*[result(n) for n in years]).alias("results"))
    return (totals.select("contract_name", "managed", F.inline("results"))
            .where(F.col("managed").bitwiseAND(F.col("earlier")) != 0).drop("managed", "earlier"))
