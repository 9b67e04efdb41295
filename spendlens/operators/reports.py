"""Addressable-market reports: each contract's actual test spend beside the test spend that
carries a signature it served in training.

One lazy plan serves any number of contracts: test spend is first summed per signature
(map-side partial aggregation, so a hot signature is a single row), then joined to the
deduplicated matrix and summed per contract. Markets overlap, so addressable amounts are
never added across contracts."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.keys import SIGNATURE, complete_signature
from spendlens.operators.signatures import addressability_matrix, complete_signatures, signature_counts

AMOUNT = "dollars_obligated"
MONEY = "decimal(28,2)"


def agency_contracts(training: DataFrame, agency: str = "GSA") -> DataFrame:
    """Distinct non-null contract names of training rows managed by `agency` (exact match)."""
    return (training.where(F.col("managing_agency") == F.lit(agency))
            .select("contract_name").where(F.col("contract_name").isNotNull()).distinct())


def bic_contracts(training: DataFrame) -> DataFrame:
    """Distinct non-null contract names of training rows carrying a best-in-class designation.
    The designation's wording differs from contract names, so names are read from the rows."""
    return (training.where(F.col("official_bic_contract").isNotNull())
            .select("contract_name").where(F.col("contract_name").isNotNull()).distinct())


def agency_contract_pairs(training: DataFrame) -> DataFrame:
    """Distinct (managing_agency, contract_name) of training rows, both non-null."""
    return (training.select("managing_agency", "contract_name")
            .where(F.col("managing_agency").isNotNull() & F.col("contract_name").isNotNull()).distinct())


def contract_totals(test: DataFrame, by: tuple[str, ...] = (), amount: str = AMOUNT) -> DataFrame:
    """Per non-null contract (and `by` columns): summed amount (nulls skipped, null when all
    are null) and row count."""
    return (test.where(F.col("contract_name").isNotNull())
            .groupBy("contract_name", *by)
            .agg(F.sum(amount).cast(MONEY).alias("actual_obligations"),
                 F.count(F.lit(1)).alias("row_count")))


def spend_cells(test: DataFrame, by: tuple[str, ...] = (), amount: str = AMOUNT) -> DataFrame:
    """Test spend summed per (contract_name, by..., signature), with the number of null
    amounts. Both the actual and the addressable totals are sums over these cells, so the
    test rows are scanned and shuffled once, and partial aggregation collapses any hot
    contract or signature before the shuffle."""
    return (test.groupBy("contract_name", *by, *SIGNATURE)
            .agg(F.sum(amount).alias("spend"),
                 F.count(F.when(F.col(amount).isNull(), 1)).alias("null_amounts")))


def addressable_spend(matrix: DataFrame, test: DataFrame | None = None, by: tuple[str, ...] = (),
                      amount: str = AMOUNT, propagate_nulls: bool = False,
                      cells: DataFrame | None = None) -> DataFrame:
    """Per matrix contract (and `by` columns of the test rows): the summed test spend whose
    signature is in that contract's matrix, each test row once per contract.

    `cells` gives the test spend already summed, in place of `test`. The matrix is
    deduplicated here, so repeated or injected rows add nothing. With
    `propagate_nulls`, one null amount among the matched rows makes the total null."""
    keys = complete_signatures(matrix).select("contract_name", *SIGNATURE).distinct()
    cells = cells if cells is not None else spend_cells(test, by, amount)
    spend = (cells.groupBy(*by, *SIGNATURE)
             .agg(F.sum("spend").alias("spend"), F.sum("null_amounts").alias("null_amounts")))
    joined = keys.join(spend, SIGNATURE)
    total: Column = F.sum("spend")
    if propagate_nulls:
        total = F.when(F.sum("null_amounts") > 0, F.lit(None)).otherwise(total)
    return joined.groupBy("contract_name", *by).agg(total.cast(MONEY).alias("addressable_market"))


def addressable_report(training: DataFrame, test: DataFrame, contracts: DataFrame,
                       matrix: DataFrame | None = None, by: tuple[str, ...] = (),
                       by_values: dict[str, list] | None = None, amount: str = AMOUNT) -> DataFrame:
    """One row per row of `contracts` (which holds contract_name and any identifying columns,
    e.g. managing_agency), optionally expanded by `by_values` (e.g. each fiscal year):
    actual_obligations of the contract's own test rows and addressable_market of all test
    rows, of any or no contract, carrying one of its training signatures. Missing totals are 0.

    `matrix` overrides the signatures learned from `training` (e.g. with injected rows)."""
    names = contracts.select("contract_name").distinct()
    if matrix is None:
        matrix = addressability_matrix(training, contracts=names)
    else:
        matrix = matrix.join(names, "contract_name", "left_semi")
    return report_of_cells(contracts, matrix, spend_cells(test, by, amount), by, by_values)


def report_of_cells(contracts: DataFrame, matrix: DataFrame, cells: DataFrame, by: tuple[str, ...] = (),
                    by_values: dict[str, list] | None = None) -> DataFrame:
    """The report from test spend that is already summed as `spend_cells` does. `matrix` holds
    signatures of the reported contracts only."""
    names = contracts.select("contract_name").distinct()
    market = addressable_spend(matrix, by=by, cells=cells)
    actual = (cells.join(names, "contract_name", "left_semi").groupBy("contract_name", *by)
              .agg(F.sum("spend").cast(MONEY).alias("actual_obligations")))
    base = contracts
    for name in by:
        values = (by_values or {}).get(name)
        if values is None:
            raise ValueError(f"by_values must list the values of {name}")
        base = base.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    keys = ["contract_name", *by]
    out = (base.join(actual, keys, "left").join(market, keys, "left")
           .withColumn("actual_obligations", F.coalesce("actual_obligations", F.lit(0).cast(MONEY)))
           .withColumn("addressable_market", F.coalesce("addressable_market", F.lit(0).cast(MONEY))))
    id_cols = [c for c in contracts.columns if c != "contract_name"]
    return out.select(*id_cols, "contract_name", *by, "actual_obligations", "addressable_market")


def market_by_min_proportion(contracts: DataFrame, matrix: DataFrame, test: DataFrame, thresholds: Sequence[str | Decimal],
                             amount: str = AMOUNT) -> DataFrame:
    """For each contract and threshold: how many of its complete signatures are carried by at least that
    share of the test rows, and the test spend that carries them.

    A signature's share is compared with all thresholds once, in exact decimals, and gives the number of
    those it reaches; the figures for all thresholds are then sums over these numbers in one pass."""
    steps = sorted(Decimal(t) for t in thresholds)
    total = test.agg(F.count(F.lit(1)).cast("decimal(20,0)")).scalar()
    reached = sum((F.when(F.col("row_count").cast("decimal(20,0)") >= F.lit(t).cast("decimal(5,4)") * total, 1).otherwise(0)
                   for t in steps), F.lit(0))
    counts = signature_counts(test, amount).withColumn("reached", reached).drop("row_count")
    keys = complete_signatures(matrix).select("contract_name", *SIGNATURE).distinct()
    unseen = sum(t <= 0 for t in steps)
    cells = keys.join(counts, SIGNATURE, "left").groupBy("contract_name", F.coalesce("reached", F.lit(unseen)).alias("reached")).agg(
        F.count(F.lit(1)).alias("signatures"), F.sum("spend").alias("spend"))

    def result(i: int, threshold: Decimal) -> Column:
        total = lambda value, kind: F.coalesce(F.sum(F.when(F.col("reached") > i, F.col(value))), F.lit(0)).cast(kind)
        return F.struct(F.lit(threshold).cast("decimal(5,4)").alias("min_proportion"), total("signatures", "long").alias("kept_signatures"),
                        total("spend", MONEY).alias("addressable_market"))

    named = contracts.select("contract_name").distinct().join(cells, "contract_name", "left")
    results = named.groupBy("contract_name").agg(F.array(*[result(i, t) for i, t in enumerate(steps)]).alias("results"))
    return results.select("contract_name", F.inline("results"))


def market_by_ignored_part(contracts: DataFrame, training: DataFrame, test: DataFrame, amount: str = AMOUNT) -> DataFrame:
    """For each contract, the test rows and spend that it could address if one part of the signature
    didn't count, for each part and for 'none'. The ignored part may be null; the others must be equal.

    Signatures are summed or made distinct first and then repeated for each part with that part blank,
    so that one join serves all of them."""
    variants = F.array(*[F.struct(F.lit(ignored).alias("ignored_part"), *[
        (F.lit("") if part == ignored else F.col(part)).alias(part) for part in SIGNATURE]) for ignored in ["none", *SIGNATURE]])
    keys = ["ignored_part", *SIGNATURE]
    names = contracts.select("contract_name").distinct()
    served = (addressability_matrix(training, contracts=names).select("contract_name", F.inline(variants))
              .where(complete_signature()).distinct())
    cells = test.groupBy(*SIGNATURE).agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).alias("spend"))
    cells = (cells.select("rows", "spend", F.inline(variants)).where(complete_signature())
             .groupBy(*keys).agg(F.sum("rows").alias("rows"), F.sum("spend").alias("spend")))
    market = served.join(cells, keys).groupBy("contract_name", "ignored_part").agg(
        F.sum("rows").alias("rows"), F.sum("spend").alias("spend"))
    every = names.select("contract_name", F.explode(F.array(*map(F.lit, ["none", *SIGNATURE]))).alias("ignored_part"))
    return every.join(market, ["contract_name", "ignored_part"], "left").select(
        "contract_name", "ignored_part", F.coalesce("rows", F.lit(0)).cast("long").alias("addressable_rows"),
        F.coalesce("spend", F.lit(0)).cast(MONEY).alias("addressable_market"))


def recommended_contracts(contracts: DataFrame, training: DataFrame, purchases: DataFrame) -> DataFrame:
    """The purchases with the contract that most training rows with the same signature were placed on,
    and the number of those rows; null and 0 if there is none. Ties go to the name that sorts first."""
    counts = (training.where(complete_signature()).groupBy("contract_name", *SIGNATURE).agg(F.count(F.lit(1)).alias("rows"))
              .join(contracts.select("contract_name").distinct(), "contract_name", "left_semi"))
    best = counts.groupBy(*SIGNATURE).agg(F.min(F.struct((-F.col("rows")).alias("rank"), "contract_name")).alias("best"))
    return purchases.join(best, SIGNATURE, "left").select(
        *[purchases[c] for c in purchases.columns], F.col("best.contract_name").alias("recommended_contract"),
        F.coalesce(-F.col("best.rank"), F.lit(0)).cast("long").alias("training_rows"))
