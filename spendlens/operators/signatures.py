"""Addressability matrices: which signatures a contract served, and how they match spend.

A matrix is a table of distinct (contract_name, seven signature parts) rows. Matching uses
ordinary equality on the seven columns, so a signature with a null part is kept in the
matrix but never matches a transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.keys import SIGNATURE, complete_signature, signature_key
from spendlens.sources.delimited import read_csv

MATRIX_COLUMNS = ["contract_name", *SIGNATURE, "addkey"]


def addressability_matrix(training: DataFrame, contracts: DataFrame | None = None,
                          contract: str | None = None) -> DataFrame:
    """Distinct (contract_name, signature) rows over all training rows of the chosen
    contracts, whatever their agency, with the display key `addkey`.

    Choose contracts with a one-column `contracts` table (a semi-join, no collect) or a
    single `contract` name; with neither, every row's contract_name is kept, null included."""
    rows = training
    if contracts is not None:
        rows = rows.join(contracts.select("contract_name").distinct(), "contract_name", "left_semi")
    if contract is not None:
        rows = rows.where(F.col("contract_name") == F.lit(contract))
    return (rows.select("contract_name", *SIGNATURE).distinct()
            .withColumn("addkey", signature_key()))


def sort_matrix(matrix: DataFrame) -> DataFrame:
    """Signature parts ascending, nulls first, contract name last as tie-break."""
    return matrix.orderBy(*[F.col(c).asc_nulls_first() for c in SIGNATURE],
                          F.col("contract_name").asc_nulls_first())


def complete_signatures(matrix: DataFrame) -> DataFrame:
    """The matrix rows that can match: no null part."""
    return matrix.where(complete_signature())


def match_signatures(test: DataFrame, matrix: DataFrame) -> DataFrame:
    """Test rows whose signature appears in the matrix, each row once however many matrix
    rows share it (a semi-join on the seven parts)."""
    keys = complete_signatures(matrix).select(*SIGNATURE)
    return test.join(keys, SIGNATURE, "left_semi")


def signature_frequency(training: DataFrame) -> DataFrame:
    """Rows per `addkey`, rarest first; all rows with a null key form one row."""
    return (training.groupBy(signature_key().alias("addkey"))
            .agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.col("total").asc(), F.col("addkey").asc_nulls_first()))


def signature_counts(transactions: DataFrame, amount: str | None = None) -> DataFrame:
    """Per complete signature: row_count, and with `amount` also its sum as `spend`.
    Aggregated before any join, so a hot signature is one row, not many."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if amount:
        aggs.append(F.sum(amount).alias("spend"))
    return transactions.where(complete_signature()).groupBy(*SIGNATURE).agg(*aggs)


def signature_proportion(transactions: DataFrame) -> DataFrame:
    """Each complete signature's row count and share of all rows (incomplete ones included
    in the denominator). The total is a scalar subquery, computed once; an empty table
    gives no rows."""
    total = transactions.agg(F.count(F.lit(1)).cast("double")).scalar()
    return (signature_counts(transactions)
            .withColumn("proportion", F.try_divide(F.col("row_count").cast("double"), total)))


def frequency_threshold(matrix: DataFrame, transactions: DataFrame, min_proportion: float | None = None) -> DataFrame:
    """Annotate every matrix row with the share of `transactions` carrying its signature;
    unseen or incomplete signatures get 0. Optionally keep rows at or above a threshold."""
    shares = signature_proportion(transactions).select(*SIGNATURE, "proportion")
    out = (matrix.join(shares, SIGNATURE, "left")
           .withColumn("proportion", F.coalesce(F.col("proportion"), F.lit(0.0)))
           .select(*matrix.columns, "proportion"))
    if min_proportion is not None:
        out = out.where(F.col("proportion") >= F.lit(min_proportion))
    return out


def read_injection_file(spark: SparkSession, path: str) -> DataFrame:
    """Hand-written signature rows from a CSV file with a header."""
    return read_csv(spark, path)


def inject_signatures(matrix: DataFrame, injected: DataFrame) -> DataFrame:
    """Append hand-written signature rows by column name, repeats kept. Their values are used
    as stored; `addkey` is recomputed from the parts, any stored key is ignored."""
    extra = injected.select("contract_name", *SIGNATURE).withColumn("addkey", signature_key())
    return matrix.select(*MATRIX_COLUMNS).unionByName(extra.select(*MATRIX_COLUMNS))
