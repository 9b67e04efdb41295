"""Addressable-market jobs over the transaction archive.

Each job takes the SparkSession and the folder holding `award_actions.parquet` (and, where
needed, `signature_injections.parquet`) and returns a DataFrame. Jobs that publish tables
write them under `output_dir`, by default a fresh folder in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import fiscal_year
from spendlens.functions.flags import recode_flags
from spendlens.functions.keys import SIGNATURE, signature_key
from spendlens.functions.money import format_currency
from spendlens.operators import awards, periods, reports, signatures
from spendlens.operators.backtest import recognised_business
from spendlens.operators.completeness import recorded_after_year_end
from spendlens.operators.overlap import signature_overlap
from spendlens.operators.periods import ARCHIVE_WINDOW, TEST, TRAINING, Period
from spendlens.operators.versions import latest_versions
from spendlens.session import fresh_dir
from spendlens.sources.archive import ACTION_COLUMNS, read_award_actions, read_table, register_table
from spendlens.sources.tables import write_table

# The single contract examined by the one-contract jobs unless another is named.
DEFAULT_CONTRACT = "OMNIBUS SUPPLY SCHEDULE"
# Shares of all transactions below which signatures are filtered out.
MIN_PROPORTIONS = ("0", "0.0001", "0.001", "0.01")
# Fiscal years with three full years of the archive before them.
BACKTEST_YEARS = range(2015, 2019)
# Fiscal years in the training period.
TRAINING_YEARS = 3
MONEY = reports.MONEY


def recoded_periods(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of the archive, flags recoded once, every row as given."""
    actions = recode_flags(read_award_actions(spark, source_dir))
    return periods.split_periods(actions)


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir.rstrip("/") if output_dir else fresh_dir(spark, name)


# ---------------------------------------------------------------- contract reports

def gsa_addressable_report(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """For every GSA-managed contract: actual test-year spend and the test-year spend carrying
    signatures it served in training. Writes the report and the stacked matrix of the
    reported contracts as tables and returns the report."""
    training, test = recoded_periods(spark, source_dir)
    contracts = reports.agency_contracts(training, "GSA")
    matrix = signatures.addressability_matrix(training, contracts=contracts)
    out = _out(spark, output_dir, "gsa_addressable_report")
    matrix_table = write_table(matrix, f"{out}/master_matrix")
    report = reports.addressable_report(training, test, contracts, matrix=matrix_table)
    return write_table(report, f"{out}/report")


def bic_addressable_report(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The same report for every contract named on training rows with a best-in-class
    designation. Writes the report as a table."""
    training, test = recoded_periods(spark, source_dir)
    contracts = reports.bic_contracts(training)
    report = reports.addressable_report(training, test, contracts)
    return write_table(report, f"{_out(spark, output_dir, 'bic_addressable_report')}/report")


def agency_addressable_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report for every managing agency at once: one row per (agency, contract) pair of
    training rows. A contract's signatures come from all its training rows, so a contract
    named under two agencies reports the same amounts under both."""
    training, test = recoded_periods(spark, source_dir)
    pairs = reports.agency_contract_pairs(training)
    return reports.addressable_report(training, test, pairs)


def gsa_report_with_injections(spark: SparkSession, source_dir: str) -> DataFrame:
    """The GSA report after hand-written signature rows are added to the matrices of the
    contracts they name. Injected rows are used as stored; a test row still counts once."""
    training, test = recoded_periods(spark, source_dir)
    contracts = reports.agency_contracts(training, "GSA")
    matrix = signatures.addressability_matrix(training, contracts=contracts)
    injected = read_table(spark, source_dir, "signature_injections")
    combined = signatures.inject_signatures(matrix, injected)
    return reports.addressable_report(training, test, contracts, matrix=combined)


def formatted_gsa_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The GSA report with both amounts rendered as dollar text."""
    training, test = recoded_periods(spark, source_dir)
    report = reports.addressable_report(training, test, reports.agency_contracts(training, "GSA"))
    return report.select("contract_name",
                         format_currency("actual_obligations").alias("actual_obligations"),
                         format_currency("addressable_market").alias("addressable_market"))


def archive_yearly_addressable(spark: SparkSession, source_dir: str) -> DataFrame:
    """GSA contracts' actual and addressable spend in each fiscal year 2013-2017, with
    signatures learned from the whole fiscal 2013-2017 window (which overlaps every test
    year, as the archive loader defines it)."""
    actions = recode_flags(read_award_actions(spark, source_dir))
    window = periods.date_range(actions, ARCHIVE_WINDOW)
    contracts = reports.agency_contracts(window, "GSA")
    tested = window.withColumn("fiscal_year", fiscal_year("date_signed"))
    years = list(range(2013, 2018))
    return reports.addressable_report(window, tested, contracts, by=("fiscal_year",),
                                      by_values={"fiscal_year": years})


def gsa_report_latest_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The GSA report on current transaction versions only: each action_id reduced to its
    row with the greatest last_modified before anything else."""
    # Only the report's columns travel through the reduction; rows tied on (action_id,
    # last_modified) are copies, so projecting first keeps the same winners.
    needed = ["action_id", "last_modified", "date_signed", "dollars_obligated", "contract_name",
              "managing_agency", *SIGNATURE]
    current = recode_flags(latest_versions(read_award_actions(spark, source_dir).select(*needed)))
    training, test = periods.split_periods(current)
    return reports.addressable_report(training, test, reports.agency_contracts(training, "GSA"))


def gsa_market_by_min_proportion(spark: SparkSession, source_dir: str,
                                 min_proportions: tuple[str, ...] = MIN_PROPORTIONS) -> DataFrame:
    """How far each GSA contract's addressable market shrinks when signatures that are rare among the
    test rows are filtered out. At 0 it is the market of the GSA report."""
    training, test = recoded_periods(spark, source_dir)
    contracts = reports.agency_contracts(training, "GSA")
    matrix = signatures.addressability_matrix(training, contracts=contracts)
    return reports.market_by_min_proportion(contracts, matrix, test, min_proportions)


def addressability_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each GSA contract's business in fiscal 2015-2018 carried signatures that it had
    served in the three years before, to tell how far the method can be trusted."""
    return recognised_business(recode_flags(read_award_actions(spark, source_dir)), BACKTEST_YEARS, TRAINING_YEARS)


def signature_part_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each part of the signature narrows every GSA contract's addressable market."""
    training, test = recoded_periods(spark, source_dir)
    return reports.market_by_ignored_part(reports.agency_contracts(training, "GSA"), training, test)


def open_market_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each test-year purchase made without a contract, the GSA contract that most often served
    the same kind of purchase in training."""
    training, test = recoded_periods(spark, source_dir)
    purchases = test.where(F.col("contract_name").isNull()).select("action_id", "last_modified", "dollars_obligated", *SIGNATURE)
    return reports.recommended_contracts(reports.agency_contracts(training, "GSA"), training, purchases).drop(*SIGNATURE)


def fiscal_year_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each fiscal year's recorded spend grew and was corrected in the twelve months after it
    ended, to tell when a report on it can be trusted."""
    return recorded_after_year_end(read_award_actions(spark, source_dir), range(2013, 2018))


def contract_signature_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each pair of GSA contracts, how many complete signatures both served in training, to show
    which vehicles compete for the same market."""
    training, _ = recoded_periods(spark, source_dir)
    matrix = signatures.addressability_matrix(training, contracts=reports.agency_contracts(training, "GSA"))
    return signature_overlap(matrix)


def contract_test_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual test-year obligations and row count of every named contract."""
    test = periods.date_range(read_award_actions(spark, source_dir), TEST)
    return reports.contract_totals(test)


def agency_contracts(spark: SparkSession, source_dir: str, agency: str = "GSA") -> DataFrame:
    """Contracts managed by the agency with at least one training row."""
    training = periods.date_range(read_award_actions(spark, source_dir), TRAINING)
    return reports.agency_contracts(training, agency)


def bic_contract_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract names used on training rows that carry a best-in-class designation."""
    training = periods.date_range(read_award_actions(spark, source_dir), TRAINING)
    return reports.bic_contracts(training)


def contract_capture_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The GSA report with each contract's actual spend as a share of its addressable market
    (null when the market is 0): how much of the spend it could serve it actually won."""
    training, test = recoded_periods(spark, source_dir)
    report = reports.addressable_report(training, test, reports.agency_contracts(training, "GSA"))
    rate = F.when(F.col("addressable_market") != 0,
                  F.col("actual_obligations").cast("double") / F.col("addressable_market").cast("double"))
    return report.withColumn("capture_rate", rate)


def signature_market_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per complete signature: spend over the training years, test-year spend, and growth,
    the test-year spend over the average training-year spend, to show which markets grow.
    A signature seen in only one period gets 0 for the other; growth is null when the
    training spend is 0."""
    training, test = recoded_periods(spark, source_dir)
    zero = F.lit(0).cast(MONEY)
    past = signatures.signature_counts(training, amount="dollars_obligated").select(
        *SIGNATURE, F.coalesce(F.col("spend").cast(MONEY), zero).alias("training_spend"))
    now = signatures.signature_counts(test, amount="dollars_obligated").select(
        *SIGNATURE, F.coalesce(F.col("spend").cast(MONEY), zero).alias("test_spend"))
    joined = past.join(now, SIGNATURE, "full")
    out = joined.select(signature_key().alias("addkey"),
                        F.coalesce("training_spend", zero).alias("training_spend"),
                        F.coalesce("test_spend", zero).alias("test_spend"))
    growth = F.col("test_spend").cast("double") * TRAINING_YEARS / F.col("training_spend").cast("double")
    return out.withColumn("growth", F.when(F.col("training_spend") != 0, growth))


def vendor_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per GSA contract and vendor: the vendor's test-year spend inside the contract's
    addressable market and its share of that market (null when the market is 0).

    Test spend is summed per (vendor, signature) first, so the join to the matrix sees one
    row per vendor and signature, never the transactions."""
    training, test = recoded_periods(spark, source_dir)
    contracts = reports.agency_contracts(training, "GSA")
    keys = signatures.complete_signatures(signatures.addressability_matrix(training, contracts=contracts)) \
        .select("contract_name", *SIGNATURE).distinct()
    cells = test.groupBy("vendor_name", *SIGNATURE).agg(F.sum("dollars_obligated").alias("spend"))
    by_vendor = (keys.join(cells, SIGNATURE).groupBy("contract_name", "vendor_name")
                 .agg(F.sum("spend").cast(MONEY).alias("vendor_spend")))
    totals = by_vendor.groupBy("contract_name").agg(F.sum("vendor_spend").cast(MONEY).alias("addressable_market"))
    share = F.when(F.col("addressable_market") != 0,
                   F.col("vendor_spend").cast("double") / F.col("addressable_market").cast("double"))
    return by_vendor.join(totals, "contract_name").withColumn("market_share", share)


def addressable_market_by_agency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per funding agency: test-year spend that at least one GSA contract could address
    (its signature is in some GSA contract's matrix), each row counted once, beside the
    agency's whole test-year spend. A null agency is a group of its own."""
    training, test = recoded_periods(spark, source_dir)
    contracts = reports.agency_contracts(training, "GSA")
    served = signatures.complete_signatures(signatures.addressability_matrix(training, contracts=contracts)) \
        .select(*SIGNATURE).distinct()
    cells = test.groupBy("funding_agency_name", *SIGNATURE).agg(F.sum("dollars_obligated").alias("spend"))
    marked = cells.join(served.withColumn("_served", F.lit(True)), SIGNATURE, "left")
    zero = F.lit(0).cast(MONEY)
    return marked.groupBy("funding_agency_name").agg(
        F.coalesce(F.sum(F.when(F.col("_served"), F.col("spend"))).cast(MONEY), zero).alias("addressable_spend"),
        F.coalesce(F.sum("spend").cast(MONEY), zero).alias("test_spend"))


# ---------------------------------------------------------------- matrices and matches

def contract_addressability_matrix(spark: SparkSession, source_dir: str,
                                   contract: str = DEFAULT_CONTRACT) -> DataFrame:
    """The distinct signatures one contract served in training, sorted by the parts."""
    training, _ = recoded_periods(spark, source_dir)
    return signatures.sort_matrix(signatures.addressability_matrix(training, contract=contract))


def gsa_master_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stacked matrices of all GSA-managed contracts; a shared signature gives one row
    per contract."""
    training, _ = recoded_periods(spark, source_dir)
    return signatures.addressability_matrix(training, contracts=reports.agency_contracts(training, "GSA"))


def signature_competition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per complete signature that GSA contracts served in training: how many of them did, and
    the test-year spend that is at stake. Spend may be added up over signatures."""
    training, test = recoded_periods(spark, source_dir)
    matrix = signatures.addressability_matrix(training, contracts=reports.agency_contracts(training, "GSA"))
    served = signatures.signature_counts(matrix).withColumnRenamed("row_count", "gsa_contracts")
    spend = signatures.signature_counts(test, amount="dollars_obligated").drop("row_count")
    return served.join(spend, SIGNATURE, "left").select(
        *SIGNATURE, "gsa_contracts", F.coalesce("spend", F.lit(0)).cast(MONEY).alias("test_spend"))


def matched_test_actions(spark: SparkSession, source_dir: str, contract: str = DEFAULT_CONTRACT) -> DataFrame:
    """Test rows, of any contract or none, whose signature the contract served in training."""
    training, test = recoded_periods(spark, source_dir)
    matrix = signatures.addressability_matrix(training, contract=contract)
    return signatures.match_signatures(test, matrix).select(
        "action_id", "last_modified", "date_signed", "contract_name", *SIGNATURE, "dollars_obligated")


def contract_addressable_spend(spark: SparkSession, source_dir: str, contract: str = DEFAULT_CONTRACT,
                               show: bool = True) -> DataFrame:
    """Total test-year spend one contract could address; 0 when nothing matches. With
    `show`, prints the amount as currency."""
    training, test = recoded_periods(spark, source_dir)
    named = spark.createDataFrame([(contract,)], "contract_name string")
    report = reports.addressable_report(training, test, named).select("contract_name", "addressable_market")
    if show:  # written first, so that the report is computed once
        report = write_table(report, fresh_dir(spark, "contract_addressable_spend"))
        for row in report.select("contract_name", format_currency("addressable_market").alias("text")).collect():
            print(f"{row.contract_name} addressable spend is : {row.text}")
    return report


def signature_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows per signature key, rarest first; null keys form one row."""
    training, _ = recoded_periods(spark, source_dir)
    return signatures.signature_frequency(training)


def signature_proportion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each complete signature's training row count and share of all training rows."""
    training, _ = recoded_periods(spark, source_dir)
    return signatures.signature_proportion(training)


def frequency_threshold(spark: SparkSession, source_dir: str, min_proportion: float | None = None) -> DataFrame:
    """Each GSA master-matrix row with the share of test rows carrying its signature."""
    training, test = recoded_periods(spark, source_dir)
    matrix = signatures.addressability_matrix(training, contracts=reports.agency_contracts(training, "GSA"))
    return signatures.frequency_threshold(matrix, test, min_proportion)


def inject_signatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The GSA master matrix with every hand-written signature row appended."""
    training, _ = recoded_periods(spark, source_dir)
    matrix = signatures.addressability_matrix(training, contracts=reports.agency_contracts(training, "GSA"))
    return signatures.inject_signatures(matrix, read_table(spark, source_dir, "signature_injections"))


def contract_signature_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct signatures per named contract in training (a null part counts as a value),
    and how many of them are complete."""
    training, _ = recoded_periods(spark, source_dir)
    matrix = signatures.addressability_matrix(training).where(F.col("contract_name").isNotNull())
    return matrix.groupBy("contract_name").agg(
        F.count(F.lit(1)).alias("signatures"),
        F.count("addkey").alias("complete_signatures"))


def approx_distinct_signatures(spark: SparkSession, source_dir: str, lg_buckets: int = 14) -> DataFrame:
    """Estimated distinct signatures per named contract in training, one pass with a
    HyperLogLog sketch per contract instead of a distinct shuffle. The sketch counts small
    sets exactly, but for hash collisions."""
    training, _ = recoded_periods(spark, source_dir)
    # Hashing skips nulls, so a null part is marked to keep its place.
    parts = [F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in SIGNATURE]
    return (training.where(F.col("contract_name").isNotNull()).groupBy("contract_name")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*parts), lg_buckets)).alias("signatures")))


def top_test_signatures(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """The complete signatures with the largest test-year spend; ties by key ascending."""
    _, test = recoded_periods(spark, source_dir)
    counts = signatures.signature_counts(test, amount="dollars_obligated").withColumn("addkey", signature_key())
    ordered = counts.orderBy(F.col("spend").desc_nulls_last(), F.col("addkey").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("spend").desc_nulls_last(), F.col("addkey").asc()))
    return ordered.select(rank.cast("int").alias("spend_rank"), "addkey",
                          F.col("spend").cast(MONEY).alias("spend"), "row_count")


# ---------------------------------------------------------------- schedule awards

def fas_direct_awards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows on acquisition-service schedule awards (pattern on the award id)."""
    actions = recode_flags(read_award_actions(spark, source_dir))
    return awards.capture_awards(actions, "reference_piid")


def fas_dependent_awards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows whose parent award is a schedule award (pattern on the parent id)."""
    actions = recode_flags(read_award_actions(spark, source_dir))
    return awards.capture_awards(actions, "idv_ref_idv_piid")


def fas_award_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """All training rows placed on a captured schedule award id, flags as stored."""
    actions = read_award_actions(spark, source_dir)
    captured = awards.capture_awards(actions, "reference_piid")
    return awards.award_transactions(actions, captured).select(*ACTION_COLUMNS)


def fas_pattern_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct contract and signature combinations served by schedule-pattern awards in
    training, sorted by the signature parts."""
    actions = recode_flags(read_award_actions(spark, source_dir))
    return signatures.sort_matrix(awards.pattern_matrix(actions))


def schedule_award_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each schedule award, training-period spend placed on it directly and through the awards that
    depend on it."""
    return awards.award_rollup(read_award_actions(spark, source_dir))


def fas_addressable_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test-year spend addressable by each contract name's schedule-pattern signatures,
    a null name being its own row."""
    actions = recode_flags(read_award_actions(spark, source_dir))
    matrix = awards.pattern_matrix(actions)
    test = periods.date_range(actions, TEST)
    keys = signatures.complete_signatures(matrix).select("contract_name", *SIGNATURE).distinct()
    spend = test.groupBy(*SIGNATURE).agg(F.sum("dollars_obligated").alias("spend"))
    market = (keys.join(spend, SIGNATURE).groupBy("contract_name")
              .agg(F.sum("spend").cast(MONEY).alias("addressable_market")))
    names = matrix.select("contract_name").distinct()
    # Null-safe join: a null contract name is a group of its own.
    joined = names.join(market, names["contract_name"].eqNullSafe(market["contract_name"]), "left")
    return joined.select(names["contract_name"],
                         F.coalesce(market["addressable_market"], F.lit(0).cast(MONEY)).alias("addressable_market"))


# ---------------------------------------------------------------- preparation and profiling

def period_tables(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The training and the test transactions as two tables, each with its `period`. Other rows are in
    neither. The archive is read once, into one folder for each period."""
    tagged = periods.tag_periods(read_award_actions(spark, source_dir))
    table = write_table(tagged, f"{_out(spark, output_dir, 'periods')}/actions", partition_by=["period"])
    return table.where(F.col("period") == "training"), table.where(F.col("period") == "test")


def training_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which transactions the training and the test table hold."""
    training, test = period_tables(spark, source_dir)
    return training.unionByName(test).select("action_id", "last_modified", "date_signed", "period")


def recode_vendor_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction with its five vendor flags normalised to tags or 'FALSE'."""
    return recode_flags(read_award_actions(spark, source_dir)).select(*ACTION_COLUMNS)


def load_action_archive(spark: SparkSession, source_dir: str, table_name: str = "award_actions",
                        years: range = range(2013, 2018)) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Read the archive, register it by name, and give the fiscal 2013-2017 rows with
    fiscal_year and addkey (flags as stored), plus one view per fiscal year, each also
    registered as `<table_name>_fy<year>`."""
    raw = register_table(read_award_actions(spark, source_dir), table_name)
    window = (periods.date_range(raw, ARCHIVE_WINDOW)
              .withColumn("fiscal_year", fiscal_year("date_signed"))
              .withColumn("addkey", signature_key()))
    views = {y: register_table(periods.date_range(window, Period.fiscal(y)), f"{table_name}_fy{y}") for y in years}
    return window, views


def archive_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fiscal 2013-2017 rows of the archive with fiscal_year and addkey."""
    return load_action_archive(spark, source_dir)[0]


def fiscal_year_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and summed obligations per fiscal year; null dates form one row."""
    actions = read_award_actions(spark, source_dir)
    return (actions.groupBy(fiscal_year("date_signed").alias("fiscal_year"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("dollars_obligated").cast(MONEY).alias("obligations")))


def approx_obligation_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of amounts per fiscal year, from one
    mergeable quantile sketch per year (rank error about row_count / accuracy)."""
    actions = read_award_actions(spark, source_dir).where(
        F.col("date_signed").isNotNull() & F.col("dollars_obligated").isNotNull())
    qs = F.percentile_approx("dollars_obligated", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = (actions.groupBy(fiscal_year("date_signed").alias("fiscal_year"))
           .agg(F.count(F.lit(1)).alias("row_count"), qs.alias("q")))
    money = "decimal(18,2)"
    return agg.select("fiscal_year", "row_count",
                      *[F.col("q")[i].cast(money).alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])
