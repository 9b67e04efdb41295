"""Addressable-market rules on the golden transactions."""

from decimal import Decimal

from pyspark.sql import functions as F

from spendlens.functions.flags import recode_flags
from spendlens.functions.keys import SIGNATURE
from spendlens.operators import periods, reports, signatures
from tests.fixtures import actions_frame, golden_actions


def _split(df):
    return periods.split_periods(recode_flags(df))


def _report(spark, contracts_of, extra=(), matrix=None):
    training, test = _split(golden_actions(spark, extra))
    out = reports.addressable_report(training, test, contracts_of(training), matrix=matrix)
    return {r.contract_name: (r.actual_obligations, r.addressable_market) for r in out.collect()}


def test_gsa_report_golden(spark):
    got = _report(spark, lambda t: reports.agency_contracts(t, "GSA"))
    assert got == {"A": (Decimal("2500.00"), Decimal("650.00")), "C": (Decimal("0.00"), Decimal("0.00"))}


def test_bic_report_golden(spark):
    got = _report(spark, reports.bic_contracts)
    assert got == {"B": (Decimal("350.00"), Decimal("250.00"))}


def test_report_equals_per_contract_spend(spark):
    training, test = _split(golden_actions(spark))
    contracts = reports.agency_contracts(training, "GSA")
    report = {r.contract_name: r.addressable_market
              for r in reports.addressable_report(training, test, contracts).collect()}
    for name in ("A", "C"):
        matrix = signatures.addressability_matrix(training, contract=name)
        matched = signatures.match_signatures(test, matrix)
        total = matched.agg(F.sum("dollars_obligated")).first()[0] or Decimal(0)
        assert report[name] == total


def test_null_amount_skipped_or_propagated(spark):
    extra = [(16, "2017-05-01", None, None, None, "6505", "325412", "Y", None)]
    training, test = _split(golden_actions(spark, extra))
    matrix = signatures.addressability_matrix(training, contract="A")
    skip = reports.addressable_spend(matrix, test).first().addressable_market
    keep = reports.addressable_spend(matrix, test, propagate_nulls=True).first().addressable_market
    assert skip == Decimal("650.00")
    assert keep is None


def test_injected_repeats_count_once(spark):
    training, test = _split(golden_actions(spark))
    contracts = reports.agency_contracts(training, "GSA")
    matrix = signatures.addressability_matrix(training, contracts=contracts)
    row13 = test.where(F.col("action_id") == 13).select(F.lit("A").alias("contract_name"), *SIGNATURE)
    injected = signatures.inject_signatures(matrix, row13.unionByName(row13))
    assert injected.count() == matrix.count() + 2
    got = {r.contract_name: r.addressable_market
           for r in reports.addressable_report(training, test, contracts, matrix=injected).collect()}
    assert got["A"] == Decimal("2250.00")


def test_proportion_of_signature(spark):
    _, test = _split(golden_actions(spark))
    shares = signatures.signature_proportion(test)
    row = shares.where((F.col("product_or_service_code") == "6505") & (F.col("naics_code") == "325412")
                       & (F.col("sbg_flag") == "SBG")).first()
    assert row.row_count == 3 and abs(row.proportion - 0.5) < 1e-12


def test_threshold_gives_zero_for_unseen_and_incomplete(spark):
    training, test = _split(golden_actions(spark))
    matrix = signatures.addressability_matrix(training, contract="A")
    annotated = {r.addkey: r.proportion for r in signatures.frequency_threshold(matrix, test).collect()}
    assert annotated[None] == 0.0
    assert annotated["6505_325412_SBG_FALSE_FALSE_FALSE_FALSE"] == 0.5
    assert annotated["7030_511210_FALSE_FALSE_FALSE_FALSE_FALSE"] == 1 / 6


def test_frequency_sums_to_rows_and_sorts_rarest_first(spark):
    training, _ = _split(golden_actions(spark))
    freq = signatures.signature_frequency(training).collect()
    assert sum(r.total for r in freq) == training.count()
    assert [r.total for r in freq] == sorted(r.total for r in freq)


def test_matrix_dedupes_and_keeps_null_parts(spark):
    training, _ = _split(golden_actions(spark))
    rows = signatures.sort_matrix(signatures.addressability_matrix(training, contract="A")).collect()
    assert len(rows) == 3
    assert rows[0].naics_code is None and rows[0].addkey is None


def test_results_ignore_partitioning(spark):
    df = golden_actions(spark)
    one = _report_rows(df.coalesce(1))
    many = _report_rows(df.repartition(7, "action_id"))
    assert one == many


def _report_rows(df):
    training, test = _split(df)
    out = reports.addressable_report(training, test, reports.agency_contracts(training, "GSA"))
    return sorted(tuple(r) for r in out.collect())


def test_empty_contract_list_gives_empty_report(spark):
    training, test = _split(actions_frame(spark, [(1, "2017-01-01", "A", "NASA", None, "1", "2", "Y", "5")]))
    assert reports.addressable_report(training, test, reports.agency_contracts(training, "GSA")).count() == 0


def test_injection_file_round_trip(spark, tmp_path):
    training, test = _split(golden_actions(spark))
    matrix = signatures.addressability_matrix(training, contract="A")
    # A hand-written injection file, made up for the test; the stored key is ignored.
    (tmp_path / "inject.csv").write_text(
        "contract_name,product_or_service_code,naics_code,sbg_flag,women_owned_flag,veteran_owned_flag,"
        "minority_owned_business_flag,foreign_government,addkey\n"
        "A,8888,222222,FALSE,FALSE,FALSE,FALSE,FALSE,WRONG\n"
        "A,0100,,SBG,FALSE,FALSE,FALSE,FALSE,NA\n")
    injected = signatures.read_injection_file(spark, str(tmp_path / "inject.csv"))
    out = signatures.inject_signatures(matrix, injected)
    keys = {r.addkey for r in out.collect()}
    assert "8888_222222_FALSE_FALSE_FALSE_FALSE_FALSE" in keys and "WRONG" not in keys
    assert out.where(F.col("product_or_service_code") == "0100").first().addkey is None
    got = reports.addressable_spend(out, test).first().addressable_market
    assert got == Decimal("2250.00")


def test_row_count(spark):
    from spendlens.operators.profile import row_count
    assert row_count(golden_actions(spark)).first().row_count == 15
