"""Plan checks: relational jobs stay JVM-side, push filters into the scan and read only the
columns they use."""

import pytest

from spendlens.operators import reports
from spendlens.plans import addressability as addr
from spendlens.plans import legacy, quality

RELATIONAL = [
    addr.gsa_addressable_report, addr.bic_addressable_report, addr.agency_addressable_reports,
    addr.gsa_report_with_injections, addr.archive_yearly_addressable, addr.gsa_report_latest_versions,
    addr.frequency_threshold, addr.signature_proportion, addr.vendor_market_share,
    addr.addressable_market_by_agency, addr.fas_addressable_spend, addr.contract_signature_counts,
    legacy.legacy_extract_assembly, legacy.legacy_fiscal_year_profile, quality.drop_repeated_actions,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_python_and_no_row_windows(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan
    assert "Window" not in plan


def test_assembly_joins_without_a_shuffle(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(legacy.legacy_extract_assembly(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_report_pushes_period_filters_and_prunes_columns(spark, sf001):
    training, test = addr.recoded_periods(spark, sf001)
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(reports.addressable_report(training, test, reports.agency_contracts(training, "GSA")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(date_signed,2016-10-01)" in plan
    assert "LessThanOrEqual(date_signed,2016-09-30)" in plan
    assert "description_of_requirement" not in plan
    assert "vendor_name" not in plan
