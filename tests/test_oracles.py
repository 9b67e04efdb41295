"""Every job with reference SQL, compared with DuckDB over the same sf0.01 tables."""

import pytest

from spendlens.plans import addressability as addr
from spendlens.plans import addressability_sql as addr_sql
from spendlens.plans import legacy, legacy_sql, quality, quality_sql, vaccine, vaccine_sql

CASES = [
    (addr.gsa_addressable_report, addr_sql.GSA_ADDRESSABLE_REPORT_SQL),
    (addr.bic_addressable_report, addr_sql.BIC_ADDRESSABLE_REPORT_SQL),
    (addr.agency_addressable_reports, addr_sql.AGENCY_ADDRESSABLE_REPORTS_SQL),
    (addr.gsa_report_with_injections, addr_sql.GSA_REPORT_WITH_INJECTIONS_SQL),
    (addr.formatted_gsa_report, addr_sql.FORMATTED_GSA_REPORT_SQL),
    (addr.archive_yearly_addressable, addr_sql.ARCHIVE_YEARLY_ADDRESSABLE_SQL),
    (addr.gsa_report_latest_versions, addr_sql.GSA_REPORT_LATEST_VERSIONS_SQL),
    (addr.contract_test_totals, addr_sql.CONTRACT_TEST_TOTALS_SQL),
    (addr.agency_contracts, addr_sql.AGENCY_CONTRACTS_SQL),
    (addr.bic_contract_names, addr_sql.BIC_CONTRACT_NAMES_SQL),
    (addr.contract_addressability_matrix, addr_sql.CONTRACT_ADDRESSABILITY_MATRIX_SQL),
    (addr.gsa_master_matrix, addr_sql.GSA_MASTER_MATRIX_SQL),
    (addr.matched_test_actions, addr_sql.MATCHED_TEST_ACTIONS_SQL),
    (addr.contract_addressable_spend, addr_sql.CONTRACT_ADDRESSABLE_SPEND_SQL),
    (addr.signature_frequency, addr_sql.SIGNATURE_FREQUENCY_SQL),
    (addr.signature_proportion, addr_sql.SIGNATURE_PROPORTION_SQL),
    (addr.frequency_threshold, addr_sql.FREQUENCY_THRESHOLD_SQL),
    (addr.inject_signatures, addr_sql.INJECT_SIGNATURES_SQL),
    (addr.contract_signature_counts, addr_sql.CONTRACT_SIGNATURE_COUNTS_SQL),
    (addr.top_test_signatures, addr_sql.TOP_TEST_SIGNATURES_SQL),
    (addr.fas_direct_awards, addr_sql.FAS_DIRECT_AWARDS_SQL),
    (addr.fas_dependent_awards, addr_sql.FAS_DEPENDENT_AWARDS_SQL),
    (addr.fas_award_actions, addr_sql.FAS_AWARD_ACTIONS_SQL),
    (addr.fas_pattern_matrix, addr_sql.FAS_PATTERN_MATRIX_SQL),
    (addr.fas_addressable_spend, addr_sql.FAS_ADDRESSABLE_SPEND_SQL),
    (addr.training_test_split, addr_sql.TRAINING_TEST_SPLIT_SQL),
    (addr.recode_vendor_flags, addr_sql.RECODE_VENDOR_FLAGS_SQL),
    (addr.archive_window, addr_sql.ARCHIVE_WINDOW_SQL),
    (addr.fiscal_year_row_counts, addr_sql.FISCAL_YEAR_ROW_COUNTS_SQL),
    (addr.contract_capture_rate, addr_sql.CONTRACT_CAPTURE_RATE_SQL),
    (addr.signature_market_growth, addr_sql.SIGNATURE_MARKET_GROWTH_SQL),
    (addr.signature_competition, addr_sql.SIGNATURE_COMPETITION_SQL),
    (addr.vendor_market_share, addr_sql.VENDOR_MARKET_SHARE_SQL),
    (addr.addressable_market_by_agency, addr_sql.ADDRESSABLE_MARKET_BY_AGENCY_SQL),
    (addr.contract_signature_overlap, addr_sql.CONTRACT_SIGNATURE_OVERLAP_SQL),
    (addr.gsa_market_by_min_proportion, addr_sql.GSA_MARKET_BY_MIN_PROPORTION_SQL),
    (addr.addressability_backtest, addr_sql.ADDRESSABILITY_BACKTEST_SQL),
    (addr.schedule_award_spend, addr_sql.SCHEDULE_AWARD_SPEND_SQL),
    (addr.signature_part_effect, addr_sql.SIGNATURE_PART_EFFECT_SQL),
    (addr.open_market_recommendations, addr_sql.OPEN_MARKET_RECOMMENDATIONS_SQL),
    (addr.fiscal_year_completeness, addr_sql.FISCAL_YEAR_COMPLETENESS_SQL),
    (legacy.legacy_date_range, legacy_sql.LEGACY_DATE_RANGE_SQL),
    (legacy.legacy_psc_subset, legacy_sql.LEGACY_PSC_SUBSET_SQL),
    (legacy.legacy_psc_codes, legacy_sql.LEGACY_PSC_CODES_SQL),
    (legacy.legacy_date_extent, legacy_sql.LEGACY_DATE_EXTENT_SQL),
    (legacy.legacy_fiscal_year_profile, legacy_sql.LEGACY_FISCAL_YEAR_PROFILE_SQL),
    (legacy.legacy_extract_assembly, legacy_sql.LEGACY_EXTRACT_ASSEMBLY_SQL),
    (quality.merge_action_versions, quality_sql.MERGE_ACTION_VERSIONS_SQL),
    (quality.drop_repeated_actions, quality_sql.DROP_REPEATED_ACTIONS_SQL),
    (quality.validate_actions, quality_sql.VALIDATE_ACTIONS_SQL),
    (quality.fiscal_year_partitions, quality_sql.FISCAL_YEAR_PARTITIONS_SQL),
    (vaccine.vaccine_labeled_cohort, vaccine_sql.VACCINE_LABELED_COHORT_SQL),
    (vaccine.vaccine_year_ahead_frames, vaccine_sql.VACCINE_YEAR_AHEAD_FRAMES_SQL),
    (vaccine.vaccine_cohort_by_fiscal_year, vaccine_sql.VACCINE_COHORT_BY_FISCAL_YEAR_SQL),
    (vaccine.categorical_levels, vaccine_sql.CATEGORICAL_LEVELS_SQL),
    (vaccine.vaccine_assign_folds, vaccine_sql.ASSIGN_FOLDS_SQL),
]

# Jobs also checked on the small tables with nulls, repeated rows and repeated keys.
ODD_CASES = CASES[:8] + CASES[33:47]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, compare, job, sql):
    compare(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, compare, job, sql):
    compare(job(spark, odd_dir), sql, odd_dir)


def test_sorted_outputs_keep_order(spark, sf01):
    rows = addr.contract_addressability_matrix(spark, sf01).collect()
    keys = [tuple((v is not None, v or "") for v in r[1:8]) for r in rows]
    assert keys == sorted(keys)
    freq = addr.signature_frequency(spark, sf01).collect()
    assert [r.total for r in freq] == sorted(r.total for r in freq)
    top = addr.top_test_signatures(spark, sf01).collect()
    assert [r.spend_rank for r in top] == list(range(1, len(top) + 1))
    assert [r.spend for r in top] == sorted((r.spend for r in top), reverse=True)
