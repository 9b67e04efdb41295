"""Reference SQL (DuckDB dialect) stating what the addressable-market jobs return.

Each constant runs over views named after the tables (`award_actions`,
`signature_injections`). They are written as per-contract subqueries and IN lists, the
straightforward formulation, so they check the join-based Spark plans independently."""

_SIG = ["product_or_service_code", "naics_code", "sbg_flag", "women_owned_flag",
        "veteran_owned_flag", "minority_owned_business_flag", "foreign_government"]

RECODED = """
r AS (
  SELECT * REPLACE (
    CASE WHEN sbg_flag = 'Y' THEN 'SBG' ELSE 'FALSE' END AS sbg_flag,
    CASE WHEN women_owned_flag = 'YES' THEN 'WO' ELSE 'FALSE' END AS women_owned_flag,
    CASE WHEN veteran_owned_flag = 'YES' THEN 'VO' ELSE 'FALSE' END AS veteran_owned_flag,
    CASE WHEN minority_owned_business_flag = 'YES' THEN 'MB' ELSE 'FALSE' END AS minority_owned_business_flag,
    CASE WHEN foreign_government = 'YES' THEN 'FG' ELSE 'FALSE' END AS foreign_government)
  FROM award_actions),
training AS (SELECT * FROM r WHERE date_signed BETWEEN DATE '2013-10-01' AND DATE '2016-09-30'),
test AS (SELECT * FROM r WHERE date_signed BETWEEN DATE '2016-10-01' AND DATE '2017-09-30')"""

SIG_COLS = ", ".join(_SIG)
ADDKEY = " || '_' || ".join(_SIG)


def _match(left: str, right: str) -> str:
    return " AND ".join(f"{left}.{c} = {right}.{c}" for c in _SIG)


def _report(contracts_cte: str, extra_matrix: str = "") -> str:
    return f"""
WITH {RECODED},
contracts AS ({contracts_cte}),
matrix AS (
  SELECT DISTINCT contract_name, {SIG_COLS} FROM training
  WHERE contract_name IN (SELECT contract_name FROM contracts){extra_matrix})
SELECT c.contract_name,
  CAST(COALESCE((SELECT SUM(t.dollars_obligated) FROM test t WHERE t.contract_name = c.contract_name), 0)
       AS DECIMAL(28,2)) AS actual_obligations,
  CAST(COALESCE((SELECT SUM(x.dollars_obligated) FROM test x WHERE EXISTS (
      SELECT 1 FROM matrix m WHERE m.contract_name = c.contract_name AND {_match('m', 'x')})), 0)
       AS DECIMAL(28,2)) AS addressable_market
FROM contracts c"""


GSA_CONTRACTS = ("SELECT DISTINCT contract_name FROM training "
                 "WHERE managing_agency = 'GSA' AND contract_name IS NOT NULL")

GSA_ADDRESSABLE_REPORT_SQL = _report(GSA_CONTRACTS)

BIC_ADDRESSABLE_REPORT_SQL = _report(
    "SELECT DISTINCT contract_name FROM training "
    "WHERE official_bic_contract IS NOT NULL AND contract_name IS NOT NULL")

GSA_REPORT_WITH_INJECTIONS_SQL = _report(
    GSA_CONTRACTS,
    f"\n  UNION ALL SELECT contract_name, {SIG_COLS} FROM signature_injections "
    "WHERE contract_name IN (SELECT contract_name FROM contracts)")

FORMATTED_GSA_REPORT_SQL = f"""
WITH rep AS ({GSA_ADDRESSABLE_REPORT_SQL})
SELECT contract_name,
  CASE WHEN actual_obligations < 0 THEN '-' ELSE '' END || '$' || format('{{:,.2f}}', abs(actual_obligations)::DOUBLE),
  CASE WHEN addressable_market < 0 THEN '-' ELSE '' END || '$' || format('{{:,.2f}}', abs(addressable_market)::DOUBLE)
FROM rep"""

AGENCY_ADDRESSABLE_REPORTS_SQL = f"""
WITH {RECODED},
pairs AS (SELECT DISTINCT managing_agency, contract_name FROM training
          WHERE managing_agency IS NOT NULL AND contract_name IS NOT NULL),
matrix AS (SELECT DISTINCT contract_name, {SIG_COLS} FROM training
           WHERE contract_name IN (SELECT contract_name FROM pairs))
SELECT p.managing_agency, p.contract_name,
  CAST(COALESCE((SELECT SUM(t.dollars_obligated) FROM test t WHERE t.contract_name = p.contract_name), 0)
       AS DECIMAL(28,2)),
  CAST(COALESCE((SELECT SUM(x.dollars_obligated) FROM test x WHERE EXISTS (
      SELECT 1 FROM matrix m WHERE m.contract_name = p.contract_name AND {_match('m', 'x')})), 0)
       AS DECIMAL(28,2))
FROM pairs p"""

ARCHIVE_YEARLY_ADDRESSABLE_SQL = f"""
WITH {RECODED},
win AS (SELECT *, CAST(year(date_signed + INTERVAL 3 MONTH) AS INTEGER) AS fy FROM r
        WHERE date_signed BETWEEN DATE '2012-10-01' AND DATE '2017-09-30'),
contracts AS (SELECT DISTINCT contract_name FROM win WHERE managing_agency = 'GSA' AND contract_name IS NOT NULL),
years AS (SELECT CAST(y AS INTEGER) AS fiscal_year FROM range(2013, 2018) t(y)),
matrix AS (SELECT DISTINCT contract_name, {SIG_COLS} FROM win
           WHERE contract_name IN (SELECT contract_name FROM contracts))
SELECT c.contract_name, y.fiscal_year,
  CAST(COALESCE((SELECT SUM(t.dollars_obligated) FROM win t
                 WHERE t.contract_name = c.contract_name AND t.fy = y.fiscal_year), 0) AS DECIMAL(28,2)),
  CAST(COALESCE((SELECT SUM(x.dollars_obligated) FROM win x WHERE x.fy = y.fiscal_year AND EXISTS (
      SELECT 1 FROM matrix m WHERE m.contract_name = c.contract_name AND {_match('m', 'x')})), 0)
       AS DECIMAL(28,2))
FROM contracts c CROSS JOIN years y"""

GSA_REPORT_LATEST_VERSIONS_SQL = _report(GSA_CONTRACTS).replace(
    "FROM award_actions)",
    "FROM (SELECT DISTINCT ON (action_id) * FROM award_actions ORDER BY action_id, last_modified DESC))", 1)

CONTRACT_TEST_TOTALS_SQL = """
SELECT contract_name, CAST(SUM(dollars_obligated) AS DECIMAL(28,2)), COUNT(*)
FROM award_actions
WHERE date_signed BETWEEN DATE '2016-10-01' AND DATE '2017-09-30' AND contract_name IS NOT NULL
GROUP BY contract_name"""

AGENCY_CONTRACTS_SQL = """
SELECT DISTINCT contract_name FROM award_actions
WHERE date_signed BETWEEN DATE '2013-10-01' AND DATE '2016-09-30'
  AND managing_agency = 'GSA' AND contract_name IS NOT NULL"""

BIC_CONTRACT_NAMES_SQL = """
SELECT DISTINCT contract_name FROM award_actions
WHERE date_signed BETWEEN DATE '2013-10-01' AND DATE '2016-09-30'
  AND official_bic_contract IS NOT NULL AND contract_name IS NOT NULL"""

CONTRACT_ADDRESSABILITY_MATRIX_SQL = f"""
WITH {RECODED}
SELECT DISTINCT contract_name, {SIG_COLS}, {ADDKEY} AS addkey
FROM training WHERE contract_name = 'OMNIBUS SUPPLY SCHEDULE'"""

GSA_MASTER_MATRIX_SQL = f"""
WITH {RECODED}
SELECT DISTINCT contract_name, {SIG_COLS}, {ADDKEY} AS addkey
FROM training WHERE contract_name IN ({GSA_CONTRACTS})"""

SIGNATURE_COMPETITION_SQL = f"""
WITH {RECODED},
served AS (SELECT {SIG_COLS}, COUNT(DISTINCT contract_name) AS gsa_contracts FROM training
           WHERE contract_name IN ({GSA_CONTRACTS}) AND {" AND ".join(f"{c} IS NOT NULL" for c in _SIG)} GROUP BY {SIG_COLS})
SELECT m.*, CAST(COALESCE((SELECT SUM(dollars_obligated) FROM test x WHERE {_match('m', 'x')}), 0) AS DECIMAL(28,2)) AS test_spend
FROM served m"""

MATCHED_TEST_ACTIONS_SQL = f"""
WITH {RECODED},
matrix AS (SELECT DISTINCT {SIG_COLS} FROM training WHERE contract_name = 'OMNIBUS SUPPLY SCHEDULE')
SELECT action_id, last_modified, date_signed, contract_name, {SIG_COLS}, dollars_obligated
FROM test x WHERE EXISTS (SELECT 1 FROM matrix m WHERE {_match('m', 'x')})"""

CONTRACT_ADDRESSABLE_SPEND_SQL = f"""
WITH {RECODED},
matrix AS (SELECT DISTINCT {SIG_COLS} FROM training WHERE contract_name = 'OMNIBUS SUPPLY SCHEDULE')
SELECT 'OMNIBUS SUPPLY SCHEDULE',
  CAST(COALESCE((SELECT SUM(dollars_obligated) FROM test x
                 WHERE EXISTS (SELECT 1 FROM matrix m WHERE {_match('m', 'x')})), 0) AS DECIMAL(28,2))"""

SIGNATURE_FREQUENCY_SQL = f"""
WITH {RECODED}
SELECT {ADDKEY} AS addkey, COUNT(*) AS total FROM training GROUP BY 1"""

SIGNATURE_PROPORTION_SQL = f"""
WITH {RECODED}
SELECT {SIG_COLS}, COUNT(*), COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM training)
FROM training WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _SIG)}
GROUP BY {SIG_COLS}"""

FREQUENCY_THRESHOLD_SQL = f"""
WITH {RECODED},
matrix AS (SELECT DISTINCT contract_name, {SIG_COLS}, {ADDKEY} AS addkey
           FROM training WHERE contract_name IN ({GSA_CONTRACTS}))
SELECT m.*, COALESCE((SELECT COUNT(*) FROM test x WHERE {_match('m', 'x')}), 0)::DOUBLE
            / (SELECT COUNT(*) FROM test)
FROM matrix m"""

INJECT_SIGNATURES_SQL = f"""
WITH {RECODED}
SELECT DISTINCT contract_name, {SIG_COLS}, {ADDKEY} AS addkey
FROM training WHERE contract_name IN ({GSA_CONTRACTS})
UNION ALL
SELECT contract_name, {SIG_COLS}, {ADDKEY} FROM signature_injections"""

CONTRACT_SIGNATURE_COUNTS_SQL = f"""
WITH {RECODED},
m AS (SELECT DISTINCT contract_name, {SIG_COLS} FROM training WHERE contract_name IS NOT NULL)
SELECT contract_name, COUNT(*), COUNT({ADDKEY}) FROM m GROUP BY contract_name"""

TOP_TEST_SIGNATURES_SQL = f"""
WITH {RECODED},
s AS (SELECT {ADDKEY} AS addkey, SUM(dollars_obligated) AS spend, COUNT(*) AS row_count
      FROM test WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _SIG)} GROUP BY {SIG_COLS})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY spend DESC NULLS LAST, addkey) AS INTEGER), addkey,
       CAST(spend AS DECIMAL(28,2)), row_count
FROM s ORDER BY spend DESC NULLS LAST, addkey LIMIT 20"""

_CAPTURE = ("date_signed, reference_piid, idv_ref_idv_piid, managing_agency, contracting_agency_name, "
            f"{SIG_COLS}, dollars_obligated")

FAS_DIRECT_AWARDS_SQL = f"""
WITH {RECODED}
SELECT {_CAPTURE} FROM training WHERE regexp_matches(reference_piid, '^GS..[FKQT]')"""

FAS_DEPENDENT_AWARDS_SQL = f"""
WITH {RECODED}
SELECT {_CAPTURE} FROM training WHERE regexp_matches(idv_ref_idv_piid, '^GS..[FKQT]')"""

FAS_AWARD_ACTIONS_SQL = """
WITH training AS (SELECT * FROM award_actions WHERE date_signed BETWEEN DATE '2013-10-01' AND DATE '2016-09-30')
SELECT * FROM training
WHERE reference_piid IN (SELECT DISTINCT reference_piid FROM training
                         WHERE regexp_matches(reference_piid, '^GS..[FKQT]'))"""

FAS_PATTERN_MATRIX_SQL = f"""
WITH {RECODED}
SELECT DISTINCT contract_name, {SIG_COLS}, {ADDKEY} AS addkey FROM training
WHERE reference_piid IN (SELECT DISTINCT reference_piid FROM training
                         WHERE regexp_matches(reference_piid, '^GS..[FKQT]'))"""

FAS_ADDRESSABLE_SPEND_SQL = f"""
WITH {RECODED},
matrix AS (SELECT DISTINCT contract_name, {SIG_COLS} FROM training
           WHERE regexp_matches(reference_piid, '^GS..[FKQT]')),
names AS (SELECT DISTINCT contract_name FROM matrix)
SELECT n.contract_name,
  CAST(COALESCE((SELECT SUM(x.dollars_obligated) FROM test x WHERE EXISTS (
      SELECT 1 FROM matrix m WHERE m.contract_name IS NOT DISTINCT FROM n.contract_name
        AND {_match('m', 'x')})), 0) AS DECIMAL(28,2))
FROM names n"""

TRAINING_TEST_SPLIT_SQL = """
SELECT action_id, last_modified, date_signed,
  CASE WHEN date_signed BETWEEN DATE '2013-10-01' AND DATE '2016-09-30' THEN 'training' ELSE 'test' END
FROM award_actions
WHERE date_signed BETWEEN DATE '2013-10-01' AND DATE '2017-09-30'"""

RECODE_VENDOR_FLAGS_SQL = f"WITH {RECODED} SELECT * FROM r"

ARCHIVE_WINDOW_SQL = f"""
SELECT *, CAST(year(date_signed + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year, {ADDKEY} AS addkey
FROM award_actions WHERE date_signed BETWEEN DATE '2012-10-01' AND DATE '2017-09-30'"""

FISCAL_YEAR_ROW_COUNTS_SQL = """
SELECT CAST(year(date_signed + INTERVAL 3 MONTH) AS INTEGER) AS fy, COUNT(*),
       CAST(SUM(dollars_obligated) AS DECIMAL(28,2))
FROM award_actions GROUP BY fy"""

STREAM_SIGNATURE_SPEND_SQL = f"""
WITH {RECODED}
SELECT {SIG_COLS}, COUNT(*), CAST(SUM(dollars_obligated) AS DECIMAL(28,2))
FROM test WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _SIG)}
GROUP BY {SIG_COLS}"""

CONTRACT_CAPTURE_RATE_SQL = f"""
WITH rep AS ({GSA_ADDRESSABLE_REPORT_SQL})
SELECT contract_name, actual_obligations, addressable_market,
       CASE WHEN addressable_market <> 0 THEN actual_obligations::DOUBLE / addressable_market::DOUBLE END
FROM rep"""

SIGNATURE_MARKET_GROWTH_SQL = f"""
WITH {RECODED},
past AS (SELECT {ADDKEY} AS addkey, CAST(COALESCE(SUM(dollars_obligated), 0) AS DECIMAL(28,2)) AS p FROM training
         WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _SIG)} GROUP BY {SIG_COLS}),
now AS (SELECT {ADDKEY} AS addkey, CAST(COALESCE(SUM(dollars_obligated), 0) AS DECIMAL(28,2)) AS t FROM test
        WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _SIG)} GROUP BY {SIG_COLS})
SELECT COALESCE(past.addkey, now.addkey), COALESCE(p, 0)::DECIMAL(28,2), COALESCE(t, 0)::DECIMAL(28,2),
       CASE WHEN COALESCE(p, 0) <> 0 THEN COALESCE(t, 0)::DOUBLE * 3 / p::DOUBLE END
FROM past FULL OUTER JOIN now ON past.addkey = now.addkey"""

VENDOR_MARKET_SHARE_SQL = f"""
WITH {RECODED},
contracts AS ({GSA_CONTRACTS}),
matrix AS (SELECT DISTINCT contract_name, {SIG_COLS} FROM training
           WHERE contract_name IN (SELECT contract_name FROM contracts)),
pairs AS (
  SELECT m.contract_name, x.vendor_name, SUM(x.dollars_obligated) AS vendor_spend
  FROM test x JOIN matrix m ON {_match('m', 'x')}
  GROUP BY m.contract_name, x.vendor_name
  HAVING COUNT(*) > 0),
tot AS (SELECT contract_name, SUM(vendor_spend) AS market FROM pairs GROUP BY contract_name)
SELECT p.contract_name, p.vendor_name, CAST(p.vendor_spend AS DECIMAL(28,2)), CAST(t.market AS DECIMAL(28,2)),
       CASE WHEN t.market <> 0 THEN CAST(p.vendor_spend AS DECIMAL(28,2))::DOUBLE / CAST(t.market AS DECIMAL(28,2))::DOUBLE END
FROM pairs p JOIN tot t USING (contract_name)"""

ADDRESSABLE_MARKET_BY_AGENCY_SQL = f"""
WITH {RECODED},
served AS (SELECT DISTINCT {SIG_COLS} FROM training WHERE contract_name IN ({GSA_CONTRACTS}))
SELECT funding_agency_name,
  CAST(COALESCE(SUM(CASE WHEN EXISTS (SELECT 1 FROM served m WHERE {_match('m', 'x')})
                         THEN dollars_obligated END), 0) AS DECIMAL(28,2)),
  CAST(COALESCE(SUM(dollars_obligated), 0) AS DECIMAL(28,2))
FROM test x GROUP BY funding_agency_name"""

CONTRACT_SIGNATURE_OVERLAP_SQL = f"""
WITH {RECODED},
matrix AS (SELECT DISTINCT contract_name, {SIG_COLS} FROM training WHERE contract_name IN ({GSA_CONTRACTS}))
SELECT a.contract_name, b.contract_name, COUNT(*)
FROM matrix a JOIN matrix b ON {_match('a', 'b')} AND a.contract_name < b.contract_name
GROUP BY 1, 2"""

GSA_MARKET_BY_MIN_PROPORTION_SQL = f"""
WITH {RECODED},
contracts AS ({GSA_CONTRACTS}),
shares AS (
  SELECT DISTINCT m.contract_name, {", ".join(f"m.{c}" for c in _SIG)},
    (SELECT COUNT(*) FROM test x WHERE {_match('m', 'x')}) AS own, (SELECT COUNT(*) FROM test) AS total,
    (SELECT SUM(dollars_obligated) FROM test x WHERE {_match('m', 'x')}) AS spend
  FROM training m WHERE contract_name IN (SELECT contract_name FROM contracts) AND {ADDKEY} IS NOT NULL)
SELECT c.contract_name, CAST(t.part / 10000 AS DECIMAL(5,4)), COUNT(s.contract_name),
  CAST(COALESCE(SUM(s.spend), 0) AS DECIMAL(28,2))
FROM contracts c CROSS JOIN (VALUES (0), (1), (10), (100)) t(part)
LEFT JOIN shares s ON s.contract_name = c.contract_name AND s.own * 10000 >= t.part * s.total
GROUP BY 1, 2"""

ADDRESSABILITY_BACKTEST_SQL = f"""
WITH {RECODED},
dated AS (SELECT *, year(date_signed + INTERVAL 3 MONTH) AS fy FROM r WHERE contract_name IS NOT NULL),
contracts AS (
  SELECT DISTINCT contract_name, n FROM dated, (VALUES (2015), (2016), (2017), (2018)) y(n)
  WHERE managing_agency = 'GSA' AND fy BETWEEN n - 3 AND n - 1),
own AS (
  SELECT c.contract_name, c.n, x.dollars_obligated, EXISTS (
    SELECT 1 FROM dated m WHERE m.contract_name = c.contract_name AND m.fy BETWEEN c.n - 3 AND c.n - 1 AND {_match('m', 'x')}) AS known
  FROM contracts c JOIN dated x ON x.contract_name = c.contract_name AND x.fy = c.n)
SELECT c.contract_name, c.n, COUNT(known), COUNT(*) FILTER (known),
  CAST(COALESCE(SUM(dollars_obligated), 0) AS DECIMAL(28,2)),
  CAST(COALESCE(SUM(dollars_obligated) FILTER (known), 0) AS DECIMAL(28,2))
FROM contracts c LEFT JOIN own USING (contract_name, n) GROUP BY 1, 2"""

SCHEDULE_AWARD_SPEND_SQL = """
WITH t AS (SELECT * FROM award_actions WHERE date_signed BETWEEN DATE '2013-10-01' AND DATE '2016-09-30'),
ids AS (SELECT reference_piid AS id FROM t UNION SELECT idv_ref_idv_piid FROM t),
dependent AS (SELECT * FROM t WHERE reference_piid IS DISTINCT FROM idv_ref_idv_piid)
SELECT id, (SELECT COUNT(*) FROM t WHERE reference_piid = id),
  CAST(COALESCE((SELECT SUM(dollars_obligated) FROM t WHERE reference_piid = id), 0) AS DECIMAL(28,2)),
  (SELECT COUNT(DISTINCT reference_piid) FROM dependent WHERE idv_ref_idv_piid = id),
  (SELECT COUNT(*) FROM dependent WHERE idv_ref_idv_piid = id),
  CAST(COALESCE((SELECT SUM(dollars_obligated) FROM dependent WHERE idv_ref_idv_piid = id), 0) AS DECIMAL(28,2))
FROM ids WHERE regexp_matches(id, '^GS..[FKQT]')"""


SIGNATURE_PART_EFFECT_SQL = f"""
WITH {RECODED},
contracts AS ({GSA_CONTRACTS})
""" + " UNION ALL ".join(f"""
SELECT c.contract_name, '{ignored}', COUNT(x.action_id), CAST(COALESCE(SUM(x.dollars_obligated), 0) AS DECIMAL(28,2))
FROM contracts c LEFT JOIN test x ON EXISTS (
  SELECT 1 FROM training m WHERE m.contract_name = c.contract_name
  AND {" AND ".join(f"m.{part} = x.{part}" for part in _SIG if part != ignored)})
GROUP BY c.contract_name""" for ignored in ["none", *_SIG])

OPEN_MARKET_RECOMMENDATIONS_SQL = f"""
WITH {RECODED},
counts AS (SELECT contract_name, {SIG_COLS}, COUNT(*) AS n FROM training
           WHERE contract_name IN ({GSA_CONTRACTS}) GROUP BY ALL),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY {SIG_COLS} ORDER BY n DESC, contract_name) AS place FROM counts)
SELECT x.action_id, x.last_modified, x.dollars_obligated, m.contract_name, COALESCE(m.n, 0)
FROM test x LEFT JOIN ranked m ON m.place = 1 AND {_match('m', 'x')}
WHERE x.contract_name IS NULL"""

FISCAL_YEAR_COMPLETENESS_SQL = """
WITH moments AS (
  SELECT n, k, CAST(make_date(n, 10, 1) + to_months(CAST(k AS INTEGER)) AS TIMESTAMP) AS moment
  FROM range(2013, 2018) y(n), range(13) m(k)),
versions AS (SELECT DISTINCT action_id, last_modified, date_signed, dollars_obligated FROM award_actions),
known AS (
  SELECT n, k, action_id, MAX(last_modified) AS last_modified
  FROM moments JOIN versions ON last_modified < moment GROUP BY ALL),
counted AS (
  SELECT n, k, dollars_obligated FROM known JOIN versions USING (action_id, last_modified)
  WHERE year(date_signed + INTERVAL 3 MONTH) = n)
SELECT n, k, (SELECT COUNT(*) FROM counted c WHERE c.n = m.n AND c.k = m.k),
  CAST(COALESCE((SELECT SUM(dollars_obligated) FROM counted c WHERE c.n = m.n AND c.k = m.k), 0) AS DECIMAL(28,2))
FROM moments m"""
