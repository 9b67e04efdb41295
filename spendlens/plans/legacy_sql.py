"""Reference SQL (DuckDB dialect) for the older-schema extract jobs, over a view
`legacy_actions`."""

# A date only for 'YYYY-MM-DD' text, optionally followed by ' HH:MM:SS', naming a real day.
PARSED_DATE = ("CASE WHEN regexp_full_match(signeddate, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') "
               "THEN TRY_CAST(substr(signeddate, 1, 10) AS DATE) END")

LEGACY_DATE_RANGE_SQL = f"""
SELECT * FROM legacy_actions
WHERE {PARSED_DATE} BETWEEN DATE '2015-10-01' AND DATE '2016-09-30'"""

LEGACY_PSC_SUBSET_SQL = "SELECT * FROM legacy_actions WHERE prod_or_serv_code IN ('6505', '6515', '6640')"

LEGACY_PSC_CODES_SQL = "SELECT DISTINCT prod_or_serv_code FROM legacy_actions"

LEGACY_DATE_EXTENT_SQL = f"SELECT MIN({PARSED_DATE}), MAX({PARSED_DATE}) FROM legacy_actions"

LEGACY_FISCAL_YEAR_PROFILE_SQL = f"""
WITH d AS (SELECT {PARSED_DATE} AS d FROM legacy_actions)
SELECT CAST(year(d + INTERVAL 3 MONTH) AS INTEGER) AS fy, MIN(d), MAX(d), COUNT(*)
FROM d WHERE d BETWEEN DATE '2011-10-01' AND DATE '2017-09-30' GROUP BY fy"""

LEGACY_EXTRACT_ASSEMBLY_SQL = f"""
SELECT X1, a_aid_acontid_piid, ag_name, bureau_name, cd_contactiontype, cd_descofcontreq,
       funding_agency_name, naics_code, obligatedamount, prod_or_serv_code, refidvid_piid,
       {PARSED_DATE} AS signeddate, vend_contoffbussizedeterm, vend_dunsnumber
FROM (SELECT DISTINCT * FROM legacy_actions)"""
