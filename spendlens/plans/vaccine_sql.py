"""Reference SQL (DuckDB dialect) for the vaccine cohort jobs, over a view `award_actions`."""

COHORT = """
cohort AS (
  SELECT *, CASE WHEN contains(description_of_requirement, 'VACCINE') THEN 1 ELSE 0 END AS vaccine
  FROM award_actions
  WHERE product_or_service_code = '6505'
    AND funding_department_name = 'HEALTH AND HUMAN SERVICES, DEPARTMENT OF'),
labeled AS (
  SELECT action_id, last_modified, date_signed, vendor_name, funding_agency_name, contracting_agency_name,
         product_or_service_description, naics_description, vaccine, description_of_requirement
  FROM cohort
  WHERE date_signed IS NOT NULL AND vendor_name IS NOT NULL AND funding_agency_name IS NOT NULL
    AND contracting_agency_name IS NOT NULL AND product_or_service_description IS NOT NULL
    AND naics_description IS NOT NULL AND description_of_requirement IS NOT NULL)"""

VACCINE_LABELED_COHORT_SQL = f"WITH {COHORT} SELECT * FROM labeled"

VACCINE_YEAR_AHEAD_FRAMES_SQL = f"""
WITH {COHORT},
complete AS (SELECT * FROM cohort WHERE naics_description IS NOT NULL AND funding_agency_name IS NOT NULL
             AND vendor_name IS NOT NULL)
SELECT 'training', action_id, last_modified, naics_description, funding_agency_name, vendor_name, vaccine
FROM complete WHERE date_signed BETWEEN DATE '2015-10-01' AND DATE '2016-09-30'
UNION ALL
SELECT 'scoring', action_id, last_modified, naics_description, funding_agency_name, vendor_name, NULL
FROM complete WHERE date_signed BETWEEN DATE '2016-10-01' AND DATE '2017-09-30'"""

VACCINE_COHORT_BY_FISCAL_YEAR_SQL = f"""
WITH {COHORT}
SELECT CAST(year(date_signed + INTERVAL 3 MONTH) AS INTEGER) AS fy, COUNT(*), CAST(SUM(vaccine) AS BIGINT)
FROM labeled WHERE date_signed BETWEEN DATE '2012-10-01' AND DATE '2017-09-30' GROUP BY fy"""

CATEGORICAL_LEVELS_SQL = f"""
WITH {COHORT},
train AS (SELECT * FROM cohort WHERE naics_description IS NOT NULL AND funding_agency_name IS NOT NULL
          AND vendor_name IS NOT NULL AND date_signed BETWEEN DATE '2015-10-01' AND DATE '2016-09-30'),
levels AS (
  SELECT DISTINCT 'naics_description' AS feature, naics_description AS level FROM train
  UNION SELECT DISTINCT 'funding_agency_name', funding_agency_name FROM train
  UNION SELECT DISTINCT 'vendor_name', vendor_name FROM train)
SELECT feature, level,
       CAST(ROW_NUMBER() OVER (PARTITION BY feature ORDER BY level) - 1 AS INTEGER)
FROM levels"""

ASSIGN_FOLDS_SQL = f"""
WITH {COHORT},
numbered AS (SELECT action_id, last_modified, date_signed,
                    ROW_NUMBER() OVER (ORDER BY date_signed, action_id, last_modified) AS i,
                    COUNT(*) OVER () AS n
             FROM labeled)
SELECT action_id, last_modified, date_signed,
       CAST(GREATEST(1, CAST(ceil((i - 1) * 10 / (n - 1)) AS BIGINT)) AS INTEGER)
FROM numbered"""
