"""Reference SQL (DuckDB dialect) for the archive hygiene jobs, over a view `award_actions`."""

MERGE_ACTION_VERSIONS_SQL = """
SELECT * FROM award_actions a
WHERE last_modified = (SELECT MAX(last_modified) FROM award_actions b WHERE b.action_id = a.action_id)
QUALIFY ROW_NUMBER() OVER (PARTITION BY action_id) = 1"""

DROP_REPEATED_ACTIONS_SQL = "SELECT DISTINCT * FROM award_actions"

VALIDATE_ACTIONS_SQL = """
SELECT action_id, last_modified,
  CASE WHEN date_signed IS NULL THEN 'missing_date'
       WHEN date_signed < DATE '2011-10-01' OR date_signed > DATE '2018-09-30' THEN 'date_out_of_range'
       WHEN dollars_obligated IS NULL THEN 'missing_amount' END
FROM award_actions"""

FISCAL_YEAR_PARTITIONS_SQL = """
SELECT *, CAST(year(date_signed + INTERVAL 3 MONTH) AS INTEGER) FROM award_actions"""
