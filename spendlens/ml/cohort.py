"""The keyword-labelled purchase cohort and its model frames.

The cohort is health-department drug purchases; a purchase is labelled 1 when its
requirement text contains the keyword. Which rows are complete depends on the columns a
model uses, so the column list is an argument."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.labels import keyword_label
from spendlens.operators.periods import Period, date_range

# Cohort definition: product code, funding department and label keyword.
COHORT_PSC = "6505"
COHORT_DEPARTMENT = "HEALTH AND HUMAN SERVICES, DEPARTMENT OF"
KEYWORD = "VACCINE"

# Columns the notebook's model frame keeps; a row missing any of them is dropped.
NOTEBOOK_COLUMNS = [
    "date_signed", "vendor_name", "funding_agency_name", "contracting_agency_name",
    "product_or_service_description", "naics_description", "description_of_requirement",
]
# Categorical inputs of the linear model, the candidate features, and the year-ahead models.
LINEAR_FEATURES = ["vendor_name", "funding_agency_name", "contracting_agency_name", "naics_description"]
CANDIDATE_FEATURES = ["vendor_name", "funding_agency_name", "contracting_agency_name",
                      "product_or_service_description", "naics_description"]
YEAR_AHEAD_FEATURES = ["naics_description", "funding_agency_name", "vendor_name"]

TRAINING_YEAR = Period.fiscal(2016)
SCORING_YEAR = Period.fiscal(2017)


def cohort(actions: DataFrame, psc: str = COHORT_PSC, department: str = COHORT_DEPARTMENT,
           keyword: str = KEYWORD) -> DataFrame:
    """Cohort rows (exact matches) with the label `vaccine`."""
    rows = actions.where((F.col("product_or_service_code") == F.lit(psc)) &
                         (F.col("funding_department_name") == F.lit(department)))
    return rows.withColumn("vaccine", keyword_label("description_of_requirement", keyword))


def labeled_cohort(actions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cohort rows complete in `columns` (the notebook's by default), with row identity."""
    columns = columns or NOTEBOOK_COLUMNS
    rows = cohort(actions).dropna(how="any", subset=columns)
    ordered = ["date_signed", "vendor_name", "funding_agency_name", "contracting_agency_name",
               "product_or_service_description", "naics_description", "vaccine", "description_of_requirement"]
    return rows.select("action_id", "last_modified", *[c for c in ordered if c in columns or c == "vaccine"])


def year_ahead_frames(actions: DataFrame, features: list[str] | None = None,
                      training: Period = TRAINING_YEAR, scoring: Period = SCORING_YEAR) -> tuple[DataFrame, DataFrame]:
    """A labelled training frame and an unlabelled scoring frame of cohort rows complete in
    the features. A null description stays in training with label 0."""
    features = features or YEAR_AHEAD_FEATURES
    rows = cohort(actions).dropna(how="any", subset=features)
    cols = ["action_id", "last_modified", *features]
    train = date_range(rows, training).select(*cols, "vaccine")
    score = date_range(rows, scoring).select(*cols, F.lit(None).cast("int").alias("vaccine"))
    return train, score


def scoring_truth(actions: DataFrame, features: list[str] | None = None,
                  scoring: Period = SCORING_YEAR) -> DataFrame:
    """The scoring rows with their keyword labels, for judging year-ahead predictions."""
    features = features or YEAR_AHEAD_FEATURES
    rows = cohort(actions).dropna(how="any", subset=features)
    return date_range(rows, scoring).select("action_id", "last_modified", *features, "vaccine")
