"""Small transaction tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spendlens.sources.archive import ACTION_SCHEMA

# The golden report: fifteen hand-made transactions around the training/test boundaries.
# (id, date, contract, agency, bic, psc, naics, sbg, dollars); the other four flags are 'NO'.
GOLDEN = [
    (1, "2013-10-01", "A", "GSA", None, "6505", "325412", "Y", "10"),
    (2, "2015-01-15", "A", "GSA", None, "6505", "325412", "Y", "20"),
    (3, "2016-09-30", "A", "NASA", None, "7030", "511210", None, "30"),
    (4, "2013-10-01", "B", "NASA", "BIC-1", "6505", "325412", "Y", "40"),
    (5, "2015-03-01", "A", "GSA", None, "6505", None, "Y", "50"),
    (6, "2015-04-01", "C", "GSA", None, "9999", "111111", "N", "60"),
    (7, "2015-05-01", None, "GSA", "BIC-1", "7030", "511210", "Y", "70"),
    (8, "2013-09-30", "A", "GSA", None, "8888", "222222", "N", "80"),
    (9, "2016-10-01", "A", "GSA", None, "6505", "325412", "Y", "100"),
    (10, "2017-09-30", None, None, None, "6505", "325412", "Y", "200"),
    (11, "2017-01-01", "B", "NASA", "BIC-1", "7030", "511210", "N", "400"),
    (12, "2017-02-01", "A", "GSA", None, "6505", None, "Y", "800"),
    (13, "2017-03-01", "A", "GSA", None, "8888", "222222", "N", "1600"),
    (14, "2017-04-01", "B", "NASA", "BIC-1", "6505", "325412", "Y", "-50"),
    (15, "2017-10-01", "A", "GSA", None, "6505", "325412", "Y", "3200"),
]


def action_row(action_id, date, contract, agency, bic, psc, naics, sbg, dollars, **extra):
    row = {c.name: None for c in ACTION_SCHEMA.fields}
    row.update(
        action_id=action_id, modification_number="0",
        last_modified=dt.datetime(2018, 1, 1) + dt.timedelta(seconds=action_id),
        date_signed=dt.date.fromisoformat(date) if date else None,
        dollars_obligated=Decimal(dollars) if dollars is not None else None,
        contract_name=contract, managing_agency=agency, official_bic_contract=bic,
        product_or_service_code=psc, naics_code=naics, sbg_flag=sbg,
        women_owned_flag="NO", veteran_owned_flag="NO", minority_owned_business_flag="NO",
        foreign_government="NO")
    row.update(extra)
    return tuple(row[c.name] for c in ACTION_SCHEMA.fields)


def actions_frame(spark, rows):
    return spark.createDataFrame([action_row(*r) for r in rows], ACTION_SCHEMA)


def golden_actions(spark, extra=()):
    return actions_frame(spark, list(GOLDEN) + list(extra))
