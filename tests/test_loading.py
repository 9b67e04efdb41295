"""Loading exports by header name into period and fiscal-year tables."""

import datetime as dt
from decimal import Decimal

from spendlens.plans.ingest import load_raw_extract
from spendlens.plans.legacy import LEGACY_COLUMNS, load_legacy_csv


def _line(columns, sep, **values):
    return sep.join('"' + str(values.get(c, "")).replace('"', '""') + '"' for c in columns)


def test_legacy_files_with_other_column_orders(spark, tmp_path):
    (tmp_path / "in").mkdir()
    rows = [{"X1": 1, "signeddate": "2015-10-01 00:00:00", "ag_name": ' a,"b"\r\nc ', "naics_code": "0012", "obligatedamount": "-1.50"},
            {"X1": 2, "signeddate": "2015-02-30", "cd_descofcontreq": "x" * 200_000},
            {"X1": 3, "signeddate": "2012-09-30"}]
    for name, order, own in [("a", LEGACY_COLUMNS, rows[:2]), ("b", LEGACY_COLUMNS[::-1], rows[2:] + rows[:1])]:
        text = "\n".join([",".join(order), *[_line(order, ",", **r) for r in own]])
        (tmp_path / "in" / f"{name}.csv").write_bytes(text.encode())
    table, years = load_legacy_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    first, again, second, third = table.orderBy("X1").collect()
    assert first == again
    assert (first.ag_name, first.naics_code, first.obligatedamount) == (' a,"b"\r\nc ', "0012", Decimal("-1.50"))
    assert (first.signeddate, first.fiscal_year) == (dt.date(2015, 10, 1), 2016)
    assert (second.signeddate, second.fiscal_year, len(second.cd_descofcontreq)) == (None, None, 200_000)
    assert third.ag_name is None
    assert {y: t.count() for y, t in years.items()} == {2012: 1, 2013: 0, 2014: 0, 2015: 0, 2016: 2, 2017: 0}
