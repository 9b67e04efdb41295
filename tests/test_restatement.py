"""Reports kept up to date by signed changes equal reports made anew."""

import datetime as dt
import random

from spendlens.functions.flags import recode_flags
from spendlens.operators.periods import split_periods
from spendlens.operators.reports import addressable_report, agency_contracts
from spendlens.operators.restatement import VERSION_COLUMNS, report_cells, report_from_cells
from spendlens.operators.versions import latest_versions
from spendlens.plans.ingest import restate
from spendlens.sources.archive import ACTION_SCHEMA
from tests.fixtures import action_row


def versions(spark, draw, ids, day):
    rows = []
    for i in ids:
        row = action_row(i, draw.choice(["2014-01-01", "2016-09-30", "2016-10-01", "2017-05-05", "2018-01-01", None]),
                         draw.choice(["A", "B", "C", None]), draw.choice(["GSA", "NASA", None]), None, draw.choice(["6505", "7030"]),
                         draw.choice(["111111", "222222", None]), draw.choice(["Y", "N"]), draw.choice(["5", "-3", "0", None]),
                         last_modified=dt.datetime(2018, 1, day) + dt.timedelta(minutes=draw.choice([0, 1_440 * 5])))
        rows += [row] * draw.choice([1, 1, 2])
    return spark.createDataFrame(rows, ACTION_SCHEMA).select(*VERSION_COLUMNS)


def report(current):
    training, test = split_periods(recode_flags(latest_versions(current)))
    return sorted(addressable_report(training, test, agency_contracts(training, "GSA")).collect())


def test_each_delivery_gives_the_report_made_anew(spark, tmp_path):
    draw = random.Random(1)
    archive = versions(spark, draw, range(40), 10).cache()
    known, cells = latest_versions(archive), report_cells(latest_versions(archive))
    reports = [report(archive)]
    assert sorted(report_from_cells(cells).collect()) == reports[0]
    for turn, ids in enumerate([range(20, 60), [0, 1, 2, 20, 21, 70], range(80)]):
        records = versions(spark, draw, ids, 10 + turn).cache()
        archive = archive.unionByName(records)
        new, cells = restate(known, cells, records, f"{tmp_path}/{turn}")
        known = known.unionByName(new)
        reports.append(report(archive))
        assert sorted(report_from_cells(cells).collect()) == reports[-1]
    assert len({str(r) for r in reports}) > 2


def test_only_touched_transactions_are_summed(spark, tmp_path):
    archive = latest_versions(versions(spark, random.Random(2), range(50), 1))
    restate(archive, report_cells(archive), versions(spark, random.Random(3), [7, 90], 20), f"{tmp_path}/out")
    assert {r.action_id for r in spark.read.parquet(f"{tmp_path}/out/replaced_versions").collect()} == {7}
    assert {r.action_id for r in spark.read.parquet(f"{tmp_path}/out/new_versions").collect()} == {7, 90}
