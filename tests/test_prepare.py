"""Versions, repeats, folds and the approximate summaries."""

import datetime as dt
import math

import duckdb
from pyspark.sql import functions as F

from spendlens.operators.folds import assign_folds
from spendlens.operators.profile import assemble_columns, column_pieces
from spendlens.operators.versions import latest_versions, upsert
from spendlens.plans import addressability as addr
from tests.compare import duck_connection
from tests.fixtures import action_row
from spendlens.sources.archive import ACTION_SCHEMA
from spendlens.sources.tables import write_table


def test_fold_sizes_are_equal_width_bins(spark):
    df = spark.range(1, 26).withColumnRenamed("id", "i").repartition(4)
    sizes = [r["count"] for r in assign_folds(df, ["i"], 10).groupBy("fold").count().orderBy("fold").collect()]
    assert sizes == [3, 2, 3, 2, 3, 2, 2, 3, 2, 3]


def test_folds_match_formula_for_many_sizes(spark):
    for n in (10, 11, 97, 250):
        df = spark.range(n).select((F.col("id") * 7 % n).alias("i")).repartition(5)
        got = {r.i: r.fold for r in assign_folds(df, ["i"], 10).collect()}
        want = {i: max(1, math.ceil(i * 10 / (n - 1))) for i in range(n)}
        assert got == want


def test_latest_version_wins_and_copies_collapse(spark):
    base = action_row(1, "2016-01-01", "A", "GSA", None, "1", "2", "Y", "10")
    newer = base[:2] + (dt.datetime(2019, 1, 1),) + base[3:4] + (base[4] * 2,) + base[5:]
    rows = [base, base, newer, action_row(2, "2016-01-02", "B", None, None, "1", "2", "N", "5")]
    df = spark.createDataFrame(rows, ACTION_SCHEMA).repartition(3)
    got = {r.action_id: (r.last_modified, r.dollars_obligated) for r in latest_versions(df).collect()}
    assert got[1] == (dt.datetime(2019, 1, 1), base[4] * 2)
    assert len(got) == 2


def test_older_record_never_replaces_newer(spark):
    current = spark.createDataFrame([(1, dt.datetime(2018, 5, 1), "new"), (2, dt.datetime(2018, 1, 1), "kept")],
                                    "action_id long, last_modified timestamp, v string")
    incoming = spark.createDataFrame([(1, dt.datetime(2017, 1, 1), "late"), (3, dt.datetime(2018, 1, 1), "inserted")],
                                     "action_id long, last_modified timestamp, v string")
    got = {r.action_id: r.v for r in upsert(current, incoming).collect()}
    assert got == {1: "new", 2: "kept", 3: "inserted"}


def test_versions_are_shuffled_and_sorted_once(spark):
    rows = spark.createDataFrame([(1, dt.datetime(2018, 5, 1), "a")], "action_id long, last_modified timestamp, v string")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    newest = plan(latest_versions(rows))
    assert newest.count("Exchange hashpartitioning") == newest.count("Sort [") == 1
    merged = plan(upsert(latest_versions(rows), rows))
    assert merged.count("Exchange hashpartitioning") == merged.count("Sort [") == 2


def test_rows_are_not_sorted_into_partition_folders(spark, tmp_path):
    rows = spark.range(100).select("id", (F.col("id") % 40).alias("part"))
    for values in (3, 40):
        own = rows.where(F.col("part") < values).coalesce(1)
        table = write_table(own, f"{tmp_path}/{values}", partition_by=["part"])
        written = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
        assert "WriteFiles" in written and "Sort" not in written
        assert sorted(map(tuple, table.collect())) == sorted(map(tuple, own.collect()))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0") == "0"


def test_column_pieces_rebuild_the_table(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, "y"), (3, "c", "z")], "k long, x string, y string")
    rebuilt = assemble_columns(column_pieces(df, "k"), "k").select(*df.columns)
    assert sorted(map(tuple, rebuilt.collect())) == sorted(map(tuple, df.collect()))


def test_approx_distinct_within_tolerance(spark, sf01):
    exact = {r.contract_name: r.signatures for r in addr.contract_signature_counts(spark, sf01).collect()}
    approx = {r.contract_name: r.signatures for r in addr.approx_distinct_signatures(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for name, n in exact.items():
        assert abs(approx[name] - n) <= (1 if n <= 100 else 0.05 * n)


def test_approx_quantiles_rank_within_one_percent(spark, sf01):
    con = duck_connection(sf01)
    got = addr.approx_obligation_quantiles(spark, sf01).collect()
    assert got
    for row in got:
        values = [v for (v,) in con.execute(
            "SELECT dollars_obligated FROM award_actions WHERE date_signed IS NOT NULL AND dollars_obligated "
            "IS NOT NULL AND CAST(year(date_signed + INTERVAL 3 MONTH) AS INTEGER) = ? ORDER BY 1",
            [row.fiscal_year]).fetchall()]
        assert len(values) == row.row_count
        for q, v in zip((0.25, 0.5, 0.75, 0.99), (row.p25, row.p50, row.p75, row.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)
    con.close()


def test_fiscal_year_partitions_prune_folders(spark, sf01, tmp_path):
    from spendlens.plans.quality import fiscal_year_partitions
    table = fiscal_year_partitions(spark, sf01, str(tmp_path / "fy"))
    folders = {p.name for p in (tmp_path / "fy" / "actions").iterdir() if p.is_dir()}
    assert "fiscal_year=2017" in folders and "fiscal_year=__HIVE_DEFAULT_PARTITION__" in folders
    plan = table.where(F.col("fiscal_year") == 2017)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2017" in plan
    con = duckdb.connect()
    assert table.count() == con.execute(f"SELECT COUNT(*) FROM '{sf01}/award_actions.parquet'").fetchone()[0]


def test_validation_writes_valid_and_quarantine_tables(spark, sf001, tmp_path):
    from spendlens.plans.quality import validate_actions
    out = tmp_path / "validated"
    result = validate_actions(spark, sf001, str(out))
    valid = spark.read.parquet(str(out / "valid"))
    quarantine = spark.read.parquet(str(out / "quarantine"))
    total = spark.read.parquet(f"{sf001}/award_actions.parquet").count()
    assert valid.count() + quarantine.count() == total == result.count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {
        "missing_date", "date_out_of_range", "missing_amount"}
    assert "reason" not in valid.columns
