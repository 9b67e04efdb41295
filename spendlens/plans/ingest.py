"""Ingest of delimited extract files delivered after the archive, and merging them into it.

A delivery folder holds one subfolder per file format, because quoted and unquoted tab
files share the '.tsv' extension:

    <delivery>/csv/      comma-separated, quoted
    <delivery>/tsv/      tab-separated, quoted
    <delivery>/tsv_raw/  tab-separated, quoting off
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import fiscal_year
from spendlens.functions.flags import recode_flags
from spendlens.functions.keys import signature_key
from spendlens.operators import periods, restatement
from spendlens.operators.versions import latest_versions, upsert
from spendlens.session import fresh_dir
from spendlens.sources.archive import read_award_actions, register_table
from spendlens.sources.delimited import EXTRACT_COLUMNS, FORMATS, read_extracts
from spendlens.sources.tables import write_table


def format_dir(delivery_dir: str, file_format: str) -> str:
    return f"{delivery_dir.rstrip('/')}/{file_format}"


def parse_csv_extracts(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Comma-separated files into typed rows; quoted fields keep commas, line breaks and
    quotes intact."""
    return read_extracts(spark, format_dir(delivery_dir, "csv"), "csv")


def parse_quoted_tsv_extracts(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Quoted tab-separated files into typed rows, flags as written."""
    return read_extracts(spark, format_dir(delivery_dir, "tsv"), "tsv")


def parse_raw_tsv_extracts(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Unquoted tab-separated files: one record per line, a double quote is plain data."""
    return read_extracts(spark, format_dir(delivery_dir, "tsv_raw"), "tsv_raw")


def read_delivery(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Every record of every format in a delivery folder, with its file name."""
    parts = [read_extracts(spark, format_dir(delivery_dir, f), f) for f in FORMATS]
    return reduce(DataFrame.unionByName, parts)


def prepare_extract_rows(df: DataFrame) -> DataFrame:
    """Flags recoded once, fiscal_year and addkey added."""
    return (recode_flags(df).withColumn("fiscal_year", fiscal_year("date_signed"))
            .withColumn("addkey", signature_key()))


def ingest_tsv_extracts(spark: SparkSession, delivery_dir: str, output_dir: str | None = None,
                        table_name: str = "extract_actions") -> DataFrame:
    """Load the quoted tab-separated files into one typed, flag-recoded table with fiscal
    year and signature key, written partitioned by fiscal_year and registered by name."""
    prepared = prepare_extract_rows(parse_quoted_tsv_extracts(spark, delivery_dir))
    out = output_dir.rstrip("/") if output_dir else fresh_dir(spark, "extract_actions")
    table = write_table(prepared, f"{out}/{table_name}", partition_by=["fiscal_year"])
    return register_table(table, table_name)


def load_raw_extract(spark: SparkSession, delivery_dir: str,
                     output_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The training and the test transactions of the quoted tab-separated files, flags recoded
    once and signature key added. Records of neither period are left out.

    The files are parsed once, into a table partitioned by `period` that both results read."""
    prepared = recode_flags(parse_quoted_tsv_extracts(spark, delivery_dir)).withColumn("addkey", signature_key())
    out = output_dir.rstrip("/") if output_dir else fresh_dir(spark, "raw_extract")
    table = write_table(periods.tag_periods(prepared), f"{out}/raw_extract", partition_by=["period"])
    return table.where(F.col("period") == "training"), table.where(F.col("period") == "test")


def upsert_extract_rows(spark: SparkSession, source_dir: str, delivery_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Merge every delivered record into the archive so each action_id holds its newest
    version: ids not yet archived are inserted, and a record older than the archived
    version loses. Written as a table; flags as stored."""
    current = latest_versions(read_award_actions(spark, source_dir).select(*EXTRACT_COLUMNS))
    records = read_delivery(spark, delivery_dir).select(*EXTRACT_COLUMNS)
    merged = upsert(current, records)
    out = output_dir.rstrip("/") if output_dir else fresh_dir(spark, "merged_actions")
    return write_table(merged, f"{out}/actions")


def delivery_restatement(spark: SparkSession, source_dir: str, delivery_dir: str, output_dir: str | None = None) -> DataFrame:
    """How delivered records change each GSA contract's actual and addressable spend: both amounts
    before and after. A contract that only one of the two reports has is null in the other's.

    The archive is reduced to current versions and summed into cells once, as the tables `versions`
    and `cells`. The delivery then changes only the cells of transactions that it touches. For the next
    delivery, `restated_cells` takes the place of `cells`, and `new_versions` is added to `versions`."""
    out = output_dir.rstrip("/") if output_dir else fresh_dir(spark, "restatement")
    archive = read_award_actions(spark, source_dir).select(*restatement.VERSION_COLUMNS)
    versions = write_table(latest_versions(archive), f"{out}/versions")
    cells = write_table(restatement.report_cells(versions), f"{out}/cells")
    _, restated = restate(versions, cells, read_delivery(spark, delivery_dir), out)
    before, after = (restatement.report_from_cells(c).toDF("contract_name", f"actual_{when}", f"addressable_{when}")
                     for c, when in ((cells, "before"), (restated, "after")))
    return before.join(after, "contract_name", "full").select(
        "contract_name", "actual_before", "actual_after", "addressable_before", "addressable_after")


def restate(versions: DataFrame, cells: DataFrame, records: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """The versions that a delivery adds, and the report's cells with its changes, both as new tables."""
    records = write_table(records.select(*restatement.VERSION_COLUMNS), f"{output_dir}/records")
    before, after = restatement.delivered_versions(versions, records)
    before, after = write_table(before, f"{output_dir}/replaced_versions"), write_table(after, f"{output_dir}/new_versions")
    changes = restatement.report_cells(restatement.version_changes(before, after))
    return after, write_table(restatement.add_cells(cells, changes), f"{output_dir}/restated_cells")
