"""Jobs over the older-schema extract (`legacy_actions`): one row per exported line, signing
dates stored as text in several spellings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.dates import fiscal_year, parse_iso_date
from spendlens.operators import profile
from spendlens.operators.periods import Period, fiscal_year_slices, in_period
from spendlens.session import fresh_dir
from spendlens.sources.archive import read_table
from spendlens.sources.delimited import read_quoted_csv
from spendlens.sources.tables import write_bucketed, write_table

# Product codes of the drug, medical-supply and laboratory subset.
DEFAULT_PSC_LIST = ["6505", "6515", "6640"]
PROFILE_YEARS = range(2012, 2018)

LEGACY_COLUMNS = [
    "X1", "a_aid_acontid_piid", "ag_name", "bureau_name", "cd_contactiontype", "cd_descofcontreq",
    "funding_agency_name", "naics_code", "obligatedamount", "prod_or_serv_code", "refidvid_piid",
    "signeddate", "vend_contoffbussizedeterm", "vend_dunsnumber",
]
_LEGACY_TYPES = {"X1": T.LongType(), "obligatedamount": T.DecimalType(18, 2)}
LEGACY_SCHEMA = T.StructType([T.StructField(c, _LEGACY_TYPES.get(c, T.StringType())) for c in LEGACY_COLUMNS])


def read_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "legacy_actions")


def with_signed_date(df: DataFrame, name: str = "signed_date") -> DataFrame:
    return df.withColumn(name, parse_iso_date("signeddate"))


def legacy_date_range(spark: SparkSession, source_dir: str, period: Period = Period.fiscal(2016)) -> DataFrame:
    """Rows whose signing date parses and lies in the period (both ends), text kept as is."""
    legacy = read_legacy(spark, source_dir)
    return legacy.where(in_period(parse_iso_date("signeddate"), period))


def legacy_psc_subset(spark: SparkSession, source_dir: str, codes: list[str] | None = None) -> DataFrame:
    """Rows whose product or service code is in the list, exact match."""
    return profile.code_list_filter(read_legacy(spark, source_dir), "prod_or_serv_code", codes or DEFAULT_PSC_LIST)


def legacy_psc_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct product or service codes, null as one row."""
    return profile.distinct_values(read_legacy(spark, source_dir), "prod_or_serv_code")


def legacy_date_extent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest parsable signing date."""
    return profile.date_extent(with_signed_date(read_legacy(spark, source_dir)), "signed_date")


def legacy_fiscal_year_tables(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> dict[int, DataFrame]:
    """One table per fiscal year 2012-2017, by parsed signing date. The rows are read once, into one
    folder for each year."""
    dated = with_signed_date(read_legacy(spark, source_dir)).withColumn("fiscal_year", fiscal_year("signed_date"))
    out = output_dir.rstrip("/") if output_dir else fresh_dir(spark, "legacy_years")
    table = write_table(dated.where(F.col("fiscal_year").isin(list(PROFILE_YEARS))), f"{out}/legacy_actions", partition_by=["fiscal_year"])
    return {y: table.where(F.col("fiscal_year") == y) for y in PROFILE_YEARS}


def legacy_fiscal_year_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last signing date and row count of each fiscal year's table that has rows."""
    years = reduce(DataFrame.unionByName, legacy_fiscal_year_tables(spark, source_dir).values())
    return profile.fiscal_year_extents(years.drop("fiscal_year"), "signed_date", PROFILE_YEARS)


def load_legacy_csv(spark: SparkSession, paths: str | list[str],
                    output_dir: str | None = None) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Comma-separated exports as one typed table with fiscal_year, and one table per fiscal year
    2012-2017. Columns go by the names in each file's header. A signing date that isn't one is
    null, and its row stays.

    The files are parsed once, into a written table that all results read."""
    rows = read_quoted_csv(spark, paths, LEGACY_SCHEMA).drop("file_name")
    dated = rows.withColumn("signeddate", parse_iso_date("signeddate"))
    out = output_dir.rstrip("/") if output_dir else fresh_dir(spark, "legacy_csv")
    table = write_table(dated.withColumn("fiscal_year", fiscal_year("signeddate")), f"{out}/legacy_csv")
    return table, fiscal_year_slices(table, PROFILE_YEARS, "signeddate")


def legacy_extract_assembly(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per source row index X1: repeated exports collapsed, the table rebuilt
    from its per-column pieces joined on X1, and signeddate parsed to a date once.

    The collapsed rows are written once, in buckets of X1, so the joins of the pieces need no
    shuffle."""
    legacy = read_legacy(spark, source_dir)
    once = write_bucketed(legacy.dropDuplicates(["X1"]), fresh_dir(spark, "legacy_rows"), "X1")
    assembled = profile.assemble_columns(profile.column_pieces(once, "X1"), "X1")
    return assembled.withColumn("signeddate", parse_iso_date("signeddate")).select(*legacy.columns)
