"""The Parquet transaction archive and named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of one transaction version in the archive, in stored order.
ACTION_COLUMNS = [
    "action_id", "modification_number", "last_modified", "date_signed", "dollars_obligated",
    "contract_name", "managing_agency", "official_bic_contract", "product_or_service_code",
    "product_or_service_description", "naics_code", "naics_description", "sbg_flag",
    "women_owned_flag", "veteran_owned_flag", "minority_owned_business_flag", "foreign_government",
    "reference_piid", "idv_ref_idv_piid", "funding_department_name", "funding_agency_name",
    "contracting_agency_name", "vendor_name", "description_of_requirement",
]


_ACTION_TYPES = {
    "action_id": T.LongType(),
    "last_modified": T.TimestampType(),
    "date_signed": T.DateType(),
    "dollars_obligated": T.DecimalType(18, 2),
}

# Declared schema of the archive, needed where Parquet files are read as a stream.
ACTION_SCHEMA = T.StructType([T.StructField(c, _ACTION_TYPES.get(c, T.StringType()), True)
                              for c in ACTION_COLUMNS])


def read_parquet(spark: SparkSession, path: str, name: str | None = None, cache: bool = False) -> DataFrame:
    """Read a Parquet file or folder; optionally register it under `name`, replacing any
    earlier table of that name, and cache it."""
    df = spark.read.parquet(path)
    if name:
        register_table(df, name, cache=cache)
    return df


def register_table(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Name a table for SQL, replacing an earlier one. Caching is opt-in: cache narrow,
    reused frames, not a whole extract."""
    if cache:
        df = df.cache()
    df.createOrReplaceTempView(name)
    return df


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One table of a folder that holds `<table>.parquet` files."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def read_award_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "award_actions")
