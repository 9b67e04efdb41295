"""Writing result tables and reading them back."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Partition values for which a task keeps a file open at once. Beyond them it sorts its other rows.
OPEN_FILES = 32


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Within it, partitioned writes of the session put rows into files as they come. Otherwise each task
    first sorts all its rows by the partition columns, on disk if they are many."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(OPEN_FILES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists", max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write Parquet and return the table read back, which also cuts the lineage.

    Partitioned writes do not repartition by the partition column first: one fiscal year
    can be a large share of all rows, and a task per partition value would hold all of it."""
    writer = df.write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        with unsorted_partitions(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    reader = df.sparkSession.read
    if partition_by:
        reader = reader.schema(df.schema).option("basePath", path)
    return reader.parquet(path).select(*df.columns)


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int | None = None) -> DataFrame:
    """Write a table in buckets of `key`, sorted by it, and return it. Joins of its parts on the key
    need no shuffle. The catalog lists it by the last part of `path`, which must be new to it.

    There are as many buckets as shuffle partitions unless a number is given."""
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = path.rstrip("/").rpartition("/")[2].replace("-", "_")
    # One task for each bucket, so that each is one file, which keeps its order.
    (df.repartition(buckets, key).write.option("path", path).bucketBy(buckets, key).sortBy(key)
     .saveAsTable(name, format="parquet"))
    return spark.table(name)
