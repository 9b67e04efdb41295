"""Positional cross-validation folds: contiguous, unshuffled, equal-width bins of row position.

Row i of n (1-based, in a total order) gets fold max(1, ceil((i-1)*k/(n-1))), so 25 rows in 10
folds have sizes 3,2,3,2,3,2,2,3,2,3.

Row positions are computed without moving all rows into one partition: a global sort
range-partitions the rows, `monotonically_increasing_id` numbers rows within each sorted
partition, and each partition's starting position comes from a running sum over the
per-partition counts, a table with one row per partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_BITS = 33


def fold_of(position: Column, n: Column | int, k: int) -> Column:
    """max(1, ceil((i-1)*k/(n-1))) in exact integer arithmetic."""
    n_col = F.lit(n) if isinstance(n, int) else n
    numerator = (position - 1) * k
    denominator = n_col - 1
    remainder = F.pmod(numerator, denominator)
    # (numerator - remainder) is a multiple of the denominator, so the division is exact.
    quotient = ((numerator - remainder) / denominator).cast("long")
    ceil = quotient + F.when(remainder > 0, F.lit(1)).otherwise(F.lit(0))
    return F.greatest(F.lit(1), ceil).cast("int")


def with_row_positions(df: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """Add the 1-based global position of each row in the given order.

    The numbered rows are checkpointed so both uses of the numbering (counts and join)
    see the same assignment even if a task is recomputed."""
    numbered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    numbered = numbered.withColumn("_part", F.shiftright("_row_id", _PARTITION_BITS))
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))
    # One row per partition: a size bounded by the partition count, safe to broadcast.
    positioned = numbered.join(F.broadcast(offsets), "_part")
    position = F.col("_offset") + (F.col("_row_id") - F.col("_first")) + 1
    return positioned.withColumn(name, position.cast("long")).drop("_row_id", "_part", "_first", "_offset")


def assign_folds(df: DataFrame, order: list[str | Column], k: int = 10, name: str = "fold") -> DataFrame:
    """Add the fold of each row; requires a total order (ties only among true copies) and
    at least k rows."""
    if k < 2:
        raise ValueError("need at least two folds")
    positioned = with_row_positions(df, order)
    n = positioned.count()
    if n < k:
        raise ValueError(f"{n} rows cannot fill {k} folds")
    return positioned.withColumn(name, fold_of(F.col("position"), n, k)).drop("position")
