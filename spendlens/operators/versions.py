"""Transaction versions: repeated exports, superseded versions and merging new records.

Reductions per action_id are aggregations of `max(struct(last_modified, ...))`, which sort whole rows.
Few transactions have more than one version, so combining rows before the shuffle would save little and
sort everything twice, on disk where an input split is large. Rows are therefore shuffled first and sorted
once, in partitions of moderate size. Versions of one action_id pass through one task, which keeps only the
newest and sorts on disk if they are very many."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "action_id", order: str = "last_modified") -> DataFrame:
    """One row per key: the row with the greatest `order` value, all columns unchanged.

    Rows tied at the greatest value are taken as copies; the one kept is the greatest
    by the remaining columns, so the result does not depend on partitioning."""
    others = [c for c in df.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_best")
    return (df.repartition(key).groupBy(key).agg(best)
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in [order, *others]])
            .select(*df.columns))


def drop_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing all columns with nulls equal."""
    return df.distinct()


def upsert(current: DataFrame, incoming: DataFrame, key: str = "action_id", order: str = "last_modified") -> DataFrame:
    """Merge records into a table of current versions (one row per key) so each key holds its
    newest version; an older record never replaces a newer one. Columns match by name.

    Each side meets the other once, by a full join on the key. A table that comes from
    `latest_versions` is placed and sorted by the key already, so it isn't shuffled again."""
    columns = current.columns
    ranked = [order, *[c for c in columns if c not in (key, order)]]
    held = current.select(key, F.struct(*ranked).alias("_held"))
    arrived = latest_versions(incoming.select(*columns), key, order).select(key, F.struct(*ranked).alias("_arrived"))
    # `greatest` passes over the side that lacks the key.
    newest = held.join(arrived, key, "full").select(key, F.greatest("_held", "_arrived").alias("_best"))
    return newest.select(key, *[F.col(f"_best.{c}").alias(c) for c in ranked]).select(*columns)
