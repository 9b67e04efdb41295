"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, its smallest reachable node, for every node of the links (a, b) but the
    smallest of each component.

    Each round hangs a node's larger neighbours on its smallest one, then all its neighbours on
    their smallest, until every node hangs on its component's smallest node. Both steps combine
    minima before they shuffle, so a node with very many links is no burden to one task."""
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        joined = larger.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
        edges = stored(joined.where("u > v").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
