"""Which contracts served the same signatures: co-occurrence counts from inverted lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.keys import SIGNATURE
from spendlens.operators.folds import with_row_positions
from spendlens.operators.signatures import complete_signatures
from spendlens.session import fresh_dir
from spendlens.sources.tables import write_table

BLOCK = 64


def signature_overlap(matrix: DataFrame, block: int = BLOCK) -> DataFrame:
    """contract_a, contract_b and shared_signatures, for all pairs of contracts in the matrix that share
    a complete signature; contract_a comes first in code-point order.

    Contracts are numbered in that order and dealt into blocks. For each signature and block there is one
    short list of the contracts that served it, so one that all contracts serve is many lists. Lists of
    equal contents are counted together before pairs of contracts are made of them."""
    served = complete_signatures(matrix).where(F.col("contract_name").isNotNull()).select("contract_name", *SIGNATURE).distinct()
    served = write_table(served, fresh_dir(matrix.sparkSession, "served-signatures"))
    contracts = with_row_positions(served.select("contract_name").distinct(), ["contract_name"], "number")
    lists = (served.join(contracts, "contract_name").groupBy(*SIGNATURE, F.floor(F.col("number") / block).alias("block"))
             .agg(F.sort_array(F.collect_list("number")).alias("members")))
    other = lists.select(*SIGNATURE, F.col("block").alias("other_block"), F.col("members").alias("others"))
    met = (lists.join(other, SIGNATURE).where("block <= other_block")
           .groupBy("members", "others").agg(F.count(F.lit(1)).alias("signatures")))
    pairs = (met.select(F.explode("members").alias("a"), "others", "signatures").select("a", F.explode("others").alias("b"), "signatures")
             .where("a < b").groupBy("a", "b").agg(F.sum("signatures").alias("shared_signatures")))
    first, second = (contracts.select(F.col("number").alias(n), F.col("contract_name").alias(f"contract_{n}")) for n in "ab")
    return pairs.join(first, "a").join(second, "b").select("contract_a", "contract_b", "shared_signatures")
