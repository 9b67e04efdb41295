"""From raw documents to token files for training, in five stages.

Each stage works on what the one before it kept, written as Parquet and read again, so a run that
breaks off can go on from the last table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.llm.decontamination import remove_leaks
from spendlens.llm.mixing import mix_sources, mixed_order
from spendlens.llm.quality import keep_good_documents
from spendlens.llm.similar_documents import keep_one_per_group
from spendlens.llm.tables import read_table, stored
from spendlens.llm.token_files import encode_documents


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return keep_one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return remove_leaks(docs, read_table(spark, source_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or thin out documents so that every source has an equal share. `copy` numbers
    the repetitions."""
    return mix_sources(docs)


def token_output(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the token ids in the random order of the mix and return where each document's are."""
    return encode_documents(spark, docs, order=mixed_order())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
