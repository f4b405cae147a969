"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. Documents that fail the quality
rules go; of every group of near duplicates the document with the smallest id
stays; documents that hold benchmark items go; secrets are masked; the rest is
packed into token sequences. Every stage is written before the next one starts,
so a lost executor costs the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.decontamination import benchmark_leaks
from paddock.llm.packing import packed_documents
from paddock.llm.quality_rules import quality_verdicts
from paddock.llm.scratch import stored
from paddock.llm.secrets import mask_secrets, with_secrets
from paddock.llm.similarity_join import near_duplicates
from paddock.sources.tables import load


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among ``rejected``; rows without an id stay.

    The rejected ids are stored first: Spark then knows their size and moves the
    texts only when the ids are too many to send to every executor.
    """
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that fail the length, repetition or outlier rules."""
    return _without(docs, quality_verdicts(docs).filter(~F.col("kept")))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every near-duplicate group."""
    return _without(docs, near_duplicates(docs).filter("component_id != doc_id"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold an item of the benchmark table."""
    return _without(docs, benchmark_leaks(docs, load(spark, sf_dir, "benchmark")))


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mask and counts the characters again."""
    masked = with_secrets(docs, out="found_secrets").withColumn("text", mask_secrets(F.col("text"), F.col("found_secrets")))
    return masked.withColumn("n_chars", F.when(F.size("found_secrets") == 0, F.col("n_chars"))
                             .otherwise(F.length("text").cast("long"))).select(docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into token sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_groups),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret masking", secret_masking),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
