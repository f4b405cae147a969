"""Saved models, found by their input table's content and their settings, and intermediate tables."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import checkpoint_root, scratch_folder
from paddock.sources.tables import table_path


def input_version(spark: SparkSession, root: str, table: str) -> str:
    """A digest of a table's files with their sizes and modification times.

    Spark adds up one hash per file, so a table of any number of files gives one row.
    """
    row = (spark.read.format("binaryFile").load(table_path(root, table))
           .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
                F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("hash")).first())
    return f"{row.files}-{row.bytes}-{row.hash}"


def model_folder(spark: SparkSession, root: str, table: str, kind: str, settings: dict) -> str:
    """Saved-model location for the current content of a training table and the settings."""
    key = hashlib.sha256(json.dumps([input_version(spark, root, table), settings],
                                    sort_keys=True).encode()).hexdigest()[:20]
    return f"{checkpoint_root(spark)}/paddock/models/{kind}/{key}"


def written_first(df: DataFrame, purpose: str) -> DataFrame:
    """A table written to the shared folder and read back, before it is used many times or meets a large one.

    Its rows are then worked out once. Spark also knows its real size when it plans a join: it
    sends a small table to every task and leaves the large one in place, instead of shuffling
    both by a key of few values.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
