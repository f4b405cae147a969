"""Readers for the delimited, JSON and JDBC inputs the jobs also accept.

All of them take a declared schema, so no reader infers types from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.laps import read_stats_lines
from paddock.sources.schemas import CIRCUITS, DECLARED

# Raw fan posts as landed CSV: thirteen string columns.
RAW_POST_SCHEMA = ("user_name string, user_location string, user_description string, "
                   "user_created string, user_followers string, user_friends string, "
                   "user_favourites string, user_verified string, date string, text string, "
                   "hashtags string, source string, is_retweet string")
# Race results as landed CSV.
RACE_RESULT_SCHEMA = "driver string, position string, time string"
# Lap statistics as written by the text export, read back tab-separated.
STATS_SCHEMA = "driver string, compound string, avg_lap_time double, fastest_lap_time double"


def read_csv(spark: SparkSession, path: str, schema: str, multiline: bool = False) -> DataFrame:
    """Header-named CSV with a declared schema; ``multiline`` for quoted line breaks."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", multiline).csv(path))


def read_stats_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headerless lap statistics lines (driver, compound, average, fastest)."""
    return spark.read.schema(STATS_SCHEMA).option("sep", sep).csv(path)


def read_stats_file(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Typed rows of a statistics file; lines of another form are written to ``quarantine``."""
    lines = read_stats_lines(spark.read.text(path).withColumnRenamed("value", "line"))
    lines.filter("stats IS NULL").select("line").write.mode("overwrite").text(quarantine)
    return lines.filter("stats IS NOT NULL").select("stats.*")


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """The circuit dimension from one JSON array of circuit objects."""
    return spark.read.schema(CIRCUITS).option("multiLine", True).json(path)


def read_snapshots(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Landed timing-service JSON of one entity (sessions, meetings, drivers, laps,
    pits or circuits), read with its declared schema."""
    return spark.read.schema(DECLARED[entity]).json(path)


def read_form_jdbc(spark: SparkSession, url: str, table: str = "historical_averages",
                   properties: dict | None = None) -> DataFrame:
    """The driver and team form table from a database, in the form job's columns."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    cols = {c.lower(): c for c in df.columns}
    return df.select(F.col(cols["driver_name"]).alias("driver_name"),
                     F.col(cols["constructor_name"]).alias("constructor_name"),
                     F.col(cols["driver_avg"]).cast("double").alias("driver_avg"),
                     F.col(cols["constructor_avg"]).cast("double").alias("constructor_avg"))
