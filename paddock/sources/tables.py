"""Loading the input tables of the jobs from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "circuits", "race_meetings", "race_sessions", "race_drivers", "lap_records",
    "pit_records", "event_schedule", "session_payloads", "fan_posts",
    "weather_snapshots", "form_averages", "lap_features", "documents",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read one table; naming ``columns`` narrows the Parquet read schema.

    Timing-service snapshots are read with their declared schemas.
    """
    from paddock.sources.schemas import DECLARED
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
