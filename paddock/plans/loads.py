"""Jobs that write their results to the serving stores.

Each one computes a job of ``paddock.plans`` and hands it to a sink; they
return the number of rows written where the store reports one.
"""

from __future__ import annotations

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from paddock.operators import archive
from paddock.plans import history, live, posts, weather
from paddock.sources import sinks
from paddock.sources.tables import load


def archive_sessions(spark: SparkSession, root: str, lake: str, quarantine: str) -> dict:
    """Archive the current sheet of every session as text and quarantine the rejects.

    Only the sessions present are replaced, so rerunning over the same
    messages leaves the archive unchanged. Returns the row counts of the load:
    sessions and lines archived, messages quarantined.
    """
    messages = load(spark, root, "session_payloads")
    archived = Observation()
    lines = archive.session_archive_lines(messages).observe(
        archived, F.count_if(F.col("line_no") == 1).alias("sessions"), F.count(F.lit(1)).alias("lines"))
    sinks.write_session_archive(lines, lake)
    rejects = archive.rejected_messages(messages)
    sinks.write_rejects(rejects, quarantine)
    return archived.get | {"rejects": rejects.count()}


def write_typed_laps(spark: SparkSession, root: str, path: str) -> None:
    """Write the typed historical laps as a table partitioned by year."""
    (history.historical_session_laps(spark, root).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path))


def load_driver_averages(spark: SparkSession, root: str, url: str,
                         table: str = "historical_avg_laps", properties: dict | None = None) -> int:
    """Truncate and reload the serving table of driver averages; returns the rows loaded."""
    return sinks.jdbc_overwrite(history.driver_average_load(spark, root), url, table, properties)


def load_form_averages(spark: SparkSession, root: str, url: str, table: str = "historical_averages",
                       properties: dict | None = None) -> int:
    """Truncate and reload the serving table of driver and team form; returns the rows loaded."""
    return sinks.jdbc_overwrite(live.form_average_build(spark, root), url, table, properties)


def export_lap_stats_text(spark: SparkSession, root: str, path: str) -> None:
    """Write the lap statistics lines as a text folder."""
    sinks.write_lines(history.lap_stats_text_export(spark, root), path)


def publish_post_messages(spark: SparkSession, root: str, topic: str = "f1-tweets",
                          servers: str | None = None, path: str | None = None) -> None:
    """Publish every typed fan post as a JSON message."""
    sinks.publish(posts.fan_post_messages(spark, root), topic, servers, path)


def publish_lap_events(spark: SparkSession, root: str, topic: str = "prediction_lap",
                       servers: str | None = None, path: str | None = None) -> None:
    """Publish every lap event as a JSON message, null fields kept."""
    sinks.publish(live.live_lap_events(spark, root), topic, servers, path)


def publish_weather(spark: SparkSession, root: str, topic: str = "f1-weather",
                    servers: str | None = None, path: str | None = None) -> None:
    """Publish every weather record as a JSON message with data_type and circuit_coords."""
    records = weather.weather_feed_normalize(spark, root).withColumn(
        "circuit_coords", F.struct("lat", "lon"))
    sinks.publish(records, topic, servers, path)


def store_documents(spark: SparkSession, root: str, target: str, fmt: str = "json") -> int:
    """Append the fan post documents to the document store; returns the count written."""
    docs = posts.fan_post_documents(spark, root).cache()
    n = docs.count()
    sinks.append_documents(docs, target, fmt)
    docs.unpersist()
    return n
