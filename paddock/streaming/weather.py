"""Continuous weather normalisation on a fixed trigger interval.

Normalising a response is stateless (parse, tag, split the forecast list), so
the stream writes straight to a file sink, which commits each micro-batch
exactly once; late responses are simply processed whenever they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import weather
from paddock.sources.topics import table_stream
from paddock.sources.sinks import as_json_messages
from paddock.streaming.common import message_writer, run_until_drained, start

# Trigger interval of the continuously running weather stream.
WEATHER_TRIGGER = "30 minutes"


def start_weather_stream(snapshots: DataFrame, sink: str, checkpoint: str,
                         trigger: str | None = WEATHER_TRIGGER):
    """Start the normalisation stream over a stream of weather responses."""
    writer = (weather.normalize_feeds(snapshots).writeStream.format("parquet")
              .option("path", sink))
    return start(writer, trigger, checkpoint)


def start_weather_messages(snapshots: DataFrame, checkpoint: str, topic: str = "f1-weather",
                           servers: str | None = None, path: str | None = None,
                           trigger: str | None = WEATHER_TRIGGER):
    """Publish every weather record as a JSON message with data_type and circuit_coords."""
    records = weather.normalize_feeds(snapshots).withColumn("circuit_coords",
                                                            F.struct("lat", "lon"))
    return start(message_writer(as_json_messages(records), topic, servers, path), trigger,
                 checkpoint)


def weather_from_table(spark: SparkSession, root: str, work: str,
                       max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the stream over the landed responses until drained; return the records."""
    stream = table_stream(spark, root, "weather_snapshots", max_files_per_trigger)
    q = start_weather_stream(stream, f"{work}/records", f"{work}/checkpoint", trigger=None)
    run_until_drained(q)
    return spark.read.parquet(f"{work}/records")
