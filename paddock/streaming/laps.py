"""Continuous lap enrichment: lap polls joined to static dimensions as they arrive.

Without deduplication every poll becomes an event and the stream appends to a
file sink, which Structured Streaming commits exactly once per micro-batch.
With deduplication, each micro-batch is merged into an event table that keeps
the earliest poll of each lap whatever order polls arrive in; the table is
partitioned by session, so a batch rewrites only the sessions being driven,
and a replayed batch rewrites them with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import checkpoint_root
from paddock.operators import enrich
from paddock.operators.dedup import pick_one_per_key
from paddock.sources.topics import table_stream
from paddock.sources.sinks import as_json_messages
from paddock.streaming.common import message_writer, read_if_exists, run_until_drained, start

STORED_EVENT_SCHEMA = f"{enrich.LAP_EVENT_SCHEMA}, polled_at timestamp, session_key bigint"


def merge_earliest(batch: DataFrame, table: str) -> None:
    """Merge a batch of events into the deduplicated table: earliest poll per lap.

    A lap is a session, car and lap number, which is what its id spells out; so
    laps whose id is null for want of a year stay apart.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    fresh = batch.checkpoint(eager=True)
    if not fresh.take(1):
        return
    old = read_if_exists(spark, table, STORED_EVENT_SCHEMA).join(
        fresh.select("session_key").distinct(), "session_key", "left_semi")
    order = ["polled_at", "lapTime_ms", "lapPosition", "pitTime_ms", "timestamp"]
    merged = pick_one_per_key(old.unionByName(fresh), ["session_key", "carNumber", "lapNumber"],
                              order).checkpoint(eager=True)
    # Balanced by session: small ones share a file writer, a very large one gets several.
    (merged.hint("rebalance", "session_key").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("session_key").parquet(table))


def start_event_stream(laps: DataFrame, dims, sink: str, checkpoint: str, dedup: bool = False,
                       trigger: str | None = None):
    """Start the enrichment stream; ``dims`` are (races, coordinates, roster, pit times)."""
    races, coords, roster, pits = dims
    if dedup:
        events = enrich.lap_events(laps, races, coords, roster, pits, keep=("polled_at", "session_key"))
        writer = events.writeStream.foreachBatch(lambda df, bid: merge_earliest(df, sink))
    else:
        events = enrich.lap_events(laps, races, coords, roster, pits)
        writer = events.writeStream.format("parquet").option("path", sink)
    return start(writer, trigger, checkpoint)


def start_event_messages(laps: DataFrame, dims, checkpoint: str, topic: str = "prediction_lap",
                         servers: str | None = None, path: str | None = None,
                         trigger: str | None = None):
    """Publish every enriched lap poll as a JSON message, null fields kept."""
    races, coords, roster, pits = dims
    events = enrich.lap_events(laps, races, coords, roster, pits)
    return start(message_writer(as_json_messages(events), topic, servers, path), trigger,
                 checkpoint)


def read_events(spark: SparkSession, sink: str, dedup: bool) -> DataFrame:
    """The stream's final event table, with the 17 event columns."""
    if dedup:
        return read_if_exists(spark, sink, STORED_EVENT_SCHEMA).select(*enrich.LAP_EVENT_COLUMNS)
    return spark.read.parquet(sink).select(*enrich.LAP_EVENT_COLUMNS)


def events_from_table(spark: SparkSession, root: str, dims, work: str, dedup: bool = False,
                      max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the enrichment stream over the landed lap table until drained."""
    laps = table_stream(spark, root, "lap_records", max_files_per_trigger)
    q = start_event_stream(laps, dims, f"{work}/events", f"{work}/checkpoint", dedup)
    run_until_drained(q)
    return read_events(spark, f"{work}/events", dedup)
