"""Continuous session archive: sheets arriving on the topic replace their session.

Each micro-batch routes its messages, quarantines the unroutable ones and stores the
lines of the current message per key under its batch id. Readers take each session from
its newest message (latest ``published_at``, then highest partition and offset), so a
resend replaces a session as a whole once its batch is stored, and an older one changes
nothing. Replaying a batch rewrites the same content. Folders are as many as batches,
not as sessions: listing them stays cheap however long the archive grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import archive
from paddock.streaming.common import overwrite_batch, read_if_exists, run_until_drained, start
from paddock.sources.topics import table_stream, topic_stream

# What tells which of two messages of a session is newer.
VERSION = ("published_at", "msg_partition", "msg_offset")
ARCHIVE_SCHEMA = ("msg_key string, year string, event string, session_type string, line_no int, line string, "
                  "published_at timestamp, msg_partition int, msg_offset bigint, batch_id bigint")
# Sheets per micro-batch when reading the topic; a sheet is some 50 KB.
SHEETS_PER_TRIGGER = 10_000


def archive_batch(batch: DataFrame, batch_id: int, archive_root: str, rejects_root: str) -> None:
    """Add one micro-batch of session messages to the archive table."""
    overwrite_batch(archive.rejected_messages(batch), rejects_root, batch_id)
    # A sheet is split into lines by one task, so no session is spread over several files.
    overwrite_batch(archive.sheet_lines(archive.current_messages(batch), *VERSION), archive_root, batch_id)


def start_archive_stream(messages: DataFrame, archive_root: str, rejects_root: str,
                         checkpoint: str, trigger: str | None = None):
    """Start the archive stream over a stream of session messages."""
    writer = messages.writeStream.foreachBatch(
        lambda df, bid: archive_batch(df, bid, archive_root, rejects_root))
    return start(writer, trigger, checkpoint)


def start_archive_topic_stream(spark: SparkSession, servers: str, archive_root: str, rejects_root: str,
                               checkpoint: str, topic: str = "f1-historical",
                               trigger: str | None = "10 seconds"):
    """Archive the sheets of the session topic from its earliest message on."""
    stream = topic_stream(spark, topic, servers, "earliest", SHEETS_PER_TRIGGER)
    return start_archive_stream(archive.messages_from_topic(stream), archive_root, rejects_root,
                                checkpoint, trigger)


def read_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """The current archive as (year, event, session_type, line_no, line)."""
    lines = read_if_exists(spark, archive_root, ARCHIVE_SCHEMA)
    # Every sheet has a first line. A message that arrived twice counts from its last batch.
    newest = (lines.filter(F.col("line_no") == 1).groupBy("msg_key")
              .agg(F.max(F.struct(*VERSION, "batch_id")).alias("newest")).select("msg_key", "newest.batch_id"))
    return lines.join(newest, ["msg_key", "batch_id"]).select("year", "event", "session_type", "line_no", "line")


def archive_from_table(spark: SparkSession, root: str, work: str,
                       max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the archive stream over the landed message table until drained; return the archive."""
    stream = table_stream(spark, root, "session_payloads", max_files_per_trigger)
    q = start_archive_stream(stream, f"{work}/archive", f"{work}/rejects", f"{work}/checkpoint")
    run_until_drained(q)
    return read_archive(spark, f"{work}/archive")
