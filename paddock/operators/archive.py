"""Session sheet messages: routing, current version per key, and archive lines.

A message carries one whole session sheet (CSV text) keyed
``{year}_{event}_{session_type}``. Routable messages are archived one line per
row under their three key parts, the latest resend of a key replacing earlier
ones; the rest are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.keys import archive_path as path_of
from paddock.functions.keys import is_session_key, key_parts

DEFAULT_ARCHIVE_ROOT = "/racing/historical"


def envelope(messages: DataFrame) -> DataFrame:
    """The raw message envelope as text: key, value, topic, partition and offset."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("payload").alias("value"), "topic",
        F.col("msg_partition").alias("partition"), F.col("msg_offset").alias("offset"))


def messages_from_topic(stream: DataFrame) -> DataFrame:
    """Rows of a Kafka source as session messages: the reverse of ``envelope``."""
    return stream.select(
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("payload"),
        "topic", F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("published_at"))


def reject_reason(messages: DataFrame) -> DataFrame:
    """Adds ``reason``: null for a routable message, else why it cannot be archived."""
    return messages.withColumn(
        "reason",
        F.when(F.col("msg_key").isNull(), F.lit("null key"))
        .when(F.col("payload").isNull(), F.lit("null payload"))
        .when(~is_session_key("msg_key"), F.lit("bad key")))


def routable_messages(messages: DataFrame) -> DataFrame:
    """Messages with a key, a payload and a three-part key."""
    return messages.filter(F.col("msg_key").isNotNull() & F.col("payload").isNotNull()
                           & is_session_key("msg_key"))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """One row per message that cannot be archived, with the reason."""
    return (reject_reason(messages).filter(F.col("reason").isNotNull())
            .select("topic", "msg_partition", "msg_offset", "msg_key", "reason"))


def current_messages(messages: DataFrame) -> DataFrame:
    """The current message of each routable key: latest ``published_at``, then the
    highest (partition, offset).

    ``max_by`` combines map-side, so a key resent many times is reduced in
    each input task before anything is shuffled.
    """
    order = F.struct("published_at", "msg_partition", "msg_offset", "topic")
    return (routable_messages(messages)
            .groupBy("msg_key")
            .agg(F.max_by(F.struct("payload", "published_at", "msg_partition", "msg_offset"),
                          order).alias("m"))
            .select("msg_key", "m.payload", "m.published_at", "m.msg_partition", "m.msg_offset"))


def with_key_parts(df: DataFrame) -> DataFrame:
    """Adds ``year``, ``event`` and ``session_type`` from ``msg_key``, unchanged."""
    parts = key_parts("msg_key")
    return df.withColumns({"year": F.get(parts, 0), "event": F.get(parts, 1),
                           "session_type": F.get(parts, 2)})


def first_line(payload_col: str = "payload"):
    """Line 1 of a sheet."""
    return F.substring_index(F.col(payload_col), "\n", 1)


def payload_lines(payload: str = "payload") -> Column:
    """The lines of a sheet; a line break at its end starts no further line."""
    pieces = F.split(F.col(payload), "\n", -1)
    # The empty piece after a final line break goes before exploding, so that
    # nothing per line refers back to the whole payload.
    return F.when(F.col(payload).endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)


def sheet_lines(current: DataFrame, *keep: str) -> DataFrame:
    """One row per line of each sheet: year, event, session_type, line_no, line, and the columns to keep.

    A payload ending in a line break does not produce a trailing empty line;
    line text is kept unchanged, including any carriage return.
    """
    exploded = (with_key_parts(current)
                .select("msg_key", "year", "event", "session_type", *keep,
                        F.posexplode(payload_lines()).alias("pos", "line")))
    return exploded.select("msg_key", "year", "event", "session_type",
                           (F.col("pos") + 1).cast("int").alias("line_no"), "line", *keep)


def session_archive_lines(messages: DataFrame) -> DataFrame:
    """Archive lines of the current sheet of every routable key."""
    return sheet_lines(current_messages(messages)).drop("msg_key")


def archive_paths(messages: DataFrame, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """Archive location of each distinct routable key."""
    keys = routable_messages(messages).select("msg_key").distinct()
    return (with_key_parts(keys)
            .withColumn("path", path_of(root, "year", "event", "session_type"))
            .select("msg_key", "year", "event", "session_type", "path"))


def resend_roles(messages: DataFrame) -> DataFrame:
    """The part that each message of a resent key plays in comparisons, by topic position.

    ``roles`` names the resends whose change a message's lines count for: its own with
    weight 1, unless it is the first of its key, and the next one with weight -1. The
    ordered window holds topic positions only, never a sheet.
    """
    order = Window.partitionBy("msg_key").orderBy("published_at", "msg_partition", "msg_offset", "topic")
    here = F.struct("topic", "msg_partition", "msg_offset", "published_at")
    after = F.lead(here).over(order)
    roles = F.array_compact(F.array(
        F.when(F.row_number().over(order) > 1, F.struct(here.alias("resend"), F.lit(1).alias("weight"))),
        F.when(after.isNotNull(), F.struct(after.alias("resend"), F.lit(-1).alias("weight")))))
    return (routable_messages(messages).select("topic", "msg_partition", "msg_offset", roles.alias("roles"))
            .filter(F.size("roles") > 0))


def resend_changes(messages: DataFrame, roles: DataFrame) -> DataFrame:
    """Lines that each resend of a sheet added (above 0) or removed (below 0), with their number.

    A resend is compared with the message of its key right before it. Lines are compared
    exactly and their order does not matter. Line counts of both messages are added up in
    one aggregate, so no two sheets ever meet in one row.
    """
    lines = (messages.select("topic", "msg_partition", "msg_offset", "msg_key", "payload")
             .join(roles, ["topic", "msg_partition", "msg_offset"])
             .select("msg_key", "roles", F.explode(payload_lines()).alias("line"))
             .select("msg_key", "line", F.inline("roles")))
    return (lines.groupBy("resend", "msg_key", "line").agg(F.sum("weight").alias("change")).filter("change != 0")
            .select("resend.topic", "resend.msg_partition", "resend.msg_offset", "msg_key", "resend.published_at",
                    "line", "change"))
