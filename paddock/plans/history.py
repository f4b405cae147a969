"""Historical session jobs: archive, lap sheets and lap statistics.

Each job reads ``session_payloads`` (the session sheet messages) from the
table folder ``root`` and returns its result as a DataFrame; sinks live in
``paddock.sources.sinks``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import archive, enrich, laps, packing, stints
from paddock.session import scratch_folder
from paddock.sources.files import read_stats_file
from paddock.sources.saved import written_first
from paddock.sources.sinks import write_lines
from paddock.sources.tables import load

MESSAGE_COLUMNS = ("msg_key", "payload", "topic", "msg_partition", "msg_offset", "published_at")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "session_payloads", *MESSAGE_COLUMNS)


def session_archive(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the current sheet of every routable session key."""
    return archive.session_archive_lines(_messages(spark, root))


def routed_message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be archived, with the reason."""
    return archive.rejected_messages(_messages(spark, root))


def archive_paths(spark: SparkSession, root: str,
                  archive_root: str = archive.DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """Archive file location of each routable session key."""
    return archive.archive_paths(_messages(spark, root), archive_root)


def message_envelope_tap(spark: SparkSession, root: str) -> DataFrame:
    """The raw messages as text with their topic position."""
    return archive.envelope(_messages(spark, root))


def historical_session_laps(spark: SparkSession, root: str) -> DataFrame:
    """Lap sheet lines typed into the eight historical lap columns."""
    return laps.typed_session_laps(archive.current_messages(_messages(spark, root)))


def valid_lap_lines(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines with a usable lap time, as (driver, lap_time, compound)."""
    return laps.valid_lap_lines(session_archive(spark, root))


def historical_lap_stats(spark: SparkSession, root: str) -> DataFrame:
    """Average and fastest lap per driver and compound, and per driver overall."""
    return laps.lap_stats(valid_lap_lines(spark, root).select("driver", "compound", "lap_time"))


def lap_stats_by_session(spark: SparkSession, root: str) -> DataFrame:
    """Average and fastest lap per driver and compound within each archived session."""
    return laps.lap_stats(valid_lap_lines(spark, root), by=("year", "event", "session_type"))


def driver_average_load(spark: SparkSession, root: str) -> DataFrame:
    """Rows for the serving table of driver averages (one per driver)."""
    return laps.driver_averages(historical_lap_stats(spark, root))


def lap_stats_text_export(spark: SparkSession, root: str) -> DataFrame:
    """Lap statistics as comma-joined text lines with three decimals."""
    return laps.stats_text_lines(historical_lap_stats(spark, root))


def lap_stats_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first five lap statistics rows in key order."""
    return laps.preview(historical_lap_stats(spark, root), n)


def race_result_laps(spark: SparkSession, root: str) -> DataFrame:
    """Race result sheet lines as one-lap rows."""
    return laps.result_sheet_laps(archive.current_messages(_messages(spark, root)))


def result_lap_stats(spark: SparkSession, root: str) -> DataFrame:
    """Lap statistics over race result sheets."""
    return laps.result_lap_stats(race_result_laps(spark, root))


def session_payload_packing(spark: SparkSession, root: str) -> DataFrame:
    """One keyed CSV sheet per qualifying or race session, as the producer publishes them."""
    sm = enrich.session_meetings(load(spark, root, "race_sessions"),
                                 load(spark, root, "race_meetings"))
    return packing.pack_session_sheets(
        load(spark, root, "lap_records"), sm,
        load(spark, root, "race_drivers", "session_key", "driver_number", "name_acronym",
             "record_seq"))


def tyre_stints(spark: SparkSession, root: str) -> DataFrame:
    """Every archived race split into tyre stints per driver."""
    return stints.tyre_stints(historical_session_laps(spark, root))


def lap_stats_file_import(spark: SparkSession, root: str) -> DataFrame:
    """Lap statistics written to a file and read back into typed rows."""
    folder = scratch_folder(spark, "lap_stats_file")
    write_lines(laps.stats_file_lines(lap_stats_text_export(spark, root)), f"{folder}/stats")
    return read_stats_file(spark, f"{folder}/stats", f"{folder}/quarantine")


def session_resend_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each resend of a session sheet added or removed."""
    messages = _messages(spark, root)
    return archive.resend_changes(messages, written_first(archive.resend_roles(messages), "resend_roles"))
