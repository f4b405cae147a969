"""Packing timing-service laps into historical session sheets.

The historical producer publishes one CSV sheet per (year, event, session
type), keyed ``{year}_{event}_{Q|R}``. Lap polls are first reduced to the
latest poll per lap (a map-side-combined aggregate), so a session's sheet
holds one line per driver and lap however often the session was polled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.keys import join_key
from paddock.operators.dedup import pick_one_per_key
from paddock.operators.laps import LAP_SHEET_HEADER

# Session names that are packed, with the type code used in the message key.
SHEET_SESSION_CODES = {"Qualifying": "Q", "Race": "R"}


def latest_lap_polls(laps: DataFrame) -> DataFrame:
    """The latest poll of each (session, driver, lap)."""
    return pick_one_per_key(
        laps, ["session_key", "driver_number", "lap_number"],
        ["polled_at", "lap_time_ms", "position", "stint", "pit_out_time"], keep="last",
        columns=["position", "lap_time_ms", "stint", "pit_out_time"])


def session_drivers(drivers: DataFrame) -> DataFrame:
    """The first-landed entry of each (session, car number)."""
    return pick_one_per_key(drivers, ["session_key", "driver_number"], ["record_seq"],
                            columns=["name_acronym"])


def pack_session_sheets(laps: DataFrame, session_meetings: DataFrame,
                        drivers: DataFrame) -> DataFrame:
    """One keyed CSV sheet (header included) per qualifying or race session with laps."""
    code = F.coalesce(*[F.when(F.col("session_name") == n, F.lit(c))
                        for n, c in SHEET_SESSION_CODES.items()])
    sessions = (session_meetings.withColumn("code", code).filter(F.col("code").isNotNull())
                .select("session_key", join_key("year", "meeting_name", "code").alias("msg_key")))
    packed = laps.join(sessions.select("session_key"), "session_key", "left_semi")
    polls = latest_lap_polls(packed).join(session_drivers(drivers),
                                          ["session_key", "driver_number"], "left")
    as_text = lambda c: F.col(c).cast("double").cast("string")
    driver = F.coalesce(F.col("name_acronym"), F.col("driver_number").cast("string"))
    line = F.to_csv(F.struct(
        driver.alias("Driver"), as_text("lap_number").alias("LapNumber"),
        (F.col("lap_time_ms") / F.lit(1000.0)).cast("string").alias("LapTimeSeconds"),
        F.lit(None).cast("string").alias("TrackStatus"), as_text("position").alias("Position"),
        F.lit(None).cast("string").alias("Compound"), F.lit(None).cast("string").alias("TyreLife"),
        F.lit(None).cast("string").alias("FreshTyre")))
    rows = polls.join(sessions, "session_key").select(
        "session_key", "msg_key", F.struct(driver.alias("d"), F.col("lap_number").alias("n"),
                                            line.alias("line")).alias("r"))
    sheets = rows.groupBy("session_key", "msg_key").agg(
        F.sort_array(F.collect_list("r")).alias("rs"))
    return sheets.select(
        "msg_key", "session_key", F.size("rs").cast("int").alias("line_count"),
        F.concat(F.lit(LAP_SHEET_HEADER + "\n"), F.array_join(F.col("rs.line"), "\n"),
                 F.lit("\n")).alias("payload"))
