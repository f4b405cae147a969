"""Calendar and session selection jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import archive, schedule
from paddock.sources.tables import load


def past_events(spark: SparkSession, root: str,
                as_of: dt.date = schedule.DEFAULT_AS_OF) -> DataFrame:
    """Calendar events that are over and are not tests."""
    return schedule.past_events(load(spark, root, "event_schedule"), as_of)


def session_download_plan(spark: SparkSession, root: str, first: int = 2018, last: int = 2024,
                          as_of: dt.date = schedule.DEFAULT_AS_OF,
                          event_names: Sequence[str] | None = None) -> DataFrame:
    """Each past event of each requested season crossed with qualifying and race."""
    return schedule.download_plan(load(spark, root, "event_schedule"), first, last, as_of,
                                  event_names)


def session_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Planned against landed sessions per season and overall."""
    plan = session_download_plan(spark, root)
    messages = load(spark, root, "session_payloads", "msg_key", "payload")
    return schedule.ingest_report(plan, archive.routable_messages(messages))


def loadable_sessions(spark: SparkSession, root: str,
                      as_of: dt.datetime = schedule.DEFAULT_AS_OF_TIME) -> DataFrame:
    """Sessions dated in the past, not tests, with at least one lap on record."""
    return schedule.loadable_sessions(
        load(spark, root, "race_sessions", "session_key", "meeting_key", "date_start"),
        load(spark, root, "race_meetings", "meeting_key", "meeting_name"),
        load(spark, root, "lap_records", "session_key"), as_of)


def season_race_sessions(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """One season's race sessions, the sessions the live lap job follows."""
    return schedule.season_race_sessions(load(spark, root, "race_sessions"), year)
