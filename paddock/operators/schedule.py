"""Season calendars and session selection for historical download and live polling."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.keys import join_key
from paddock.functions.times import parse_iso_timestamp, utc_date
from paddock.operators.dedup import nulls_last, pick_one_per_key

DEFAULT_AS_OF = dt.date(2024, 12, 1)
DEFAULT_AS_OF_TIME = dt.datetime(2024, 12, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Fragments of event or meeting names that mark testing rather than racing.
TEST_NAME_FRAGMENTS = ("pre-season", "test")
# Session types planned for download: qualifying and race.
PLANNED_SESSION_TYPES = ("Q", "R")


def is_test_name(col) -> F.Column:
    """True when the name, lower-cased, contains a testing fragment."""
    low = F.lower(col)
    out = F.lit(False)
    for frag in TEST_NAME_FRAGMENTS:
        out = out | low.contains(frag)
    return F.coalesce(out, F.lit(False))


def past_events(schedule: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Calendar events that are over (or undated) and are not tests."""
    when = F.coalesce("EventDate", "Session5Date", "Session4Date", "Session3Date")
    dated = schedule.select("year", "EventName", utc_date(when).alias("event_date"))
    return dated.filter(~is_test_name(F.col("EventName"))
                        & (F.col("event_date").isNull() | (F.col("event_date") <= F.lit(as_of))))


def download_plan(schedule: DataFrame, first: int = 2018, last: int = 2024,
                  as_of: dt.date = DEFAULT_AS_OF,
                  event_names: Sequence[str] | None = None) -> DataFrame:
    """Each past event of each season in [first, last] crossed with Q and R.

    An explicit ``event_names`` list plans exactly those names for every season,
    bypassing the date and test rules.
    """
    types = F.explode(F.array(*[F.lit(t) for t in PLANNED_SESSION_TYPES])).alias("session_type")
    if event_names is not None:
        spark = schedule.sparkSession
        base = (spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
                .select("year", F.explode(F.array(*[F.lit(n) for n in event_names])
                                          .cast("array<string>")).alias("EventName")))
    else:
        base = (past_events(schedule, as_of)
                .filter(F.col("year").between(first, last)).select("year", "EventName"))
    return (base.select("year", "EventName", types).distinct()
            .withColumn("msg_key", join_key("year", "EventName", "session_type")))


def ingest_report(plan: DataFrame, landed_keys: DataFrame) -> DataFrame:
    """Planned against landed sessions per season, plus an overall row (year null)."""
    landed = landed_keys.select("msg_key").distinct().withColumn("landed", F.lit(1))
    joined = plan.join(landed, "msg_key", "left")
    return (joined.rollup("year")
            .agg(F.count(F.lit(1)).alias("planned"),
                 F.coalesce(F.sum("landed"), F.lit(0)).cast("bigint").alias("landed"))
            .withColumn("missing", F.col("planned") - F.col("landed"))
            .select("year", "planned", "landed", "missing"))


def loadable_sessions(sessions: DataFrame, meetings: DataFrame, laps: DataFrame,
                      as_of: dt.datetime = DEFAULT_AS_OF_TIME) -> DataFrame:
    """Sessions dated no later than ``as_of``, not tests, with at least one lap."""
    test_meetings = (meetings.groupBy("meeting_key")
                     .agg(F.max(is_test_name(F.col("meeting_name"))).alias("is_test")))
    started = parse_iso_timestamp("date_start")
    with_laps = laps.select("session_key").distinct()
    return (sessions.join(test_meetings, "meeting_key", "left")
            .groupBy("session_key")
            .agg(F.min(started).alias("started_at"),
                 F.max(F.coalesce(started <= F.lit(as_of), F.lit(False))).alias("due"),
                 F.max(F.coalesce(F.col("is_test"), F.lit(False))).alias("is_test"))
            .filter(F.col("due") & ~F.col("is_test"))
            .join(with_laps, "session_key", "left_semi")
            .select("session_key", "started_at"))


def season_race_sessions(sessions: DataFrame, year: int = 2024) -> DataFrame:
    """One season's sessions of type 'Race' (sprints included)."""
    races = sessions.filter((F.col("year") == year) & (F.col("session_type") == "Race"))
    record = pick_one_per_key(races, ["session_key"],
                              [*nulls_last("date_start"), "meeting_key", "session_name"],
                              columns=["meeting_key", "session_name"])
    first_date = races.groupBy("session_key").agg(F.min("date_start").alias("date_start"))
    return record.join(first_date, "session_key").select(
        "session_key", "meeting_key", "session_name", "date_start")
