"""Live lap enrichment: sessions, meetings, circuits, drivers and pit stops.

Timing-service snapshots land repeatedly, so every dimension is first reduced
to one record per key (first landed wins for dimensions, latest report wins
for pit stops), then lap polls are joined to them into the 17-field lap event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.keys import join_key
from paddock.functions.numbers import seconds_to_millis
from paddock.functions.text import normalize_name
from paddock.functions.times import processing_time_iso
from paddock.operators.dedup import nulls_last, pick_one_per_key

# Fallback form when a (driver, constructor) pair has no row in the form table.
MISSING_FORM = (15.0, 10.0)
# Form used for every pair when no form table is consulted at all.
NO_TABLE_FORM = (12.5, 8.2)

LAP_EVENT_COLUMNS = (
    "id", "race", "date", "circuit", "latitude", "longitude", "altitude", "driver",
    "carNumber", "constructor", "lapNumber", "lapPosition", "pitStop", "pitCount",
    "pitTime_ms", "lapTime_ms", "timestamp",
)
LAP_EVENT_SCHEMA = ("id string, race string, date string, circuit string, latitude double, "
                    "longitude double, altitude double, driver string, carNumber bigint, "
                    "constructor string, lapNumber int, lapPosition int, pitStop int, pitCount int, "
                    "pitTime_ms int, lapTime_ms int, timestamp string")


def meeting_records(meetings: DataFrame) -> DataFrame:
    """The first-landed record (smallest ``record_seq``) of each meeting."""
    return pick_one_per_key(meetings, ["meeting_key"], ["record_seq"])


def session_records(sessions: DataFrame) -> DataFrame:
    """One record per session: the row with the earliest ``date_start`` text, nulls last."""
    others = [c for c in sessions.columns if c not in ("session_key", "date_start")]
    return pick_one_per_key(sessions, ["session_key"], [*nulls_last("date_start"), *others])


def session_meetings(sessions: DataFrame, meetings: DataFrame) -> DataFrame:
    """Each session with its meeting record; sessions without one are dropped."""
    m = meeting_records(meetings).select(
        "meeting_key", "circuit_short_name", "meeting_name",
        F.col("circuit_latitude").alias("latitude"), F.col("circuit_longitude").alias("longitude"),
        F.col("circuit_altitude").alias("altitude"))
    s = session_records(sessions).select("session_key", "meeting_key", "year", "session_type",
                                         "session_name", "date_start")
    return s.join(m, "meeting_key").select(
        "session_key", "meeting_key", "year", "session_type", "session_name", "date_start",
        "circuit_short_name", "meeting_name", "latitude", "longitude", "altitude")


def circuit_aliases(circuits: DataFrame) -> DataFrame:
    """(alias, circuit_id): every normalised alias with the smallest circuit id using it."""
    names = F.array("circuit_short_name", "location", "circuit_name")
    return (circuits.select("id", F.explode(names).alias("alias_text"))
            .select("id", normalize_name("alias_text").alias("alias"))
            .filter(F.col("alias").isNotNull())
            .groupBy("alias").agg(F.min("id").alias("circuit_id")))


def match_circuit(df: DataFrame, name_col: str, circuits: DataFrame) -> DataFrame:
    """Adds ``circuit_id``: the circuit whose alias equals the normalised name, or null."""
    aliases = circuit_aliases(circuits)
    keyed = df.withColumn("_alias", normalize_name(name_col))
    return (keyed.join(aliases.withColumnRenamed("alias", "_alias"), "_alias", "left")
            .drop("_alias"))


def meeting_circuit_match(meetings: DataFrame, circuits: DataFrame) -> DataFrame:
    """Each meeting's first-landed circuit name matched to a circuit id."""
    m = meeting_records(meetings).select("meeting_key", "circuit_short_name")
    return match_circuit(m, "circuit_short_name", circuits).select(
        "meeting_key", "circuit_short_name", "circuit_id")


def meeting_coordinates(meetings: DataFrame, circuits: DataFrame) -> DataFrame:
    """Meeting coordinates, all three taken from the matched circuit when any is missing."""
    m = meeting_records(meetings).select(
        "meeting_key", "circuit_short_name", "circuit_latitude", "circuit_longitude",
        "circuit_altitude")
    matched = match_circuit(m, "circuit_short_name", circuits)
    coords = circuits.select(F.col("id").alias("circuit_id"), F.col("lat").alias("c_lat"),
                             F.col("lon").alias("c_lon"), F.col("alt").alias("c_alt"))
    joined = matched.join(coords, "circuit_id", "left")
    gap = (F.col("circuit_latitude").isNull() | F.col("circuit_longitude").isNull()
           | F.col("circuit_altitude").isNull())
    fill = gap & F.col("circuit_id").isNotNull()
    return joined.select(
        "meeting_key",
        F.when(fill, F.col("c_lat")).otherwise(F.col("circuit_latitude")).alias("latitude"),
        F.when(fill, F.col("c_lon")).otherwise(F.col("circuit_longitude")).alias("longitude"),
        F.when(fill, F.col("c_alt")).otherwise(F.col("circuit_altitude")).alias("altitude"),
        fill.alias("filled"))


def driver_roster(drivers: DataFrame) -> DataFrame:
    """One identity per car number: its first-landed entry, whatever the session."""
    return pick_one_per_key(drivers, ["driver_number"], ["record_seq"],
                            columns=["name_acronym", "team_name", "full_name", "session_key"])


def lap_pit_times(pits: DataFrame) -> DataFrame:
    """Pit time in ms per (session, driver, lap): latest ``polled_at``, then ``record_seq``."""
    latest = pick_one_per_key(pits.filter(F.col("pit_duration").isNotNull()),
                              ["session_key", "driver_number", "lap_number"],
                              ["polled_at", "record_seq", "pit_duration"], keep="last",
                              columns=["pit_duration"])
    return latest.select("session_key", "driver_number", "lap_number",
                         seconds_to_millis("pit_duration").alias("pit_time_ms"))


def pit_stop_summary(pit_times: DataFrame) -> DataFrame:
    """Per session and car: number of pit stops and their total time in ms."""
    return pit_times.groupBy("session_key", "driver_number").agg(
        F.count(F.lit(1)).alias("stops"), F.sum("pit_time_ms").alias("total_pit_time_ms"))


def lap_events(laps: DataFrame, race_sessions: DataFrame, coordinates: DataFrame,
               roster: DataFrame, pit_times: DataFrame, now: Column | None = None,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Lap polls of the given race sessions enriched into the 17-field lap event.

    ``race_sessions`` are rows of ``session_meetings`` already narrowed to the
    sessions to follow. Laps of other sessions or of unknown car numbers are
    dropped; every remaining poll gives one event, repeats included. Works on a
    streaming ``laps`` too (stream-static joins). Lap columns named in ``keep``
    are carried through after the 17 event fields.
    """
    s = race_sessions.select("session_key", "meeting_key", F.col("year").alias("_year"),
                             F.col("date_start").alias("date"),
                             F.col("circuit_short_name").alias("circuit"))
    s = s.join(coordinates, "meeting_key", "left")
    r = roster.select("driver_number", F.col("name_acronym").alias("driver"),
                      F.col("team_name").alias("constructor"))
    joined = laps.join(s, "session_key")
    joined = joined.join(r, "driver_number")
    joined = joined.join(pit_times, ["session_key", "driver_number", "lap_number"], "left")
    pit_out = F.col("pit_out_time")
    return joined.select(
        join_key("_year", "session_key", "driver_number", "lap_number").alias("id"),
        join_key("circuit", "_year").alias("race"),
        "date", "circuit", "latitude", "longitude", "altitude", "driver",
        F.col("driver_number").alias("carNumber"), "constructor",
        F.col("lap_number").alias("lapNumber"),
        F.coalesce("position", F.lit(-1)).cast("int").alias("lapPosition"),
        F.when(pit_out.isNotNull() & (pit_out != ""), 1).otherwise(0).cast("int").alias("pitStop"),
        F.coalesce("stint", F.lit(1)).cast("int").alias("pitCount"),
        F.coalesce("pit_time_ms", F.lit(0)).cast("int").alias("pitTime_ms"),
        F.coalesce("lap_time_ms", F.lit(0)).cast("int").alias("lapTime_ms"),
        processing_time_iso(now).alias("timestamp"), *keep)


def race_sessions_of(session_meetings_df: DataFrame, year: int | None = None) -> DataFrame:
    """Sessions of type 'Race', optionally of one season."""
    races = session_meetings_df.filter(F.col("session_type") == "Race")
    return races.filter(F.col("year") == year) if year is not None else races


def driver_constructor_pairs(events: DataFrame) -> DataFrame:
    """Distinct (driver, constructor) pairs of lap events."""
    return events.select("driver", "constructor").distinct()


def repeated_events(events: DataFrame) -> DataFrame:
    """Lap ids that several polls share, with their number and the first and last poll time."""
    return (events.filter(F.col("id").isNotNull()).groupBy("id")
            .agg(F.count(F.lit(1)).alias("poll_count"), F.min("polled_at").alias("first_polled_at"),
                 F.max("polled_at").alias("last_polled_at"))
            .filter(F.col("poll_count") > 1))


def form_records(form: DataFrame) -> DataFrame:
    """One form row per (driver, constructor): the smallest ``driver_avg``, nulls last."""
    return pick_one_per_key(form, ["driver_name", "constructor_name"],
                            [*nulls_last("driver_avg"), *nulls_last("constructor_avg")],
                            columns=["driver_avg", "constructor_avg"])


def attach_form(rows: DataFrame, form: DataFrame | None) -> DataFrame:
    """Adds average finishing positions of driver and team to each row.

    A matching form row gives its values (nulls kept); no match gives the
    missing-form defaults; a null driver or team matches nothing. With no
    table at all every row gets the fixed no-table values.
    """
    if form is None:
        return rows.select("*",
                           F.lit(NO_TABLE_FORM[0]).alias("avgDriverFinish"),
                           F.lit(NO_TABLE_FORM[1]).alias("avgConstructorFinish"))
    f = form_records(form).select(
        F.col("driver_name").alias("driver"), F.col("constructor_name").alias("constructor"),
        "driver_avg", "constructor_avg", F.lit(True).alias("_hit"))
    joined = rows.join(f, ["driver", "constructor"], "left")
    hit = F.col("_hit").isNotNull()
    return joined.select(
        *rows.columns,
        F.when(hit, F.col("driver_avg")).otherwise(F.lit(MISSING_FORM[0])).alias("avgDriverFinish"),
        F.when(hit, F.col("constructor_avg")).otherwise(F.lit(MISSING_FORM[1]))
        .alias("avgConstructorFinish"))
