"""The lap-time training set, built from the landed timing data.

Every lap carries the form of its driver and team as it was known before the race,
so a model trained on it never sees a result of the race it learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.dedup import pick_one_per_key
from paddock.operators.enrich import MISSING_FORM, lap_events
from paddock.operators.features import TEST, TRAIN
from paddock.operators.form import race_starts, session_entries

# One session in this many is held out for tests.
TEST_SHARE = 5
TRAINING_COLUMNS = ("id", "race", "date", "circuit", "latitude", "longitude", "altitude", "driver", "carNumber",
                    "constructor", "avgDriverFinish", "avgConstructorFinish", "lapNumber", "lapPosition", "pitStop",
                    "pitCount", "pitTime_ms", "lapTime_ms", "subset")


def final_laps(laps: DataFrame) -> DataFrame:
    """The latest timed poll of every lap.

    Of polls made at the same time the one with the smallest lap time, position, pit
    flag and stint counts, in this order.
    """
    out_of_pits = F.coalesce(F.col("pit_out_time") != "", F.lit(False))
    return pick_one_per_key(
        laps.filter(F.col("lap_time_ms") > 0), ["session_key", "driver_number", "lap_number"],
        [-F.unix_micros("polled_at"), "lap_time_ms", F.coalesce("position", F.lit(-1)), out_of_pits,
         F.coalesce("stint", F.lit(1))],
        columns=["lap_time_ms", "position", "stint", "pit_out_time"])


def earlier_average(cars: DataFrame, results: DataFrame, name: str, out: str, missing: float) -> DataFrame:
    """Adds the mean finish of each car's ``name`` over the races that started before its own.

    Results are added up per name and start first, so the running totals go over races, not laps.
    """
    known = F.col(name).isNotNull() & F.col("started_at").isNotNull()
    totals = results.filter(known).select(name, "started_at", "finish_position", F.lit(1).alias("n"))
    asked = cars.filter(known).select(name, "started_at", F.lit(0).alias("finish_position"), F.lit(0).alias("n"))
    before = Window.partitionBy(name).orderBy(F.unix_micros("started_at")).rangeBetween(Window.unboundedPreceding, -1)
    averages = (totals.unionByName(asked).groupBy(name, "started_at")
                .agg(F.sum("finish_position").alias("places"), F.sum("n").alias("races"))
                .select(name, "started_at", F.try_divide(F.sum("places").over(before), F.sum("races").over(before)).alias(out)))
    return cars.join(averages, [name, "started_at"], "left").withColumn(out, F.coalesce(out, F.lit(missing)))


def known_form(laps: DataFrame, races: DataFrame, roster: DataFrame, finishes: DataFrame, sessions: DataFrame,
               drivers: DataFrame) -> DataFrame:
    """``(session_key, carNumber, avgDriverFinish, avgConstructorFinish, subset)`` of each car with a timed lap in a race.

    Whole sessions go to one subset. The session with the smallest hash is for tests and
    that with the largest for training, so two sessions are enough for both.
    """
    starts = race_starts(sessions)
    cars = (laps.filter(F.col("lap_time_ms") > 0).select("session_key", "driver_number").distinct()
            .join(races.select("session_key"), "session_key")
            .join(roster.select("driver_number", "name_acronym", "team_name"), "driver_number")
            .join(starts, "session_key", "left"))
    results = (finishes.join(session_entries(drivers), ["session_key", "driver_number"]).join(starts, "session_key"))
    formed = earlier_average(cars, results, "name_acronym", "avgDriverFinish", MISSING_FORM[0])
    formed = earlier_average(formed, results, "team_name", "avgConstructorFinish", MISSING_FORM[1])
    mark = F.xxhash64("session_key")
    ends = cars.agg(F.min(mark).alias("_first"), F.max(mark).alias("_last"))
    held_out = (mark != F.col("_last")) & ((mark == F.col("_first")) | (F.pmod(mark, F.lit(TEST_SHARE)) == 0))
    # ``ends`` has one row.
    return formed.join(F.broadcast(ends)).select(
        "session_key", F.col("driver_number").alias("carNumber"), "avgDriverFinish", "avgConstructorFinish",
        F.when(held_out, F.lit(TEST)).otherwise(F.lit(TRAIN)).alias("subset"))


def training_set(laps: DataFrame, races: DataFrame, coordinates: DataFrame, roster: DataFrame, pit_times: DataFrame,
                 form: DataFrame) -> DataFrame:
    """One row per timed race lap with its features, label and subset; ``form`` comes from ``known_form``."""
    events = lap_events(final_laps(laps), races, coordinates, roster, pit_times, keep=("session_key",))
    return events.join(form, ["session_key", "carNumber"]).select(*TRAINING_COLUMNS)
