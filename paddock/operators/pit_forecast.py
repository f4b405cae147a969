"""How likely a car is to stop within the next laps, learnt from the races of earlier years."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.form import race_keys

LAPS_AHEAD = 5
# What a stop depends on, the strongest first: stops made, race distance, and laps since the last stop.
SITUATION = ("stops_made", "distance", "tyre_age")
BLOCK_LAPS = 5
# A situation's own rate counts as much as that of the wider one around it once it has this many laps.
EQUAL_WEIGHT_LAPS = 200
# Without any earlier race nothing is known.
NO_HISTORY = 0.5


def race_situations(laps: DataFrame, pits: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per race, car and lap: its situation, as known on that lap, and whether a stop follows.

    Polls and reports are reduced to one row per lap first, so the ordered windows hold one
    car's race, however often it was polled.
    """
    car = ["session_key", "driver_number"]
    lap = [*car, "lap_number"]
    seen = (laps.select(*lap, F.lit(True).alias("polled"), F.lit(False).alias("stopped"))
            .unionByName(pits.select(*lap, F.lit(False).alias("polled"), F.lit(True).alias("stopped")))
            .groupBy(*lap).agg(F.max("polled").alias("polled"), F.max("stopped").alias("stopped")))
    by_lap = Window.partitionBy(*car).orderBy("lap_number")
    so_far, ahead = by_lap.rangeBetween(Window.unboundedPreceding, 0), by_lap.rangeBetween(1, LAPS_AHEAD)
    last_stop = F.coalesce(F.max(F.when(F.col("stopped"), F.col("lap_number"))).over(so_far), F.lit(0))
    block = lambda laps_gone: F.floor(laps_gone / BLOCK_LAPS).cast("int")
    return (seen.join(race_keys(sessions), "session_key")
            .withColumns({"stops_made": F.sum(F.col("stopped").cast("int")).over(so_far).cast("int"),
                          "distance": block(F.col("lap_number")), "tyre_age": block(F.col("lap_number") - last_stop),
                          "stops": F.coalesce(F.max("stopped").over(ahead), F.lit(False))})
            .filter("polled").select(*lap, "year", *SITUATION, "stops"))


def stop_rates(past: DataFrame) -> DataFrame:
    """Laps and following stops per situation, and in total for every wider one (nulls stand for any)."""
    return (past.rollup(*SITUATION).agg(F.grouping_id().alias("level"), F.count(F.lit(1)).alias("laps"),
                                        F.sum(F.col("stops").cast("int")).alias("stopped")))


def stop_forecast(cars: DataFrame, rates: DataFrame) -> DataFrame:
    """The chance of a stop on each lap, beside what happened.

    It starts from the rate of all laps and is drawn to that of each narrower situation
    as far as there are laps to support it. ``rates`` comes from ``stop_rates``.
    """
    def narrowed(rows: DataFrame, depth: int) -> DataFrame:
        keys = list(SITUATION[:depth])
        known = rates.filter(F.col("level") == 2 ** (len(SITUATION) - depth) - 1).select(*keys, "laps", "stopped")
        chance = (F.col("stopped") + EQUAL_WEIGHT_LAPS * F.col("chance")) / (F.col("laps") + EQUAL_WEIGHT_LAPS)
        return (rows.join(known, keys, "left").withColumn("chance", F.coalesce(chance, F.col("chance")))
                .drop("laps", "stopped"))

    total = rates.filter((F.col("level") == 2 ** len(SITUATION) - 1) & (F.col("laps") > 0)).agg(
        F.coalesce(F.max(F.col("stopped") / F.col("laps")), F.lit(NO_HISTORY)).alias("chance"))
    # ``total`` has one row.
    found = reduce(narrowed, range(1, len(SITUATION) + 1), cars.join(F.broadcast(total)))
    return found.select("session_key", "driver_number", "lap_number", F.col("chance").alias("stop_probability"), "stops")
