"""Race leaderboards from lap polls, as aggregates that can be merged in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAR = ("session_key", "driver_number")
STANDINGS_SCHEMA = ("session_key bigint, driver_number bigint, last_lap int, "
                    "placed struct<lap_number:int,polled_at:timestamp,minus_position:int>, best_lap_ms int, "
                    "last_polled_at timestamp")


def standings(laps: DataFrame, races: DataFrame) -> DataFrame:
    """What the given lap polls say about every car of the given races: last lap, latest poll
    with a position on its highest such lap, best lap and latest poll."""
    placed = F.when(F.col("position").isNotNull(), F.struct(
        "lap_number", "polled_at", (-F.col("position")).alias("minus_position")))
    return (laps.join(races.select("session_key").distinct(), "session_key", "left_semi").groupBy(*CAR)
            .agg(F.max("lap_number").alias("last_lap"), F.max(placed).alias("placed"),
                 F.min(F.when(F.col("lap_time_ms") > 0, F.col("lap_time_ms"))).alias("best_lap_ms"),
                 F.max("polled_at").alias("last_polled_at")))


def merged_standings(parts: DataFrame, *keep: str) -> DataFrame:
    """Standings from several sets of polls as one row per car.

    Every part is a minimum or maximum, so repeated polls and their order of arrival
    change nothing. ``keep`` names columns that follow from the car.
    """
    return parts.groupBy(*CAR, *keep).agg(
        *[F.max(c).alias(c) for c in ("last_lap", "placed", "last_polled_at")], F.min("best_lap_ms").alias("best_lap_ms"))


def leaderboard(cars: DataFrame) -> DataFrame:
    """Last lap, position there, best lap and latest poll of every car.

    The position is the one polled last on the car's highest lap, the smallest of equally
    late ones, and null when no poll of that lap has one.
    """
    position = F.when(F.col("placed.lap_number") == F.col("last_lap"), -F.col("placed.minus_position"))
    return cars.select(*CAR, "last_lap", position.alias("position"), "best_lap_ms", "last_polled_at")
