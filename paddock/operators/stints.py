"""Tyre stints: runs of laps on one set of tyres, read from archived lap sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.numbers import is_finite
from paddock.operators.laps import UNKNOWN_COMPOUND

RACE_SHEET = "R"


def tyre_stints(laps: DataFrame) -> DataFrame:
    """One row per stint of each driver in each race: length, compound, pace and pace loss.

    Laps are taken in the order of their number, then of their line. A stint begins where
    the tyres are not older than on the lap before. Laps without a driver, number or tyre
    age are left out. ``pace_loss`` is the seconds a lap loses per lap of tyre age. One
    driver's laps come from one sheet, so the ordered windows stay small.
    """
    race = laps.filter((F.col("session_type") == RACE_SHEET) & F.col("Driver").isNotNull()
                       & is_finite("LapNumber") & is_finite("TyreLife"))
    run = Window.partitionBy("year", "event", "Driver").orderBy("LapNumber", "line_no")
    older = F.coalesce(F.col("TyreLife") > F.lag("TyreLife").over(run), F.lit(False))
    numbered = race.withColumn("_new", (~older).cast("int")).withColumn(
        "stint", F.sum("_new").over(run.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    pace = F.when(is_finite("LapTimeSeconds"), F.col("LapTimeSeconds"))
    return numbered.groupBy("year", "event", F.col("Driver").alias("driver"), "stint").agg(
        F.min("LapNumber").alias("first_lap"), F.max("LapNumber").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
        F.coalesce(F.min_by("Compound", F.struct("LapNumber", "line_no")), F.lit(UNKNOWN_COMPOUND)).alias("compound"),
        F.avg(pace).alias("avg_lap_time"),
        F.round(F.regr_slope(pace, F.col("TyreLife")), 9).alias("pace_loss"))
