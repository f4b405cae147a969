"""Race pace of drivers and teams, told apart by a least-squares fit over all races."""

from __future__ import annotations

from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.form import race_keys, session_entries

RATING_SCHEMA = "kind string, name string, pace_ms double, races bigint"


def race_paces(laps: DataFrame, sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """``(session_key, driver, team, pace)``: the median lap time of every car in every race.

    A lap's time is its latest one above 0, then the smallest. Cars without a timed lap, a
    driver or a team are left out.
    """
    times = (laps.filter(F.col("lap_time_ms") > 0).groupBy("session_key", "driver_number", "lap_number")
             .agg(F.max_by("lap_time_ms", F.struct("polled_at", -F.col("lap_time_ms"))).alias("lap_time_ms")))
    return (times.groupBy("session_key", "driver_number").agg(F.median("lap_time_ms").alias("pace"))
            .join(race_keys(sessions), "session_key").join(session_entries(drivers), ["session_key", "driver_number"])
            .filter(F.col("name_acronym").isNotNull() & F.col("team_name").isNotNull())
            .select("session_key", F.col("name_acronym").alias("driver"), F.col("team_name").alias("team"), "pace"))


def pace_ratings(paces: DataFrame) -> DataFrame:
    """``(kind, name, pace_ms, races)`` per driver and team; negative is faster.

    Each pace is taken as race + driver + team. The numbers minimise the squared errors plus
    the squares of all driver and team numbers, which keeps a driver seen in one car only from
    taking all of the car's pace. A race's own number is free: it drops out when pace and names are
    taken relative to the race's means. What is penalised enters the fit as one more row per
    name with pace 0. The result has a row per name, and only names go through the driver.
    """
    spark = paces.sparkSession
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("name")) for k in ("driver", "team")])
    names = (paces.select("session_key", F.inline(kinds)).groupBy("kind", "name")
             .agg(F.countDistinct("session_key").alias("races")).orderBy("kind", "name").collect())
    if not names:
        return spark.createDataFrame([], RATING_SCHEMA)
    place = {(r.kind, r.name): i for i, r in enumerate(names)}

    def relative_names(driver, team, field):
        values = {}
        for weight, cars in ((1.0, [(driver, team)]), (-1.0 / len(field), field)):
            for d, t in cars:
                for key in (("driver", d), ("team", t)):
                    values[place[key]] = values.get(place[key], 0.0) + weight
        return SparseVector(len(place), values)

    race = Window.partitionBy("session_key")
    rows = paces.select(
        (F.col("pace") - F.avg("pace").over(race)).alias("label"),
        F.udf(relative_names, VectorUDT())("driver", "team", F.collect_list(F.struct("driver", "team")).over(race)).alias("features"))
    penalty = spark.createDataFrame([(0.0, SparseVector(len(place), {i: 1.0})) for i in range(len(place))], rows.schema)
    fit = LinearRegression(fitIntercept=False, standardization=False).fit(rows.unionByName(penalty))
    return spark.createDataFrame([(r.kind, r.name, round(float(fit.coefficients[i]), 3) + 0.0, r.races)
                                  for i, r in enumerate(names)], RATING_SCHEMA)
