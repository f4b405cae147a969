"""Pace ratings, stop forecasts, the training set and the watch over predictions, each against a plain computation."""

import tempfile
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_root, duck_tables
from paddock.operators import pace
from paddock.plans import live, training
from paddock.plans.oracle import reference_sql

FINISHES = reference_sql("form_average_build").split("SELECT name_acronym AS driver_name")[0]


def test_ratings_solve_the_penalised_least_squares(spark):
    cars = [(1, "A", "x", 90.0), (1, "B", "x", 92.0), (1, "C", "y", 95.0), (2, "A", "y", 81.0), (2, "B", "x", 80.0),
            (2, "D", "z", 84.5), (3, "D", "z", 70.0), (4, "A", "A", 99.0), (4, "C", "x", 91.0), (4, "C", "x", 91.0)]
    races, names = sorted({c[0] for c in cars}), sorted({("driver", c[1]) for c in cars} | {("team", c[2]) for c in cars})
    rows = np.zeros((len(cars) + len(names), len(races) + len(names)))
    for i, (race, driver, team, _) in enumerate(cars):
        rows[i, [races.index(race), len(races) + names.index(("driver", driver)), len(races) + names.index(("team", team))]] = 1
    rows[len(cars):, len(races):] = np.eye(len(names))
    want = np.linalg.lstsq(rows, np.array([c[3] for c in cars] + [0.0] * len(names)), rcond=None)[0][len(races):]
    got = pace.pace_ratings(spark.createDataFrame(cars, "session_key long, driver string, team string, pace double")).collect()
    assert [(r.kind, r.name) for r in got] == names
    assert np.allclose([r.pace_ms for r in got], want, atol=0.0006)
    assert {r.name: r.races for r in got if r.kind == "driver"} == {"A": 3, "B": 2, "C": 2, "D": 2}


def test_ratings_of_real_tables_add_up_to_nothing(spark, odd):
    rows = live.driver_pace_rating(spark, odd).collect()
    assert rows
    for kind in ("driver", "team"):
        assert abs(sum(r.pace_ms for r in rows if r.kind == kind)) < 0.1
    none = spark.createDataFrame([], "session_key long, driver string, team string, pace double")
    assert pace.pace_ratings(none).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf_small"])
def test_stops_within_five_laps(spark, folder, request):
    root = request.getfixturevalue(folder)
    want = duck_tables(root).execute("""
        WITH races AS (SELECT session_key FROM race_sessions WHERE session_type = 'Race' GROUP BY 1 HAVING min(year) = 2024)
        SELECT DISTINCT l.session_key, l.driver_number, l.lap_number,
               EXISTS (FROM pit_records p WHERE p.session_key = l.session_key AND p.driver_number = l.driver_number
                       AND p.lap_number BETWEEN l.lap_number + 1 AND l.lap_number + 5)
        FROM lap_records l WHERE session_key IN (FROM races)""").fetchall()
    got = live.pit_stop_forecast(spark, root).collect()
    assert all(0 <= r.stop_probability <= 1 for r in got)
    assert sorted((r.session_key, r.driver_number, r.lap_number, r.stops) for r in got) == sorted(want)


def test_stop_forecast_knows_no_later_lap(spark, sf_mid):
    rows = live.pit_stop_forecast(spark, sf_mid, season=2021).collect()
    folder = tempfile.mkdtemp(prefix="paddock-landed-")
    for table in ("lap_records", "race_sessions"):
        spark.read.parquet(f"{sf_mid}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    # Without the season's stops after lap 20, forecasts up to that lap stay as they were.
    season = {r.session_key for r in rows}
    spark.read.parquet(f"{sf_mid}/pit_records.parquet").filter(
        ~(F.col("session_key").isin(season) & (F.col("lap_number") > 20))).write.parquet(f"{folder}/pit_records.parquet")
    early = lambda found: {(r.session_key, r.driver_number, r.lap_number): r.stop_probability for r in found if r.lap_number <= 20}
    assert early(live.pit_stop_forecast(spark, folder, season=2021).collect()) == early(rows)
    first = live.pit_stop_forecast(spark, sf_mid, season=2018).collect()
    assert {r.stop_probability for r in first} == {0.5}


@pytest.mark.parametrize("season", [2021, 2024])
def test_stop_forecast_beats_the_share_of_earlier_years(spark, season):
    root = f"{data_root()}/sf0.1"
    share = duck_tables(root).execute("""
        WITH races AS (SELECT session_key FROM race_sessions WHERE session_type = 'Race' GROUP BY 1 HAVING min(year) < ?)
        SELECT avg(CAST(EXISTS (FROM pit_records p WHERE p.session_key = l.session_key AND p.driver_number = l.driver_number
                                AND p.lap_number BETWEEN l.lap_number + 1 AND l.lap_number + 5) AS INTEGER))
        FROM (SELECT DISTINCT session_key, driver_number, lap_number FROM lap_records) l
        WHERE session_key IN (FROM races)""", [season]).fetchone()[0]
    stops = F.col("stops").cast("int")
    ours, constant = live.pit_stop_forecast(spark, root, season=season).agg(
        F.avg(F.pow(F.col("stop_probability") - stops, 2)), F.avg(F.pow(F.lit(share) - stops, 2))).first()
    assert ours < constant
