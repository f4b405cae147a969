"""Race results, forecasts, leaderboards and statistics files."""

import tempfile

from pyspark.sql import functions as F
from paddock.operators import laps
from paddock.plans import history, live
from paddock.sources.files import read_stats_file


def copied(spark, root, changed, *tables):
    """A fresh folder with the given tables and a changed lap table."""
    folder = tempfile.mkdtemp(prefix="paddock-landed-")
    for t in tables:
        spark.read.parquet(f"{root}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    changed.write.parquet(f"{folder}/lap_records.parquet")
    return folder


def test_statistics_file_with_unreadable_lines(spark):
    folder = tempfile.mkdtemp(prefix="paddock-stats-")
    # Made-up names with commas, quotes and a line break.
    good = [("A, B",), ("x\"y\\",), ("line\nbreak",), ("",)]
    lines = spark.createDataFrame(good, "name string").select(F.concat("name", F.lit(",SOFT,90.123,89.900")).alias("line"))
    broken = ["null\tAAA,ALL,1.0,2.0", 'null "AAA,ALL,1.0,2.0"', 'null\t"AAA,1.0,2.0"', 'null\t"AAA,ALL,fast,2.0"',
              'null\t"AAA,ALL,1.0,2.0" x', 'key\t"AAA,ALL,1.0,2.0"', "", 'null\t"AAA,ALL,1.0,2.0", "b"']
    file = laps.stats_file_lines(lines).unionByName(spark.createDataFrame([(b,) for b in broken], "line string"))
    file.unionByName(file.limit(1)).write.text(f"{folder}/stats")
    rows = read_stats_file(spark, f"{folder}/stats", f"{folder}/quarantine").collect()
    assert sorted(r.driver for r in rows) == sorted([n for n, in good] + ["A, B"])
    assert {(r.compound, r.avg_lap_time, r.fastest_lap_time) for r in rows} == {("SOFT", 90.123, 89.9)}
    assert sorted(r.value for r in spark.read.text(f"{folder}/quarantine").collect()) == sorted(broken)


def test_stints_cover_every_race_lap(spark, odd):
    laps_in = history.historical_session_laps(spark, odd).filter(
        "session_type = 'R' AND Driver IS NOT NULL AND abs(LapNumber) < 1e300 AND abs(TyreLife) < 1e300")
    assert history.tyre_stints(spark, odd).agg(F.sum("laps")).first()[0] == laps_in.count()


def test_outcome_forecast_works_out_finishes_once(spark, sf_small):
    from paddock.plans import live
    files = live.race_outcome_forecast(spark, sf_small).inputFiles()
    assert files and not [f for f in files if "lap_records" in f or "race_drivers" in f]
