"""Properties of the main jobs: partition independence, ordering laws, and plans
that stay inside the JVM (no Python UDF evaluation)."""

import pytest
from pyspark.sql import functions as F

from compare import normalized_rows
from paddock.operators import laps
from paddock.plans import history, live, training


def test_lap_stats_do_not_depend_on_partitioning(spark, sf_mid):
    valid = history.valid_lap_lines(spark, sf_mid).select("driver", "compound", "lap_time")
    a = laps.lap_stats(valid)
    b = laps.lap_stats(valid.repartition(7, "lap_time"))
    c = laps.lap_stats(valid.coalesce(1))
    rows = [normalized_rows(x.collect(), a.columns, 9) for x in (a, b, c)]
    assert rows[0] == rows[1] == rows[2]


def test_lap_stats_laws(spark, odd):
    stats = history.historical_lap_stats(spark, odd)
    assert stats.filter(F.col("fastest_lap_time") > F.col("avg_lap_time")).count() == 0
    parts = (stats.filter(~F.col("is_total")).groupBy("driver").agg(F.sum("lap_count").alias("n"))
             .join(stats.filter("is_total").select("driver", F.col("lap_count").alias("t")), "driver"))
    assert parts.filter(F.col("n") != F.col("t")).count() == 0


@pytest.mark.parametrize("job", [
    history.historical_lap_stats, history.session_payload_packing, live.live_lap_events,
    live.lap_form_join,
     training.lap_sequences,
    training.minmax_scaled_features,
])
def test_plans_have_no_python_evaluation(spark, sf_small, job, capsys):
    job(spark, sf_small).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dimension_changes_from_outside_are_seen(spark, tmp_path):
    import pandas as pd
    from paddock.operators import enrich
    form = lambda average: pd.DataFrame({"driver_name": ["AAA"], "constructor_name": ["Team"], "driver_avg": [average],
                                         "constructor_avg": [2.0]})
    laps_ = spark.createDataFrame([("AAA", "Team"), ("BBB", None)], "driver string, constructor string")
    seen = []
    for n, average in enumerate((4.0, 3.0)):
        form(average).to_parquet(tmp_path / f"part-{n}.parquet")
        rows = enrich.attach_form(laps_, spark.read.parquet(str(tmp_path))).collect()
        seen.append({r.driver: (r.avgDriverFinish, r.avgConstructorFinish) for r in rows})
    assert seen[0]["AAA"] == (4.0, 2.0) and seen[1]["AAA"] == (3.0, 2.0)
    # A missing team matches no form row and gets the defaults.
    assert seen[1]["BBB"] == (enrich.MISSING_FORM[0], enrich.MISSING_FORM[1])


def test_ingest_report_laws(spark, sf_mid):
    from paddock.plans import schedule
    rows = schedule.session_ingest_report(spark, sf_mid).collect()
    seasons = [r for r in rows if r.year is not None]
    overall = [r for r in rows if r.year is None]
    assert len(overall) == 1 and seasons
    assert all(r.landed <= r.planned and r.missing == r.planned - r.landed for r in rows)
    assert overall[0].planned == sum(r.planned for r in seasons)
    assert overall[0].landed == sum(r.landed for r in seasons)


def test_category_code_and_scaling_laws(spark, odd):
    codes = training.category_codes(spark, odd)
    per_col = codes.groupBy("column_name").agg(F.min("code").alias("lo"), F.max("code").alias("hi"),
                                               F.count(F.lit(1)).alias("k"),
                                               F.countDistinct("code").alias("d")).collect()
    assert {r.column_name for r in per_col} == {"race", "circuit", "driver", "constructor"}
    assert all(r.lo == 0 and r.hi == r.k - 1 and r.d == r.k for r in per_col)
    scaled = training.minmax_scaled_features(spark, odd).join(
        spark.read.parquet(f"{odd}/lap_features.parquet").select("row_id", "subset"), "row_id")
    train = scaled.filter((F.col("subset") == "train") & F.col("scaled").isNotNull())
    assert train.filter((F.col("scaled") < 0) | (F.col("scaled") > 1)).count() == 0
