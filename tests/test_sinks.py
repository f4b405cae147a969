import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F
from paddock.operators import archive, enrich, laps, packing
from paddock.plans import history


def _derby(spark, url, ddl):
    # Keep Derby's log in the test's scratch folder rather than the working directory.
    log = tempfile.mkdtemp(prefix="paddock-derby-log-") + "/derby.log"
    spark.sparkContext._jvm.java.lang.System.setProperty("derby.stream.error.file", log)
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    try:
        conn.createStatement().execute(ddl)
    finally:
        conn.close()


def test_packed_sheets_round_trip(spark, sf_small):
    sheets = history.session_payload_packing(spark, sf_small)
    msgs = sheets.select("msg_key", "payload", F.lit("t").alias("topic"),
                         F.lit(0).alias("msg_partition"),
                         F.monotonically_increasing_id().alias("msg_offset"),
                         F.lit(dt.datetime(2024, 1, 1)).alias("published_at"))
    cur = archive.current_messages(msgs)
    typed = laps.typed_session_laps(cur)
    assert typed.count() == sheets.agg(F.sum("line_count")).first()[0]
    polls = packing.latest_lap_polls(spark.read.parquet(f"{sf_small}/lap_records.parquet"))
    sm = enrich.session_meetings(spark.read.parquet(f"{sf_small}/race_sessions.parquet"),
                                 spark.read.parquet(f"{sf_small}/race_meetings.parquet"))
    packed_sessions = sm.filter(F.col("session_name").isin("Race", "Qualifying")).select("session_key")
    want = polls.join(packed_sessions, "session_key").filter(F.col("lap_time_ms").isNotNull()).count()
    got = typed.filter(F.col("LapTimeSeconds").isNotNull()).count()
    assert got == want


def test_loads_write_their_stores(spark, sf_small):
    from paddock.plans import loads
    work = tempfile.mkdtemp(prefix="paddock-loads-")
    n = loads.archive_sessions(spark, sf_small, f"{work}/lake", f"{work}/quarantine")
    assert n["lines"] == history.session_archive(spark, sf_small).count()
    assert n["rejects"] == history.routed_message_rejects(spark, sf_small).count()
    assert loads.archive_sessions(spark, sf_small, f"{work}/lake", f"{work}/quarantine") == n
    loads.publish_weather(spark, sf_small, path=f"{work}/weather_msgs")
    msg = json.loads(spark.read.json(f"{work}/weather_msgs").first().value)
    assert set(msg) >= {"data_type", "circuit_coords", "record"}
    loads.export_lap_stats_text(spark, sf_small, f"{work}/stats_text")
    assert spark.read.text(f"{work}/stats_text").count() == history.lap_stats_text_export(
        spark, sf_small).count()
    loads.write_typed_laps(spark, sf_small, f"{work}/typed")
    assert spark.read.parquet(f"{work}/typed").count() == history.historical_session_laps(
        spark, sf_small).count()
