"""Streams over tables landed in several files: the final output equals the batch
job, and stopping and restarting from the checkpoint neither loses nor repeats rows."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import normalized_rows
from paddock.plans import history, live
from paddock.streaming.archive import archive_from_table
from paddock.streaming.laps import events_from_table


def land_in_parts(spark, src_root, name, parts, order):
    """Copy a table into ``parts`` files (by ``order``) under a fresh folder."""
    root = tempfile.mkdtemp(prefix="paddock-landed-")
    df = spark.read.parquet(f"{src_root}/{name}.parquet")
    b = F.ntile(parts).over(Window.orderBy(*order))
    staged = df.withColumn("_part", b)
    for i in range(1, parts + 1):
        staged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            f"{root}/all/{name}.parquet", mode="append")
    return root


def same(a, b):
    return normalized_rows(a.collect(), a.columns) == normalized_rows(b.collect(), a.columns)


def test_archive_stream_restart_equals_batch(spark, sf_mid):
    landed = land_in_parts(spark, sf_mid, "session_payloads", 3, ["published_at", "msg_offset"])
    work = tempfile.mkdtemp(prefix="paddock-work-")
    first = archive_from_table(spark, f"{landed}/all", work)
    again = archive_from_table(spark, f"{landed}/all", work)
    batch = history.session_archive(spark, sf_mid)
    assert same(first, batch)
    assert same(again, batch)


def test_archive_stream_ignores_older_resend(spark):
    import datetime as dt
    root = tempfile.mkdtemp(prefix="paddock-landed-")
    schema = ("msg_key string, payload string, topic string, msg_partition int, "
              "msg_offset bigint, published_at timestamp")
    t0 = dt.datetime(2024, 1, 1)
    newer = [("2023_A_R", "h\nnew", "t", 0, 5, t0 + dt.timedelta(hours=1))]
    older = [("2023_A_R", "h\nold\nold2", "t", 0, 1, t0), (None, "x", "t", 0, 2, t0)]
    spark.createDataFrame(newer, schema).write.parquet(f"{root}/session_payloads.parquet")
    work = tempfile.mkdtemp(prefix="paddock-work-")
    archive_from_table(spark, root, work)
    spark.createDataFrame(older, schema).write.mode("append").parquet(f"{root}/session_payloads.parquet")
    out = archive_from_table(spark, root, work)
    assert sorted((r.line_no, r.line) for r in out.collect()) == [(1, "h"), (2, "new")]
    rejects = spark.read.parquet(f"{work}/rejects").collect()
    assert [r.reason for r in rejects] == ["null key"]


def test_archive_folders_do_not_grow_with_sessions(spark):
    import datetime as dt
    import os
    # Made-up sheets for the test; two messages arrive again in a second file.
    rows = [(f"2023_{i}_R", f"h\n{i}", "t", 0, i, dt.datetime(2024, 1, 1)) for i in range(30)]
    schema = "msg_key string, payload string, topic string, msg_partition int, msg_offset bigint, published_at timestamp"
    root, work = tempfile.mkdtemp(prefix="paddock-landed-"), tempfile.mkdtemp(prefix="paddock-work-")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/session_payloads.parquet")
    archive_from_table(spark, root, work)
    spark.createDataFrame(rows[:2], schema).coalesce(1).write.mode("append").parquet(f"{root}/session_payloads.parquet")
    assert archive_from_table(spark, root, work).count() == 60
    assert len([d for d in os.listdir(f"{work}/archive") if "=" in d]) == 2


def test_event_stream_equals_batch_and_dedup(spark, sf_small):
    landed = land_in_parts(spark, sf_small, "lap_records", 3, ["polled_at"])
    for t in ["race_sessions", "race_meetings", "race_drivers", "pit_records", "circuits"]:
        spark.read.parquet(f"{sf_small}/{t}.parquet").write.parquet(f"{landed}/all/{t}.parquet")
    root = f"{landed}/all"
    dims = live.lap_event_dimensions(spark, root)
    work = tempfile.mkdtemp(prefix="paddock-work-")
    events = events_from_table(spark, root, dims, work).drop("timestamp")
    again = events_from_table(spark, root, dims, work).drop("timestamp")
    batch = live.live_lap_events(spark, sf_small).drop("timestamp")
    assert same(events, batch) and same(again, batch)
    dwork = tempfile.mkdtemp(prefix="paddock-work-")
    dedup = events_from_table(spark, root, dims, dwork, dedup=True)
    assert dedup.count() == dedup.select("id").distinct().count()
    assert dedup.select("id").distinct().count() == batch.select("id").distinct().count()
    # The kept event is the earliest poll of each id: compare with a brute-force pick.
    from paddock.operators import enrich
    polled = enrich.lap_events(spark.read.parquet(f"{root}/lap_records.parquet"), *dims,
                               keep=("polled_at",))
    earliest = polled.groupBy("id").agg(F.min("polled_at").alias("polled_at"))
    want = (polled.join(earliest, ["id", "polled_at"]).drop("timestamp", "polled_at")
            .dropDuplicates(["id"]))
    got = dedup.drop("timestamp")
    # Position and lap time are what later polls revise; ties in time may keep any of the tied polls.
    columns = ["id", "lapPosition", "lapTime_ms"]
    assert got.select(*columns).exceptAll(polled.join(earliest, ["id", "polled_at"]).select(*columns)).count() == 0
    assert got.count() == want.count()


def test_archive_from_topic_envelope(spark, sf_small):
    from paddock.operators import archive
    messages = spark.read.parquet(f"{sf_small}/session_payloads.parquet")
    # Rows as a Kafka source gives them.
    topic = messages.select(F.col("msg_key").cast("binary").alias("key"), F.col("payload").cast("binary").alias("value"),
                            "topic", F.col("msg_partition").alias("partition"), F.col("msg_offset").alias("offset"),
                            F.col("published_at").alias("timestamp"))
    assert same(archive.session_archive_lines(archive.messages_from_topic(topic)), history.session_archive(spark, sf_small))


def as_messages(values):
    """Message values with a topic position each, the way they land."""
    position = F.struct(F.lit("laps").alias("topic"), F.lit(0).alias("msg_partition"),
                        F.monotonically_increasing_id().alias("msg_offset"))
    return values.select(position.alias("p"), "value").select("p.*", "value").withColumn(
        "published_at", F.lit("2024-06-01").cast("timestamp"))


# Made-up message values, deliberately damaged or incomplete.
GOOD_VALUES = ['{"id":"a","driver":"QQQ","lapNumber":"x","lapTime_ms":5}', '{"pitTime_ms":22500.0,"Driver":"no","feed":{"x":[1]}}',
               ' {} \n', '{"driver":"a } b","constructor":null}']
BROKEN_VALUES = [None, "", "null", "17", '"text"', "[]", '[{"id":"a"}]', '{"id":"a"', '{"id":"a"} {"id":"b"}', '{"id":"a"},{"id":"b"}',
                 "{id}", '{"id":"a"} x']


def test_pit_times_are_worked_out_once_for_all_batches(spark, sf_small):
    pits = live.lap_event_dimensions(spark, sf_small)[3]
    assert not [f for f in pits.inputFiles() if "pit_records" in f]
