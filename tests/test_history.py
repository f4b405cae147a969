import datetime as dt

from pyspark.sql import functions as F

from paddock.operators import archive, laps

MSG_SCHEMA = ("msg_key string, payload string, topic string, msg_partition int, "
              "msg_offset bigint, published_at timestamp")
T0 = dt.datetime(2024, 1, 1)


def messages(spark, rows):
    full = [(k, p, "t", part, off, T0 + dt.timedelta(seconds=s)) for k, p, part, off, s in rows]
    return spark.createDataFrame(full, MSG_SCHEMA)


# A made-up race result sheet for the tests.
RESULT_SHEET = "driver,position,time\nCalder,1,1:31.250\nBrandt,2,1:32.500\n"


def test_golden_result_chain(spark):
    cur = archive.current_messages(messages(spark, [("2023_Norddamm_race", RESULT_SHEET, 0, 0, 0)]))
    results = laps.result_sheet_laps(cur)
    as_laps = results.select(F.col("Driver").alias("driver"),
                             F.lit("UNKNOWN").alias("compound"),
                             F.col("LapTimeSeconds").alias("lap_time"))
    lines = sorted(r.line for r in laps.stats_text_lines(laps.lap_stats(as_laps)).collect())
    assert lines == ["Brandt,ALL,92.500,92.500", "Brandt,UNKNOWN,92.500,92.500",
                     "Calder,ALL,91.250,91.250", "Calder,UNKNOWN,91.250,91.250"]


def test_result_lap_stats_pairs(spark):
    cur = archive.current_messages(messages(spark, [("2023_Norddamm_race", RESULT_SHEET, 0, 0, 0)]))
    rows = {(r.driver, r.compound): r for r in laps.result_lap_stats(laps.result_sheet_laps(cur)).collect()}
    assert rows[("Brandt", "ALL")].avg_lap_time == rows[("Brandt", "UNKNOWN")].avg_lap_time == 92.500
    assert rows[("Calder", "ALL")].lap_count == 1


def test_lap_stats_groups_and_totals(spark):
    df = spark.createDataFrame(
        [("VER", "SOFT", 90.0), ("VER", "SOFT", 92.0), ("VER", "HARD", 100.0), ("VER", "ALL", 80.0)],
        "driver string, compound string, lap_time double")
    rows = {(r.driver, r.compound, r.is_total): (r.avg_lap_time, r.fastest_lap_time, r.lap_count)
            for r in laps.lap_stats(df).collect()}
    assert rows[("VER", "SOFT", False)] == (91.0, 90.0, 2)
    assert rows[("VER", "HARD", False)] == (100.0, 100.0, 1)
    # A compound literally named ALL stays its own group beside the total.
    assert rows[("VER", "ALL", False)] == (80.0, 80.0, 1)
    assert rows[("VER", "ALL", True)] == (90.5, 80.0, 4)


def test_mean_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([("A", "S", 90.001), ("A", "S", 90.002), ("B", "S", 90.0625)],
                               "driver string, compound string, lap_time double")
    rows = {(r.driver, r.is_total): r.avg_lap_time for r in laps.lap_stats(df).collect()}
    assert rows[("A", False)] == 90.002
    assert rows[("B", False)] == 90.063


def test_valid_lines_rules(spark):
    # Made-up archive lines, some deliberately malformed.
    lines = spark.createDataFrame([
        (1, "Driver,LapNumber,LapTimeSeconds,TrackStatus,Position,Compound,TyreLife,FreshTyre"),
        (2, "VER,1,90.0"), (3, "VER,1,,1,1,SOFT"), (4, "VER,1,abc,1,1,SOFT"),
        (5, "VER,1,nan,1,1,SOFT"), (6, "VER,1,90.0,,1,"), (7, "VER,1,inf,1,1,SOFT"),
        (8, '"V,ER",1, 91.5 ,1,1,soft'), (9, "VER,1,92.0,1,1,nan"),
    ], "line_no int, line string").select(
        F.lit("2023").alias("year"), F.lit("X").alias("event"), F.lit("R").alias("session_type"),
        "line_no", "line")
    got = {r.line_no: (r.driver, r.lap_time, r.compound) for r in laps.valid_lap_lines(lines).collect()}
    assert got == {6: ("VER", 90.0, "UNKNOWN"), 8: ("V,ER", 91.5, "soft"), 9: ("VER", 92.0, "nan")}


def test_latest_resend_replaces_and_trailing_break(spark):
    # Made-up messages: a resend, a bad key, a null key and a null payload.
    msgs = messages(spark, [
        ("2023_A_Q", "h\nold\n", 0, 1, 0),
        ("2023_A_Q", "h\nnew1\nnew2", 0, 2, 10),
        ("2023_B_Q", "h\r\nx\n\n", 0, 3, 0),
        ("2023_B", "h\nx", 0, 4, 0),
        (None, "h", 0, 5, 0),
        ("2023_C_R", None, 0, 6, 0),
    ])
    got = sorted((r.event, r.line_no, r.line) for r in archive.session_archive_lines(msgs).collect())
    assert got == [("A", 1, "h"), ("A", 2, "new1"), ("A", 3, "new2"),
                   ("B", 1, "h\r"), ("B", 2, "x"), ("B", 3, "")]
    rejects = {r.msg_offset: r.reason for r in archive.rejected_messages(msgs).collect()}
    assert rejects == {4: "bad key", 5: "null key", 6: "null payload"}


def test_typed_session_laps(spark):
    sheet = (laps.LAP_SHEET_HEADER + "\nVER,1.0,90.5,1,2.0,SOFT,3.0,True\n"
             "Driver,LapNumber\n\nHAM,nan,,,,,,maybe\nNOR,2.0\n")
    cur = archive.current_messages(messages(spark, [("2023_A_R", sheet, 0, 0, 0),
                                                    ("2023_A_race", RESULT_SHEET, 0, 1, 0)]))
    rows = {r.line_no: r for r in laps.typed_session_laps(cur).collect()}
    assert sorted(rows) == [2, 5, 6]
    assert rows[2].FreshTyre is True and rows[2].Compound == "SOFT" and rows[2].TyreLife == 3.0
    assert rows[5].LapNumber != rows[5].LapNumber and rows[5].LapTimeSeconds is None
    assert rows[5].FreshTyre is None and rows[5].Compound is None
    assert rows[6].LapTimeSeconds is None and rows[6].Driver == "NOR"


def test_results_skip_bad_clocks(spark):
    sheet = "driver,position,time\nA,1,1:31.250\nB,2,DNF\nC,3,\nD,4,91.250\nE,5,1:02:03.4\n"
    cur = archive.current_messages(messages(spark, [("2023_A_race", sheet, 0, 0, 0)]))
    got = [(r.Driver, r.LapTimeSeconds) for r in laps.result_sheet_laps(cur).collect()]
    assert got == [("A", 91.250)]


def test_archive_paths_round_trip(spark):
    msgs = messages(spark, [("2023_Abu Dhabi_R", "h", 0, 0, 0), ("2023_Abu_Dhabi_R", "h", 0, 1, 0)])
    rows = archive.archive_paths(msgs, "/lake").collect()
    assert [(r.msg_key, r.path) for r in rows] == [("2023_Abu Dhabi_R", "/lake/2023/Abu Dhabi/R.csv")]
    assert "_".join([rows[0].year, rows[0].event, rows[0].session_type]) == rows[0].msg_key


def test_any_field_length_and_quoting(spark):
    from paddock.functions import csv_fields
    long = "x" * 50_000
    lines = [f'"{long}",2,"a ""b"", c"', '"ab"c,d', '"open,e', "", ",,"]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(csv_fields("line").alias("f")).collect()
    assert [r.f for r in rows] == [[long, "2", 'a "b", c'], ["abc", "d"], ['"open', "e"], [""], ["", "", ""]]


def test_mean_of_extreme_and_nearly_half_times(spark):
    times = {"half": [90.0005], "under": [90.0004999999], "large": [1e30], "larger": [1e40, 1e40], "pair": [1.0, 1.001]}
    rows = spark.createDataFrame([(d, "SOFT", t) for d, ts in times.items() for t in ts],
                                 "driver string, compound string, lap_time double")
    got = {r.driver: r.avg_lap_time for r in laps.lap_stats(rows).filter("is_total").collect()}
    assert got == {"half": 90.001, "under": 90.0, "large": 1e30, "larger": 1e40, "pair": 1.001}
