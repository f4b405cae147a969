import datetime as dt

from pyspark.sql import functions as F

from paddock.operators import enrich, features as feats, schedule

UTC = dt.timezone.utc


def test_pit_times_latest_report_wins(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    pits = spark.createDataFrame(
        [(1, 44, 10, 21.0, t, 1), (1, 44, 10, 22.5, t + dt.timedelta(minutes=1), 2),
         (1, 44, 11, None, t, 3), (1, 44, 12, 0.0005, t, 4), (1, 44, 13, 20.0, t, 5),
         (1, 44, 13, 30.0, t, 6)],
        "session_key bigint, driver_number bigint, lap_number int, pit_duration double, "
        "polled_at timestamp, record_seq bigint")
    got = {r.lap_number: r.pit_time_ms for r in enrich.lap_pit_times(pits).collect()}
    assert got == {10: 22500, 12: 1, 13: 30000}


def circuits(spark):
    # A made-up circuit dimension for the tests.
    return spark.createDataFrame(
        [("a-1", "Monza Circuit", "Monza", 9.2, 45.6, 162.0, "monza park", None),
         ("b-2", "Spa", "Spa", 5.9, 50.4, 400.0, None, "Spa Circuit"),
         ("c-3", "Other", "MONZA", 1.0, 1.0, 1.0, None, None)],
        "id string, name string, location string, lon double, lat double, alt double, "
        "circuit_short_name string, circuit_name string")


def test_circuit_match_aliases_and_smallest_id(spark):
    meetings = spark.createDataFrame(
        [(1, " MONZA\t", 0), (2, "Spa-Francorchamps", 1), (3, "spa circuit", 2), (4, None, 3),
         (5, "", 4), (6, "Monza Circuit", 5)],
        "meeting_key bigint, circuit_short_name string, record_seq bigint")
    got = {r.meeting_key: r.circuit_id for r in
           enrich.meeting_circuit_match(meetings, circuits(spark)).collect()}
    assert got == {1: "a-1", 2: None, 3: "b-2", 4: None, 5: None, 6: None}


def test_coordinates_replace_all_three_when_any_missing(spark):
    meetings = spark.createDataFrame(
        [(1, "Monza", 1.0, 2.0, None, 0), (2, "Monza", 1.0, 2.0, 3.0, 1), (3, "Nowhere", None, 2.0, 3.0, 2),
         (1, "Spa", None, None, None, 9)],
        "meeting_key bigint, circuit_short_name string, circuit_latitude double, "
        "circuit_longitude double, circuit_altitude double, record_seq bigint")
    got = {r.meeting_key: (r.latitude, r.longitude, r.altitude, r.filled) for r in
           enrich.meeting_coordinates(meetings, circuits(spark)).collect()}
    assert got == {1: (45.6, 9.2, 162.0, True), 2: (1.0, 2.0, 3.0, False),
                   3: (None, 2.0, 3.0, False)}


def test_form_defaults(spark):
    # Made-up driver and team form rows.
    pairs = spark.createDataFrame([("VER", "Red"), ("NOR", "Mac"), (None, "Red"), ("HAM", "Merc")],
                                  "driver string, constructor string")
    form = spark.createDataFrame(
        [("VER", "Red", 2.0, 1.5), ("VER", "Red", 1.0, None), ("HAM", "Merc", None, 3.0),
         (None, "Red", 5.0, 5.0)],
        "driver_name string, constructor_name string, driver_avg double, constructor_avg double")
    got = {(r.driver, r.constructor): (r.avgDriverFinish, r.avgConstructorFinish)
           for r in enrich.attach_form(pairs, form).collect()}
    assert got == {("VER", "Red"): (1.0, None), ("NOR", "Mac"): (15.0, 10.0),
                   (None, "Red"): (15.0, 10.0), ("HAM", "Merc"): (None, 3.0)}
    none = {r.driver: r.avgDriverFinish for r in enrich.attach_form(pairs, None).collect()}
    assert set(none.values()) == {12.5}


def test_category_codes_sorted_and_unseen(spark):
    rows = [(1, "train", "VER", "r", "c", "t"), (2, "train", "HAM", "r", "c", None),
            (3, "test", "NOR", "r", "c", "t"), (4, "test", "HAM", "x", "c", None)]
    laps = spark.createDataFrame(rows, "row_id bigint, subset string, driver string, race string, "
                                       "circuit string, constructor string")
    codes = feats.fit_category_codes(laps)
    got = {(r.column_name, r.value): r.code for r in codes.collect()}
    assert got[("driver", "HAM")] == 0 and got[("driver", "VER")] == 1
    assert got[("constructor", "nan")] == 0 and got[("constructor", "t")] == 1
    enc = {r.row_id: (r.driver_code, r.race_code, r.constructor_code)
           for r in feats.apply_category_codes(laps, codes).collect()}
    assert enc == {1: (1, 0, 1), 2: (0, 0, 0), 3: (-1, 0, 1), 4: (0, -1, 0)}


def test_past_events_and_loadable_sessions(spark):
    s = dt.datetime
    sched = spark.createDataFrame(
        [(2024, "Pre-Season Testing", s(2024, 2, 1, tzinfo=UTC), None, None, None),
         (2024, "Today GP", None, s(2024, 12, 1, 23, 0, tzinfo=UTC), None, None),
         (2024, "Future GP", s(2024, 12, 2, tzinfo=UTC), None, None, None),
         (2024, "Undated GP", None, None, None, None)],
        "year int, EventName string, EventDate timestamp, Session5Date timestamp, "
        "Session4Date timestamp, Session3Date timestamp")
    names = sorted(r.EventName for r in schedule.past_events(sched).collect())
    assert names == ["Today GP", "Undated GP"]
    plan = schedule.download_plan(sched)
    assert sorted(r.msg_key for r in plan.collect()) == [
        "2024_Today GP_Q", "2024_Today GP_R", "2024_Undated GP_Q", "2024_Undated GP_R"]
    listed = schedule.download_plan(sched, 2023, 2024, event_names=["Pre-Season Testing"])
    assert listed.count() == 4
    sessions = spark.createDataFrame(
        [(1, 10, "2024-11-30T10:00:00+00:00"), (2, 10, None), (3, 11, "2024-11-30T10:00:00.5+00:00"),
         (4, 10, "2024-12-02T10:00:00+00:00"), (5, 10, "2024-11-01T10:00:00Z")],
        "session_key bigint, meeting_key bigint, date_start string")
    meetings = spark.createDataFrame([(10, "Real GP"), (11, "Winter Test 1")],
                                     "meeting_key bigint, meeting_name string")
    laps = spark.createDataFrame([(1,), (2,), (3,), (4,)], "session_key bigint")
    got = sorted(r.session_key for r in schedule.loadable_sessions(sessions, meetings, laps).collect())
    assert got == [1]


def test_routing_keys(spark):
    from paddock.functions.keys import is_session_key
    df = spark.createDataFrame([("2023_Abu Dhabi_R",), ("2023_Abu_Dhabi_R",), (None,), ("2023__R",)],
                               "k string")
    assert [r.o for r in df.select(is_session_key("k").alias("o")).collect()] == [True, False, False, True]
