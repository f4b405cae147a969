"""Declared schemas of the landed timing-service snapshots.

Reading with a declared schema keeps the jobs' input types fixed whatever a
landed file was written with, and narrows the Parquet read to these columns.
"""

from __future__ import annotations

SESSIONS = ("session_key bigint, meeting_key bigint, year int, session_type string, "
            "session_name string, date_start string, date_end string, "
            "circuit_short_name string, location string")
MEETINGS = ("meeting_key bigint, meeting_name string, meeting_official_name string, "
            "circuit_short_name string, location string, country_name string, "
            "circuit_latitude double, circuit_longitude double, circuit_altitude double, "
            "year int, date_start string, record_seq bigint")
DRIVERS = ("driver_number bigint, session_key bigint, name_acronym string, full_name string, "
           "broadcast_name string, first_name string, last_name string, team_name string, "
           "team_colour string, record_seq bigint")
LAPS = ("session_key bigint, driver_number bigint, lap_number int, position int, stint int, "
        "lap_time_ms int, pit_out_time string, polled_at timestamp")
PITS = ("session_key bigint, driver_number bigint, lap_number int, pit_duration double, "
        "date string, polled_at timestamp, record_seq bigint")
CIRCUITS = ("id string, name string, location string, lon double, lat double, alt double, "
            "zoom int, circuit_short_name string, circuit_name string")

DECLARED = {
    "race_sessions": SESSIONS, "race_meetings": MEETINGS, "race_drivers": DRIVERS,
    "lap_records": LAPS, "pit_records": PITS, "circuits": CIRCUITS,
}
