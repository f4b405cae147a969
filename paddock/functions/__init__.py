"""Column builders shared by the jobs."""

from paddock.functions.csv import csv_fields, field
from paddock.functions.keys import archive_path, is_session_key, join_key, key_parts
from paddock.functions.numbers import (is_finite, mean_half_up_3, read_number, seconds_to_millis,
                                       three_decimals_text)
from paddock.functions.text import (clean_text, normalize_name, parse_flag, split_hashtags,
                                    strip_edges, to_int_safe)
from paddock.functions.times import (iso_text, parse_iso_timestamp, parse_lap_clock,
                                     parse_utc_timestamp, processing_time_iso, utc_date)

__all__ = [
    "archive_path", "clean_text", "csv_fields", "field", "is_finite", "is_session_key",
    "iso_text", "join_key", "key_parts", "mean_half_up_3", "normalize_name",
    "parse_flag", "parse_iso_timestamp", "parse_lap_clock", "parse_utc_timestamp",
    "processing_time_iso", "read_number", "seconds_to_millis", "split_hashtags",
    "strip_edges", "three_decimals_text", "to_int_safe", "utc_date",
]
