"""Time Column builders. Every parse and date step is pinned to UTC.

Parsing appends an explicit 'Z' zone, and UTC dates are computed from epoch
microseconds, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType

from paddock.functions.numbers import read_number

MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_utc_timestamp(col: Column | str, layout: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text in exactly ``layout`` read as a UTC time; any other text gives null."""
    return F.try_to_timestamp(F.concat(_c(col), F.lit("Z")), F.lit(layout + "X"))


ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def parse_iso_timestamp(col: Column | str) -> Column:
    """ISO 8601 date-time, with or without a fraction of a second; anything else gives null.

    A text without a zone is read as UTC.
    """
    c = _c(col)
    zoned = F.when(c.rlike(ZONE_SUFFIX_PATTERN), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_TIME_PATTERN), zoned.try_cast("timestamp"))


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_c(col)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def iso_text(col: Column | str) -> Column:
    """A timestamp written as ISO 8601 UTC text with microseconds."""
    c = _c(col)
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                            c.cast("timestamp_ntz")),
                         "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def processing_time_iso(now: Column | None = None) -> Column:
    """The processing time as ISO text; ``now`` may be injected for reproducible runs."""
    return iso_text(now if now is not None else F.current_timestamp())


def parse_lap_clock(col: Column | str) -> Column:
    """'M:SS.fff' to seconds; needs exactly two parts that both read as numbers."""
    c = _c(col)
    parts = F.split(c, ":", -1)
    minutes = read_number(F.get(parts, 0))
    seconds = read_number(F.get(parts, 1))
    return F.when((F.size(parts) == 2) & minutes.isNotNull() & seconds.isNotNull(),
                  minutes * F.lit(60.0) + seconds)


def duration_to_seconds(col: Column | str, dtype=None) -> Column:
    """A duration (day-time interval) or a number as seconds; missing stays missing.

    ``dtype`` is the column's Spark type when known; intervals are converted
    through an exact decimal of seconds.
    """
    c = _c(col)
    if isinstance(dtype, DayTimeIntervalType):
        return (F.unix_micros(F.timestamp_seconds(F.lit(0)) + c) / F.lit(1_000_000)).cast("double")
    return c.cast("double")
