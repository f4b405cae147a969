"""Historical lap sheets: typing, validation and lap statistics.

Lap sheets carry the header ``LAP_SHEET_HEADER``; race result sheets carry
``RESULT_SHEET_HEADER`` and hold one classified time per driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.csv import csv_fields
from paddock.functions.numbers import (is_finite, mean_half_up_3, read_number,
                                       three_decimals_text)
from paddock.functions.times import parse_lap_clock
from paddock.operators.archive import first_line, sheet_lines

# Header line of a historical lap sheet.
LAP_SHEET_HEADER = "Driver,LapNumber,LapTimeSeconds,TrackStatus,Position,Compound,TyreLife,FreshTyre"
# Header line of a race result sheet.
RESULT_SHEET_HEADER = "driver,position,time"
# Compound given to laps whose compound is blank, and the compound of a driver total.
UNKNOWN_COMPOUND = "UNKNOWN"
TOTAL_COMPOUND = "ALL"
# A line of the statistics file: the word null, a tab, and one JSON string.
STATS_FILE_PATTERN = r'^null\t("(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")$'
STATS_FIELDS_PATTERN = r"(?s)^(.*),([^,]*),([^,]*),([^,]*)$"


def _blank_to_null(c):
    return F.when(c != "", c)


def typed_session_laps(current: DataFrame) -> DataFrame:
    """Lap sheet lines typed into the eight historical lap columns.

    Takes current messages (see ``archive.current_messages``). Only sheets whose
    line 1 is exactly the lap sheet header are read; later lines that are empty
    or start with 'Driver' are skipped.
    """
    sheets = current.filter(first_line() == F.lit(LAP_SHEET_HEADER))
    lines = sheet_lines(sheets).filter((F.col("line_no") > 1) & (F.col("line") != "")
                                       & ~F.col("line").startswith("Driver"))
    return (lines.withColumn("f", csv_fields("line")).select(
        "year", "event", "session_type", "line_no",
        _blank_to_null(F.get("f", 0)).alias("Driver"),
        read_number(F.get("f", 1)).alias("LapNumber"),
        read_number(F.get("f", 2)).alias("LapTimeSeconds"),
        _blank_to_null(F.get("f", 3)).alias("TrackStatus"),
        read_number(F.get("f", 4)).alias("Position"),
        _blank_to_null(F.get("f", 5)).alias("Compound"),
        read_number(F.get("f", 6)).alias("TyreLife"),
        F.when(F.get("f", 7) == "True", F.lit(True))
         .when(F.get("f", 7) == "False", F.lit(False)).alias("FreshTyre")))


def valid_lap_lines(lines: DataFrame) -> DataFrame:
    """Archive lines parsed into (driver, lap_time, compound), usable laps only.

    Drops lines starting with 'Driver', records of fewer than six fields, and
    lap times (field 3) that are unreadable, NaN or infinite. A blank compound
    becomes 'UNKNOWN'; result sheets (three fields) give no rows.
    """
    parsed = (lines.filter(~F.col("line").startswith("Driver"))
              .withColumn("f", csv_fields("line"))
              .filter(F.size("f") >= 6)
              .withColumn("lap_time", read_number(F.get("f", 2))))
    return (parsed.filter(is_finite("lap_time"))
            .select("year", "event", "session_type", "line_no",
                    F.get("f", 0).alias("driver"), "lap_time",
                    F.when(F.get("f", 5) == "", F.lit(UNKNOWN_COMPOUND))
                     .otherwise(F.get("f", 5)).alias("compound")))


def lap_stats(laps: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Average and fastest lap per (driver, compound), plus one 'ALL' total per driver.

    One aggregation with two grouping sets: the scan is expanded once and
    shuffled once, with partial aggregation before the shuffle. Means are exact
    (summed as decimals) and rounded once, half up, to 3 decimals.
    ``by`` adds leading grouping columns (for example the session key parts).
    """
    keys = [*by, "driver"]
    agg = (laps.groupingSets([[*keys, "compound"], keys], *keys, "compound")
           .agg(mean_half_up_3("lap_time").alias("avg_lap_time"), F.count(F.lit(1)).alias("lap_count"),
                F.min("lap_time").alias("fastest_lap_time"),
                F.grouping("compound").alias("g")))
    is_total = F.col("g") == 1
    return agg.select(
        *keys,
        F.when(is_total, F.lit(TOTAL_COMPOUND)).otherwise(F.col("compound")).alias("compound"),
        is_total.alias("is_total"),
        "avg_lap_time",
        "fastest_lap_time", "lap_count")


def driver_averages(stats: DataFrame) -> DataFrame:
    """One (driver, avg_lap_time float) row per driver, from the driver totals."""
    return (stats.filter(F.col("is_total"))
            .select("driver", F.col("avg_lap_time").cast("float").alias("avg_lap_time")))


def stats_text_lines(stats: DataFrame) -> DataFrame:
    """Each statistics row as 'driver,compound,avg,fastest' with three decimals."""
    return stats.select(F.concat_ws(
        ",", F.coalesce("driver", F.lit("")), F.coalesce("compound", F.lit("")),
        three_decimals_text("avg_lap_time"), three_decimals_text("fastest_lap_time"))
        .alias("line"))


def stats_file_lines(lines: DataFrame) -> DataFrame:
    """Statistics lines as the statistics file holds them: no key, a tab, the line as a JSON string."""
    document = F.to_json(F.struct(F.col("line").alias("v")))
    return lines.select(F.concat(F.lit("null\t"), F.substring(document, F.lit(6), F.length(document) - 6)).alias("line"))


def read_stats_lines(lines: DataFrame) -> DataFrame:
    """Lines of a statistics file with ``stats``: driver, compound, average and fastest lap.

    The last three commas part the fields, so a driver's name may hold commas. ``stats`` is
    null for a line of any other form or without two readable times.
    """
    quoted = F.regexp_extract("line", STATS_FILE_PATTERN, 1)
    text = F.get(F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<string>"), 0)
    part = lambda i: F.regexp_extract(text, STATS_FIELDS_PATTERN, i)
    average, fastest = read_number(part(3)), read_number(part(4))
    readable = text.rlike(STATS_FIELDS_PATTERN) & average.isNotNull() & fastest.isNotNull()
    return lines.withColumn("stats", F.when(readable, F.struct(
        part(1).alias("driver"), part(2).alias("compound"), average.alias("avg_lap_time"),
        fastest.alias("fastest_lap_time"))))


def preview(stats: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` statistics rows in key order (driver, compound, is_total)."""
    return stats.orderBy("driver", "compound", "is_total").limit(n)


def result_sheet_laps(current: DataFrame) -> DataFrame:
    """Race result lines as one-lap rows in the lap sheet layout.

    Takes current messages. A time must be 'M:SS.fff' with two numeric parts;
    other lines ('DNF', blank, plain seconds, hours) are skipped.
    """
    sheets = current.filter(first_line() == F.lit(RESULT_SHEET_HEADER))
    lines = sheet_lines(sheets).filter((F.col("line_no") > 1) & (F.col("line") != ""))
    parsed = (lines.withColumn("f", csv_fields("line"))
              .withColumn("LapTimeSeconds", parse_lap_clock(F.get("f", 2))))
    return parsed.filter(F.col("LapTimeSeconds").isNotNull()).select(
        "msg_key", "line_no", F.get("f", 0).alias("Driver"),
        F.lit(1).cast("int").alias("LapNumber"), "LapTimeSeconds",
        F.lit(None).cast("string").alias("TrackStatus"), F.get("f", 1).alias("Position"),
        F.lit(None).cast("string").alias("Compound"), F.lit(None).cast("double").alias("TyreLife"),
        F.lit(None).cast("boolean").alias("FreshTyre"))


def result_lap_stats(result_laps: DataFrame) -> DataFrame:
    """Per driver, an 'UNKNOWN' and an 'ALL' row with equal mean, fastest and count."""
    agg = (result_laps.filter(is_finite("LapTimeSeconds"))
           .groupBy(F.col("Driver").alias("driver"))
           .agg(mean_half_up_3("LapTimeSeconds").alias("avg_lap_time"),
                F.count(F.lit(1)).alias("lap_count"),
                F.min("LapTimeSeconds").alias("fastest_lap_time")))
    return agg.select(
        "driver",
        F.explode(F.array(F.lit(UNKNOWN_COMPOUND), F.lit(TOTAL_COMPOUND))).alias("compound"),
        "avg_lap_time",
        "fastest_lap_time", "lap_count")
