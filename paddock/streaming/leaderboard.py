"""Live race leaderboards, kept current as lap polls arrive in any order.

The standings table is the running state, one row per car. Each micro-batch is summed
up per car and merged into it. Merging the same polls again changes nothing, so a
replayed batch does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.leaderboard import STANDINGS_SCHEMA, leaderboard, merged_standings, standings
from paddock.session import checkpoint_root
from paddock.sources.topics import table_stream
from paddock.streaming.common import read_if_exists, run_until_drained, start

# Folders of the standings table. Sessions are dealt over them, so a batch with laps of
# thousands of races writes no more folders than this.
TABLE_PARTS = 16


def merge_polls(polls: DataFrame, races: DataFrame, table: str) -> None:
    """Merge a batch of polls into the standings; only the folders its races lie in are rewritten."""
    checkpoint_root(polls.sparkSession)
    part = F.pmod(F.xxhash64("session_key"), F.lit(TABLE_PARTS)).cast("int")
    fresh = standings(polls, races).withColumn("part", part).checkpoint(eager=True)
    parts = [r.part for r in fresh.select("part").distinct().collect()]
    if not parts:
        return
    old = read_if_exists(polls.sparkSession, table, f"{STANDINGS_SCHEMA}, part int").filter(F.col("part").isin(parts))
    # The old rows are read before their files are replaced.
    merged = merged_standings(old.unionByName(fresh), "part").checkpoint(eager=True)
    (merged.repartition("part").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table))


def start_leaderboard_stream(laps: DataFrame, races: DataFrame, table: str, checkpoint: str,
                             trigger: str | None = None):
    """Start keeping the standings table of the given races current."""
    writer = laps.writeStream.foreachBatch(lambda df, _: merge_polls(df, races, table))
    return start(writer, trigger, checkpoint)


def read_leaderboard(spark: SparkSession, table: str) -> DataFrame:
    """The leaderboard as it stands, one row per car."""
    return leaderboard(read_if_exists(spark, table, STANDINGS_SCHEMA))


def leaderboard_from_table(spark: SparkSession, root: str, races: DataFrame, work: str,
                           max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the leaderboard stream over the landed lap table until drained."""
    laps = table_stream(spark, root, "lap_records", max_files_per_trigger)
    run_until_drained(start_leaderboard_stream(laps, races, f"{work}/leaderboard", f"{work}/checkpoint"))
    return read_leaderboard(spark, f"{work}/leaderboard")
