import math
import tempfile

from pyspark.sql import functions as F

from paddock.operators import features as feats


def test_sequence_groups_never_cross(spark):
    rows = [(i, "r1", "A", i, "train", 1000 + i) for i in range(1, 8)] + \
           [(100 + i, "r1", "B", i, "test", 2000 + i) for i in range(1, 6)] + \
           [(200 + i, "r2", "A", i, "train", 3000 + i) for i in range(1, 7)]
    df = spark.createDataFrame(rows, "row_id bigint, race string, driver string, lapNumber int, "
                                     "subset string, lapTime_ms int")
    for c in feats.SCALED_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(1.0))
    got = {r.row_id for r in feats.lap_sequences(df).collect()}
    assert got == {6, 7, 206}


def test_sequences_do_not_depend_on_block_borders(spark, sf_small, odd):
    for root in (sf_small, odd):
        laps = spark.read.parquet(f"{root}/lap_features.parquet")
        a = feats.lap_sequences(laps)
        b = feats.lap_sequences(laps, block_rows=7)
        from compare import normalized_rows
        assert normalized_rows(a.collect(), a.columns) == normalized_rows(b.collect(), a.columns)


def test_longer_tables_make_more_sequence_tasks(spark, sf_small, monkeypatch):
    laps = spark.read.parquet(f"{sf_small}/lap_features.parquet")
    monkeypatch.setattr(feats, "SEQUENCE_BLOCK_ROWS", laps.count() // 40)
    assert feats.lap_sequences(laps, block_rows=20).rdd.getNumPartitions() >= 40
