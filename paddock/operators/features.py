"""Lap training features: category codes, feature vectors, scaling, profiles, sequences.

The training table has one row per lap with four category columns, numeric
features and the label ``lapTime_ms``. Category codes and scaling statistics
are always fitted on 'train' rows only and then applied to every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import checkpoint_root

CATEGORY_COLUMNS = ("race", "circuit", "driver", "constructor")
# Text standing for a missing category value.
MISSING_CATEGORY = "nan"
UNSEEN_CODE = -1
LABEL = "lapTime_ms"
TRAIN, TEST = "train", "test"

# The 15 model features, in vector order.
FEATURE_NAMES = (
    "race", "circuit", "latitude", "longitude", "altitude", "driver", "carNumber",
    "constructor", "avgDriverFinish", "avgConstructorFinish", "lapNumber", "lapPosition",
    "pitStop", "pitCount", "pitTime_ms",
)
# Numeric columns scaled by the training minimum and maximum.
SCALED_COLUMNS = (
    "latitude", "longitude", "altitude", "carNumber", "avgDriverFinish",
    "avgConstructorFinish", "lapNumber", "lapPosition", "pitStop", "pitCount", "pitTime_ms",
    "lapTime_ms",
)
# Columns of one step of a lap sequence (the scaled columns without the label).
SEQUENCE_COLUMNS = SCALED_COLUMNS[:-1]
SEQUENCE_LENGTH = 5
# Columns never used as features.
DROPPED_COLUMNS = ("date", "time")


def training_table(laps: DataFrame) -> DataFrame:
    """The lap table without the columns that are never features (date and time)."""
    return laps.drop(*DROPPED_COLUMNS)


def _category_value(col: str):
    return F.coalesce(F.col(col).cast("string"), F.lit(MISSING_CATEGORY))


def fit_category_codes(laps: DataFrame) -> DataFrame:
    """(column_name, value, code): codes 0..k-1 over the sorted distinct training values.

    Values are ordered by code point; a null counts as the text 'nan'. The
    ranking window runs per column over distinct values only, so its size is
    the column's cardinality, not the row count.
    """
    train = laps.filter(F.col("subset") == TRAIN)
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _category_value(c).alias("value"))
        for c in CATEGORY_COLUMNS])).alias("cv")).select("cv.*").distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return stacked.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_category_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Adds ``<column>_code`` for each category column: its training code, or -1."""
    out = df
    for c in CATEGORY_COLUMNS:
        table = codes.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"_{c}_value"), F.col("code").alias(f"{c}_code"))
        out = (out.withColumn(f"_{c}_value", _category_value(c)).join(table, f"_{c}_value", "left")
               .drop(f"_{c}_value"))
        out = out.withColumn(f"{c}_code", F.coalesce(f"{c}_code", F.lit(UNSEEN_CODE)))
    return out


def feature_columns(df: DataFrame):
    """The 15 features as doubles in vector order; category codes stand for categories."""
    cols = []
    for name in FEATURE_NAMES:
        src = f"{name}_code" if name in CATEGORY_COLUMNS else name
        cols.append(F.coalesce(F.col(src).cast("double"), F.lit(float("nan"))))
    return cols


def feature_vectors(encoded: DataFrame) -> DataFrame:
    """(row_id, subset, features array<double>, label) with nulls as NaN."""
    return encoded.select("row_id", "subset", F.array(*feature_columns(encoded)).alias("features"),
                          F.col(LABEL).cast("double").alias("label"))


def _is_missing(df: DataFrame, c: str):
    dtype = df.schema[c].dataType.typeName()
    miss = F.col(c).isNull()
    if dtype in ("double", "float"):
        miss = miss | F.isnan(c)
    return miss


def null_profile(laps: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in floating columns) per subset and column, plus a
    '*' row per subset with the total. One aggregation pass over the table."""
    cols = laps.columns
    counts = laps.groupBy("subset").agg(*[
        F.sum(_is_missing(laps, c).cast("long")).alias(f"m_{i}") for i, c in enumerate(cols)])
    missing = [F.coalesce(F.col(f"m_{i}"), F.lit(0)) for i in range(len(cols))]
    per_col = counts.select("subset", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), m.alias("missing"))
        for c, m in zip(cols, missing)])).alias("m")).select("subset", "m.column_name", "m.missing")
    total = counts.select("subset", F.lit("*").alias("column_name"),
                          sum(missing, F.lit(0)).alias("missing"))
    return per_col.unionByName(total).withColumn("missing", F.col("missing").cast("bigint"))


def circuit_altitudes(laps: DataFrame) -> DataFrame:
    """Distinct (circuit, altitude) pairs."""
    return laps.select("circuit", "altitude").distinct()


def minmax_stats(laps: DataFrame, columns=SCALED_COLUMNS) -> DataFrame:
    """One row: training minimum and maximum of each column, nulls ignored."""
    train = laps.filter(F.col("subset") == TRAIN)
    return train.agg(*[x for c in columns for x in (
        F.min(F.col(c).cast("double")).alias(f"{c}_min"),
        F.max(F.col(c).cast("double")).alias(f"{c}_max"))])


def with_scaled(laps: DataFrame, stats: DataFrame, columns=SCALED_COLUMNS,
                suffix: str = "_scaled") -> DataFrame:
    """Adds ``<column><suffix>`` = (x - min) / (max - min), 0 for a constant column.

    The statistics are a single row, which is sent to every task.
    """
    joined = laps.join(F.broadcast(stats))
    for c in columns:
        lo, hi, x = F.col(f"{c}_min"), F.col(f"{c}_max"), F.col(c).cast("double")
        joined = joined.withColumn(
            f"{c}{suffix}", F.when(x.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo)))
    return joined.drop(*[f"{c}_{s}" for c in columns for s in ("min", "max")])


def scaled_long(laps: DataFrame, columns=SCALED_COLUMNS) -> DataFrame:
    """(row_id, column_name, scaled): one row per lap and scaled column."""
    scaled = with_scaled(laps.select("row_id", "subset", *columns), minmax_stats(laps, columns),
                         columns)
    return scaled.select("row_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_scaled").alias("scaled"))
        for c in columns])).alias("s")).select("row_id", "s.column_name", "s.scaled")


# Consecutive laps, in the order of SEQUENCE_KEYS, whose sequences are built in one task.
SEQUENCE_BLOCK_ROWS = 50_000
SEQUENCE_KEYS = ("race", "driver", "lapNumber", "row_id")


def _sequence_steps(laps: DataFrame) -> DataFrame:
    scaled = with_scaled(laps, minmax_stats(laps), SEQUENCE_COLUMNS)
    step = F.array(*[F.col(f"{c}_scaled") for c in SEQUENCE_COLUMNS])
    return scaled.select("row_id", "race", "driver", "lapNumber", "subset",
                         F.col(LABEL).alias("label"), step.alias("step"))


def order_index(df: DataFrame, keys=SEQUENCE_KEYS, tasks: int = 1) -> DataFrame:
    """Adds ``_idx``: the row's position 0..n-1 in the total order of ``keys``, with ``tasks`` tasks at least.

    Rows are range-partitioned and sorted, so a large group spans many tasks;
    each row's position is its partition's offset (a running sum over the
    per-partition counts, one row per partition) plus its place in the
    partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    setting = str(spark.conf.get("spark.sql.shuffle.partitions"))
    n = max(int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism, tasks)
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    offsets = counts.select("_pid", "_m0", (F.sum("_n").over(Window.orderBy("_pid")
                                            .rowsBetween(Window.unboundedPreceding, -1)))
                            .alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn("_idx", F.coalesce(F.col("_off"), F.lit(0)) + F.col("_mid") - F.col("_m0"))
            .drop("_pid", "_mid", "_m0", "_off"))


def lap_sequences(laps: DataFrame, size: int = SEQUENCE_LENGTH,
                  block_rows: int = SEQUENCE_BLOCK_ROWS) -> DataFrame:
    """Each lap with the scaled features of the ``size`` previous laps of the same
    driver in the same race (oldest first); laps with fewer predecessors give none.

    All laps are numbered in one order and cut into blocks of ``block_rows`` (at
    least ``size``); a block also gets the last ``size`` laps of the one before it.
    So every task has the same amount of work, however long one driver's group is.
    """
    # As many tasks as usual blocks, so that a longer table makes more tasks and not larger ones.
    tasks = max(-(-laps.count() // SEQUENCE_BLOCK_ROWS), 1)
    indexed = order_index(_sequence_steps(laps), tasks=tasks)
    block = F.floor(F.col("_idx") / block_rows)
    in_next = F.col("_idx") % block_rows >= block_rows - size
    blocks = indexed.withColumn("_own", block).withColumn(
        "_block", F.explode(F.when(in_next, F.array(block, block + 1)).otherwise(F.array(block)))).repartition(tasks, "_block")
    order = Window.partitionBy("_block").orderBy("_idx")
    oldest = F.lag(F.struct("race", "driver"), size).over(order)
    found = blocks.select("*", F.collect_list("step").over(order.rowsBetween(-size, -1)).alias("history"),
                          oldest.alias("_oldest"))
    # Laps are ordered by race and driver first, so the oldest one tells for all between.
    return found.filter((F.col("_own") == F.col("_block"))
                        & F.col("_oldest").eqNullSafe(F.struct("race", "driver"))).select(
        "row_id", "race", "driver", "lapNumber", "subset", "history", "label")


def mean_predictor_metrics(laps: DataFrame) -> DataFrame:
    """Error of predicting the mean training label for every labelled test lap."""
    mean = (laps.filter((F.col("subset") == TRAIN) & F.col(LABEL).isNotNull())
            .agg(F.avg(F.col(LABEL).cast("double")).alias("_mean")).withColumn("_one", F.lit(1)))
    test = (laps.filter((F.col("subset") == TEST) & F.col(LABEL).isNotNull())
            .select(F.col(LABEL).cast("double").alias("y")).withColumn("_one", F.lit(1)))
    err = test.join(F.broadcast(mean), "_one").select((F.col("y") - F.col("_mean")).alias("e"))
    return err.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs("e")).alias("MAE"),
                   F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("RMSE")).select(
        F.lit("mean").alias("Model"), "n", "MAE", "RMSE")


def attach_labels(test: DataFrame, labels: DataFrame, key: str = "row_id",
                  label: str = LABEL) -> DataFrame:
    """Test rows with labels kept in a second table, paired on an explicit row id."""
    return test.drop(label).join(labels.select(key, label), key, "left")
