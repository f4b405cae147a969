"""Lap-time feature jobs over the lap training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import features, training_set
from paddock.plans.live import lap_event_dimensions, race_finishes
from paddock.sources.saved import written_first
from paddock.sources.tables import load


def _laps(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "lap_features")


def category_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes of the category values of the training laps."""
    return features.fit_category_codes(_laps(spark, root))


def encoded_lap_features(spark: SparkSession, root: str) -> DataFrame:
    """Every lap with its category columns encoded by the training codes."""
    laps = _laps(spark, root)
    enc = features.apply_category_codes(laps, written_first(features.fit_category_codes(laps), "category_codes"))
    return enc.select("row_id", *features.CATEGORY_COLUMNS,
                      *[f"{c}_code" for c in features.CATEGORY_COLUMNS])


def lap_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ordered 15-value feature vector and label of every lap."""
    laps = _laps(spark, root)
    codes = written_first(features.fit_category_codes(laps), "category_codes")
    return features.feature_vectors(features.apply_category_codes(laps, codes))


def training_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per subset and column, and in total."""
    return features.null_profile(_laps(spark, root))


def circuit_altitudes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct circuit and altitude pairs of the training table."""
    return features.circuit_altitudes(_laps(spark, root))


def minmax_scaled_features(spark: SparkSession, root: str) -> DataFrame:
    """Each numeric lap column scaled by the training minimum and maximum."""
    return features.scaled_long(_laps(spark, root))


def lap_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Each lap with the five previous laps of the same driver in the same race."""
    return features.lap_sequences(_laps(spark, root))


def mean_predictor_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error of the constant mean predictor on the test laps."""
    return features.mean_predictor_metrics(_laps(spark, root))


def training_set_build(spark: SparkSession, root: str) -> DataFrame:
    """The lap training set built from the landed timing data, written as a table."""
    races, coords, roster, pits = lap_event_dimensions(spark, root)
    laps = load(spark, root, "lap_records", "session_key", "driver_number", "lap_number", "position", "stint",
                "lap_time_ms", "pit_out_time", "polled_at")
    form = written_first(training_set.known_form(laps, races, roster, race_finishes(spark, root),
                                                 load(spark, root, "race_sessions"), load(spark, root, "race_drivers")),
                         "known_form")
    return written_first(training_set.training_set(laps, races, coords, roster, pits, form), "training_set")
