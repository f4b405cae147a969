"""Live lap enrichment jobs over the landed timing-service snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import enrich, forecast, form, pace, pit_forecast
from paddock.sources.saved import model_folder, written_first
from paddock.sources.tables import load

LAP_COLUMNS = ("session_key", "driver_number", "lap_number", "position", "stint",
               "lap_time_ms", "pit_out_time")


def session_meetings(spark: SparkSession, root: str) -> DataFrame:
    """Each session with its first-landed meeting record."""
    return enrich.session_meetings(load(spark, root, "race_sessions"),
                                   load(spark, root, "race_meetings"))


def meeting_circuit_match(spark: SparkSession, root: str) -> DataFrame:
    """Each meeting's circuit name matched to the circuit dimension."""
    return enrich.meeting_circuit_match(load(spark, root, "race_meetings"),
                                        load(spark, root, "circuits"))


def meeting_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Meeting coordinates completed from the circuit dimension."""
    return enrich.meeting_coordinates(load(spark, root, "race_meetings"),
                                      load(spark, root, "circuits"))


def driver_roster(spark: SparkSession, root: str) -> DataFrame:
    """One identity per car number, first landed wins."""
    return enrich.driver_roster(load(spark, root, "race_drivers"))


def lap_pit_times(spark: SparkSession, root: str) -> DataFrame:
    """Pit stop time in ms per session, driver and lap, the latest report winning."""
    return enrich.lap_pit_times(load(spark, root, "pit_records"))


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pit stops per session and car with their count and total time."""
    return enrich.pit_stop_summary(lap_pit_times(spark, root))


def lap_event_dimensions(spark: SparkSession, root: str, year: int | None = None):
    """The static sides of lap enrichment: race sessions, coordinates, roster, pit times."""
    races = enrich.race_sessions_of(session_meetings(spark, root), year)
    return (written_first(races, "race_sessions"), written_first(meeting_coordinates(spark, root), "meeting_coordinates"),
            written_first(driver_roster(spark, root), "driver_roster"), written_first(lap_pit_times(spark, root), "lap_pit_times"))


def live_lap_events(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Every lap poll of race sessions enriched into the 17-field lap event."""
    races, coords, roster, pits = lap_event_dimensions(spark, root, year)
    laps = load(spark, root, "lap_records", *LAP_COLUMNS)
    return enrich.lap_events(laps, races, coords, roster, pits)


def driver_constructor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct driver and constructor pairs in the lap events."""
    return enrich.driver_constructor_pairs(live_lap_events(spark, root))


def lap_form_join(spark: SparkSession, root: str, use_table: bool = True) -> DataFrame:
    """Average finishing positions of driver and team per pair seen in lap events."""
    form = load(spark, root, "form_averages") if use_table else None
    return enrich.attach_form(driver_constructor_pairs(spark, root), form)


def lap_event_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Lap ids that more than one lap poll reports, with their polls."""
    races, coords, roster, pits = lap_event_dimensions(spark, root)
    laps = load(spark, root, "lap_records", *LAP_COLUMNS, "polled_at")
    return enrich.repeated_events(enrich.lap_events(laps, races, coords, roster, pits, keep=("polled_at",)))


def race_finishes(spark: SparkSession, root: str) -> DataFrame:
    """Where every car finished every race."""
    laps = load(spark, root, "lap_records", "session_key", "driver_number", "lap_number", "position", "polled_at")
    return form.race_finishes(laps, load(spark, root, "race_sessions"))


def form_average_build(spark: SparkSession, root: str) -> DataFrame:
    """Average finishing positions per driver and team, from the race laps."""
    return form.form_averages(race_finishes(spark, root), load(spark, root, "race_drivers"))


def race_outcome_forecast(spark: SparkSession, root: str, season: int = 2024) -> DataFrame:
    """The finishing order of each race of a season, forecast from earlier seasons.

    The model is learnt anew from the earlier seasons and saved.
    """
    # Written once: the fit reads these cars many times.
    cars = written_first(forecast.placed_cars(race_finishes(spark, root), load(spark, root, "race_drivers")), "placed_cars")
    past = cars.filter(F.col("year") < season)
    model = None
    if past.take(1):
        model = forecast.fit_finish_model(past)
        model.write().overwrite().save(model_folder(spark, root, "lap_records", "finish_forecast", {"season": season}))
    return forecast.forecast_order(cars.filter(F.col("year") == season), past, model)


def driver_pace_rating(spark: SparkSession, root: str) -> DataFrame:
    """Race pace of every driver and team, apart from each other."""
    laps = load(spark, root, "lap_records", "session_key", "driver_number", "lap_number", "lap_time_ms", "polled_at")
    return pace.pace_ratings(pace.race_paces(laps, load(spark, root, "race_sessions"), load(spark, root, "race_drivers")))


def pit_stop_forecast(spark: SparkSession, root: str, season: int = 2024) -> DataFrame:
    """How likely each car of a season's races is to stop within the next five laps.

    The rates are learnt anew from the earlier years and saved.
    """
    lap = ("session_key", "driver_number", "lap_number")
    cars = pit_forecast.race_situations(load(spark, root, "lap_records", *lap), load(spark, root, "pit_records", *lap),
                                        load(spark, root, "race_sessions"))
    rates = written_first(pit_forecast.stop_rates(cars.filter(F.col("year") < season)), "models/stop_forecast")
    return pit_forecast.stop_forecast(cars.filter(F.col("year") == season), rates)
