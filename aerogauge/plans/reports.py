"""Report jobs over a folder of input tables.

The result tables are computed from the raw log here; a deployment that
stores them passes the stored tables to ``aerogauge.operators.reports``
instead. ``SAMPLE_AS_OF`` is the reporting instant of a feed whose newest
hour is 2026-03-07 23:30 UTC; in production, pass the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aerogauge.operators import reports as r
from aerogauge.operators.clean import sensor_readings
from aerogauge.operators.sensors import flat_columns
from aerogauge.plans.results import load_clean, load_gold

SAMPLE_AS_OF = dt.datetime(2026, 3, 8, 0, 30)


def stations_latest(spark: SparkSession, folder: str, as_of=SAMPLE_AS_OF, city: str | None = None) -> DataFrame:
    """Every station's newest hourly row with verdicts, worst first."""
    g = load_gold(spark, folder)
    return r.stations_latest(g.hourly, g.completeness, g.jumps, as_of, city)


def _current(spark: SparkSession, folder: str, as_of) -> DataFrame:
    g = load_gold(spark, folder)
    return r.current_stations(g.hourly, g.completeness, g.jumps, as_of)


def worst_stations(spark: SparkSession, folder: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """The hundred stations with the worst current index."""
    return r.worst_stations(_current(spark, folder, as_of))


def station_history(
    spark: SparkSession, folder: str, as_of=SAMPLE_AS_OF, hours: int = 48, station: str | None = None
) -> DataFrame:
    """Recent hourly index history, oldest first."""
    return r.station_history(load_gold(spark, folder).hourly, as_of, hours, station)


def station_jumps(
    spark: SparkSession, folder: str, as_of=SAMPLE_AS_OF, hours: int = 48, station: str | None = None
) -> DataFrame:
    """Recent hour-over-hour swings, flagged or not."""
    return r.station_jumps(load_gold(spark, folder).jumps, as_of, hours, station)


def feed_health(spark: SparkSession, folder: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """One-row freshness verdict on the newest hour."""
    return r.feed_health(load_gold(spark, folder).hourly, as_of)


def dark_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations silent for six hours or more on the feed clock."""
    return r.dark_stations(load_gold(spark, folder).hourly)


def current_stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors whose newest reading is frozen and recent."""
    g = load_gold(spark, folder)
    return r.current_stuck_sensors(g.hourly, g.stuck)


def recent_implausible_jumps(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """Implausible jumps in the last hours of the feed clock."""
    g = load_gold(spark, folder)
    return r.recent_implausible_jumps(g.hourly, g.jumps, hours)


def quality_summary(spark: SparkSession, folder: str, window_hours: int = 24) -> DataFrame:
    """The data-health headline with a severity."""
    g = load_gold(spark, folder)
    return r.quality_summary(g.hourly, g.jumps, g.stuck, window_hours)


def stuck_pollutants(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, pollutants whose newest reading is frozen."""
    return r.stuck_pollutants(load_gold(spark, folder).stuck)


def completeness_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the 16-hour-rule label of its newest window."""
    g = load_gold(spark, folder)
    return r.completeness_label(g.hourly, g.completeness)


def pollutant_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rows unpivoted into banded pollutant sub-indices."""
    return r.pollutant_bands(load_gold(spark, folder).hourly)


def station_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One identity row per located station."""
    return r.station_dimension(load_gold(spark, folder).hourly)


def city_directory(spark: SparkSession, folder: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Cities of the current stations with counts and bounding boxes."""
    return r.city_directory(_current(spark, folder, as_of))


def city_headline(spark: SparkSession, folder: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Per city, the station the dashboard headlines."""
    return r.city_headline(_current(spark, folder, as_of))


def insufficiency_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rows with an index, and refused ones per reason."""
    return r.insufficiency_breakdown(load_gold(spark, folder).hourly)


def pm_inversion_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the share of stations with PM2.5 above PM10."""
    return r.pm_inversion_share(load_gold(spark, folder).hourly)


def flat_run_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all-equal six-hour runs below the stuck floor."""
    return r.flat_run_floor(flat_columns(sensor_readings(load_clean(spark, folder))))


def station_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per station over the whole span: index hours, jumps, frozen readings, windows met."""
    g = load_gold(spark, folder)
    return r.station_quality_scorecard(g.hourly, g.completeness, g.jumps, g.stuck)


def station_pollutant_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, its newest valid reading with band and flags."""
    g = load_gold(spark, folder)
    return r.station_pollutant_status(g.hourly, g.jumps, g.stuck)


def network_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: stations reporting, with an index, per band, and the worst index."""
    return r.network_hourly_summary(load_gold(spark, folder).hourly)
