"""The four result jobs over a folder of input tables.

Each job upserts its rows into its stored table, in a new folder under the
session's checkpoint root, and returns the table. To keep tables up to date
with new messages only, see ``aerogauge.sinks.refresh``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerogauge.operators import aqi, clean, completeness, sensors
from aerogauge.plans.gold import Gold, gold_from_envelopes
from aerogauge.schemas import RESULT_KEYS
from aerogauge.session import run_folder, use_utc
from aerogauge.sinks.store import UpsertTable
from aerogauge.sources.tables import read_envelopes


def load_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_readings(read_envelopes(use_utc(spark), folder))


def load_gold(spark: SparkSession, folder: str) -> Gold:
    return gold_from_envelopes(read_envelopes(use_utc(spark), folder))


def _stored(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    table = UpsertTable(spark, run_folder(spark, name), RESULT_KEYS[name])
    table.upsert(rows, count=False)
    return table.read().drop("updated_at")


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, unflagged view of the raw log."""
    return load_clean(spark, folder)


def station_aqi_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1: the hourly index per station, or why there is none."""
    return _stored(spark, "station_aqi_hourly", aqi.station_aqi_hourly(load_clean(spark, folder)))


def completeness_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Job 2: distinct valid hours per station in sliding 24-hour windows."""
    return _stored(spark, "station_completeness_24h", completeness.completeness_24h(load_clean(spark, folder)))


def jump_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Job 3: hour-over-hour swings per sensor, flagged when implausible."""
    return _stored(spark, "station_pollutant_jumps", sensors.jump_detection(load_clean(spark, folder)))


def stuck_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Job 4: frozen sensors over the trailing six hours."""
    return _stored(spark, "station_pollutant_stuck", sensors.stuck_detection(load_clean(spark, folder)))
