"""Jobs that watch the network and the log, over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerogauge.operators import aqi, daily, lateness, monitoring
from aerogauge.operators.clean import clean_readings
from aerogauge.plans.results import load_clean
from aerogauge.session import use_utc
from aerogauge.sources.tables import read_envelopes


def station_daily_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's index per India-time day, or why there is none."""
    return daily.station_daily_aqi(aqi.station_aqi_hourly(load_clean(spark, folder)))


def station_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every silence of six hours or more, and which stations are still dark."""
    return monitoring.station_outages(aqi.station_aqi_hourly(load_clean(spark, folder)))


def sensor_city_bias(spark: SparkSession, folder: str) -> DataFrame:
    """How far each sensor reads above or below its city's usual level."""
    return monitoring.sensor_city_bias(load_clean(spark, folder))


def _arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return clean_readings(read_envelopes(use_utc(spark), folder), keep=lateness.ARRIVAL)


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Per streaming job, the messages too late to count, wholly or in part."""
    return lateness.late_messages(_arrivals(spark, folder))


def partly_counted_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per completeness window, the late readings it counted and missed."""
    return lateness.partly_counted_windows(_arrivals(spark, folder))
