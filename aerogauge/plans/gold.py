"""The four result tables, computed from the raw log.

Reports read these tables. In production they are stored (see
``aerogauge.sinks``) and read back; the functions here compute them from
the raw log, which is what a backfill does and what tests compare against.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from aerogauge import rules
from aerogauge.operators.aqi import station_aqi_hourly
from aerogauge.operators.clean import clean_readings, sensor_readings, valid_readings
from aerogauge.operators.completeness import completeness_24h
from aerogauge.operators.sensors import jumps_from_series, stuck_from_series


@dataclass
class Gold:
    """The four result tables."""

    hourly: DataFrame
    completeness: DataFrame
    jumps: DataFrame
    stuck: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "station_aqi_hourly": self.hourly,
            "station_completeness_24h": self.completeness,
            "station_pollutant_jumps": self.jumps,
            "station_pollutant_stuck": self.stuck,
        }


def gold_from_clean(
    clean: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS, times: DataFrame | None = None
) -> Gold:
    """The tables from clean readings. If ``times`` holds them already reduced to
    one per sensor and time (``readings_per_time``), only the hourly table reads
    the others."""
    series = sensor_readings(clean) if times is None else valid_readings(times)
    return Gold(
        hourly=station_aqi_hourly(clean, thresholds),
        completeness=completeness_24h(clean if times is None else times, thresholds),
        jumps=jumps_from_series(series, thresholds),
        stuck=stuck_from_series(series, thresholds),
    )


def gold_from_envelopes(envelopes: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> Gold:
    return gold_from_clean(clean_readings(envelopes), thresholds)
