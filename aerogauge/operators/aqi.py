"""Job 1: the hourly air quality index per station.

Per (station, reading time) the seven pollutant sub-indices are pivoted
into columns in one aggregation. The index is the worst sub-index, and is
published only when at least three pollutants report and one of them is
PM2.5 or PM10; otherwise the row carries the reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogauge import rules
from aerogauge.functions.bands import index_band


def pollutant_pivot(clean: DataFrame) -> DataFrame:
    """Per (station, ts): the largest idx of each known pollutant, the
    largest city, state and coordinates, and the number of distinct
    pollutant texts with a sub-index (unknown pollutants included).

    The distinct count is the size of a collected set, which holds at most
    the handful of pollutants of one station-hour. Unlike ``count_distinct``
    it needs no second shuffle, and streams accept it.
    """
    reporting_name = F.when(F.col("idx").isNotNull(), F.col("pollutant"))
    reporting = F.size(F.collect_set(reporting_name)).cast("int")
    aggs = [
        F.max("city").alias("city"),
        F.max("state").alias("state"),
        F.max("latitude").alias("latitude"),
        F.max("longitude").alias("longitude"),
    ]
    aggs += [
        F.max(F.when(F.col("pollutant") == name, F.col("idx"))).alias(col) for col, name in rules.POLLUTANT_COLUMNS
    ]
    aggs.append(reporting.alias("pollutants_reporting"))
    return clean.groupBy("station", "ts").agg(*aggs).withColumnRenamed("ts", "hour_ts")


def _dominant(worst: Column) -> Column:
    by_name = dict((name, col) for col, name in rules.POLLUTANT_COLUMNS)
    expr = None
    for name in rules.DOMINANT_ORDER:
        cond = F.col(by_name[name]) == worst
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def verdict_columns(pollutants: Column, thresholds: rules.Thresholds = rules.DEFAULTS) -> list[Column]:
    """aqi, dominant, category and insufficient_reason from the seven pollutant
    columns and the number of pollutants that count."""
    worst = F.greatest(*[F.col(c) for c, _ in rules.POLLUTANT_COLUMNS])
    few = pollutants < thresholds.min_pollutants
    no_pm = F.col("pm25").isNull() & F.col("pm10").isNull()
    sufficient = ~few & ~no_pm
    return [
        F.when(sufficient, worst.cast("int")).alias("aqi"),
        F.when(sufficient, _dominant(worst)).alias("dominant"),
        F.when(sufficient, index_band(worst)).alias("category"),
        F.when(few, F.lit(rules.REASON_FEW_POLLUTANTS))
        .when(no_pm, F.lit(rules.REASON_NO_PM))
        .alias("insufficient_reason"),
    ]


def index_columns(wide: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """Adds aqi, dominant, category and insufficient_reason to pivoted rows."""
    return wide.select(
        "station",
        "hour_ts",
        "city",
        "state",
        "latitude",
        "longitude",
        *[c for c, _ in rules.POLLUTANT_COLUMNS],
        "pollutants_reporting",
        *verdict_columns(F.col("pollutants_reporting"), thresholds),
    )


def station_aqi_hourly(clean: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """The hourly table from clean readings: one shuffle, keyed by (station, ts)."""
    return index_columns(pollutant_pivot(clean), thresholds)
