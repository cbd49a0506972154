"""The daily air quality index under the full national rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogauge import rules
from aerogauge.operators.aqi import verdict_columns


def station_daily_aqi(hourly: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """One row per station and India-time day, from the hourly table.

    A pollutant counts with the mean of its hourly sub-indices if at least 16
    hours of the day have one, else it is null. The day gets an index when
    three pollutants count and one of them is PM2.5 or PM10; otherwise the row
    carries the reason. Pollutants outside the seven known ones never count.
    """
    columns = [c for c, _ in rules.POLLUTANT_COLUMNS]
    day = F.to_date(F.from_utc_timestamp("hour_ts", rules.FEED_ZONE_OFFSET))
    means = [F.when(F.count(c) >= thresholds.hours_rule, F.avg(c)).alias(c) for c in columns]
    days = hourly.groupBy("station", day.alias("day")).agg(F.count(F.lit(1)).cast("int").alias("hours"), *means)
    counted = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    return days.withColumn("pollutants_counted", counted).select(
        "station",
        "day",
        "hours",
        *columns,
        "pollutants_counted",
        *verdict_columns(F.col("pollutants_counted"), thresholds),
    )
