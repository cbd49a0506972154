"""Watching the network itself: stations that fall silent, sensors that read off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogauge import rules
from aerogauge.operators.completeness import feed_clock

US_PER_HOUR = 3_600_000_000


def station_outages(hourly: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """Every silence of six hours or more, from one hourly row of a station to
    its next, or to the newest hour of the feed while the station is dark
    (``back_at`` is then null). A window partition holds one station's hours."""
    following = F.lead("hour_ts").over(Window.partitionBy("station").orderBy("hour_ts"))
    gaps = hourly.select("station", F.col("hour_ts").alias("last_seen"), following.alias("back_at"))
    until = F.coalesce("back_at", feed_clock(hourly, "hour_ts"))
    silent = F.unix_micros(until) - F.unix_micros("last_seen")
    return (
        gaps.withColumn("silent", silent)
        .where(F.col("silent") >= thresholds.dark_hours * US_PER_HOUR)
        .select("station", "last_seen", "back_at", F.round(F.col("silent") / US_PER_HOUR).cast("bigint").alias("hours_dark"))
    )


def _plain_city(city: Column) -> Column:
    """City text without outer white space and in lower case; null if blank."""
    text = F.lower(F.regexp_replace(city, r"(?U)^\s+|\s+$", ""))
    return F.when(text != "", text)


def sensor_city_bias(clean: DataFrame) -> DataFrame:
    """How far each sensor reads above or below its city's usual level.

    The level is the median over the city's stations for the same pollutant
    and hour, where at least two report. The city is that of the station's
    hourly row: the largest city text of all its readings in that hour.

    The median is built from counts per distinct sub-index, combined before
    the shuffle, so a city with very many stations sends little to one task.
    """
    sensors = clean.groupBy("station", "pollutant", "ts").agg(F.max("idx").alias("idx"), F.max("city").alias("city"))
    of_station = Window.partitionBy("station", "ts")
    readings = (
        sensors.withColumn("city", _plain_city(F.max("city").over(of_station)))
        .where(F.col("idx").isNotNull() & F.col("city").isNotNull())
    )
    place = ["city", "pollutant", "ts"]
    levels = (
        readings.groupBy(*place)
        .agg(F.median("idx").alias("level"), F.count(F.lit(1)).alias("stations"))
        .where("stations >= 2")
        .drop("stations")
    )
    off = F.col("idx") - F.col("level")
    return (
        readings.join(levels, place)
        .groupBy("station", "pollutant")
        .agg(F.count(F.lit(1)).alias("hours"), F.avg(off).alias("bias"), F.avg(F.abs(off)).alias("mean_deviation"))
    )
