"""The clean view of the raw log that the four result jobs read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogauge import rules
from aerogauge.functions.parse import event_ts, sql_double


def clean_readings(envelopes: DataFrame, keep: tuple[str, ...] = ("log_offset",)) -> DataFrame:
    """Typed, unflagged readings: one row per message with a station, a
    pollutant and a readable time.

    Names are kept exactly as sent (no trimming, no case folding). Numbers
    are read as SQL casts do; the sub-index ``idx`` is kept only on [0, 500].
    Repeated messages all stay. ``keep`` names envelope columns carried along
    (the log position by default, ``log_time`` where change times are needed).
    """
    raw = F.col("raw")
    avg = sql_double(raw["avg_value"])
    cols = [F.col(c) for c in keep] + [
        raw["station"].alias("station"),
        raw["pollutant_id"].alias("pollutant"),
        raw["city"].alias("city"),
        raw["state"].alias("state"),
        sql_double(raw["latitude"]).alias("latitude"),
        sql_double(raw["longitude"]).alias("longitude"),
        F.when(avg.between(rules.SUB_INDEX_MIN, rules.SUB_INDEX_MAX), avg).alias("idx"),
        event_ts(F.col("event_time")).alias("ts"),
    ]
    return (
        envelopes.where(raw["station"].isNotNull() & raw["pollutant_id"].isNotNull())
        .select(*cols)
        .where(F.col("ts").isNotNull())
    )


def valid_readings(clean: DataFrame) -> DataFrame:
    """Clean readings with a sub-index."""
    return clean.where(F.col("idx").isNotNull())


def readings_per_time(clean: DataFrame, *others: Column) -> DataFrame:
    """One row per (station, pollutant, ts) with the highest sub-index, null if
    no reading there has one, and other aggregates if asked for."""
    return clean.groupBy("station", "pollutant", "ts").agg(F.max("idx").alias("idx"), *others)


def sensor_readings(clean: DataFrame) -> DataFrame:
    """One valid reading per (station, pollutant, ts): the highest sub-index.

    Repeats of a reading (producer restarts, duplicate stores) would
    otherwise inflate counts and hide jumps. The aggregation combines
    partially before its shuffle, so a sensor with many repeats costs
    little; afterwards a sensor holds at most one row per reading time.
    """
    return readings_per_time(valid_readings(clean))
