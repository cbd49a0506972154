"""Job 2: 24-hour completeness per station.

Windows are 24 hours long, aligned to whole UTC hours and slide by one hour.
hours_reported counts the distinct reading times with a valid sub-index in a
window; the 16-hour rule is met at 16 or more. Only closed windows are
reported: a window is closed once its end is at most the newest reading time
minus the lateness allowance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogauge import rules
from aerogauge.operators.clean import valid_readings


def feed_clock(df: DataFrame, ts_col: str) -> F.Column:
    """The newest time of a table, as a scalar subquery: evaluated once and
    used as a constant by the plan that refers to it."""
    return df.agg(F.max(ts_col)).scalar()


def window_ends(ts_col: str, window_hours: int) -> F.Column:
    """The ends of the sliding windows that hold a time: the next whole hour
    after it and the following window_hours - 1 hours."""
    first_end = F.date_trunc("hour", F.col(ts_col)) + F.expr("INTERVAL 1 HOUR")
    return F.transform(
        F.sequence(F.lit(0), F.lit(window_hours - 1)),
        lambda k: first_end + F.make_dt_interval(hours=k),
    )


def window_counts(readings: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """Distinct reading times per (station, window_end), for windows open or closed.

    Readings first shrink to distinct (station, ts) with a map-side combine.
    Those few rows are dealt by station before they fan out: a station's hours
    share their windows, so a task counts about as many windows as it has hours
    and the fanned-out rows are never shuffled.
    """
    hours = readings.select("station", "ts").distinct().repartition("station")
    ends = hours.select("station", F.explode(window_ends("ts", thresholds.window_hours)).alias("window_end"))
    return ends.groupBy("station", "window_end").agg(F.count(F.lit(1)).cast("int").alias("hours_reported"))


def completeness_rows(counts: DataFrame, close_by: F.Column, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """Closed windows with the verdict of the 16-hour rule."""
    return counts.where(F.col("window_end") <= close_by).select(
        "station", "window_end", "hours_reported", (F.col("hours_reported") >= thresholds.hours_rule).alias("meets_16h_rule"))


def completeness_24h(clean: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """One row per (station, window_end) of a closed window holding a valid reading."""
    close_by = feed_clock(clean, "ts") - F.make_dt_interval(mins=F.lit(thresholds.window_close_minutes))
    return completeness_rows(window_counts(valid_readings(clean), thresholds), close_by, thresholds)
