"""Jobs 3 and 4: per-sensor time-series checks.

Both run over one valid reading per (station, pollutant, ts) and share one
window specification, so Spark sorts each sensor's series once. After the
deduplication a sensor holds at most one row per reading time, which bounds
every window partition by the time span, not by how often a key repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerogauge import rules
from aerogauge.operators.clean import sensor_readings

SENSOR = ("station", "pollutant")


def _series():
    return Window.partitionBy(*SENSOR).orderBy("ts")


def _trailing(hours: int):
    return Window.partitionBy(*SENSOR).orderBy(F.unix_seconds("ts")).rangeBetween(-hours * 3600, 0)


def jump_detection(clean: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """Hour-over-hour changes per sensor; implausible when the previous
    reading is at most 120 whole minutes earlier and the change exceeds 150."""
    return jumps_from_series(sensor_readings(clean), thresholds)


def jumps_from_series(
    series: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Jumps of a series that has one reading per time; ``keep`` names its columns to carry along."""
    w = _series()
    prev_idx = F.lag("idx").over(w)
    prev_ts = F.lag("ts").over(w)
    out = series.select(*SENSOR, "ts", "idx", prev_idx.alias("prev_idx"), prev_ts.alias("prev_hour_ts"), *keep)
    gap_minutes = F.floor((F.unix_seconds("ts") - F.unix_seconds("prev_hour_ts")) / 60)
    jump = F.col("idx") - F.col("prev_idx")
    implausible = F.coalesce(
        F.col("prev_idx").isNotNull()
        & (gap_minutes <= thresholds.jump_max_gap_minutes)
        & (F.abs(jump) > thresholds.jump_abs),
        F.lit(False),
    )
    return out.select(
        *SENSOR,
        F.col("ts").alias("hour_ts"),
        "idx",
        "prev_idx",
        "prev_hour_ts",
        jump.alias("jump"),
        implausible.alias("implausible"),
        *keep,
    )


def stuck_detection(clean: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """Frozen sensors: at least five readings in the trailing six hours (both
    ends included, gaps allowed), all equal, at a sub-index of 20 or more."""
    return stuck_from_series(sensor_readings(clean), thresholds)


def flat_columns(
    series: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Each reading with its trailing-span count and whether the span is flat."""
    w = _trailing(thresholds.stuck_span_hours)
    n = F.count(F.lit(1)).over(w).cast("int")
    flat = (n >= thresholds.stuck_min_readings) & (F.min("idx").over(w) == F.max("idx").over(w))
    return series.select(*SENSOR, "ts", "idx", n.alias("readings_6h"), flat.alias("flat"), *keep)


def stuck_from_series(
    series: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Frozen readings of a series that has one reading per time; ``keep`` names its columns to carry along."""
    flats = flat_columns(series, thresholds, keep)
    return flats.select(
        *SENSOR,
        F.col("ts").alias("hour_ts"),
        "idx",
        "readings_6h",
        (F.col("flat") & (F.col("idx") >= thresholds.stuck_floor)).alias("stuck"),
        *keep,
    )
