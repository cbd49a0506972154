"""Reports over the four result tables.

Each report is a plan over the result tables. Only reports that return a rank
sort their rows as soon as they are built; counts and other reports take the
unranked rows. Two clocks exist: ``as_of`` is the wall clock, passed in as a
parameter, and the feed clock is the newest hour in the hourly table,
evaluated once as a scalar subquery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogauge import rules
from aerogauge.functions.bands import index_band
from aerogauge.operators.completeness import feed_clock
from aerogauge.operators.latest import latest_per, ranked, top_ranked

POLLUTANT_COLS = [c for c, _ in rules.POLLUTANT_COLUMNS]


def hours_before(t: Column, hours: int | Column) -> Column:
    return t - F.make_dt_interval(hours=hours if isinstance(hours, Column) else F.lit(hours))


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal from a datetime (UTC when naive) or ISO text."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp")


def check_range(name: str, value: int, low: int, high: int) -> int:
    if not isinstance(value, int) or not low <= value <= high:
        raise ValueError(f"{name} must be an integer from {low} to {high}, got {value!r}")
    return value


def station_order() -> list[Column]:
    """Worst first: aqi descending with nulls last, then station."""
    return [F.col("aqi").desc_nulls_last(), F.col("station").asc()]


def latest_completeness(completeness: DataFrame) -> DataFrame:
    """Each station's newest emitted completeness window."""
    return latest_per(completeness, ["station"], "window_end")


def flagged_pollutants(jumps: DataFrame, since: Column) -> DataFrame:
    """Per station, the sorted distinct pollutants with an implausible jump after ``since``."""
    return (
        jumps.where(F.col("implausible") & (F.col("hour_ts") > since))
        .groupBy("station")
        .agg(F.sort_array(F.collect_set("pollutant")).alias("flagged_pollutants"))
    )


def current_stations(
    hourly: DataFrame,
    completeness: DataFrame,
    jumps: DataFrame,
    as_of: dt.datetime | str,
    city: str | None = None,
    thresholds: rules.Thresholds = rules.DEFAULTS,
) -> DataFrame:
    """Every station's newest hourly row, with its newest completeness verdict
    and recently jumping pollutants. Dark stations stay.
    A city pattern (``%`` any run, ``_`` one character, case ignored) is
    applied after each station's newest row is chosen."""
    latest = latest_per(hourly, ["station"], "hour_ts")
    comp = latest_completeness(completeness).select("station", "hours_reported", "meets_16h_rule")
    flags = flagged_pollutants(jumps, hours_before(ts_lit(as_of), thresholds.recent_jump_hours))
    rows = latest.join(comp, "station", "left").join(flags, "station", "left")
    if city:
        rows = rows.where(F.col("city").ilike(city))
    cols = [
        "station",
        "hour_ts",
        "city",
        "state",
        "latitude",
        "longitude",
        *POLLUTANT_COLS,
        "pollutants_reporting",
        "aqi",
        "dominant",
        "category",
        "insufficient_reason",
        "hours_reported",
        "meets_16h_rule",
        "flagged_pollutants",
    ]
    return rows.select(*cols)


def stations_latest(
    hourly: DataFrame,
    completeness: DataFrame,
    jumps: DataFrame,
    as_of: dt.datetime | str,
    city: str | None = None,
    thresholds: rules.Thresholds = rules.DEFAULTS,
) -> DataFrame:
    """The current stations, ranked worst first."""
    return ranked(current_stations(hourly, completeness, jumps, as_of, city, thresholds), station_order())


def worst_stations(latest: DataFrame, k: int = 100) -> DataFrame:
    """The k current stations with the worst index."""
    return top_ranked(latest, station_order(), k).select(
        "rank", "station", "city", "hour_ts", "aqi", "category"
    )


def live_stations(latest: DataFrame, as_of: dt.datetime | str, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """Located stations whose newest hour is within the last hours of the wall clock."""
    return latest.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & (F.col("hour_ts") > hours_before(ts_lit(as_of), thresholds.live_hours))
    ).select("station", "city", "latitude", "longitude", "hour_ts", "aqi", "category")


def station_history(
    hourly: DataFrame, as_of: dt.datetime | str, hours: int = 48, station: str | None = None
) -> DataFrame:
    """Hourly rows after ``as_of - hours``, for one station or all."""
    check_range("hours", hours, 1, 336)
    rows = hourly.where(F.col("hour_ts") > hours_before(ts_lit(as_of), hours))
    if station is not None:
        rows = rows.where(F.col("station") == station)
    return rows.select(
        "station",
        "hour_ts",
        "aqi",
        "category",
        "dominant",
        "pollutants_reporting",
        "insufficient_reason",
        *POLLUTANT_COLS,
    )


def station_jumps(jumps: DataFrame, as_of: dt.datetime | str, hours: int = 48, station: str | None = None) -> DataFrame:
    """Jump rows after ``as_of - hours``, flagged or not."""
    check_range("hours", hours, 1, 336)
    rows = jumps.where(F.col("hour_ts") > hours_before(ts_lit(as_of), hours))
    if station is not None:
        rows = rows.where(F.col("station") == station)
    return rows.select("station", "pollutant", "hour_ts", "idx", "prev_idx", "prev_hour_ts", "jump", "implausible")


def feed_health(hourly: DataFrame, as_of: dt.datetime | str, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """One-row freshness verdict on the newest hour; one row also when empty."""
    latest = feed_clock(hourly, "hour_ts")
    at_latest = hourly.where(F.col("hour_ts") == latest).agg(
        F.count_distinct("station").alias("stations"),
        F.count_if(F.col("aqi").isNotNull()).alias("stations_with_aqi"),
    )
    age = (F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("latest_hour"))) / F.lit(60_000_000.0)
    return at_latest.select(
        latest.alias("latest_hour"),
        "stations",
        "stations_with_aqi",
    ).select(
        "latest_hour",
        F.bround(age, 0).cast("bigint").alias("age_minutes"),
        F.when(F.col("latest_hour").isNull(), "unknown")
        .when(age < thresholds.fresh_minutes, "fresh")
        .otherwise("stale")
        .alias("status"),
        F.col("stations").cast("bigint").alias("stations"),
        F.col("stations_with_aqi").cast("bigint").alias("stations_with_aqi"),
    )


def silent_stations(hourly: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """(station, city, state) groups silent for six hours or more on the feed clock."""
    feed_now = feed_clock(hourly, "hour_ts")
    groups = hourly.groupBy("station", "city", "state").agg(F.max("hour_ts").alias("last_seen"))
    return groups.where(F.col("last_seen") <= hours_before(feed_now, thresholds.dark_hours)).select(
        "station",
        "city",
        "state",
        "last_seen",
        F.round((F.unix_micros(feed_now) - F.unix_micros(F.col("last_seen"))) / F.lit(3_600_000_000.0), 0)
        .cast("bigint")
        .alias("hours_dark"),
    )


def dark_stations(hourly: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """The silent stations, longest dark first."""
    order = [
        F.col("hours_dark").desc(),
        F.col("station").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
    ]
    return ranked(silent_stations(hourly, thresholds), order)


def latest_stuck(stuck: DataFrame) -> DataFrame:
    """Each sensor's newest stuck-table row, chosen before any filter."""
    return latest_per(stuck, ["station", "pollutant"], "hour_ts")


def frozen_sensors(hourly: DataFrame, stuck: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """Sensors whose newest reading is frozen and recent."""
    since = hours_before(feed_clock(hourly, "hour_ts"), thresholds.stuck_recent_hours)
    return latest_stuck(stuck).where(F.col("stuck") & (F.col("hour_ts") > since)).select(
        "station", "pollutant", "idx", "readings_6h", "hour_ts")


def current_stuck_sensors(hourly: DataFrame, stuck: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """The frozen sensors, worst value first."""
    order = [F.col("idx").desc(), F.col("station").asc(), F.col("pollutant").asc()]
    return ranked(frozen_sensors(hourly, stuck, thresholds), order)


def implausible_jumps(hourly: DataFrame, jumps: DataFrame, hours: int = 24) -> DataFrame:
    """Implausible jumps within the last hours of the feed clock."""
    check_range("hours", hours, 1, 168)
    since = hours_before(feed_clock(hourly, "hour_ts"), hours)
    return jumps.where(F.col("implausible") & (F.col("hour_ts") > since)).select(
        "station", "pollutant", "hour_ts", "prev_idx", "idx", "jump")


def recent_implausible_jumps(hourly: DataFrame, jumps: DataFrame, hours: int = 24) -> DataFrame:
    """The recent implausible jumps, largest swing first."""
    order = [F.abs("jump").desc(), F.col("station").asc(), F.col("pollutant").asc(), F.col("hour_ts").asc()]
    return ranked(implausible_jumps(hourly, jumps, hours), order)


def stuck_pollutants(stuck: DataFrame) -> DataFrame:
    """Per station, the sorted pollutants whose newest reading is frozen."""
    return (
        latest_stuck(stuck)
        .where(F.col("stuck"))
        .groupBy("station")
        .agg(F.sort_array(F.collect_list("pollutant")).alias("stuck_pollutants"))
    )


def quality_summary(
    hourly: DataFrame,
    jumps: DataFrame,
    stuck: DataFrame,
    window_hours: int = 24,
    thresholds: rules.Thresholds = rules.DEFAULTS,
) -> DataFrame:
    """The one-row data-health headline with a severity."""
    check_range("window_hours", window_hours, 1, 168)
    feed_now = feed_clock(hourly, "hour_ts")
    n_dark = silent_stations(hourly, thresholds).agg(F.count(F.lit(1))).scalar()
    n_stuck = frozen_sensors(hourly, stuck, thresholds).agg(F.count(F.lit(1))).scalar()
    n_jumps = implausible_jumps(hourly, jumps, window_hours).agg(F.count(F.lit(1))).scalar()
    at_latest = F.col("hour_ts") == feed_now
    head = hourly.agg(
        F.count_distinct("station").alias("stations_known"),
        F.count_if(at_latest).alias("reporting_latest_hour"),
        F.count_if(at_latest & F.col("aqi").isNotNull()).alias("with_valid_aqi"),
    )
    return head.select(
        feed_now.alias("latest_hour"),
        F.date_format(F.from_utc_timestamp(feed_now, rules.FEED_ZONE_OFFSET), "yyyy-MM-dd HH:mm").alias(
            "latest_hour_ist"
        ),
        F.col("stations_known").cast("bigint"),
        F.col("reporting_latest_hour").cast("bigint"),
        F.col("with_valid_aqi").cast("bigint"),
        n_dark.alias("dark_stations"),
        n_stuck.alias("stuck_sensors"),
        n_jumps.alias("implausible_jumps"),
        F.lit(window_hours).cast("int").alias("window_hours"),
    ).withColumn(
        "severity",
        F.when(F.col("dark_stations") > 0, "bad")
        .when((F.col("stuck_sensors") > 0) | (F.col("implausible_jumps") > 0), "warn")
        .otherwise("good"),
    )


def completeness_label(hourly: DataFrame, completeness: DataFrame) -> DataFrame:
    """Per station, the 16-hour-rule label from its newest completeness window."""
    stations = hourly.select("station").distinct()
    comp = latest_completeness(completeness)
    n = F.col("hours_reported").cast("string")
    label = (
        F.when(F.col("window_end").isNull(), "unknown")
        .when(F.col("meets_16h_rule"), F.concat(F.lit("meets ("), n, F.lit("/24)")))
        .otherwise(F.concat(n, F.lit("/24 h")))
    )
    return stations.join(comp, "station", "left").select("station", "window_end", "hours_reported", label.alias("label"))


def pollutant_bands(hourly: DataFrame) -> DataFrame:
    """Seven rows per hourly row, one per pollutant, with the sub-index band."""
    pairs = F.array(
        *[F.struct(F.lit(label).alias("pollutant"), F.col(c).alias("sub_index")) for c, label in rules.BAND_LABELS]
    )
    return hourly.select("station", "hour_ts", F.inline(pairs)).withColumn("band", index_band(F.col("sub_index")))


def station_dimension(hourly: DataFrame) -> DataFrame:
    """Identity of each located station from its newest hourly row with a latitude."""
    return latest_per(hourly.where(F.col("latitude").isNotNull()), ["station"], "hour_ts").select(
        "station", "city", "state", "latitude", "longitude"
    )


def city_directory(latest: DataFrame) -> DataFrame:
    """Cities of the current stations with their count and bounding box."""
    cities = (
        latest.where(F.col("city").isNotNull() & (F.col("city") != ""))
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.min("latitude").alias("min_lat"),
            F.max("latitude").alias("max_lat"),
            F.min("longitude").alias("min_lon"),
            F.max("longitude").alias("max_lon"),
        )
    )
    return ranked(cities, [F.col("city").asc()])


def city_headline(latest: DataFrame) -> DataFrame:
    """Per city, the worst station with an index, else its first station."""
    station = F.struct("station", "aqi", "category")
    return (
        latest.where(F.col("city").isNotNull() & (F.col("city") != ""))
        .groupBy("city")
        .agg(
            F.min_by(station, F.struct(F.col("aqi").isNull(), -F.col("aqi"), "station")).alias("pick"),
            F.count(F.lit(1)).alias("stations"),
        )
        .select("city", "pick.station", "pick.aqi", "pick.category", "stations")
    )


def insufficiency_breakdown(hourly: DataFrame) -> DataFrame:
    """Rows with an index (reason null) and refused rows per reason, with shares."""
    total = hourly.agg(F.count(F.lit(1))).scalar()
    return (
        hourly.groupBy(F.col("insufficient_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("reason", "n", (F.col("n") / total).alias("share"))
    )


def pm_inversion_share(hourly: DataFrame) -> DataFrame:
    """Per hour, the share of stations with PM2.5 above PM10."""
    both = hourly.where(F.col("pm25").isNotNull() & F.col("pm10").isNotNull())
    return (
        both.groupBy("hour_ts")
        .agg(F.count(F.lit(1)).alias("with_both"), F.count_if(F.col("pm25") > F.col("pm10")).alias("inverted"))
        .select("hour_ts", "with_both", "inverted", (F.col("inverted") / F.col("with_both")).alias("share"))
    )


def flat_run_floor(flats: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """How many all-equal trailing runs sit below the stuck floor."""
    agg = flats.agg(
        F.count_if(F.col("flat")).alias("flat_rows"),
        F.count_if(F.col("flat") & (F.col("idx") < thresholds.stuck_floor)).alias("below_20"),
    )
    return agg.select(
        "flat_rows",
        "below_20",
        F.when(F.col("flat_rows") > 0, F.col("below_20") / F.col("flat_rows")).alias("share_below_20"),
    )


def station_quality_scorecard(hourly: DataFrame, completeness: DataFrame, jumps: DataFrame, stuck: DataFrame) -> DataFrame:
    """Per station over the whole span: index hours, jumps, frozen readings, windows met."""
    hours = hourly.groupBy("station").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("aqi").isNotNull()).alias("hours_with_aqi"),
    )
    j = jumps.where(F.col("implausible")).groupBy("station").agg(F.count(F.lit(1)).alias("implausible_jumps"))
    s = stuck.where(F.col("stuck")).groupBy("station").agg(F.count(F.lit(1)).alias("stuck_readings"))
    w = completeness.groupBy("station").agg(
        F.count(F.lit(1)).alias("windows"), F.count_if(F.col("meets_16h_rule")).alias("windows_met")
    )
    zero = F.lit(0).cast("bigint")
    return (
        hours.join(j, "station", "left")
        .join(s, "station", "left")
        .join(w, "station", "left")
        .select(
            "station",
            "hours",
            "hours_with_aqi",
            (F.col("hours") - F.col("hours_with_aqi")).alias("hours_insufficient"),
            F.coalesce("implausible_jumps", zero).alias("implausible_jumps"),
            F.coalesce("stuck_readings", zero).alias("stuck_readings"),
            F.coalesce("windows", zero).alias("windows"),
            F.coalesce("windows_met", zero).alias("windows_met"),
        )
    )


def station_pollutant_status(
    hourly: DataFrame, jumps: DataFrame, stuck: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS
) -> DataFrame:
    """Per sensor: its newest valid reading with band, frozen flag and recent-jump flag."""
    feed_now = feed_clock(hourly, "hour_ts")
    recent = F.col("implausible") & (F.col("hour_ts") > hours_before(feed_now, thresholds.recent_jump_hours))
    newest = jumps.groupBy("station", "pollutant").agg(
        F.max("hour_ts").alias("hour_ts"),
        F.max_by("idx", "hour_ts").alias("idx"),
        F.max(recent.cast("int")).alias("_recent"),
    )
    flags = stuck.select("station", "pollutant", "hour_ts", "stuck")
    return newest.join(flags, ["station", "pollutant", "hour_ts"], "left").select(
        "station",
        "pollutant",
        "hour_ts",
        "idx",
        index_band(F.col("idx")).alias("band"),
        "stuck",
        (F.col("_recent") == 1).alias("jumped_recently"),
    )


def network_hourly_summary(hourly: DataFrame) -> DataFrame:
    """Per hour: stations reporting, those with an index, stations in each
    index band, and the worst index, as a time series of the network."""
    names = [name for _, name in rules.INDEX_BANDS] + [rules.TOP_BAND]
    band_cols = [
        F.count_if(F.col("category") == n).alias(n.lower().replace(" ", "_")) for n in names
    ]
    return hourly.groupBy("hour_ts").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(F.col("aqi").isNotNull()).alias("with_aqi"),
        *band_cols,
        F.max("aqi").alias("worst_aqi"),
    )
