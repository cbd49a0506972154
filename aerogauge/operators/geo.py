"""'Near me' requests: point checks, live stations and nearest-station reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogauge import rules
from aerogauge.functions.bands import coverage, coverage_note
from aerogauge.functions.geo import valid_point
from aerogauge.operators.nearest import k_nearest


def _refusal(thresholds: rules.Thresholds) -> Column:
    """Why a request is refused, or null if it is accepted."""
    k = F.col("max_results")
    good_k = k.isNull() | k.between(1, thresholds.max_neighbours)
    return F.when(~valid_point(F.col("lat"), F.col("lon")), "bad_coordinates").when(~good_k, "bad_limit")


def validate_points(points: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """Accept or refuse each request by its coordinates and result count."""
    reason = _refusal(thresholds)
    return points.select("point_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted_points(points: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    return points.where(_refusal(thresholds).isNull()).select(
        "point_id", "lat", "lon", F.coalesce("max_results", F.lit(thresholds.default_neighbours)).alias("k")
    )


def nearest_stations(points: DataFrame, live: DataFrame, thresholds: rules.Thresholds = rules.DEFAULTS) -> DataFrame:
    """Each accepted point's k nearest live stations with distance and coverage."""
    stations = live.select(
        "station", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "city", "hour_ts", "aqi", "category"
    )
    near = k_nearest(accepted_points(points, thresholds), stations, ("city", "hour_ts", "aqi", "category"))
    return near.select(
        "point_id",
        "rank",
        "station",
        "city",
        "hour_ts",
        "aqi",
        "category",
        "distance_km",
        coverage(F.col("distance_km")).alias("confidence"),
    )


def nearest_city_stations(nearest: DataFrame, latest: DataFrame) -> DataFrame:
    """For each point, every station of the city of its nearest live station.

    Cities are joined once for every station that is nearest to some point, and
    points then meet these lists by station, so that a hot city's points are
    spread over as many keys as it has stations."""
    first = nearest.where(F.col("rank") == 1).where(F.col("city").isNotNull())
    firsts = first.select("point_id", F.col("station").alias("nearest_station"), "city")
    pairs = firsts.select("nearest_station", "city").distinct()
    lists = pairs.join(latest.select("station", "city", "aqi", "category", "hour_ts"), "city")
    return firsts.select("point_id", "nearest_station").join(lists, "nearest_station").select(
        "point_id", "nearest_station", "station", "city", "aqi", "category", "hour_ts"
    )


def point_air_report(nearest: DataFrame, latest: DataFrame, labels: DataFrame) -> DataFrame:
    """'Air near me': the nearest live station's index, verdicts and coverage."""
    first = nearest.where(F.col("rank") == 1).select(
        "point_id", "station", "distance_km", "confidence", "hour_ts", "aqi", "category"
    )
    extra = latest.select(
        "station", "dominant", "insufficient_reason", "hours_reported", "meets_16h_rule", "flagged_pollutants"
    )
    return (
        first.join(extra, "station", "left")
        .join(labels.select("station", "label"), "station", "left")
        .select(
            "point_id",
            "station",
            "distance_km",
            "confidence",
            "hour_ts",
            "aqi",
            "category",
            "dominant",
            "insufficient_reason",
            "hours_reported",
            "meets_16h_rule",
            "flagged_pollutants",
            "label",
        )
    )


def coverage_map(points: DataFrame, nearest: DataFrame) -> DataFrame:
    """Requests and their coverage per one-degree cell of the map, from each
    point's nearest live station. Points with equal coordinates count each."""
    first = nearest.where(F.col("rank") == 1).select("point_id", "station", "distance_km", "confidence")
    cells = ["cell_lat", "cell_lon", "confidence"]
    return (
        points.select("point_id", F.floor("lat").cast("int").alias("cell_lat"), F.floor("lon").cast("int").alias("cell_lon"))
        .join(first, "point_id")
        .groupBy(*cells)
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("station").alias("stations"),
            F.min("distance_km").alias("min_km"),
            F.max("distance_km").alias("max_km"),
        )
        .select(*cells, coverage_note(F.col("confidence")).alias("explanation"), "requests", "stations", "min_km", "max_km")
    )
