"""'Near me' jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogauge.operators import geo
from aerogauge.operators import reports as r
from aerogauge.operators.latest import latest_per
from aerogauge.plans.reports import SAMPLE_AS_OF
from aerogauge.plans.results import load_gold
from aerogauge.session import checkpoint_root, use_utc
from aerogauge.sources.tables import read_query_points


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_query_points(use_utc(spark), folder)


def validate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or refuse each request."""
    return geo.validate_points(_points(spark, folder))


def _live(g, as_of) -> DataFrame:
    """Live stations from each station's newest hourly row: the columns they
    need come from that row alone, so no completeness or jump join is built."""
    return r.live_stations(latest_per(g.hourly, ["station"], "hour_ts"), as_of)


def live_stations(spark: SparkSession, folder: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Located stations reporting within the last three hours."""
    return _live(load_gold(spark, folder), as_of)


def _first(spark: SparkSession, folder: str, live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accepted points and each one's nearest live station. Only one is
    searched, however many the point asked for."""
    checkpoint_root(spark)
    points = geo.accepted_points(_points(spark, folder)).withColumn("max_results", F.lit(1))
    return points, geo.nearest_stations(points, live)


def nearest_stations(spark: SparkSession, folder: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Each accepted point's nearest live stations."""
    checkpoint_root(spark)
    return geo.nearest_stations(_points(spark, folder), live_stations(spark, folder, as_of))


def nearest_city_stations(spark: SparkSession, folder: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """All stations of the city of each point's nearest live station."""
    g = load_gold(spark, folder)
    return geo.nearest_city_stations(_first(spark, folder, _live(g, as_of))[1], latest_per(g.hourly, ["station"], "hour_ts"))


def point_air_report(spark: SparkSession, folder: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """'Air near me' for every accepted point."""
    g = load_gold(spark, folder)
    latest = r.current_stations(g.hourly, g.completeness, g.jumps, as_of)
    return geo.point_air_report(_first(spark, folder, _live(g, as_of))[1], latest, r.completeness_label(g.hourly, g.completeness))


def coverage_map(spark: SparkSession, folder: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Where people ask for air quality, and how well live monitors cover them."""
    return geo.coverage_map(*_first(spark, folder, live_stations(spark, folder, as_of)))
