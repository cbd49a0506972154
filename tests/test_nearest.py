"""The grid search returns exactly what ranking all pairs would."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from aerogauge.functions.geo import haversine_km, unit_vector
from aerogauge.operators.nearest import candidate_cells, k_nearest


def _brute(points, stations):
    pairs = points.crossJoin(stations.select("station", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon")))
    d = F.round(haversine_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon")), 2)
    w = Window.partitionBy("point_id").orderBy("distance_km", "station")
    ranked = pairs.withColumn("distance_km", d).withColumn("rank", F.row_number().over(w))
    return sorted(tuple(r) for r in ranked.where(F.col("rank") <= F.col("k")).select("point_id", "rank", "station", "distance_km").collect())


def _grid(points, stations):
    got = k_nearest(points, stations).select("point_id", "rank", "station", "distance_km").collect()
    return sorted(tuple(r) for r in got)


def test_matches_all_pairs_on_made_up_points(spark):
    stations = spark.createDataFrame(
        [("A", 19.0, 72.8), ("B", 19.01, 72.81), ("C", 28.6, 77.2), ("D", -33.9, 151.2), ("E", 19.0, 72.8), ("F", 89.9, 10.0)],
        "station string, lat double, lon double",
    )
    points = spark.createDataFrame(
        [(1, 19.0, 72.8, 3), (2, 19.0, 72.8, 1), (3, 0.0, -150.0, 10), (4, -90.0, 180.0, 2), (5, 28.0, 77.0, 6), (6, 60.0, 0.0, 1)],
        "point_id long, lat double, lon double, k int",
    )
    assert _grid(points, stations) == _brute(points, stations)


def test_matches_all_pairs_on_sample_points(spark, data_dir):
    from aerogauge.operators.geo import accepted_points
    from aerogauge.sources.tables import read_query_points

    folder = os.path.join(data_dir, "sf0.01")
    points = accepted_points(read_query_points(spark, folder))
    stations = points.select(
        F.concat(F.lit("st-"), F.col("point_id").cast("string")).alias("station"),
        (F.col("lat") + 0.3).alias("lat"),
        (F.col("lon") - 0.2).alias("lon"),
    ).where(F.col("lat").between(-90, 90))
    assert _grid(points, stations) == _brute(points, stations)


def _scattered(spark, n, seed):
    """Places made up for the test: a third in one dense city, a few far away."""
    city = F.col("id") % 3 == 0
    return spark.range(n).select(
        "id",
        F.when(city, 19 + F.rand(seed) / 50).otherwise(F.rand(seed + 1) * 170 - 85).alias("lat"),
        F.when(city, 72.8 + F.rand(seed + 2) / 50).otherwise(F.rand(seed + 3) * 360 - 180).alias("lon"),
    ).checkpoint()


def test_candidates_stay_few_as_points_and_stations_grow(spark):
    per_point = []
    for n in (3_000, 30_000):
        stations = _scattered(spark, n, 1).withColumn("station", F.concat(F.lit("s"), "id"))
        points = _scattered(spark, n, 9).select(F.col("id").alias("point_id"), "lat", "lon", F.lit(3).alias("k"))
        if n == 3_000:
            assert _grid(points, stations) == _brute(points, stations)
        vector = dict(zip("xyz", unit_vector(F.col("lat"), F.col("lon"))))
        locations = points.withColumns(vector).select(
            F.col("lat").alias("loc_lat"), F.col("lon").alias("loc_lon"), F.col("k").alias("kmax"), "x", "y", "z")
        cells = candidate_cells(locations, stations.withColumns(vector))
        per_point.append(cells.agg(F.sum("n")).first()[0] / n)
    assert max(per_point) < 30 and per_point[1] < 1.5 * per_point[0], per_point


def test_many_stations_in_one_place(spark):
    stations = spark.range(500).select(F.format_string("s%03d", "id").alias("station"), F.lit(10.0).alias("lat"), F.lit(20.0).alias("lon"))
    points = spark.createDataFrame([(1, 10.0, 20.0, 2), (2, -10.0, -160.0, 3)], "point_id long, lat double, lon double, k int")
    assert _grid(points, stations) == _brute(points, stations)
    assert _grid(points, stations.limit(0)) == _grid(points.limit(0), stations) == []
