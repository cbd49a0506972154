"""Exact k-nearest stations for a table of points, without all pairs.

Stations are placed on the unit sphere and sorted into nested cells, each a
quarter as wide as the one above. All points descend these cells together, one
level a round. A cell carries the box around its own stations and their number,
so a point knows the nearest and the farthest that they can be. The cells that
surely hold k stations bound the distance of the k-th; cells beyond that bound
are dropped, and the rest are opened in the next round, unless they hold only a
few stations. Empty cells do not exist, so remote points find the nearest
occupied ones at once, and dense cities are split until little is left of them.

Every round is an equi-join on cell ids and is checkpointed, so that lineage
stays short. Coordinates repeated by many points are searched once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogauge import rules
from aerogauge.functions.geo import haversine_km, unit_vector

# Cells of the last level are about six metres wide.
LEVELS = 11
# Cells with no more stations than this are not opened.
FEW_STATIONS = 8
# Distances are rounded to 0.01 km, and stations that tie after rounding are
# ordered by name, so the bound allows for two such steps.
_SLACK = 0.02 / rules.EARTH_RADIUS_KM

_AXES = ("x", "y", "z")
_CELL = ["level", "cell"]


def _cell(level: int) -> Column:
    """The id of a station's cell: its three whole coordinates in one number."""
    per_axis = 2 * 4**level
    x, y, z = (
        F.least(F.floor((F.col(a) + 1) * 4**level), F.lit(per_axis - 1)).cast("long") for a in _AXES
    )
    return (x * per_axis + y) * per_axis + z


def _occupied(stations: DataFrame, level: int) -> DataFrame:
    """The cells of a level that hold stations: box, number and parent cell."""
    parent = _cell(level - 1) if level else F.lit(0).cast("long")
    box = [f(a).alias(f"{name}_{a}") for a in _AXES for name, f in (("lo", F.min), ("hi", F.max))]
    return stations.groupBy(parent.alias("parent"), _cell(level).alias("cell")).agg(F.count(F.lit(1)).alias("n"), *box)


def _distances(cells: DataFrame) -> DataFrame:
    """Adds how near and how far a cell's stations can be, as chords."""
    def chord(parts: list[Column]) -> Column:
        return F.sqrt(reduce(lambda a, b: a + b, [p * p for p in parts]))

    near = [F.greatest(F.col(f"lo_{a}") - F.col(a), F.col(a) - F.col(f"hi_{a}"), F.lit(0.0)) for a in _AXES]
    far = [F.greatest(F.abs(F.col(a) - F.col(f"lo_{a}")), F.abs(F.col(a) - F.col(f"hi_{a}"))) for a in _AXES]
    return cells.withColumns({"near": chord(near), "far": chord(far)})


def _within_reach(cells: DataFrame) -> DataFrame:
    """Drops a point's cells that lie beyond k stations found elsewhere."""
    point = Window.partitionBy("loc_lat", "loc_lon")
    upto = F.sum("n").over(point.orderBy("far", *_CELL).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bound = F.min(F.when(F.col("upto") >= F.col("kmax"), F.col("far"))).over(point)
    return (
        cells.withColumn("upto", upto).withColumn("bound", bound)
        .where(F.col("bound").isNull() | (F.col("near") <= F.col("bound") + _SLACK))
        .drop("upto", "bound")
    )


def candidate_cells(locations: DataFrame, stations: DataFrame) -> DataFrame:
    """The cells that can hold the ``kmax`` nearest stations of each location.

    Both tables have unit vectors x, y, z. Returns the locations' columns with
    the cells' level, id and number of stations ``n``."""
    columns = [*locations.columns, *_CELL, "n", "near", "far"]
    # At most eight cells cover the sphere, so the first level is broadcast.
    top = F.broadcast(_occupied(stations, 0))
    found = locations.withColumn("parent", F.lit(0).cast("long")).join(top, "parent").withColumn("level", F.lit(0))
    cells = _within_reach(_distances(found).select(*columns)).checkpoint()
    for level in range(1, LEVELS):
        is_open = (F.col("level") == level - 1) & (F.col("n") > FEW_STATIONS)
        opened = cells.where(is_open)
        if opened.isEmpty():
            break
        inner = opened.select(*locations.columns, F.col("cell").alias("parent")).join(_occupied(stations, level), "parent")
        inner = _distances(inner.withColumn("level", F.lit(level))).select(*columns)
        cells = _within_reach(cells.where(~is_open).unionByName(inner)).checkpoint()
    return cells.drop("near", "far")


def k_nearest(points: DataFrame, stations: DataFrame, payload: tuple[str, ...] = ()) -> DataFrame:
    """For each row of ``points`` (lat, lon, k and any other columns), its k
    nearest ``stations`` (station, lat, lon and ``payload`` columns).

    Distances are great-circle km rounded to 2 decimals half away from zero;
    the order is by that rounded distance, ties by station. Returns the
    point's columns with rank, station, the payload and distance_km.
    """
    x, y, z = unit_vector(F.col("loc_lat"), F.col("loc_lon"))
    locations = (
        points.groupBy(F.col("lat").alias("loc_lat"), F.col("lon").alias("loc_lon")).agg(F.max("k").alias("kmax"))
        .withColumns({"x": x, "y": y, "z": z}).checkpoint()
    )
    most = locations.agg(F.max("kmax")).first()[0] or 0
    # Of stations in one place, only the first by name can be among the nearest.
    place = Window.partitionBy("lat", "lon").orderBy("station")
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    placed = (
        stations.select("station", "lat", "lon", *payload).where("lat is not null and lon is not null")
        .withColumn("_turn", F.row_number().over(place)).where(F.col("_turn") <= most).drop("_turn")
        .withColumns({"x": x, "y": y, "z": z}).checkpoint()
    )
    cells = candidate_cells(locations, placed).select("loc_lat", "loc_lon", "kmax", *_CELL)
    ids = F.array(*[F.struct(F.lit(i).alias("level"), _cell(i).alias("cell")) for i in range(LEVELS)])
    inside = placed.select(
        "station", F.col("lat").alias("st_lat"), F.col("lon").alias("st_lon"), *payload, F.inline(ids))
    distance = F.round(haversine_km(F.col("loc_lat"), F.col("loc_lon"), F.col("st_lat"), F.col("st_lon")), 2)
    nearest_first = Window.partitionBy("loc_lat", "loc_lon").orderBy("distance_km", "station")
    found = (
        cells.join(inside, _CELL).withColumn("distance_km", distance)
        .withColumn("rank", F.row_number().over(nearest_first).cast("int"))
        .where((F.col("rank") <= most) & (F.col("rank") <= F.col("kmax")))
        .select("loc_lat", "loc_lon", "rank", "station", *payload, "distance_km")
    )
    same_place = (points["lat"] == found["loc_lat"]) & (points["lon"] == found["loc_lon"])
    return points.join(found, same_place).where(F.col("rank") <= F.col("k")).drop("loc_lat", "loc_lon")
