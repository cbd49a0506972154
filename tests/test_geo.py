"""Distance, coverage labels and point checks."""

import pytest
from pyspark.sql import functions as F

from aerogauge.functions.bands import coverage
from aerogauge.functions.geo import haversine_km, valid_point


def _km(spark, a, b):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "a double, b double, c double, d double")
    return df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]


DEGREE = 6371.0088 * 3.141592653589793 / 180


@pytest.mark.parametrize(
    "a, b, km",
    [((41.5, -3.25), (41.5, -3.25), 0.0),
     # Along a meridian and the equator a degree is a 360th of the circle.
     ((10.0, 33.0), (12.5, 33.0), 2.5 * DEGREE), ((0.0, 179.0), (0.0, -178.0), 3 * DEGREE),
     ((-90.0, 12.0), (0.0, 140.0), 90 * DEGREE),
     # On the 60th parallel it is half as long.
     ((60.0, 20.0), (60.0, 20.04), 0.02 * DEGREE)],
)
def test_worked_distances(spark, a, b, km):
    assert _km(spark, a, b) == pytest.approx(km, rel=1e-6, abs=1e-9)
    assert _km(spark, b, a) == pytest.approx(km, rel=1e-6, abs=1e-9)


def test_antipodes_are_capped(spark):
    assert _km(spark, (0.0, 0.0), (0.0, 180.0)) == pytest.approx(3.141592653589793 * 6371.0088)


def test_coverage(spark):
    near = [(0.3, "representative"), (4.999, "representative"), (5.0, "indicative"), (13.7, "indicative"),
            (24.995, "indicative"), (25.0, "not_covered"), (1234.5, "not_covered"), (float("inf"), "not_covered"), (None, None)]
    df = spark.createDataFrame([(d,) for d, _ in near], "d double")
    assert [(r.d, r.label) for r in df.select("d", coverage(F.col("d")).alias("label")).collect()] == near


@pytest.mark.parametrize("d", [-0.1, float("nan")])
def test_impossible_distances_fail(spark, d):
    df = spark.createDataFrame([(d,)], "d double")
    with pytest.raises(Exception, match="impossible distance"):
        df.select(coverage(F.col("d"))).collect()


def test_valid_point(spark):
    nan = float("nan")
    good = [(-90.0, -180.0), (90.0, 180.0), (44.1, -7.9)]
    bad = [(90.01, 12.0), (-123.4, 12.0), (37.5, 180.01), (37.5, -360.0), (nan, 12.0), (37.5, nan), (None, 12.0), (37.5, None)]
    df = spark.createDataFrame(good + bad, "lat double, lon double")
    assert [r[0] for r in df.select(valid_point(F.col("lat"), F.col("lon"))).collect()] == [True] * 3 + [False] * 8
