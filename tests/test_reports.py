"""Every report over small result tables, with its rows worked out by hand."""

import datetime as dt

import pytest

from aerogauge import schemas
from aerogauge.operators import geo, reports

NOON = dt.datetime(2026, 6, 2, 12, 30)
HOURLY = ("station string, hour_ts timestamp, city string, state string, latitude double, longitude double, pm25 double, pm10 double, "
          "no2 double, so2 double, co double, o3 double, nh3 double, pollutants_reporting int, aqi int, dominant string, "
          "category string, insufficient_reason string")
FEW = "fewer than 3 pollutants"


def ago(hours, minutes=0):
    return NOON - dt.timedelta(hours=hours, minutes=minutes)


def hour(station, hours, city="Ambrel", aqi=None, category=None, lat=10.0, pm25=None, pm10=None, reason=None):
    return (station, ago(hours), city, "N", lat, 20.0 if lat else None, pm25, pm10, None, None, None, None, None, 3, aqi,
            "PM2.5" if aqi else None, category, reason)


@pytest.fixture(scope="module")
def hourly(spark):
    rows = [
        hour("Dock", 1, aqi=90, category="Satisfactory", pm25=90.0, pm10=40.0),
        hour("Dock", 0, aqi=210, category="Poor", pm25=210.0, pm10=210.0),
        hour("Fort", 0, reason=FEW, lat=None),
        hour("Fort", 30, aqi=40, category="Good", lat=11.0),
        hour("Gate", 2, "ambrel ", aqi=210, category="Poor", lat=12.0),
        # Relabelled on the way and dark ever since.
        hour("Hill", 9, "OLDTOWN", aqi=55, category="Satisfactory", pm25=20.0, pm10=55.0),
        hour("Hill", 6, "Oldtown", aqi=60, category="Satisfactory", pm25=61.0, pm10=60.0),
        hour("Isle", 3, None, aqi=60, category="Satisfactory"),
    ]
    return spark.createDataFrame(rows, HOURLY)


@pytest.fixture(scope="module")
def completeness(spark):
    rows = [("Dock", ago(1), 15, False), ("Dock", ago(0), 16, True), ("Gate", ago(0), 3, False)]
    return spark.createDataFrame(rows, "station string, window_end timestamp, hours_reported int, meets_16h_rule boolean")


@pytest.fixture(scope="module")
def jumps(spark):
    rows = [("Dock", "PM2.5", ago(0), 210.0, 30.0, ago(1), 180.0, True), ("Dock", "CO", ago(2), 5.0, 165.0, ago(3), -160.0, True),
            ("Dock", "CO", ago(1), 6.0, 5.0, ago(2), 1.0, False), ("Gate", "NO2", ago(3), 1.0, 181.0, ago(4), -180.0, True),
            ("Hill", "SO2", ago(24), 200.0, 1.0, ago(25), 199.0, True)]
    return spark.createDataFrame(rows, "station string, pollutant string, hour_ts timestamp, idx double, prev_idx double, "
                                       "prev_hour_ts timestamp, jump double, implausible boolean")


@pytest.fixture(scope="module")
def stuck(spark):
    rows = [("Dock", "CO", ago(2), 5.0, 7, True), ("Dock", "CO", ago(1), 6.0, 7, False), ("Dock", "PM2.5", ago(0), 210.0, 5, True),
            ("Dock", "NO2", ago(2), 33.0, 6, True), ("Gate", "NO2", ago(3), 181.0, 7, True), ("Hill", "SO2", ago(24), 200.0, 5, True)]
    return spark.createDataFrame(rows, "station string, pollutant string, hour_ts timestamp, idx double, readings_6h int, stuck boolean")


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str) if columns else [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def latest(hourly, completeness, jumps):
    return reports.current_stations(hourly, completeness, jumps, NOON)


def test_stations_latest(hourly, completeness, jumps):
    def listed(city=None):
        found = reports.stations_latest(hourly, completeness, jumps, NOON, city)
        return rows(found, "rank", "station", "aqi", "hours_reported", "meets_16h_rule", "flagged_pollutants")

    assert listed() == [
        (1, "Dock", 210, 16, True, ["CO", "PM2.5"]), (2, "Gate", 210, 3, False, None), (3, "Hill", 60, None, None, None),
        (4, "Isle", 60, None, None, None), (5, "Fort", None, None, None, None)]
    assert [r[1] for r in listed("AMB_EL")] == ["Dock", "Fort"]
    assert [r[1] for r in listed("%mbrel%")] == ["Dock", "Gate", "Fort"]
    # The pattern judges the newest row only, and an empty one is none.
    assert [r[1] for r in listed("old%")] == ["Hill"] and len(listed("")) == 5


def test_worst_and_live_stations(latest):
    assert rows(reports.worst_stations(latest, 3), "rank", "station") == [(1, "Dock"), (2, "Gate"), (3, "Hill")]
    # Fort has no place and Isle is exactly three hours old.
    assert rows(reports.live_stations(latest, NOON), "station") == [("Dock",), ("Gate",)]


def test_station_history_and_limits(hourly, jumps):
    assert rows(reports.station_history(hourly, NOON, 2), "station", "aqi") == [("Dock", 210), ("Dock", 90), ("Fort", None)]
    assert rows(reports.station_history(hourly, NOON, 336, "Hill"), "aqi") == [(55,), (60,)]
    for hours in (0, 337, 2.5):
        with pytest.raises(ValueError):
            reports.station_history(hourly, NOON, hours)
    with pytest.raises(ValueError):
        reports.recent_implausible_jumps(hourly, jumps, 169)


def test_feed_health(hourly):
    assert rows(reports.feed_health(hourly, ago(-2))) == [(NOON, 120, "stale", 2, 1)]
    assert rows(reports.feed_health(hourly, ago(0, -5)), "age_minutes", "status") == [(5, "fresh")]
    assert rows(reports.feed_health(hourly.limit(0), NOON)) == [(None, None, "unknown", 0, 0)]


def test_dark_stations_by_label(hourly):
    assert rows(
        reports.dark_stations(hourly), "rank", "station", "city", "hours_dark") == [(1, "Hill", "OLDTOWN", 9), (2, "Hill", "Oldtown", 6)]


def test_sensor_reports(hourly, jumps, stuck):
    assert rows(reports.current_stuck_sensors(hourly, stuck), "rank", "station", "pollutant", "idx") == [
        (1, "Dock", "PM2.5", 210.0), (2, "Dock", "NO2", 33.0)]
    assert dict(rows(reports.stuck_pollutants(stuck), "station", "stuck_pollutants")) == {
        "Dock": ["NO2", "PM2.5"], "Gate": ["NO2"], "Hill": ["SO2"]}
    assert rows(reports.recent_implausible_jumps(hourly, jumps), "rank", "station", "pollutant", "jump") == [
        (1, "Dock", "PM2.5", 180.0), (2, "Gate", "NO2", -180.0), (3, "Dock", "CO", -160.0)]
    assert rows(reports.station_pollutant_status(hourly, jumps, stuck), "station", "pollutant", "idx", "band", "stuck", "jumped_recently") == [
        ("Dock", "CO", 6.0, "Good", False, True), ("Dock", "PM2.5", 210.0, "Poor", True, True),
        ("Gate", "NO2", 1.0, "Good", True, False), ("Hill", "SO2", 200.0, "Moderate", True, False)]


def test_quality_summary(hourly, jumps, stuck):
    assert rows(reports.quality_summary(hourly, jumps, stuck)) == [(NOON, "2026-06-02 18:00", 5, 2, 1, 2, 2, 3, 24, "bad")]
    lit = hourly.where("station <> 'Hill'")
    assert rows(reports.quality_summary(lit, jumps, stuck, 1), "dark_stations", "implausible_jumps", "severity") == [(0, 1, "warn")]
    lit = hourly.where("station = 'Dock'")
    assert rows(reports.quality_summary(lit, jumps.limit(0), stuck.limit(0)), "severity") == [("good",)]


def test_labels_bands_and_dimension(hourly, completeness):
    assert rows(reports.completeness_label(hourly, completeness), "station", "label") == [
        ("Dock", "meets (16/24)"), ("Fort", "unknown"), ("Gate", "3/24 h"), ("Hill", "unknown"), ("Isle", "unknown")]
    bands = reports.pollutant_bands(hourly.where("station = 'Dock' and aqi = 90"))
    assert {r.pollutant: (r.sub_index, r.band) for r in bands.collect() if r.band} == {
        "PM2.5": (90.0, "Satisfactory"), "PM10": (40.0, "Good")} and bands.count() == 7
    # Fort's newest row has no place, so an older one tells it.
    assert rows(reports.station_dimension(hourly), "station", "city", "latitude") == [
        ("Dock", "Ambrel", 10.0), ("Fort", "Ambrel", 11.0), ("Gate", "ambrel ", 12.0), ("Hill", "Oldtown", 10.0), ("Isle", None, 10.0)]


def test_city_reports(latest):
    assert rows(reports.city_directory(latest), "rank", "city", "stations", "min_lat", "max_lat") == [
        (1, "Ambrel", 2, 10.0, 10.0), (2, "Oldtown", 1, 10.0, 10.0), (3, "ambrel ", 1, 12.0, 12.0)]
    assert rows(reports.city_headline(latest), "city", "station", "aqi", "stations") == [
        ("Ambrel", "Dock", 210, 2), ("Oldtown", "Hill", 60, 1), ("ambrel ", "Gate", 210, 1)]
    blank = latest.where("station in ('Fort')").unionByName(latest.where("station = 'Fort'").replace("Fort", "Abbey"))
    assert rows(reports.city_headline(blank), "station", "aqi") == [("Abbey", None)]


def test_shares_and_scorecard(hourly, completeness, jumps, stuck):
    assert rows(reports.insufficiency_breakdown(hourly), "reason", "n", "share") == [
        (FEW, 1, 0.125), (None, 7, 0.875)]
    assert sorted(rows(reports.pm_inversion_share(hourly))) == [(ago(9), 1, 0, 0.0), (ago(6), 1, 1, 1.0), (ago(1), 1, 1, 1.0), (ago(0), 1, 0, 0.0)]
    score = reports.station_quality_scorecard(hourly, completeness, jumps, stuck)
    assert sorted(rows(score.where("station in ('Dock', 'Fort')"))) == [
        ("Dock", 2, 2, 0, 2, 3, 2, 1), ("Fort", 2, 1, 1, 0, 0, 0, 0)]


def test_point_reports(spark, hourly, completeness, latest):
    points = spark.createDataFrame([(1, 10.01, 20.0, 1), (2, 10.01, 20.0, None), (3, 12.1, 20.9, 2), (4, 95.0, 0.0, 1)], schemas.QUERY_POINT)
    near = geo.nearest_stations(points, reports.live_stations(latest, NOON))
    city = geo.nearest_city_stations(near, latest)
    assert rows(city, "point_id", "nearest_station", "station") == [
        (1, "Dock", "Dock"), (1, "Dock", "Fort"), (2, "Dock", "Dock"), (2, "Dock", "Fort"), (3, "Gate", "Gate")]
    air = geo.point_air_report(near, latest, reports.completeness_label(hourly, completeness))
    assert rows(air, "point_id", "station", "distance_km", "confidence", "label", "flagged_pollutants") == [
        (1, "Dock", 1.11, "representative", "meets (16/24)", ["CO", "PM2.5"]), (2, "Dock", 1.11, "representative", "meets (16/24)", ["CO", "PM2.5"]),
        (3, "Gate", 98.5, "not_covered", "3/24 h", None)]
    covered = geo.coverage_map(geo.accepted_points(points), near)
    assert rows(covered, "cell_lat", "cell_lon", "confidence", "requests", "stations", "max_km") == [
        (10, 20, "representative", 2, 1, 1.11), (12, 20, "not_covered", 1, 1, 98.5)]
