"""Boundary cases of the four result jobs."""

import datetime as dt

import pytest

from aerogauge.operators.aqi import station_aqi_hourly
from aerogauge.operators.clean import clean_readings
from aerogauge.operators.completeness import completeness_24h, window_counts
from aerogauge.operators.sensors import jump_detection, stuck_detection
from tests.helpers import envelopes, reading


def _hourly(spark, rows):
    return {(r.station, r.hour_ts): r for r in station_aqi_hourly(clean_readings(envelopes(spark, rows))).collect()}


def _one(spark, values):
    rows = [reading(i, "S", p, 0, v) for i, (p, v) in enumerate(values)]
    return list(_hourly(spark, rows).values())[0]


def test_clean_view_keeps_raw_names_and_sql_numbers(spark):
    rows = [reading(1, " S ", "PM10 ", 0, " 12d "), reading(2, "S", "NO2", 0, "nan"), reading(3, "S", "CO", 0, "501")]
    got = {r.log_offset: r for r in clean_readings(envelopes(spark, rows)).collect()}
    assert got[1].station == " S " and got[1].pollutant == "PM10 " and got[1].idx == 12.0
    assert got[2].idx is None and got[3].idx is None


@pytest.mark.parametrize(
    "values, reason, count",
    [
        ([("PM2.5", "40"), ("NO2", "30")], "fewer than 3 pollutants", 2),
        ([("NO2", "40"), ("SO2", "30"), ("CO", "20")], "neither PM2.5 nor PM10 available", 3),
        ([("PM2.5", "NA"), ("NO2", "NA"), ("CO", "NA")], "fewer than 3 pollutants", 0),
    ],
)
def test_insufficient(spark, values, reason, count):
    r = _one(spark, values)
    assert r.insufficient_reason == reason and r.pollutants_reporting == count
    assert r.aqi is None and r.category is None and r.dominant is None


def test_unknown_pollutants_count_but_never_worst(spark):
    r = _one(spark, [("PM2.5", "40"), ("BENZENE", "400"), ("TOLUENE", "400")])
    assert r.aqi == 40 and r.pollutants_reporting == 3 and r.dominant == "PM2.5"


@pytest.mark.parametrize(
    "worst, aqi, category",
    [("50", 50, "Good"), ("50.5", 50, "Satisfactory"), ("400", 400, "Very Poor"), ("401", 401, "Severe")],
)
def test_category_on_untruncated_worst(spark, worst, aqi, category):
    r = _one(spark, [("PM2.5", worst), ("NO2", "10"), ("SO2", "10")])
    assert r.aqi == aqi and r.category == category


def test_dominant_tie_order(spark):
    r = _one(spark, [("PM10", "10"), ("NO2", "90"), ("OZONE", "90")])
    assert r.dominant == "OZONE"


def test_repeats_take_the_largest(spark):
    r = _one(spark, [("PM2.5", "40"), ("PM2.5", "70"), ("NO2", "10"), ("SO2", "10")])
    assert r.pm25 == 70.0 and r.pollutants_reporting == 3


def _windows(spark, hours, extra_hour=60):
    rows = [reading(i, "S", "PM2.5", h, "40") for i, h in enumerate(hours)]
    rows.append(reading(999, "T", "PM2.5", extra_hour, "40"))
    return {(r.station, r.window_end): r for r in completeness_24h(clean_readings(envelopes(spark, rows))).collect()}


def test_sixteen_hour_rule(spark):
    w = _windows(spark, range(16))
    full = w[("S", dt.datetime(2026, 3, 2, 0, 0))]
    assert full.hours_reported == 16 and full.meets_16h_rule
    w15 = _windows(spark, range(15))
    assert not w15[("S", dt.datetime(2026, 3, 2, 0, 0))].meets_16h_rule


def test_reading_lies_in_24_windows(spark):
    w = _windows(spark, [18], extra_hour=60)
    ends = sorted(e for s, e in w if s == "S")
    assert ends[0] == dt.datetime(2026, 3, 1, 19, 0) and ends[-1] == dt.datetime(2026, 3, 2, 18, 0)
    assert len(ends) == 24


def test_only_closed_windows_appear(spark):
    w = _windows(spark, [18], extra_hour=30)
    newest = dt.datetime(2026, 3, 2, 6, 30)
    assert max(e for _, e in w) == newest - dt.timedelta(minutes=30)


def _jumps(spark, series):
    rows = [reading(i, "S", "PM2.5", 0, v, minute=m) for i, (m, v) in enumerate(series)]
    out = jump_detection(clean_readings(envelopes(spark, rows))).orderBy("hour_ts").collect()
    return out


def test_first_reading_and_thresholds(spark):
    out = _jumps(spark, [(30, "10"), (90, "160"), (150, "9"), (210, "160")])
    assert out[0].implausible is False and out[0].jump is None and out[0].prev_idx is None
    assert [r.implausible for r in out[1:]] == [False, True, True]


def test_gap_of_120_and_121_minutes(spark):
    ok = _jumps(spark, [(0, "10"), (120, "210")])
    assert ok[1].implausible and ok[1].jump == 200.0
    late = _jumps(spark, [(0, "10"), (121, "210")])
    assert late[1].implausible is False and late[1].jump == 200.0


def _stuck(spark, values, pollutant="PM2.5"):
    rows = [reading(i, "S", pollutant, h, v) for i, (h, v) in enumerate(values)]
    return [r.stuck for r in stuck_detection(clean_readings(envelopes(spark, rows))).orderBy("hour_ts").collect()]


def test_new_sensor_turns_stuck_on_fifth_reading(spark):
    assert _stuck(spark, [(h, "181") for h in range(4)]) == [False] * 4
    assert _stuck(spark, [(h, "181") for h in range(5)]) == [False] * 4 + [True]


def test_floor_of_twenty(spark):
    assert not any(_stuck(spark, [(h, "19") for h in range(8)]))
    assert _stuck(spark, [(h, "20") for h in range(8)])[4:] == [True] * 4


def test_varying_sensor_stuck_on_seventh_equal_reading(spark):
    got = _stuck(spark, [(0, "100")] + [(h, "181") for h in range(1, 9)])
    assert got.index(True) == 7


def test_network_summary_bands_add_up(spark):
    from aerogauge.operators.reports import network_hourly_summary

    rows = [reading(i, s, p, 0, v) for i, (s, p, v) in enumerate(
        [("A", "PM2.5", "40"), ("A", "NO2", "10"), ("A", "SO2", "5"),
         ("B", "PM10", "350"), ("B", "CO", "20"), ("B", "NH3", "1"),
         ("C", "NO2", "30")])]
    out = network_hourly_summary(station_aqi_hourly(clean_readings(envelopes(spark, rows)))).first()
    assert (out.stations, out.with_aqi, out.good, out.very_poor, out.worst_aqi) == (3, 2, 1, 1, 350)
    assert out.good + out.satisfactory + out.moderate + out.poor + out.very_poor + out.severe == out.with_aqi


def test_completeness_never_shuffles_its_windows(spark):
    clean = clean_readings(envelopes(spark, [reading(h, "S", "PM10", h, "40") for h in range(3)]))
    plan = window_counts(clean)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("window_end" in line for line in shuffles)
