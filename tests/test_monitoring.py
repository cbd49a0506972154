"""Daily index, outages, city bias and lateness on small hand-worked logs."""

import datetime as dt
import os
from aerogauge.operators.aqi import station_aqi_hourly
from aerogauge.operators.clean import clean_readings
from aerogauge.operators.daily import station_daily_aqi
from aerogauge.operators.monitoring import sensor_city_bias, station_outages
from aerogauge.schemas import FEED_PAGE
from tests.helpers import envelopes, raw, reading


def _clean(spark, rows):
    return clean_readings(envelopes(spark, rows))


def test_day_needs_sixteen_hours_of_each_pollutant(spark):
    # 18:30 UTC is midnight in India, so hours 19 to 42 fall on 2 March there.
    rows = [reading(i, "S", "PM2.5", 19 + i, str(60 + i)) for i in range(16)]
    rows += [reading(100 + i, "S", "NO2", 19 + i, "30") for i in range(16)]
    rows += [reading(200 + i, "S", "CO", 19 + i, "90") for i in range(15)]
    rows += [reading(300 + i, "S", "BENZENE", 19 + i, "400") for i in range(16)]
    day = station_daily_aqi(station_aqi_hourly(_clean(spark, rows))).first()
    assert (day.day, day.hours, day.pm25, day.no2, day.co) == (dt.date(2026, 3, 2), 16, 67.5, 30.0, None)
    assert (day.pollutants_counted, day.aqi, day.insufficient_reason) == (2, None, "fewer than 3 pollutants")
    rows.append(reading(400, "S", "CO", 34, "90"))
    day = station_daily_aqi(station_aqi_hourly(_clean(spark, rows))).first()
    assert (day.aqi, day.dominant, day.category, day.insufficient_reason) == (90, "CO", "Satisfactory", None)


def test_outages_start_at_six_hours_and_stay_open_while_dark(spark):
    hours = {"A": [0, 5, 11, 20], "B": [0, 14], "C": [20]}
    rows = [reading(i, s, "PM10", h, "NA") for i, (s, h) in enumerate((s, h) for s in hours for h in hours[s])]
    got = {(r.station, r.last_seen.hour, r.back_at and r.back_at.hour, r.hours_dark)
           for r in station_outages(station_aqi_hourly(_clean(spark, rows))).collect()}
    assert got == {("A", 5, 11, 6), ("A", 11, 20, 9), ("B", 0, 14, 14), ("B", 14, None, 6)}


def test_bias_is_measured_against_the_median_of_the_city(spark):
    rows = [
        reading(1, "A", "PM10", 0, "10", city="Ambrel"), reading(2, "B", "PM10", 0, "20", city=" AMBREL "),
        reading(3, "C", "PM10", 0, "60", city="ambrel"), reading(4, "A", "PM10", 1, "10", city="Ambrel"),
        reading(5, "B", "PM10", 1, "20", city="Ambrel"), reading(6, "A", "PM10", 2, "99", city="Ambrel"),
        reading(7, "D", "PM10", 0, "99", city=" "), reading(8, "E", "PM10", 0, "99", city=None),
    ]
    got = {r.station: (r.hours, r.bias, r.mean_deviation) for r in sensor_city_bias(_clean(spark, rows)).collect()}
    assert got == {"A": (2, -7.5, 7.5), "B": (2, 2.5, 2.5), "C": (1, 40.0, 40.0)}
