"""Builders of small envelope tables for tests."""

from __future__ import annotations

import datetime as dt

from aerogauge import schemas


def raw(**over):
    # A reading made up for the tests.
    base = {
        "station": "Lighthouse Road 7 - ZK",
        "pollutant_id": "PM10",
        "city": "Port Ambrel",
        "state": "Northmere",
        "latitude": "12.5125",
        "longitude": "80.2075",
        "min_value": "31",
        "max_value": "118",
        "avg_value": "74",
        "last_update": "05-11-2026 14:00:00",
        "country": "India",
    }
    base.update(over)
    return tuple(base[f] for f in schemas.RAW_FIELDS)


def envelope(offset, event_time="2026-11-05T08:30:00+00:00", ingested_at="2026-11-05T09:41:07+00:00",
             raw_row="default", log_time=None, source="feed.test", schema_version=1, **raw_over):
    r = raw(**raw_over) if raw_row == "default" else raw_row
    lt = log_time or dt.datetime(2026, 11, 5, 9, 42)
    return (offset, 0, r[0] if r else None, lt, schema_version, source, ingested_at, event_time, r)


def envelopes(spark, rows):
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def reading(offset, station, pollutant, hour, avg, day=1, minute=30, **over):
    """An envelope for a reading at a UTC time on 2026-03-<day>."""
    ts = dt.datetime(2026, 3, day) + dt.timedelta(hours=hour, minutes=minute)
    iso = ts.strftime("%Y-%m-%dT%H:%M:%S+00:00")
    return envelope(offset, event_time=iso, station=station, pollutant_id=pollutant, avg_value=avg,
                    min_value="0", max_value="500", log_time=ts + dt.timedelta(hours=1), **over)
