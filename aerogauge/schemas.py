"""Schemas of the inputs and of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_FIELDS = (
    "station",
    "pollutant_id",
    "city",
    "state",
    "latitude",
    "longitude",
    "min_value",
    "max_value",
    "avg_value",
    "last_update",
    "country",
)

RAW_ROW = StructType([StructField(f, StringType()) for f in RAW_FIELDS])

ENVELOPE = StructType(
    [
        StructField("log_offset", LongType()),
        StructField("log_partition", IntegerType()),
        StructField("msg_key", StringType()),
        StructField("log_time", TimestampType()),
        StructField("schema_version", IntegerType()),
        StructField("source", StringType()),
        StructField("ingested_at", StringType()),
        StructField("event_time", StringType()),
        StructField("raw", RAW_ROW),
    ]
)

FEED_PAGE = StructType(
    [
        StructField("poll_id", LongType()),
        StructField("page_offset", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("total", LongType()),
        StructField("records", ArrayType(RAW_ROW)),
    ]
)

CATALOGUE_LOCATION = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField(
            "coordinates",
            StructType([StructField("latitude", DoubleType()), StructField("longitude", DoubleType())]),
        ),
        StructField("provider", StructType([StructField("name", StringType())])),
        StructField("datetimeLast", StringType()),
        StructField(
            "sensors",
            ArrayType(StructType([StructField("parameter", StructType([StructField("name", StringType())]))])),
        ),
    ]
)

QUERY_POINT = StructType(
    [
        StructField("point_id", LongType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("max_results", IntegerType()),
    ]
)

READINGS = StructType(
    [
        StructField("station", StringType()),
        StructField("pollutant", StringType()),
        StructField("event_time", TimestampType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("sub_index_min", DoubleType()),
        StructField("sub_index_max", DoubleType()),
        StructField("sub_index_avg", DoubleType()),
        StructField("quality_flags", ArrayType(StringType())),
        StructField("ingested_at", TimestampType()),
        StructField("processed_at", TimestampType()),
    ]
)

HOURLY_COLUMNS = (
    "station",
    "hour_ts",
    "city",
    "state",
    "latitude",
    "longitude",
    "pm25",
    "pm10",
    "no2",
    "so2",
    "co",
    "o3",
    "nh3",
    "pollutants_reporting",
    "aqi",
    "dominant",
    "category",
    "insufficient_reason",
)

# The four result tables and their primary keys.
RESULT_KEYS = {
    "station_completeness_24h": ("station", "window_end"),
    "station_pollutant_jumps": ("station", "pollutant", "hour_ts"),
    "station_pollutant_stuck": ("station", "pollutant", "hour_ts"),
}

READINGS_KEY = ("station", "pollutant", "event_time")
