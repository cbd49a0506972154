"""Readers of the input tables with their declared schemas.

Each reader takes the folder holding the tables; the scan is lazy, so filters
and column choices of later steps reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerogauge import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log: one row per message, the feed row kept as a struct."""
    return spark.read.schema(schemas.ENVELOPE).parquet(table_path(folder, "envelopes"))


def read_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages of feed polls, each holding up to 500 raw records."""
    return spark.read.schema(schemas.FEED_PAGE).parquet(table_path(folder, "feed_pages"))


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Location documents of the sensor catalogue."""
    return spark.read.schema(schemas.CATALOGUE_LOCATION).parquet(table_path(folder, "station_catalogue"))


def read_query_points(spark: SparkSession, folder: str) -> DataFrame:
    """'Near me' requests: one point per row, with the result count asked for."""
    return spark.read.schema(schemas.QUERY_POINT).parquet(table_path(folder, "query_points"))
