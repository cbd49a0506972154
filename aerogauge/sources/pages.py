"""Landed feed pages and catalogue documents, flattened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogauge.schemas import RAW_FIELDS

PAGE_KEY = ("poll_id", "page_offset", "fetched_at")


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Pages landed twice are identical copies; keep one of each."""
    return pages.dropDuplicates(list(PAGE_KEY))


def snapshot_scan(pages: DataFrame) -> DataFrame:
    """One raw row per record of each distinct page, with its position.

    Failed pages (null records) and empty pages give no rows. Records the
    feed repeats across pages stay as separate rows.
    """
    return distinct_pages(pages).select(
        *PAGE_KEY, F.posexplode("records").alias("position", "r")
    ).select(
        "poll_id",
        "page_offset",
        F.col("position").cast("int").alias("position"),
        "fetched_at",
        *[F.col("r")[f].alias(f) for f in RAW_FIELDS],
    )


def poll_starts(pages: DataFrame) -> DataFrame:
    """Each poll's start: the earliest fetch time of its pages."""
    return pages.groupBy("poll_id").agg(F.min("fetched_at").alias("poll_start"))


def catalogue_scan(locations: DataFrame) -> DataFrame:
    """Catalogue documents flattened to id, name, coordinates, provider,
    last-seen text and the sensors' parameter names in stored order."""
    sensors = F.coalesce(F.col("sensors"), F.array())
    return locations.select(
        "id",
        "name",
        F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"),
        F.col("provider.name").alias("provider"),
        F.col("datetimeLast").alias("last_seen"),
        F.transform(sensors, lambda s: s["parameter"]["name"]).alias("parameters"),
    )
