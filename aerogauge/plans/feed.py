"""Feed-page and catalogue jobs over a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerogauge.operators import ingest, profile
from aerogauge.session import run_folder, use_utc
from aerogauge.sinks import rawlog
from aerogauge.sources import pages as pg
from aerogauge.sources.tables import read_catalogue, read_envelopes, read_feed_pages


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_pages(use_utc(spark), folder)


def _records_and_starts(spark: SparkSession, folder: str):
    pages = _pages(spark, folder)
    return pg.snapshot_scan(pages), pg.poll_starts(pg.distinct_pages(pages))


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per record of the landed pages."""
    return pg.snapshot_scan(_pages(spark, folder))


def feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes every new fingerprint of the landed pages to a raw log (a
    fresh one under the checkpoint root) and returns the published rows."""
    root = run_folder(use_utc(spark), "feed_log")
    log_dir = os.path.join(root, "log")
    rawlog.publish(spark, _pages(spark, folder), log_dir, os.path.join(root, "poll_counts"), 0)
    return rawlog.published_rows(spark, log_dir)


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: fetched, published and skipped records."""
    pages = _pages(spark, folder)
    return ingest.ingest_counts(pages, ingest.envelopes_from_pages(pages))


def pagination_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: duplicated and missed slots."""
    return ingest.pagination_leaks(_pages(spark, folder))


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: age of its readings."""
    return profile.feed_freshness(*_records_and_starts(spark, folder))


def freshness_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: readings in five age buckets."""
    return profile.freshness_histogram(*_records_and_starts(spark, folder))


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: stations, coordinates and missing averages."""
    return profile.feed_profile(snapshot_scan(spark, folder))


def pollutant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: rows per pollutant id."""
    return profile.pollutant_counts(snapshot_scan(spark, folder))


def feed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields the raw records carry."""
    return profile.feed_fields(snapshot_scan(spark, folder))


def city_station_search(spark: SparkSession, folder: str, term: str = "varunagar") -> DataFrame:
    """Stations in the feed whose city contains a term."""
    return profile.city_station_search(snapshot_scan(spark, folder), term)


def _catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return read_catalogue(use_utc(spark), folder)


def catalogue_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened catalogue documents."""
    return pg.catalogue_scan(_catalogue(spark, folder))


def station_census(spark: SparkSession, folder: str) -> DataFrame:
    """Census of the sensor catalogue."""
    return profile.station_census(catalogue_scan(spark, folder))


def census_by_pollutant(spark: SparkSession, folder: str) -> DataFrame:
    """Locations per index pollutant."""
    return profile.census_by_pollutant(catalogue_scan(spark, folder))


def top_providers(spark: SparkSession, folder: str) -> DataFrame:
    """The eight largest data providers."""
    return profile.top_providers(_catalogue(spark, folder))


def feed_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every reading the feed listed reached the raw log, per poll."""
    return ingest.feed_log_audit(_pages(spark, folder), read_envelopes(spark, folder))
