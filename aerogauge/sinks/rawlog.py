"""The raw log: envelopes appended as Parquet segments, keyed by station.

Publishing takes a batch of feed pages, keeps each fingerprint's first
record, drops fingerprints the log already holds (the log itself is the
memory of what was published, so a restart forgets nothing), encodes the
rest as envelopes in the log's schema and appends them as one segment.
Segments are partitioned by the readings' date, so that a poll looks for its
fingerprints among the dates that it lists only.
A segment's folder carries the id of its writer, so replaying a batch replaces
its own output and no other writer's.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogauge import schemas
from aerogauge.functions.parse import feed_time
from aerogauge.operators.ingest import FINGERPRINT, first_per_fingerprint
from aerogauge.operators.numbering import numbered
from aerogauge.session import checkpoint_root
from aerogauge.sinks.store import _exists, stamp
from aerogauge.sources.pages import distinct_pages, poll_starts, snapshot_scan

LOG_PARTITIONS = 6
# A task with rows of more dates than it may hold open sorts the rest.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ssxxx"


def _folder(root: str, writer: str, segment: int) -> str:
    return os.path.join(root, f"writer=w-{writer}", f"segment={segment}")


def _earlier(spark: SparkSession, log_dir: str, segment: int | None, writer: str) -> DataFrame | None:
    """The log without the segment being written, so a replay sees what it saw."""
    if not _exists(spark, log_dir):
        return None
    log = spark.read.parquet(log_dir)
    return log if segment is None else log.where((F.col("segment") != segment) | (F.col("writer") != f"w-{writer}"))


def _event_date() -> Column:
    return F.to_date(feed_time(F.col("last_update")))


def new_fingerprints(
    spark: SparkSession, pages: DataFrame, log_dir: str, segment: int | None = None, writer: str = "direct",
    starts: DataFrame | None = None,
) -> DataFrame:
    """First records of the batch whose fingerprint the log does not hold yet."""
    starts = poll_starts(distinct_pages(pages)) if starts is None else starts
    first = first_per_fingerprint(snapshot_scan(pages).join(starts, "poll_id"))
    earlier = _earlier(spark, log_dir, segment, writer)
    if earlier is not None:
        # Equal fingerprints have equal dates. A poll lists a few dates only.
        dates = [r[0] for r in first.select(_event_date()).distinct().collect()]
        listed = F.col("event_date").isin([d for d in dates if d])
        earlier = earlier.where(listed | F.col("event_date").isNull() if None in dates else listed)
        seen = earlier.where("raw is not null").select(*[F.col("raw")[c].alias(f"_s_{c}") for c in FINGERPRINT])
        cond = [first[c].eqNullSafe(seen[f"_s_{c}"]) for c in FINGERPRINT]
        first = first.join(seen, cond, "left_anti")
    return first


def encode_envelopes(first: DataFrame, source: str, offset_base: int = 0) -> DataFrame:
    """Envelopes in the log's schema: the record untouched as ``raw``, the
    poll time as ``ingested_at`` and the reading time in UTC as ``event_time``
    (null when the feed time does not parse), keyed by station text."""
    event = feed_time(F.col("last_update"))
    raw = F.struct(*[F.col(f).alias(f) for f in schemas.RAW_FIELDS])
    key = F.coalesce(F.col("station"), F.lit(""))
    # Offsets follow the order in which the feed listed the records.
    first = numbered(first, ["poll_start", "poll_id", "page_offset", "position"], "log_offset", start=offset_base)
    return first.select(
        "log_offset",
        F.pmod(F.hash(key), F.lit(LOG_PARTITIONS)).cast("int").alias("log_partition"),
        key.alias("msg_key"),
        stamp().alias("log_time"),
        F.lit(1).alias("schema_version"),
        F.lit(source).alias("source"),
        F.date_format(F.col("poll_start"), ISO_INSTANT).alias("ingested_at"),
        F.date_format(event, ISO_SECONDS).alias("event_time"),
        raw.alias("raw"),
        F.col("poll_id"),
        _event_date().alias("event_date"),
    )


def _starts(spark: SparkSession, pages: DataFrame, counts_dir: str) -> DataFrame:
    """When each poll of the batch began, which an earlier batch may have seen."""
    starts = poll_starts(distinct_pages(pages))
    if not _exists(spark, counts_dir):
        return starts
    noted = spark.read.parquet(counts_dir).select("poll_id", "poll_start").join(starts, "poll_id", "left_semi")
    # The batch replaces what it noted itself, so what is known is fixed first.
    return starts.unionByName(noted).groupBy("poll_id").agg(F.min("poll_start").alias("poll_start")).checkpoint()


def publish(
    spark: SparkSession, pages: DataFrame, log_dir: str, counts_dir: str, segment: int, source: str = "feed",
    writer: str = "direct",
) -> None:
    """Appends the batch's new envelopes to the log as ``writer``'s segment ``segment``.

    The batch's per-poll fetched, published and skipped counts are written
    first (to ``counts_dir``), while the log does not yet hold the batch;
    then the envelopes. Both writes replace their own segment folder, so a
    replayed batch leaves the same result.
    """
    checkpoint_root(spark)
    starts = _starts(spark, pages, counts_dir)
    first = new_fingerprints(spark, pages, log_dir, segment, writer, starts)
    published = first.groupBy("poll_id").agg(F.count(F.lit(1)).alias("published"))
    fetched = snapshot_scan(pages).groupBy("poll_id").agg(F.count(F.lit(1)).alias("fetched"))
    zero = F.lit(0).cast("bigint")
    counts = (
        starts.join(fetched, "poll_id", "left")
        .join(published, "poll_id", "left")
        .select("poll_id", "poll_start", F.coalesce("fetched", zero).alias("fetched"), F.coalesce("published", zero).alias("published"))
        .withColumn("skipped", F.col("fetched") - F.col("published"))
    )
    counts.write.mode("overwrite").parquet(_folder(counts_dir, writer, segment))
    earlier = _earlier(spark, log_dir, segment, writer)
    base = 0 if earlier is None else earlier.agg(F.coalesce(F.max("log_offset") + 1, F.lit(0))).first()[0]
    encode_envelopes(first, source, int(base)).write.mode("overwrite").partitionBy("event_date").parquet(
        _folder(log_dir, writer, segment))


def published_rows(spark: SparkSession, log_dir: str) -> DataFrame:
    """The log's envelopes as published rows: poll, key, times and record fields."""
    log = spark.read.parquet(log_dir)
    return log.select(
        "poll_id",
        "msg_key",
        F.to_timestamp("ingested_at").alias("ingested_at"),
        F.to_timestamp("event_time").alias("event_time"),
        *[F.col("raw")[f].alias(f) for f in schemas.RAW_FIELDS],
    )


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The raw log as envelopes."""
    return spark.read.parquet(log_dir).select(*[f.name for f in schemas.ENVELOPE.fields])


def adopt(envelopes: DataFrame, log_dir: str) -> None:
    """Starts a published log with envelopes that were logged elsewhere.

    Every task writes the rows it reads, with a file open for each of their dates,
    so the log is neither shuffled nor sorted and no date meets in one task."""
    date = F.to_date(feed_time(F.col("raw")["last_update"]))
    rows = envelopes.withColumns({"poll_id": F.lit(None).cast("bigint"), "event_date": date})
    conf = envelopes.sparkSession.conf
    previous = conf.get(OPEN_FILES)
    try:
        conf.set(OPEN_FILES, "32")
        rows.write.partitionBy("event_date").parquet(_folder(log_dir, "adopted", 0))
    finally:
        conf.set(OPEN_FILES, previous)


def segment(spark: SparkSession, log_dir: str, writer: str, number: int) -> DataFrame:
    """The envelopes of one published segment."""
    rows = spark.read.parquet(log_dir).where((F.col("writer") == f"w-{writer}") & (F.col("segment") == number))
    return rows.select(*[f.name for f in schemas.ENVELOPE.fields])
