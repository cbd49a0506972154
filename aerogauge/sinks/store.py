"""Parquet-backed tables with the two write disciplines the jobs need.

``ReadingsTable`` is append-only and partitioned by event date: a batch is
first reduced to one row per key, then anti-joined against the stored keys
of the dates it touches only, and the new rows are appended. Replaying a
batch finds its rows already stored and appends nothing.

``UpsertTable`` keeps last-write-wins tables without a table format: each
write lands in its own ``writer=W/batch_id=N`` folder. A writer that replays
a batch replaces that folder only, so streams, backfills and restarted jobs
never overwrite each other. A read keeps the row last written per key.
Only finished batches count: those in whose folder Spark has left its
``_SUCCESS`` file after all others. ``compact`` folds all finished batches into
one that takes their place.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from aerogauge.schemas import READINGS_KEY


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that fit a pattern, in any storage that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def read_marks(spark: SparkSession, path: str) -> set[str]:
    """Batch folders noted at a path, such as those already folded."""
    return {r.folder for r in spark.read.parquet(path).collect()} if _exists(spark, path) else set()


def add_marks(spark: SparkSession, path: str, folders: Sequence[str]) -> None:
    spark.createDataFrame([(f,) for f in folders], "folder string").coalesce(1).write.mode("append").parquet(path)


def stamp(value: dt.datetime | None = None) -> Column:
    """The write time stamped on rows, as a literal fixed when the write
    starts: if a lost block is recomputed, its rows get the same time."""
    if value is None:
        value = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value).cast("timestamp")


class ReadingsTable:
    """The validated readings, first write wins per (station, pollutant, event_time)."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = READINGS_KEY):
        self.spark = spark
        self.path = path
        self.key = list(key)

    def exists(self) -> bool:
        return _exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop("event_date", "batch")

    def insert_if_absent(self, rows: DataFrame, processed_at: Column | None = None, batch: str | None = None) -> int:
        """Appends the rows (one per key) whose key is not stored yet and
        returns how many rows of this batch are stored.

        A writer that may replay its batches names them: what a broken-off
        attempt has stored stays and counts as the batch's own, so a replay
        reports the same number. The rows' event dates (a handful per batch)
        prune the stored table to the partitions that they can collide with.
        """
        batch = batch or uuid.uuid4().hex
        new, own = rows, F.col("batch") == batch
        if self.exists():
            rows = new = rows.persist()
            dates = [r[0] for r in rows.select(F.to_date("event_time")).distinct().collect()]
            own &= F.col("event_date").isin(dates)
            stored = self.spark.read.parquet(self.path).where(F.col("event_date").isin(dates)).select(*self.key)
            new = rows.join(stored, self.key, "left_anti")
        new.withColumns({
            "processed_at": processed_at if processed_at is not None else stamp(),
            "event_date": F.to_date("event_time"),
            "batch": F.lit(batch),
        }).write.mode("append").partitionBy("event_date").parquet(self.path)
        rows.unpersist()
        return self.spark.read.parquet(self.path).where(own).count() if self.exists() else 0


class UpsertTable:
    """A last-write-wins table on a primary key."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.spark = spark
        self.path = path
        self.key = list(key)

    def exists(self) -> bool:
        return bool(self.folders())

    def folders(self, without: Collection[str] = ()) -> list[str]:
        """The ``writer=W/batch_id=N`` folders of all finished batches, but for
        those that a compaction has folded and those named in ``without``.

        Many batches written at once share the ``_SUCCESS`` file of their writer."""
        root = os.path.join(self.path, "writer=*")
        done = {os.path.dirname(f) for f in _matching(self.spark, os.path.join(root, "batch_id=*", "_SUCCESS"))}
        for writer in _matching(self.spark, os.path.join(root, "_SUCCESS")):
            done |= set(_matching(self.spark, os.path.join(os.path.dirname(writer), "batch_id=*")))
        names = {"/".join(d.split("/")[-2:]) for d in done}
        return sorted(names - set(without) - read_marks(self.spark, self._folded))

    def batches(self, folders: Sequence[str] | None = None) -> DataFrame:
        """All stored rows of some batches, by default of all in ``folders()``."""
        # A filter on the folders' columns, so Spark lists the table once and
        # leaves out what was not finished when the folders were named.
        folder = F.concat(F.lit("writer="), F.col("writer"), F.lit("/batch_id="), F.col("batch_id").cast("string"))
        return self.spark.read.parquet(self.path).where(folder.isin(list(self.folders() if folders is None else folders)))

    @property
    def _folded(self) -> str:
        return os.path.join(self.path, "_folded")

    def newest(self, batches: DataFrame) -> DataFrame:
        """The row last written per key among some batches."""
        w = Window.partitionBy(*self.key).orderBy(F.desc("updated_at"), F.desc("batch_id"), F.desc("writer"))
        return batches.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "writer")

    def read(self, keep_batch_id: bool = False) -> DataFrame:
        """The row last written per key, across all writers and batches. One
        batch, such as a compacted table, holds each key once and is read as it is."""
        folders = self.folders()
        rows = self.batches(folders)
        newest = self.newest(rows) if len(folders) > 1 else rows.drop("writer")
        return newest if keep_batch_id else newest.drop("batch_id")

    def count(self) -> int:
        """How many keys are stored; of the columns, only the key's are read."""
        folders = self.folders()
        keys = self.batches(folders).select(*self.key)
        return (keys.distinct() if len(folders) > 1 else keys).count()

    def changed(self, since: dt.datetime) -> DataFrame:
        """The current rows written strictly after ``since``. A key's newest row
        is also the newest of its rows since then, so older files are skipped."""
        folders = self.folders()
        recent = self.batches(folders).where(F.col("updated_at") > F.lit(since).cast("timestamp"))
        return (self.newest(recent) if len(folders) > 1 else recent.drop("writer")).drop("batch_id")

    def upsert(
        self, delta: DataFrame, batch_id: int | None = None, updated_at: Column | None = None, count: bool = True,
        writer: str = "direct",
    ) -> int | None:
        """Writes a delta, which holds each key once, stamping updated_at on
        every row, changed or not.

        A writer that may replay its batches, such as a stream, names itself
        and the batch; a write without ``batch_id`` stands for itself. Returns
        the row count, read back from what was written, unless ``count`` is
        false."""
        if batch_id is None:
            writer, batch_id = uuid.uuid4().hex, 0
        rows = delta.withColumn("updated_at", updated_at if updated_at is not None else stamp())
        folder = os.path.join(self.path, f"writer=w-{writer}", f"batch_id={batch_id}")
        rows.write.mode("overwrite").parquet(folder)
        return self.spark.read.parquet(folder).count() if count else None

    def compact(self) -> None:
        """Stores every key once, with its current row, in place of all batches
        written so far.

        The rows are written as one more batch, sorted so that reads of a time
        range skip files, and only then are the old batches marked as folded.
        Readers see the same rows at every moment, and batches that writers
        add meanwhile stay. Folded files are no longer read, but they are left
        in place: a reader may still hold them, and old files are for the
        storage's own clean-up rules. Run one compaction of a table at a time.
        """
        folders = self.folders()
        if len(folders) < 2:
            return
        rows = self.newest(self.batches(folders)).drop("batch_id")
        order = list(reversed(self.key))
        target = os.path.join(self.path, f"writer=w-{uuid.uuid4().hex}", "batch_id=0")
        rows.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(target)
        add_marks(self.spark, self._folded, folders)


def keyed_upsert(target: DataFrame, delta: DataFrame, key: Sequence[str], updated_at: Column | None = None) -> DataFrame:
    """The merge itself, as a plan: delta rows replace stored rows with their
    key or are added; other stored rows stay; nothing is deleted."""
    stamped = delta.withColumn("updated_at", updated_at if updated_at is not None else stamp())
    kept = target.join(delta.select(*key), list(key), "left_anti")
    return kept.unionByName(stamped, allowMissingColumns=True)


def insert_if_absent(target: DataFrame, batch: DataFrame, key: Sequence[str], processed_at: Column | None = None) -> DataFrame:
    """The insert itself, as a plan: the batch's rows whose key is not stored,
    stamped with processed_at (the batch must already be one row per key)."""
    new = batch.join(target.select(*key), list(key), "left_anti")
    return new.withColumn("processed_at", processed_at if processed_at is not None else stamp())
