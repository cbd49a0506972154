"""Publishing feed pages to the raw log and reading it back."""

import datetime as dt
import os
import tempfile

from aerogauge import schemas
from aerogauge.sinks import rawlog
from tests.helpers import envelope, raw


def _page(spark, poll_id, fetched, records):
    return spark.createDataFrame([(poll_id, 0, fetched, len(records), records)], schemas.FEED_PAGE)


def test_a_poll_split_over_two_batches_keeps_its_start(spark, tmp_path):
    log, counts = str(tmp_path / "log"), str(tmp_path / "counts")
    t1 = dt.datetime(2026, 3, 7, 22, 30)
    row = lambda station, day: raw(station=station, last_update=f"{day:02}-03-2026 03:00:00")
    rawlog.publish(spark, _page(spark, 1, t1, [row("B", 8), row("A", 8), row("A", 7)]), log, counts, 0)
    later = spark.createDataFrame(
        [(1, 500, t1 + dt.timedelta(minutes=2), 5, [row("C", 8), row("B", 8), raw(station="D", last_update="junk")])], schemas.FEED_PAGE)
    for _ in range(2):
        rawlog.publish(spark, later, log, counts, 1)
    rows = rawlog.published_rows(spark, log).collect()
    assert sorted(r.station for r in rows) == ["A", "A", "B", "C", "D"] and {r.ingested_at for r in rows} == {t1}
    # Offsets follow the order of the page.
    order = rawlog.read_log(spark, log).orderBy("log_offset").collect()
    assert [r.raw.station for r in order] == ["B", "A", "A", "C", "D"]


def test_a_poll_reads_only_the_dates_it_lists(spark, tmp_path):
    log = str(tmp_path / "log")
    t1 = dt.datetime(2026, 3, 7, 22, 30)
    page = _page(spark, 1, t1, [raw(last_update=f"{d:02}-03-2026 03:00:00") for d in (5, 6, 7)])
    rawlog.publish(spark, page, log, str(tmp_path / "counts"), 0)
    new = rawlog.new_fingerprints(spark, _page(spark, 2, t1, [raw(last_update="06-03-2026 03:00:00")]), log)
    assert new.count() == 0
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [event_date" in plan or "PartitionFilters: [isnotnull(event_date" in plan


def test_an_adopted_log_is_written_by_the_tasks_that_read_it(spark, tmp_path):
    log = str(tmp_path / "log")
    rows = [envelope(n, last_update=f"0{5 + n % 2}-03-2026 03:00:00") for n in range(8)]
    rawlog.adopt(spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), schemas.ENVELOPE), log)
    assert sorted(r.log_offset for r in rawlog.read_log(spark, log).collect()) == list(range(8))
    # Four tasks with two dates each; no date's rows meet in one task.
    assert len(spark.read.parquet(log).inputFiles()) == 8
    assert spark.conf.get(rawlog.OPEN_FILES) == "0"
