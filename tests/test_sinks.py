"""Insert-if-absent and keyed upsert laws on stored tables."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from aerogauge.sinks.store import UpsertTable, keyed_upsert
from tests.helpers import envelopes, reading


def test_keyed_upsert_last_write_wins(spark):
    root = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    t = UpsertTable(spark, os.path.join(root, "t"), ["k"])
    t.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    t.upsert(spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"))
    t.upsert(spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"), batch_id=1)
    assert sorted((r.k, r.v) for r in t.read().collect()) == [(1, "a"), (2, "c"), (3, "d")]
    plan = keyed_upsert(
        spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"),
        spark.createDataFrame([(2, "z")], "k int, v string"),
        ["k"],
    )
    assert sorted((r.k, r.v) for r in plan.collect()) == [(1, "a"), (2, "z")]
    assert plan.where(F.col("updated_at").isNotNull()).count() == 1


def test_one_batch_is_read_without_a_shuffle(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "t"), ["k"])
    table.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    long_ago = dt.datetime(2020, 1, 1)
    assert "Exchange" not in table.changed(long_ago)._jdf.queryExecution().executedPlan().toString()
    assert table.count() == table.changed(long_ago).count() == 2
    table.upsert(spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"))
    assert table.count() == 3
    assert sorted((r.k, r.v) for r in table.changed(long_ago).collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_tables_from_shared_readings_are_equal_and_shuffle_nothing_again(spark):
    from aerogauge.operators.clean import clean_readings, readings_per_time
    from aerogauge.plans.gold import gold_from_clean

    # Every reading comes twice, once revised; the last hour has no value.
    rows = [reading(2 * h + again, "A", p, h, "NA" if h == 30 else str(40 + 200 * (h % 7 == 0) + again))
            for p in ("PM10", "NO2") for h in range(31) for again in (0, 1)]
    clean = clean_readings(envelopes(spark, rows))
    times = readings_per_time(clean).repartition("station").persist()
    shared, plain = gold_from_clean(clean, times=times), gold_from_clean(clean).as_dict()
    for name, df in shared.as_dict().items():
        assert sorted(map(repr, df.collect())) == sorted(map(repr, plain[name].collect())) != []
    for df in (shared.jumps, shared.stuck):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[0]
    times.unpersist()


def test_writers_never_overwrite_each_other(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "t"), ["k"])
    rows = lambda *r: spark.createDataFrame(list(r), "k int, v string")
    table.upsert(rows((1, "a")), batch_id=0, writer="stream")
    table.upsert(rows((2, "late")))
    table.upsert(rows((3, "b")), batch_id=1, writer="stream")
    table.upsert(rows((4, "c")), batch_id=0, writer="restarted")
    table.upsert(rows((3, "again")), batch_id=1, writer="stream")
    assert {r["k"]: r["v"] for r in table.read().collect()} == {1: "a", 2: "late", 3: "again", 4: "c"}


def test_compaction_replaces_the_table_and_keeps_later_writes(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "t"), ["k"])
    rows = lambda *r: spark.createDataFrame(list(r), "k int, v string")
    for n in range(3):
        table.upsert(rows((1, f"v{n}"), (10 + n, "x")), batch_id=n, writer="stream")
    held = table.read()
    before = sorted(map(tuple, held.collect()))
    table.compact()
    assert table.batches().count() == 4
    assert sorted(map(tuple, table.read().collect())) == before
    assert sorted(map(tuple, held.collect())) == before
    table.compact()
    assert table.batches().count() == 4
    table.upsert(rows((1, "new")), batch_id=3, writer="stream")
    assert {r["k"]: r["v"] for r in table.read().collect()} == {1: "new", 10: "x", 11: "x", 12: "x"}
    table.compact()
    assert table.batches().count() == 4


def test_changed_rows_are_filtered_at_the_scan(spark, tmp_path):
    import datetime as dt

    table = UpsertTable(spark, str(tmp_path / "t"), ["k"])
    for day, values in ((1, [(1, "a"), (2, "b")]), (2, [(1, "c"), (3, "d")]), (3, [(3, "e")])):
        at = F.lit(dt.datetime(2026, 5, day)).cast("timestamp")
        table.upsert(spark.createDataFrame(values, "k int, v string"), updated_at=at)
    got = table.changed(dt.datetime(2026, 5, 1))
    assert sorted((r.k, r.v) for r in got.collect()) == [(1, "c"), (3, "e")]
    assert "GreaterThan(updated_at" in got._jdf.queryExecution().executedPlan().toString()
