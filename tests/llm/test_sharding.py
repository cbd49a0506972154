import zlib

import pytest

from aerogauge.llm import sharding


@pytest.mark.parametrize("copies,split", [(5, 0), (500, 1)])
def test_shards_are_equal_and_groups_stay_together(spark, copies, split):
    texts = [f"text {i}" for i in range(400)] + [f"group {i % 40}" for i in range(200)] + ["hot"] * copies + [None, "", "é"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.balanced_shards(df).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    counts, groups = {}, {}
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        counts.setdefault(r["shard"], []).append(r["slot"])
        groups.setdefault(data, set()).add(r["shard"])
    assert all(sorted(c) == list(range(len(c))) for c in counts.values())
    assert max(map(len, counts.values())) - min(map(len, counts.values())) <= 1
    # Only a group larger than a shard is cut.
    assert sum(len(g) > 1 for g in groups.values()) == split


@pytest.mark.parametrize("seed", range(3))
def test_large_groups_that_fit_are_never_cut(spark, seed):
    # Four groups of 100 in eight shards of 125.
    texts = [f"{seed} group {i % 4}" for i in range(400)] + [f"{seed} text {i}" for i in range(600)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards = {}
    for r in sharding.balanced_shards(df).collect():
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert all(len(s) == 1 for s in shards.values())


def test_groups_go_to_the_shard_of_most_members_with_room(spark):
    labels = [(1, 0, 5), (1, 1, 3), (2, 0, 4), (2, 2, 2), (3, 1, 1), (3, 0, 1), (4, 2, 30)]
    df = spark.createDataFrame(labels, "link long, shard int, n long")
    placed, room = sharding.propagate(df, [9, 8, 7])
    # Group 1 takes shard 0; group 2 no longer fits there and asks for shard 2;
    # group 3 finds no room in shard 0; group 4 fits nowhere.
    assert {r["link"]: r["to"] for r in placed.collect()} == {1: 0, 2: 2, 3: 1, 4: None}
    assert room == [1, 6, 1]


def test_fewer_rows_than_shards(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text string")
    assert len({r["shard"] for r in sharding.balanced_shards(df).collect()}) == 2
    assert sharding.balanced_shards(df.limit(0)).count() == 0
