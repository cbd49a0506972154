"""Shards of equal size that keep linked documents together."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogauge.operators.numbering import numbered
from aerogauge.session import checkpoint_root

# Groups with at least this share of all rows are joined by broadcast; there
# are at most this many of them.
LARGE_GROUPS = 1000


def _pick(values: list[int], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), index.cast("int") + 1)


def _running_members(asks: DataFrame) -> DataFrame:
    """Adds ``upto``: the members of all groups that ask for the same shard,
    from the largest group down to this one. Groups are sorted by range, so
    that no task sees all groups of a shard; one sum per range and shard
    reaches the driver."""
    order = [F.desc("members"), F.col("link")]
    asks = asks.repartitionByRange("to", *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sums = sorted(tuple(r) for r in asks.groupBy("to", "_part").agg(F.sum("members")).collect())
    begins, before = [], {}
    for to, part, members in sums:
        begins.append((to, part, before.get(to, 0)))
        before[to] = before.get(to, 0) + members
    begins = asks.sparkSession.createDataFrame(begins, "to int, _part int, _begin long")
    within = F.sum("members").over(Window.partitionBy("to", "_part").orderBy(*order))
    return asks.withColumn("_within", within).join(F.broadcast(begins), ["to", "_part"]).withColumn(
        "upto", F.col("_begin") + F.col("_within")).drop("_part", "_begin", "_within")


def propagate(labels: DataFrame, quota: list[int]) -> tuple[DataFrame, list[int]]:
    """Moves linked documents to the shards of their neighbours.

    ``labels`` counts the documents (``n``) of every ``link`` in every
    ``shard``. In each round a group asks for the shard that holds most of its
    members among those with room for all of them. A shard admits the groups
    that ask for it from the largest down, as long as they fit; the others ask
    again, knowing the room that is left. Rounds end when no waiting group fits
    anywhere. A shard that refuses a group has less than half of its room left,
    so there are few rounds.

    Returns every link with its ``members`` and its shard ``to`` (null if it fits
    nowhere whole), and the room left in each shard.
    """
    room = list(quota)
    waiting = labels.groupBy("link").agg(
        F.sum("n").alias("members"), F.map_from_entries(F.collect_list(F.struct("shard", "n"))).alias("held")
    ).checkpoint()
    placed = waiting.select("link", "members", F.lit(None).cast("int").alias("to")).limit(0)
    while True:
        # Most members first, then most room, then the lower number.
        choices = F.filter(
            F.array(*[
                F.struct(F.coalesce(F.element_at("held", F.lit(s)), F.lit(0)).alias("n"), F.lit(r).alias("room"),
                         F.lit(-s).alias("other"))
                for s, r in enumerate(room)
            ]),
            lambda c: c["room"] >= F.col("members"))
        asks = waiting.withColumn("to", -F.array_max(choices)["other"]).where(F.col("to").isNotNull())
        judged = _running_members(asks).withColumn("fits", F.col("upto") <= _pick(room, F.col("to"))).checkpoint()
        admitted = judged.where("fits").select("link", "members", "to")
        taken = {r["to"]: r["n"] for r in admitted.groupBy("to").agg(F.sum("members").alias("n")).collect()}
        if not taken:
            break
        room = [r - taken.get(s, 0) for s, r in enumerate(room)]
        placed = placed.unionByName(admitted)
        waiting = waiting.join(admitted, "link", "left_anti").checkpoint()
    return placed.unionByName(waiting.select("link", "members", F.lit(None).cast("int").alias("to"))).checkpoint(), room


def _with_groups(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """Joins the groups to their rows; rows without a group get nulls. Groups
    that hold a large share of all rows are few and are broadcast, so that no
    task takes all their rows."""
    large = F.col("members") * LARGE_GROUPS >= total
    hot = F.broadcast(groups.where(large))
    others = rows.join(hot, "link", "left_anti").join(groups.where(~large), "link", "left")
    return rows.join(hot, "link").unionByName(others)


def balanced_shards(documents: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deals all documents to ``shards`` shards whose row counts differ by one at most.

    Documents with equal texts are linked. Groups of them are placed whole by
    balanced label propagation. Groups that fit nowhere whole then fill the
    places left, the emptiest shard first, and are cut only at the ends of
    shards; the other documents fill every shard to its exact count. Null texts
    count as empty. Columns: key, size (UTF-8 bytes plus one), text_crc32, link,
    shard and slot, which numbers the rows of a shard from 0 without gaps.
    """
    checkpoint_root(documents.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(key).alias(key), (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"), F.xxhash64(content).alias("link"),
    ).checkpoint()
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    first = F.pmod(F.xxhash64(key), F.lit(shards)).cast("int").alias("shard")
    labels = rows.groupBy("link", first).agg(F.count("*").alias("n"))
    linked = labels.withColumn("members", F.sum("n").over(Window.partitionBy("link"))).where("members > 1")
    groups, room = propagate(linked.drop("members"), quota)
    dealt = _with_groups(rows, groups, total).withColumnRenamed("to", "shard").checkpoint()

    held = [q - r for q, r in zip(quota, room)]
    begin = list(accumulate(held, initial=0))[:-1]
    whole = numbered(dealt.where("shard is not null"), ["shard", "link", key], "_at", start=0).withColumn(
        "slot", F.col("_at") - _pick(begin, F.col("shard")))
    cut = dealt.where("shard is null and members is not null")
    single = numbered(dealt.where("members is null"), (), "_at", start=cut.count())
    # The places left, shard after shard from the emptiest on.
    order = sorted(range(shards), key=lambda s: (-room[s], s))
    ends = list(accumulate(room[s] for s in order))
    turn = F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in ends]), lambda e: e <= F.col("_at")))
    filled = numbered(cut, ["link", key], "_at", start=0).unionByName(single).withColumn("_turn", turn).withColumns({
        "shard": _pick(order, F.col("_turn")).cast("int"),
        "slot": F.col("_at") - _pick([e - room[s] for e, s in zip(ends, order)], F.col("_turn"))
        + _pick([held[s] for s in order], F.col("_turn")),
    })
    columns = [key, "size", "text_crc32", "link", "shard", "slot"]
    return whole.select(*columns).unionByName(filled.select(*columns))
