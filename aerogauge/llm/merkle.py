"""Merkle manifests: one root digest for a table, and a proof for every row."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogauge.operators.numbering import numbered
from aerogauge.session import run_folder

FAN_BITS = 4  # sixteen nodes make a run
BLOCK_BITS = 12
# Levels from here on join the subroots; trees of one group are never this high.
TOP = 16

# Every leaf climbs from its run to the root. A step puts the leaf's own folded
# digest in its place in the run and hashes the run anew. The siblings above a
# run are the same for all its leaves, so only the first one, the lead, gathers them.
CLIMB = """
WITH RECURSIVE climb (id, leaf, spot, lead, level, place, nth, folded, run, above, subroot, root) AS (
  SELECT id, leaf, spot, lead, level, place, nth, now, IF(alone, X'', NULL), X'', IF(alone, leaf, NULL), leaf
  FROM {leaves}
  UNION ALL
  SELECT c.id, c.leaf, c.spot, c.lead, n.up_level, n.up_place, n.up_nth,
    unhex(sha2(lower(hex(overlay(n.run PLACING c.folded FROM 32 * c.nth + 1 FOR 32))), 256)),
    IF(c.spot = c.lead, coalesce(c.run, n.run), NULL),
    IF(c.spot = c.lead AND c.run IS NOT NULL,
       concat(c.above, substring(n.run, 1, 32 * c.nth), substring(n.run, 32 * c.nth + 33)), c.above),
    IF(c.spot = c.lead, coalesce(c.subroot, IF(n.whole_group, n.digest, NULL)), NULL),
    IF(c.spot = c.lead, n.digest, NULL)
  FROM climb c JOIN {nodes} n ON c.level = n.level AND c.place = n.place AND shiftright(c.spot, 12) = n.block
)
SELECT id, leaf, spot, lead, folded, run, above, subroot, root FROM climb WHERE level IS NULL
"""


def hash_text(text: Column) -> Column:
    """SHA-256 of a text or of bytes, as bytes."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its text, or ``-`` for null."""
    written = [f.cast("string") for f in fields]
    return hash_text(F.concat(*[
        F.coalesce(F.concat(F.octet_length(w).cast("string"), F.lit(":"), w), F.lit("-")) for w in written]))


def _height(members: Column) -> Column:
    """How many levels of runs lie above ``members`` nodes until one is left."""
    return sum(((members > (1 << FAN_BITS * k)).cast("int") for k in range(TOP - 1)), F.lit(0))


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per run of sixteen neighbours within a tree, with the run's digests."""
    ordered = F.array_sort(F.collect_list(F.struct("at", F.hex("digest").alias("digest"))))
    run = F.lower(F.array_join(F.transform(ordered, lambda n: n["digest"]), ""))
    return (
        nodes.groupBy("tree", F.shiftright("at", FAN_BITS).alias("run_at"), "group_rank", "height")
        .agg(run.alias("run"), F.min("low").alias("low"), F.max("high").alias("high"))
        .select("tree", F.col("run_at").alias("at"), "group_rank", "height", hash_text(F.col("run")).alias("digest"),
                F.unhex("run").alias("run"), "low", "high")
    )


def _raise(spark: SparkSession, nodes: DataFrame, height: int, folder: str, base: int) -> tuple[DataFrame, list[DataFrame]]:
    """Builds all runs above ``nodes``, each level a written table. Returns the
    top node of every tree and the levels."""
    tops, levels = nodes.where("height = 0"), []
    for level in range(1, height + 1):
        path = os.path.join(folder, f"level-{base + level}")
        _parents(nodes.where(F.col("height") >= level)).write.parquet(path)
        nodes = spark.read.parquet(path)
        levels.append(nodes.withColumn("level", F.lit(base + level)))
        tops = tops.unionByName(nodes.where(F.col("height") == level).drop("run"))
    return tops, levels


def _linked(nodes: DataFrame, groups: int) -> DataFrame:
    """Adds where each node's parent is: its level and place, and the node's
    place in the run. A group's top node belongs to a run of groups."""
    inside = F.col("height") > F.col("level") % TOP
    joined = (F.col("level") < TOP) & F.lit(groups > 1)
    return nodes.select(
        "*", (F.col("tree") + F.col("at")).alias("place"),
        F.when(inside, F.col("level") + 1).when(joined, F.lit(TOP + 1)).alias("up_level"),
        F.when(inside, F.col("tree") + F.shiftright("at", FAN_BITS))
        .when(joined, F.shiftright("group_rank", FAN_BITS)).alias("up_place"),
        F.when(inside, F.col("at")).otherwise(F.col("group_rank")).bitwiseAND(F.lit((1 << FAN_BITS) - 1))
        .cast("int").alias("up_nth"),
        ((F.col("level") < TOP) & ~inside).alias("whole_group"),
    )


def _blocks(low: str, high: str) -> Column:
    """The blocks of leaves between two leaves. Joins also meet on the block,
    so that no row of a large tree meets more than a block of leaves."""
    return F.explode(F.sequence(F.shiftright(low, BLOCK_BITS), F.shiftright(high, BLOCK_BITS))).alias("block")


def prove(documents: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
          received: Mapping[str, str] | None = None, key: str = "doc_id", group: str = "source") -> DataFrame:
    """Records a table in a Merkle tree and checks every row against its root.

    A row's ``fields`` make a leaf. Leaves of one ``group`` ascend by ``key``;
    every sixteen neighbours make a node, level by level, until one is left.
    These subroots, ordered by group (null first), make the root in the same
    way. ``received`` names columns that hold what a field contains now; the
    leaf made from them is folded with the recorded siblings up to the root,
    so a row is verified exactly when nothing in it has changed.

    Fields may be null. Rows with equal keys, null ones included, are ordered by
    their leaves. An empty table gives no rows. Columns: the key, leaf,
    subroot, root, proof_sha256 (digest of all siblings), folded_root, all in
    lower-case hex, and verified.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "merkle")
    now = [F.col((received or {}).get(f, f)) for f in fields]
    hashed = os.path.join(folder, "rows")
    documents.select(
        F.col(key).alias("id"), F.col(group).alias("grp"), leaf_digest([F.col(f) for f in fields]).alias("leaf"),
        leaf_digest(now).alias("now")).write.parquet(hashed)
    rows = numbered(spark.read.parquet(hashed), ["grp", "id", "leaf"], "spot", start=0)
    spans = rows.groupBy("grp").agg(F.min("spot").alias("tree"), F.max("spot").alias("last"))
    spans = numbered(spans, ["grp"], "group_rank", start=0).withColumn(
        "height", _height(F.col("last") - F.col("tree") + 1)).checkpoint()
    groups, height = spans.agg(F.count("*"), F.max("height")).first()

    path = os.path.join(folder, "leaves")
    placed = spans.select(F.col("grp").alias("_grp"), "tree", "group_rank", "height", _blocks("tree", "last"))
    rows.join(placed, (F.shiftright("spot", BLOCK_BITS) == F.col("block")) & F.col("grp").eqNullSafe(F.col("_grp"))).select(
        "id", "leaf", "now", "spot", "tree", "group_rank", "height", (F.col("spot") - F.col("tree")).alias("at"),
    ).write.parquet(path)
    leaves = spark.read.parquet(path)

    start = leaves.select("tree", "at", "group_rank", "height", F.col("leaf").alias("digest"),
                          F.col("spot").alias("low"), F.col("spot").alias("high"))
    tops, levels = _raise(spark, start, height or 0, folder, 0)
    above = spark.range(1).select(_height(F.lit(groups))).first()[0]
    zero = F.lit(0).cast("long")
    tops = tops.withColumns({"tree": zero, "at": F.col("group_rank"), "group_rank": zero, "height": F.lit(above)})
    levels += _raise(spark, tops, above, folder, TOP)[1]
    if not levels:
        levels = [start.limit(0).withColumns({"run": F.lit(b""), "level": F.lit(0)})]
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    nodes = _linked(nodes, groups).select("level", "place", "digest", "run", "up_level", "up_place", "up_nth",
                                          "whole_group", _blocks("low", "high"))
    first = F.col("spot") - F.col("at").bitwiseAND(F.lit((1 << FAN_BITS) - 1))
    climbers = _linked(leaves.withColumn("level", F.lit(0)), groups).select(
        "id", "leaf", "now", "spot", first.alias("lead"), F.col("up_level").alias("level"),
        F.col("up_place").alias("place"), F.col("up_nth").alias("nth"), F.col("whole_group").alias("alone"))

    climbed = os.path.join(folder, "climbed")
    limit = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    try:
        spark.sql(CLIMB, leaves=climbers, nodes=nodes).write.parquet(climbed)
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", limit)
    return _proofs(spark.read.parquet(climbed), key)


def _proofs(climbed: DataFrame, key: str) -> DataFrame:
    """Joins every leaf to what the lead of its run has gathered."""
    leads = climbed.where("spot = lead").select("lead", "run", "above", "subroot", "root")
    own = climbed.select("id", "leaf", "folded", "lead", (F.col("spot") - F.col("lead")).cast("int").alias("nth"))
    siblings = F.expr("concat(substring(run, 1, 32 * nth), substring(run, 32 * nth + 33), above)")

    def text(digest: str) -> Column:
        return F.lower(F.hex(digest)).alias(digest)

    return own.join(leads, "lead").select(
        F.col("id").alias(key), text("leaf"), text("subroot"), text("root"),
        F.sha2(F.lower(F.hex(siblings)).cast("binary"), 256).alias("proof_sha256"),
        F.lower(F.hex("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
