"""Consecutive numbers for all rows of a table, without one task seeing them all."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogauge.session import checkpoint_root


def numbered(df: DataFrame, order: Sequence[Column | str] = (), name: str = "rank", start: int = 1) -> DataFrame:
    """Adds consecutive numbers from ``start``, in the given order if there is one.

    Rows are sorted by range into partitions, whose sizes give the number at
    which each partition begins. The sorted rows are checkpointed first, as a
    second sort could draw other ranges. Only one count per partition reaches
    the driver.
    """
    checkpoint_root(df.sparkSession)
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = df.withColumn("_position", F.monotonically_increasing_id()).checkpoint()
    part, within = F.shiftright("_position", 33), F.col("_position").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted(tuple(r) for r in placed.groupBy(part.alias("part")).count().collect())
    before = accumulate((n for _, n in sizes), initial=start)
    begins = df.sparkSession.createDataFrame(
        [(p, b) for (p, _), b in zip(sizes, before)], "_part long, _begin long")
    return placed.join(F.broadcast(begins), part == F.col("_part")).withColumn(
        name, F.col("_begin") + within).drop("_position", "_part", "_begin")
