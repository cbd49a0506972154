"""Newest row per group, and global rankings of per-entity rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogauge.operators.numbering import numbered


def latest_per(df: DataFrame, keys: Sequence[str], ts_col: str) -> DataFrame:
    """The row with the largest ``ts_col`` in each group of ``keys``.

    ``row_number() == 1`` is planned as a group limit: each task keeps only
    its newest row per key before the shuffle, so a key with many rows sends
    one row per task, not all of them.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def ranked(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds a 1-based rank in the given order, without one task sorting all rows."""
    return numbered(df, order, name).withColumn(name, F.col(name).cast("int"))


def top_ranked(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows in the given order, with their rank; each task keeps
    only its own first k before rows meet in one place."""
    place = F.row_number().over(Window.orderBy(*order)).cast("int")
    return df.withColumn(name, place).where(F.col(name) <= k)
