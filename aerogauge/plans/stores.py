"""Jobs that write stored tables, over a folder of input tables.

Their outputs go to a fresh folder under the session's checkpoint root
(the shared folder named by ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerogauge.sinks.backfill import gold_backfill as backfill
from aerogauge.session import run_folder, use_utc
from aerogauge.sources.tables import read_envelopes


def gold_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute all four result tables from the raw log and upsert them."""
    root = run_folder(use_utc(spark), "gold")
    return backfill(spark, read_envelopes(spark, folder), root)
