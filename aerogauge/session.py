"""Session settings and shared working folders."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


# Generated methods above this many bytes of bytecode are not compiled by the
# JIT and run interpreted; stages whose code would exceed it (the validation
# stage, with dozens of parsing expressions) run without whole-stage code
# generation instead, which is faster for them.
HUGE_METHOD_LIMIT = "8000"


def use_utc(spark: SparkSession) -> SparkSession:
    """All timestamps are UTC instants; pin the session zone so that parsing
    and formatting never depend on the machine's zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "aerogauge") -> SparkSession:
    """A session for local runs and tests. On a cluster, the platform's own
    session is used instead and only the zone is pinned."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.hugeMethodLimit", HUGE_METHOD_LIMIT)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that all machines share. Only
    in local mode may it be unset; a fresh local folder then serves instead.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="aerogauge-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in the Python workers of all executors,
    once for each application."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="aerogauge-"), "aerogauge_package")
    context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package)))
    _shipped.add(context.applicationId)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "aerogauge", f"{name}-{uuid.uuid4().hex[:12]}")
