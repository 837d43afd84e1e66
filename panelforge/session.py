"""Session settings and shared work folders."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings this library's plans are written for: adaptive execution with
# skew splitting, UTC timestamps, Arrow transfer for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# The JVM never compiles methods above this many bytes; it interprets them, many times slower.
HUGE_METHOD = "spark.sql.codegen.hugeMethodLimit"
COMPILED_METHOD_BYTES = 8000

# What sets how much compressed data one task takes from files, and from a shuffle.
TASK_SIZES = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
SMALL_TASK_BYTES = 8 << 20


def build_session(master: str | None = None, app_name: str = "panelforge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (explicit ``conf`` wins)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def compile_wide_rows(spark: SparkSession) -> None:
    """Let Spark split the code of very wide projections, so that the JVM compiles all of it.

    Typing dozens of columns in one generated method passes the JVM's size limit.  This
    lowers Spark's own limit for the session, as its documentation advises for HotSpot; a
    lower one stays.
    """
    if int(spark.conf.get(HUGE_METHOD)) > COMPILED_METHOD_BYTES:
        spark.conf.set(HUGE_METHOD, COMPILED_METHOD_BYTES)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside have more and smaller tasks, for steps that hold far more than they read.

    Spark sizes tasks by compressed bytes.  Typed rows take ten times as much memory when they
    are sorted, and twenty times when every value becomes a row, so tasks of the usual size
    spill.  Lower settings stay as they are, and the session gets its own back.
    """
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    before = {key: spark.conf.get(key, None) for key in TASK_SIZES if in_bytes(spark.conf.get(key)) > SMALL_TASK_BYTES}
    try:
        for key in before:
            spark.conf.set(key, SMALL_TASK_BYTES)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A session on one machine may leave it unset; it then gets a new temporary
    folder.  On a cluster the setting is required, because a folder of one
    machine would be invisible to the other executors.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelforge-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/panelforge/{name}-{uuid.uuid4().hex[:12]}"


def reusable(df: DataFrame) -> DataFrame:
    """``df`` computed once for a job that reads it in several passes.

    The rows are written as a Parquet table under the shared checkpoint folder
    and read back: lineage is cut, a lost executor does not force the upstream
    scans and shuffles to run again, and each pass reads only the columns it
    needs.  Select the needed columns first; the table stays in the checkpoint
    folder until that is cleaned.
    """
    path = work_dir(df.sparkSession, "reuse")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
