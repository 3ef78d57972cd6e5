"""Spark session settings and the shared folder used for job outputs and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Paths of the copies written since the innermost temporary_copies block began; None outside of one.
_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)

# Settings the jobs rely on. UTC makes timestamp text and parsing zone-free;
# AQE coalesces small shuffles, splits skewed join partitions and turns joins
# whose side proves small at run time into broadcast joins; small Arrow batches
# bound executor memory when whole pages travel to the HTML reader.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Spark's setting for the size of the batches in which tasks hand rows to Python, and its value while pages are read.
BATCH_BYTES, SMALL_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def build_session(master: str | None = None, app_name: str = "docharvest", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (overridable by ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_root(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and it is
    only read; a cluster session without it is an error. In a local session
    without it, a fresh local folder is created and registered so that
    checkpoints and job outputs have a home.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors; "
                "a machine-local folder would lose job outputs when an executor is lost"
            )
        root = tempfile.mkdtemp(prefix="docharvest-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unique folder under the checkpoint root for one job's outputs; the first write creates it."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Write ``df`` as a table in the checkpoint folder now and continue from the written copy.

    Used on small intermediate tables that several later steps read (sections,
    listings, candidates): the work above them, HTML reading included, then
    runs once instead of once per reader, and a lost executor does not force
    it to be redone. Writing Parquet takes one job (a reliable RDD checkpoint
    would compute its input twice), and the copy keeps column pruning and the
    size statistics adaptive execution uses to choose join strategies.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "cut")
    if (copies := _copies.get()) is not None:
        copies.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Tasks that start inside the block hand rows to Python in small batches, whatever the session is set to.

    A Python worker holds two batches at a time. At Spark's own 64 MB these take far more memory than the page that
    is being read.
    """
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, SMALL_BATCH)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Delete the copies that :func:`cut_lineage` wrote inside the block when it ends, also by an error.

    Write what the block works out before it ends: tables that still read from a copy can't be used afterwards.
    """
    copies: list[str] = []
    token = _copies.set(copies)
    try:
        yield
    finally:
        _copies.reset(token)
        for copy in copies:
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(copy)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
