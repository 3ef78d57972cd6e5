"""The ledger of files already published: table form, per-run folders and JSON snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.functions.urls import url_key
from docharvest.schemas import LEDGER, LEDGER_JSON

LEDGER_COLUMNS = ["source_file_url", "url_key", "last_modified", "last_seen", "target_year"]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER)


def ledger_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows with ``url_key`` recomputed from the file URL."""
    return ledger.select(
        "source_file_url",
        url_key(F.col("source_file_url")).alias("url_key"),
        "last_modified",
        "last_seen",
        "target_year",
    )


def load_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a ledger table; a missing path is an empty ledger, an unreadable one is an error."""
    if not path_exists(spark, path):
        return ledger_rows(empty_ledger(spark))
    return ledger_rows(spark.read.schema(LEDGER).format(fmt).load(path))


def read_ledger_folders(spark: SparkSession, root: str, exclude_run: str | None = None) -> DataFrame:
    """Rows of the per-run ledger folders ``<root>/run_id=<id>`` written by earlier runs.

    A run's folder is written last, after its manifest, and Spark marks it once it is
    whole; folders without the mark are left out. ``exclude_run`` leaves out the folder of
    the run being (re)done, so a replay finds the same new files as the interrupted attempt.
    """
    folders = [f"{root}/{name}" for name in child_names(spark, root) if name.startswith("run_id=")]
    complete = [folder for folder in folders if path_exists(spark, f"{folder}/_SUCCESS")]
    if not complete:
        return empty_ledger(spark)
    df = spark.read.schema(LEDGER).option("basePath", root).parquet(*complete)
    if exclude_run is not None:
        df = df.where(~F.col("run_id").eqNullSafe(exclude_run))
    return df.select(*LEDGER.fieldNames())


def _iso_seconds(c):
    """'yyyy-MM-ddTHH:mm:ss' text (no zone) read as a UTC instant."""
    return F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))


def load_ledger_json(dumps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Snapshot bodies (one JSON object keyed by file URL) to ledger rows.

    Returns ``(rows, bad_dumps)``: one row per (dump_name, member), and the
    dumps whose body is not a JSON object, which are reported, not guessed at.
    """
    parsed = dumps.select("dump_name", F.from_json("body", LEDGER_JSON).alias("members"))
    bad = parsed.where(F.col("members").isNull()).select("dump_name", F.lit("not_a_json_object").alias("reject_reason"))
    rows = parsed.select("dump_name", F.explode("members").alias("source_file_url", "m")).select(
        "dump_name",
        "source_file_url",
        url_key(F.col("source_file_url")).alias("url_key"),
        _iso_seconds(F.col("m.last_modified")).alias("last_modified"),
        _iso_seconds(F.col("m.last_seen")).alias("last_seen"),
        F.col("m.target_year").alias("target_year"),
    )
    return rows, bad
