"""A ledger stored by key, so that testing candidates against it never moves the ledger.

The table is bucketed by ``url_key``. A join on that key shuffles the candidates of a run to the buckets and reads
each bucket where it lies, while a plain ledger is shuffled as a whole in every run, however few candidates there are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.sources.ledger import LEDGER_COLUMNS, child_names


class KeyedLedger:
    """The ledger in ``folder``, one row per url_key; the first row that arrives for a key stays.

    ``buckets`` (by default as many as the session's shuffle partitions) counts for a new ledger only: the number
    of an existing one is read from its folder's name. Every
    addition writes up to one file for each bucket. Adding ``rows()`` to a ledger in a new folder merges them, and
    is also the way to another number of buckets.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        stored = [int(name.removeprefix("buckets=")) for name in child_names(spark, folder) if name.startswith("buckets=")]
        self.buckets = stored[0] if stored else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"keyed_ledger_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        location = f"{folder}/buckets={self.buckets}".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (source_file_url STRING, url_key STRING, last_modified TIMESTAMP, "
            f"last_seen TIMESTAMP, target_year STRING) USING parquet "
            f"CLUSTERED BY (url_key) SORTED BY (url_key) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def rows(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def unseen(self, candidates: DataFrame) -> DataFrame:
        """The candidates whose url_key the ledger does not hold, those without a key included."""
        placed = candidates.repartition(self.buckets, "url_key")
        return placed.join(self.rows().select("url_key").hint("merge"), "url_key", "left_anti").select(*candidates.columns)

    def add(self, rows: DataFrame) -> None:
        """Add the rows whose key is new, the earliest seen of each key; adding the same rows again changes nothing."""
        rank = F.struct(F.col("last_seen").isNull(), "last_seen", "source_file_url")
        first = rows.where("url_key is not null").groupBy("url_key").agg(F.min_by(F.struct(*LEDGER_COLUMNS), rank).alias("first"))
        self.unseen(first.select("first.*")).write.insertInto(self.name)
