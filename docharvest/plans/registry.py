"""A registry of known files, kept from deliveries of captures and probes that are each read once.

A delivery leaves two small tables in the registry's folder: its pages as anchors and blocks, and one row for each
file that it probed. The registry follows from these tables alone. Each is written to a new folder and counts once
Spark has marked it as whole, so a delivery that was stopped can be repeated, and one that comes again is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.functions.urls import url_key
from docharvest.plans.candidates import discover
from docharvest.session import small_batches
from docharvest.sources.captures import PageStore, read_pages
from docharvest.sources.ledger import child_names, path_exists
from docharvest.sources.probes import last_modified_header


def probed_files(probes: DataFrame) -> DataFrame:
    """``url_key, n_probes, last, success``: how often each file was probed, its latest probe and latest success."""
    place = ("fetched_at", "probe_id")
    last_modified = last_modified_header(F.col("headers")).alias("last_modified")
    success = F.when(F.col("status").between(200, 299), F.struct(*place, last_modified))
    return probes.groupBy(url_key(F.col("url")).alias("url_key")).agg(
        F.count_distinct("probe_id").alias("n_probes"), F.max(F.struct(*place, "status")).alias("last"), F.max(success).alias("success")
    )


class FileRegistry:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _whole(self, kind: str, delivery: str) -> list[str]:
        """The folder of one whole copy of a delivery's table, if there is any."""
        path = f"{self.folder}/{kind}/{delivery}"
        copies = [f"{path}/{name}" for name in sorted(child_names(self.spark, path))]
        return [copy for copy in copies if path_exists(self.spark, f"{copy}/_SUCCESS")][:1]

    def deliver(self, delivery: str, captures: DataFrame, probes: DataFrame) -> None:
        """Take in the captures and probes of one delivery, unless the registry has them."""
        for kind, read, rows in (("pages", read_pages, captures), ("probes", probed_files, probes)):
            if not self._whole(kind, delivery):
                with small_batches(self.spark):
                    read(rows).write.parquet(f"{self.folder}/{kind}/{delivery}/{uuid.uuid4().hex}")

    def _table(self, kind: str) -> DataFrame:
        deliveries = child_names(self.spark, f"{self.folder}/{kind}")
        return self.spark.read.parquet(*(copy for delivery in deliveries for copy in self._whole(kind, delivery)))

    def files(self, seeds: DataFrame, ledger: DataFrame, years: list[str]) -> DataFrame:
        """One row for each file that was probed, published or is linked from a current listing."""
        found = discover(PageStore(self._table("pages")), seeds, years).filtered
        linked = found.groupBy(url_key(F.col("source_file_url")).alias("url_key")).agg(
            F.count_distinct("source_page_url").alias("n_pages")
        )
        probed = self._table("probes").groupBy("url_key").agg(
            F.sum("n_probes").alias("n_probes"), F.max("last").alias("last"), F.max("success").alias("success")
        )
        published = ledger.select("url_key", F.lit(True).alias("published")).distinct()
        known = linked.join(probed, "url_key", "full").join(published, "url_key", "full")
        return known.select(
            "url_key", F.coalesce("n_pages", F.lit(0)).alias("n_pages"), F.coalesce("n_probes", F.lit(0)).alias("n_probes"),
            F.col("last.status").alias("last_status"), F.col("success.last_modified").alias("last_modified_raw"),
            F.coalesce("published", F.lit(False)).alias("published"),
        )
