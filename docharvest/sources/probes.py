"""HEAD probes: keep the latest successful probe of each canonical file URL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docharvest.functions.urls import url_key


def last_modified_header(headers: Column) -> Column:
    """Value of the header named 'Last-Modified' in any case; the smallest matching name wins."""
    matching = F.map_entries(F.map_filter(headers, lambda k, v: F.lower(k) == F.lit("last-modified")))
    return F.try_element_at(F.array_sort(matching), F.lit(1)).getField("value")


def latest_probes(probes: DataFrame) -> DataFrame:
    """One row per url_key: the successful probe with the greatest fetched_at (tie: larger probe_id).

    The file shared by many boxes holds a large share of all probes; the
    grouped ``max_by`` is combined map-side, so that key never lands whole in
    one task.
    """
    ok = probes.where(F.col("status").between(200, 299)).withColumn("url_key", url_key(F.col("url")))
    winner = ok.groupBy("url_key").agg(
        F.max_by(F.struct("probe_id", "url", "headers", "fetched_at"), F.struct("fetched_at", "probe_id")).alias("w")
    )
    return winner.select(
        "url_key",
        "w.probe_id",
        "w.url",
        "w.headers",
        last_modified_header(F.col("w.headers")).alias("last_modified_raw"),
        "w.fetched_at",
    )


def probe_rejects(probes: DataFrame) -> DataFrame:
    """Probes that never count, with their reason."""
    return (
        probes.where(~F.col("status").between(200, 299))
        .select("probe_id", "url", "status", "fetched_at", F.lit("bad_status").alias("reject_reason"))
    )
