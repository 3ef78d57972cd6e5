"""Page captures: each is read once, and the latest successful one of each requested URL counts.

A capture table holds every fetch of a page, redeliveries and failures
included. Successful captures (2xx with a body) are read into anchors and
blocks on the scan, where they lie, and written as a table keyed by
``capture_id``. Everything after that works on this table: page bodies go
through no shuffle and are not read again.

Which capture counts is chosen on metadata: a grouped ``max_by``, combined
map-side before the shuffle, so a URL fetched very many times costs one row
per task. Ties on ``fetched_at`` go to the larger ``capture_id``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docharvest.operators.parse import parse_pages
from docharvest.session import cut_lineage, small_batches

CAPTURE_COLUMNS = ["url", "base_url", "site_id", "capture_id", "status", "html", "fetched_at"]


def is_successful(status, html):
    return status.between(200, 299) & html.isNotNull()


def well_formed(html) -> Column:
    """A body is complete when it holds the closing html tag; cut-short bodies are quarantined."""
    return F.instr(html, "</html>") > 0


def latest_pages(captures: DataFrame) -> DataFrame:
    """One row per url: the latest successful capture with its body."""
    ok = captures.where(is_successful(F.col("status"), F.col("html")))
    latest = ok.groupBy("url").agg(F.max_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id"))
    # The chosen ids are written first, so Spark knows their size when it joins them to the bodies.
    chosen = cut_lineage(latest.select("capture_id"))
    bodies = captures.withColumn("base_url", F.coalesce("final_url", "url"))
    return bodies.join(chosen, "capture_id", "left_semi").select(*CAPTURE_COLUMNS)


def read_pages(captures: DataFrame, profile: dict | None = None) -> DataFrame:
    """Every successful capture as title, anchors and blocks, with its metadata and whether it is ``complete``."""
    ok = captures.where(is_successful(F.col("status"), F.col("html")))
    pages = ok.select(
        "capture_id",
        "site_id",
        "url",
        F.coalesce("final_url", "url").alias("base_url"),
        "fetched_at",
        well_formed(F.col("html")).alias("complete"),
        "html",
    )
    return parse_pages(pages, profile)


def known_at(moment: Column, runs: Sequence[dt.datetime]) -> Column:
    """The first of the ``runs`` (ascending times) that sees what was fetched at ``moment``, thus before it.

    Without ``runs`` there is one run, which sees everything.
    """
    if not runs:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, runs)), lambda run: run <= moment))


class PageStore:
    """Captures as anchors and blocks, and the one that counts for each url in each run.

    ``pages`` is a written table of :func:`read_pages`. ``versions`` has no content: it names the latest
    capture of each url and the runs from ``since`` to before ``until`` for which that holds. For a single run
    over all captures these are 0 and 1.
    """

    def __init__(self, pages: DataFrame, runs: Sequence[dt.datetime] = ()):
        self.pages, self.end = pages, max(len(runs), 1)
        facts = F.struct("capture_id", "site_id", "base_url", "fetched_at", "complete", "parse_error")
        seen = pages.withColumn("since", known_at(F.col("fetched_at"), runs)).where(F.col("since") < self.end)
        latest = seen.groupBy("url", "since").agg(F.max_by(facts, F.struct("fetched_at", "capture_id")).alias("page"))
        # At most one version a run is left of each url.
        following = F.lead("since", 1, self.end).over(Window.partitionBy("url").orderBy("since")) if runs else F.lit(1)
        self.versions = cut_lineage(latest.select("url", "page.*", "since", following.alias("until")))

    @classmethod
    def read(cls, captures: DataFrame, profile: dict | None = None, runs: Sequence[dt.datetime] = ()) -> "PageStore":
        with small_batches(captures.sparkSession):
            pages = cut_lineage(read_pages(captures, profile))
        return cls(pages, runs)

    def content(self, chosen: DataFrame) -> DataFrame:
        """The pages of the given captures (column ``capture_id``)."""
        return self.pages.join(chosen.select("capture_id").distinct(), "capture_id", "left_semi")

    def latest(self) -> DataFrame:
        """The latest page of every url."""
        return self.content(self.versions.where(F.col("until") == self.end))

    def reached(self, targets: DataFrame) -> DataFrame:
        """``targets`` (target_url, since, until, ...) with the captures that answer them, each for its own runs."""
        pages = self.versions.select(
            F.col("url").alias("target_url"), "capture_id", "complete", "parse_error",
            F.col("since").alias("from_run"), F.col("until").alias("to_run"),
        )
        met = targets.join(pages, "target_url")
        met = met.withColumn("since", F.greatest("since", "from_run")).withColumn("until", F.least("until", "to_run"))
        return met.where("since < until").drop("from_run", "to_run")


def capture_rejects(captures: DataFrame) -> DataFrame:
    """Captures that can never be used, each with its reason."""
    reason = (
        F.when(~F.col("status").between(200, 299), F.lit("bad_status"))
        .when(F.col("html").isNull(), F.lit("empty_body"))
    )
    return (
        captures.withColumn("reject_reason", reason)
        .where(F.col("reject_reason").isNotNull())
        .select("capture_id", "url", "site_id", "status", "fetched_at", "reject_reason")
    )
