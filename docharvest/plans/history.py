"""Replay of scheduled harvests over the captured history, without running each of them.

A run sees what was fetched before it, and between two runs little changes. So nothing is computed per run: every
capture, path, candidate and probe carries the runs for which it is the latest, and meets others where these
overlap. What a file looked like to the runs then follows from the few points at which anything about it changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docharvest.functions.dates import parse_http_date, publication_fields
from docharvest.functions.text import normalize_project_name
from docharvest.functions.urls import url_key
from docharvest.operators import enrich
from docharvest.plans.candidates import discover, discovery_rejects
from docharvest.plans.harvest import Inputs
from docharvest.session import cut_lineage
from docharvest.sources.captures import PageStore, known_at
from docharvest.sources.probes import last_modified_header


@dataclass
class History:
    files: DataFrame  # url_key, first_run, n_waits, last_reason, published_run, publication_datetime
    rejects: DataFrame  # run, item_url, source_page_url, reject_reason: what each run left out


def linked_files(filtered: DataFrame) -> DataFrame:
    """``url_key, links``: the candidates of each file with their runs and the reason why they give no record."""
    category = enrich.category_of(F.col("category_local"), F.col("project"))
    name = normalize_project_name(F.col("project"))
    reason = F.when(category.isNull(), F.lit("no_category")).when(name.isNull() | (name == ""), F.lit("empty_project"))
    link = F.struct("ord", "site_id", "source_file_url", reason.alias("reason"))
    # One link for each pair of first and last run is left, so a file linked from everywhere stays small.
    keyed = filtered.groupBy(url_key(F.col("source_file_url")).alias("url_key"), "since", "until").agg(F.min(link).alias("link"))
    return keyed.groupBy("url_key").agg(F.collect_list(F.struct("since", "until", "link")).alias("links"))


def probed_files(probes: DataFrame, runs: Sequence[dt.datetime]) -> DataFrame:
    """``url_key, probes``: the latest successful probe of each file, for every run at which it changed."""
    raw = last_modified_header(F.col("headers"))
    ok = probes.where(F.col("status").between(200, 299)).withColumn("since", known_at(F.col("fetched_at"), runs))
    latest = ok.where(F.col("since") < len(runs)).groupBy(url_key(F.col("url")).alias("url_key"), "since").agg(
        F.max_by(raw, F.struct("fetched_at", "probe_id")).alias("raw")
    )
    date = publication_fields(parse_http_date(F.col("raw")))["publication_datetime"]
    reason = F.when(F.col("raw").isNull(), F.lit("missing_headers")).when(date.isNull(), F.lit("bad_date"))
    probe = F.struct("since", date.alias("publication_datetime"), reason.alias("reason"))
    return latest.groupBy("url_key").agg(F.collect_list(probe).alias("probes"))


def stretches(end: int) -> Column:
    """The runs in which a file was linked, cut where its link or probe changed: since, until, link, date and reason."""
    links = F.col("links")
    probes = F.coalesce("probes", F.array().cast("array<struct<since: int, publication_datetime: string, reason: string>>"))
    starts = F.array_sort(F.array_distinct(F.concat(links["since"], links["until"], probes["since"])))

    def stretch(start: Column, place: Column) -> Column:
        valid = F.filter(links, lambda link: (link["since"] <= start) & (start < link["until"]))
        probe = F.array_max(F.filter(probes, lambda p: p["since"] <= start))
        link = F.array_min(F.transform(valid, lambda v: v["link"]))
        reason = F.coalesce(F.when(probe.isNull(), F.lit("missing_headers")), probe["reason"], link["reason"])
        return F.struct(
            start.alias("since"), F.coalesce(F.get(starts, place + 1), F.lit(end)).alias("until"), link.alias("link"),
            probe["publication_datetime"].alias("publication_datetime"), reason.alias("reason"),
        )

    return F.filter(F.transform(starts, stretch), lambda s: s["link"].isNotNull())


def harvest_history(inputs: Inputs, years: list[str], runs: Sequence[dt.datetime]) -> History:
    """When each file not in the ledger would have been published by harvests at ``runs`` (ascending), and why not before.

    Each run harvests what was fetched before it, with the ledger that earlier runs left. ``first_run`` is the first
    that found the file, ``n_waits`` the number that found and rejected it, ``last_reason`` the reason of the last of
    these. The size of a file's row is bounded by the number of runs, however often it is linked or probed.
    """
    store = PageStore.read(inputs.captures, runs=runs)
    d = discover(store, inputs.seeds, years)
    files = enrich.skip_seen(linked_files(d.filtered), inputs.ledger)
    found = files.join(probed_files(inputs.probes, runs), "url_key", "left")
    found = found.select("url_key", stretches(len(runs)).alias("found"))
    published = F.get(F.filter("found", lambda s: s["reason"].isNull()), F.lit(0))
    found = cut_lineage(found.withColumn("published", published))
    waits = F.filter("found", lambda s: F.col("published").isNull() | (s["since"] < F.col("published.since")))
    found = found.withColumn("waits", waits)

    times = F.array(*map(F.lit, runs))
    files = found.select(
        "url_key",
        F.get(times, F.col("found")[0]["since"]).alias("first_run"),
        F.aggregate("waits", F.lit(0).cast("long"), lambda n, s: n + s["until"] - s["since"]).alias("n_waits"),
        F.try_element_at("waits", F.lit(-1))["reason"].alias("last_reason"),
        F.get(times, F.col("published.since")).alias("published_run"),
        F.col("published.publication_datetime").alias("publication_datetime"),
    )
    waiting = found.select(F.explode("waits").alias("w")).select(
        F.col("w.link.source_file_url").alias("item_url"), F.col("w.link.ord.source_page_url").alias("source_page_url"),
        F.col("w.reason").alias("reject_reason"), "w.since", "w.until",
    )
    left_out = discovery_rejects(d).select(*waiting.columns).unionByName(waiting)
    each = left_out.withColumn("run", F.explode(F.slice(times, F.col("since") + 1, F.col("until") - F.col("since"))))
    rejects = each.groupBy("run", "item_url", "reject_reason").agg(F.min("source_page_url").alias("source_page_url"))
    return History(files, rejects)
