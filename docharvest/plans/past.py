"""What sites showed over time: every whole copy of their listing pages, not only the latest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docharvest.functions.dates import days_between
from docharvest.functions.text import normalize_project_name
from docharvest.functions.urls import filename_from_url, url_host, url_key
from docharvest.operators import extract
from docharvest.operators.navigate import resolve_listings
from docharvest.operators.parse import page_anchors
from docharvest.profile import DEFAULT_PROFILE
from docharvest.session import cut_lineage
from docharvest.sources.captures import PageStore


def moment() -> Column:
    """The place of a capture in time; of captures at the same time the one with the larger id is later."""
    return F.struct("fetched_at", "capture_id")


def listing_copies(store: PageStore, seeds: DataFrame, years: list[str]) -> DataFrame:
    """Every whole copy of every listing page: listing_url, category_local, site_id, capture_id, fetched_at."""
    whole = store.pages.where("complete").select(F.col("url").alias("listing_url"), "capture_id", "fetched_at")
    copies = resolve_listings(store, seeds, years).join(whole, "listing_url")
    return cut_lineage(copies.withColumns({"since": F.lit(0), "until": F.lit(1)}))


def files_over_time(store: PageStore, copies: DataFrame, years: list[str]) -> DataFrame:
    """The candidates of each copy, with its ``capture_id`` and ``fetched_at`` and the file's ``url_key``."""
    blocks = extract.extract_blocks(store.content(copies))
    raw = extract.raw_candidates(blocks, copies, keep=("capture_id", "fetched_at"))
    found = extract.filter_target_years(raw, years).drop("since", "until")
    return cut_lineage(found.withColumn("url_key", url_key(F.col("source_file_url"))))


def links_now(store: PageStore) -> DataFrame:
    """``url_key, host, source_filename`` of each link target in the latest whole copy of any page."""
    latest = store.pages.where("complete").groupBy("url").agg(F.max_by("capture_id", moment()).alias("capture_id"))
    anchors = page_anchors(store.content(latest).select("url", "anchors")).where("target_url is not null")
    target = F.col("target_url")
    return cut_lineage(anchors.select(
        url_key(target).alias("url_key"), url_host(target).alias("host"), filename_from_url(target).alias("source_filename")
    ).distinct())


def dossiers_over_time(store: PageStore, copies: DataFrame, profile: dict | None = None) -> DataFrame:
    """One row for each listing page and case-by-case dossier: when it was listed and decided, and how.

    Copies without any box say nothing about dossiers, so they do not make them vanish.
    """
    prefix = (profile or DEFAULT_PROFILE)["labels"]["decisions_prefix"]
    pages = copies.where(F.col("category_local").startswith(prefix)).select("capture_id", "fetched_at").distinct()
    boxes = extract.carry_headings(extract.extract_blocks(store.content(pages))).where("kind = 'box'")
    project = normalize_project_name(extract.decision_project(F.col("links"), F.array_join("texts", "")))
    downloads = F.filter("links", lambda link: link["kind"] == "download")
    titles = F.filter(F.transform(downloads, extract.decision_title), lambda title: title.isNotNull())
    shown = cut_lineage(boxes.join(pages, "capture_id").select(
        F.col("page_url").alias("listing_url"), project.alias("project"), moment().alias("moment"), "status", titles.alias("titles")
    ))
    latest = shown.groupBy("listing_url").agg(F.max("moment").alias("latest"))
    dossiers = shown.where(~F.col("project").isin("", "ERROR")).groupBy("listing_url", "project").agg(
        F.min("moment.fetched_at").alias("first_listed"),
        F.max("moment").alias("last"),
        F.min(F.when(F.col("status") == "décisions prises", F.col("moment.fetched_at"))).alias("first_decided"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("titles")))).alias("outcomes"),
    )
    return dossiers.join(latest, "listing_url").select(
        "listing_url", "project", "first_listed", F.col("last.fetched_at").alias("last_listed"), "first_decided",
        days_between(F.col("first_listed"), F.col("first_decided")).alias("days_to_decision"), "outcomes",
        (F.col("last") < F.col("latest")).alias("vanished"),
    )


def outages(store: PageStore, copies: DataFrame, files: DataFrame) -> DataFrame:
    """Listing pages whose latest whole copy gives no files although an earlier one did.

    ``n_still_linked`` tells changed markup, where links to the files are still there, from an emptied page.
    """
    page = ["listing_url", "category_local"]
    given = files.withColumnRenamed("source_page_url", "listing_url").select(*page, moment().alias("moment"), "url_key").distinct()
    good = given.groupBy(*page).agg(F.max("moment").alias("good"))
    after = F.when(moment() > F.col("good"), moment())
    broken = copies.join(good, page).groupBy(*page, "good").agg(F.min(after).alias("next"), F.max(after).alias("latest"))
    broken = cut_lineage(broken.where("latest is not null"))
    latest = broken.select(F.col("latest.capture_id").alias("capture_id"))
    anchors = page_anchors(store.content(latest).select("url", "anchors")).where("target_url is not null")
    linked = anchors.select(F.col("page_url").alias("listing_url"), url_key(F.col("target_url")).alias("url_key")).distinct()
    lost = given.join(broken, page).where("moment = good").join(linked.withColumn("linked", F.lit(1)), ["listing_url", "url_key"], "left")
    return lost.groupBy(*page, "good", "next").agg(F.count("*").alias("n_files"), F.count("linked").alias("n_still_linked")).select(
        *page, F.col("good.fetched_at").alias("last_good"), F.col("next.fetched_at").alias("broken_since"), "n_files", "n_still_linked"
    )


def delisted_files(files: DataFrame, links: DataFrame, published: DataFrame) -> DataFrame:
    """Files of earlier copies that no page links to any more and that were never published, as last listed.

    A file counts as still linked, too, if a link leads to the same file name on the same host.
    """
    place = F.struct(
        (-F.unix_micros("fetched_at")).alias("age"), (-F.col("capture_id")).alias("capture"), "category_local",
        "ord.block_pos", "ord.link_rank", "ord.link_pos",
    )
    columns = ["source_file_url", "source_page_url", "title", "project", "category_local"]
    last = files.groupBy("url_key").agg(F.min_by(F.struct(*columns, F.col("fetched_at").alias("last_listed")), place).alias("f"))
    url = F.col("f.source_file_url")
    named = last.withColumns({"host": url_host(url), "source_filename": filename_from_url(url)})
    gone = named.join(published, "url_key", "left_anti").join(links, "url_key", "left_anti")
    return gone.join(links, ["host", "source_filename"], "left_anti").select("url_key", "f.*")
