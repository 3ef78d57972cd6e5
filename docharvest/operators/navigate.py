"""Link-graph selection: from each site's home page to its listing pages.

Every step is a filter over the anchors of stored pages, and every hop is an
equi-join of a link target with the url of the latest successful capture.

A path carries the runs for which it holds (``since``, ``until``), so one walk
serves a single run and a replay of many runs alike. Targets that no capture
answers are kept as requests that a crawl still has to make.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docharvest.functions.text import first_year, ustrip
from docharvest.operators.parse import page_anchors
from docharvest.profile import DEFAULT_PROFILE
from docharvest.session import cut_lineage
from docharvest.sources.captures import PageStore


def _years_array(years: list[str]) -> Column:
    return F.array(*[F.lit(y) for y in years])


# What identifies a page on a path, and the runs for which the path holds.
PAGE = ["page_url", "capture_id", "site_id", "since", "until"]
PATH = ["site_id", "category_local", "target_url", "since", "until"]


def anchors_at(store: PageStore, targets: DataFrame) -> DataFrame:
    """The anchors of the pages that answer ``targets``, with the targets' columns."""
    reached = store.reached(targets).drop("complete", "parse_error")
    anchors = page_anchors(store.content(reached).select("capture_id", "url", "anchors"))
    path = reached.withColumnRenamed("target_url", "page_url")
    return anchors.join(path, ["capture_id", "page_url"])


def home_targets(store: PageStore, seeds: DataFrame) -> DataFrame:
    """The home page of every site, wanted in all runs."""
    return seeds.select(
        "site_id", F.lit(None).cast("string").alias("category_local"), F.col("home_url").alias("target_url"),
        F.lit(0).alias("since"), F.lit(store.end).alias("until"),
    )


def route_sections(anchors: DataFrame, profile: dict | None = None) -> DataFrame:
    """Links of the wanted home sections, labelled with their local category and role.

    A lone tile whose link text is exactly the referrals label leads to a year
    page; the opinions group gives its first link as 'current' and its second
    as 'archive'; every link of the decisions group leads to an option page
    and is labelled with its own raw text.
    """
    labels = (profile or DEFAULT_PROFILE)["labels"]
    title = ustrip(F.col("group_title"))
    lone = anchors.where(
        (F.col("group_kind") == "lone") & (F.col("tile_pos") == 0) & (F.col("text") == F.lit(labels["referrals_tile"]))
    ).select(
        *PAGE, F.lit("year_page").alias("role"), F.lit(labels["referrals"]).alias("category_local"),
        F.col("text").alias("link_text"), "target_url", F.col("tile_pos").alias("link_pos"),
    )
    opinions = anchors.where(
        (F.col("group_kind") == "group") & (title == F.lit(labels["opinions_group"])) & F.col("sub_pos").isin(0, 1)
    ).select(
        *PAGE,
        F.when(F.col("sub_pos") == 0, F.lit("current")).otherwise(F.lit("archive")).alias("role"),
        F.lit(labels["opinions"]).alias("category_local"),
        F.col("text").alias("link_text"), "target_url", F.col("sub_pos").alias("link_pos"),
    )
    decisions = anchors.where(
        (F.col("group_kind") == "group") & (title == F.lit(labels["decisions_group"])) & F.col("sub_pos").isNotNull()
    ).select(
        *PAGE, F.lit("option_page").alias("role"), F.col("text").alias("category_local"),
        F.col("text").alias("link_text"), "target_url", F.col("sub_pos").alias("link_pos"),
    )
    return lone.unionByName(opinions).unionByName(decisions)


def follow_current_or_archive(pairs: DataFrame, years: list[str]) -> DataFrame:
    """Decide which of a (current, archive) pair to follow.

    ``pairs``: current_text, current_url, archive_url, and columns to keep. The current link is followed if any target year occurs in
    its text, the archive unless all of them do. Text is compared as stored.
    """
    ys = _years_array(years)
    text = F.col("current_text")
    any_in = F.coalesce(F.exists(ys, lambda y: F.contains(text, y)), F.lit(False))
    all_in = F.coalesce(F.forall(ys, lambda y: F.contains(text, y)), F.lit(False))
    kept = [c for c in pairs.columns if c not in ("current_text", "current_url", "archive_url")]
    followed = pairs.select(
        *kept,
        F.explode(
            F.array(
                F.when(any_in, F.struct(F.lit("current").alias("role"), F.col("current_url").alias("target_url"))),
                F.when(~all_in & F.col("archive_url").isNotNull(),
                       F.struct(F.lit("archive").alias("role"), F.col("archive_url").alias("target_url"))),
            )
        ).alias("f"),
    )
    return followed.where(F.col("f").isNotNull()).select(*kept, "f.role", "f.target_url")


def opinion_pairs(sections: DataFrame) -> DataFrame:
    """The opinions group's (current, archive) pair of each home page."""
    s = sections.where(F.col("role").isin("current", "archive"))
    return s.groupBy(*PAGE, "category_local").agg(
        F.max(F.when(F.col("role") == "current", F.struct(F.col("link_text").alias("t"), F.col("target_url").alias("u")))).alias("cur"),
        F.max(F.when(F.col("role") == "archive", F.col("target_url"))).alias("archive_url"),
    ).select(
        *PAGE, "category_local",
        F.col("cur.t").alias("current_text"), F.col("cur.u").alias("current_url"), "archive_url",
    ).where(F.col("current_url").isNotNull())


def option_pairs(anchors: DataFrame) -> DataFrame:
    """On option pages: current = first option tile, archive = last one."""
    opts = anchors.where(F.col("option_pos").isNotNull())
    return opts.groupBy(*PAGE, "category_local").agg(
        F.min_by(F.struct(F.col("text").alias("t"), F.col("target_url").alias("u")), F.col("option_pos")).alias("cur"),
        F.max_by(F.col("target_url"), F.col("option_pos")).alias("archive_url"),
    ).select(
        *PAGE, "category_local", F.col("cur.t").alias("current_text"), F.col("cur.u").alias("current_url"), "archive_url"
    )


def select_year_pages(anchors: DataFrame, years: list[str]) -> DataFrame:
    """Cards to follow on year-selection pages.

    A page with exactly one card yields it whatever its text; otherwise a card
    is kept when the first '20dd' of its text is a target year.
    """
    cards = anchors.where(F.col("card_pos").isNotNull())
    path = [c for c in ("site_id", "category_local", "since", "until") if c in anchors.columns]
    n_cards = F.count(F.lit(1)).over(Window.partitionBy("capture_id", *path))
    year = first_year(F.col("text"))
    return (
        cards.withColumn("n_cards", n_cards)
        .withColumn("card_year", year)
        .where((F.col("n_cards") == 1) | F.col("card_year").isin(*years))
        .select(
            "page_url",
            *path,
            F.col("card_pos"),
            F.col("text").alias("card_text"),
            "card_year",
            "target_url",
        )
    )


@dataclass
class Walk:
    """The way from home pages to listing pages."""

    requests: DataFrame  # kind (home, option, year, listing) and PATH: every page asked for, captured or not
    listings: DataFrame  # site_id, listing_url, category_local, capture_id, complete, parse_error, since, until


def walk_sites(store: PageStore, seeds: DataFrame, years: list[str], profile: dict | None = None) -> Walk:
    """Walk each site from its home page to the listing pages of the target years.

    A link is followed only into a page captured under exactly its target url; a missing page ends the path, and
    stays among the requests.
    """
    profile = profile or DEFAULT_PROFILE
    homes = home_targets(store, seeds)
    sections = cut_lineage(route_sections(anchors_at(store, homes), profile))

    opinions = follow_current_or_archive(opinion_pairs(sections), years)
    options = sections.where(F.col("role") == "option_page").select(*PATH)
    chosen = cut_lineage(follow_current_or_archive(option_pairs(anchors_at(store, options)), years))

    year_pages = sections.where(F.col("role") == "year_page").select(*PATH).unionByName(opinions.select(*PATH))
    year_pages = cut_lineage(year_pages.unionByName(chosen.where(F.col("role") == "archive").select(*PATH)))
    cards = select_year_pages(anchors_at(store, year_pages), years)
    listings = cut_lineage(chosen.where(F.col("role") == "current").select(*PATH).unionByName(cards.select(*PATH)))

    asked = {"home": homes, "option": options, "year": year_pages, "listing": listings}
    requests = [targets.select(F.lit(kind).alias("kind"), *PATH) for kind, targets in asked.items()]
    found = store.reached(listings).withColumnRenamed("target_url", "listing_url")
    found = found.groupBy("listing_url", "category_local", "capture_id", "complete", "parse_error", "since", "until")
    return Walk(reduce(DataFrame.unionByName, requests), cut_lineage(found.agg(F.min("site_id").alias("site_id"))))


def resolve_listings(store: PageStore, seeds: DataFrame, years: list[str], profile: dict | None = None) -> DataFrame:
    """One row per distinct (listing_url, category_local) of the walk, with the home page's site_id."""
    listings = walk_sites(store, seeds, years, profile).listings
    return listings.groupBy("listing_url", "category_local").agg(F.min("site_id").alias("site_id"))
