"""From captured sites to candidate records: discovery, extraction, year filter, de-duplication."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docharvest.functions.urls import url_key
from docharvest.operators import extract
from docharvest.operators.navigate import Walk, walk_sites
from docharvest.session import cut_lineage
from docharvest.sources.captures import PageStore

REJECT_COLUMNS = ["item_url", "source_page_url", "site_id", "url_key", "reject_reason", "detail"]


@dataclass
class Discovery:
    """The intermediate tables of one discovery pass, kept so that reports can reuse them."""

    pages: PageStore  # every capture as anchors and blocks
    walk: Walk  # the pages asked for, and the listings they led to
    raw: DataFrame  # candidates of the four kinds, before the year filter
    filtered: DataFrame  # after the year filter, before de-duplication

    @property
    def listings(self) -> DataFrame:
        return self.walk.listings


def discover(pages: PageStore, seeds: DataFrame, years: list[str], profile: dict | None = None) -> Discovery:
    """Walk the sites to their listing pages and list every candidate link of the target years."""
    walk = walk_sites(pages, seeds, years, profile)
    whole = walk.listings.where("complete")
    raw = cut_lineage(extract.raw_candidates(extract.extract_blocks(pages.content(whole)), whole, profile))
    return Discovery(pages, walk, raw, extract.filter_target_years(raw, years))


def with_authority(candidates: DataFrame, seeds: DataFrame) -> DataFrame:
    """Add the authority of the site whose listing holds the candidate."""
    return candidates.join(seeds.select("site_id", "authority"), "site_id", "left")


def candidates_of(d: Discovery, seeds: DataFrame) -> DataFrame:
    """One candidate per url_key, with the authority of its site."""
    return cut_lineage(with_authority(extract.union_candidates(d.filtered.drop("since", "until")), seeds))


def discovery_rejects(d: Discovery) -> DataFrame:
    """Pages and links that discovery had to leave out, each with its reason and the runs in which it was so."""
    links = extract.unusable_links(d.raw)
    named = F.when(F.col("item_url") != F.col("source_page_url"), url_key(F.col("item_url")))
    links = links.withColumn("url_key", named).withColumn("detail", F.lit(None).cast("string"))
    pages = extract.unusable_pages(d.listings).withColumn("url_key", F.lit(None).cast("string"))
    columns = [*REJECT_COLUMNS, "since", "until"]
    return pages.select(*columns).unionByName(links.select(*columns))


def extraction_rejects(d: Discovery) -> DataFrame:
    """The rejects of :func:`discovery_rejects` for a single run."""
    return discovery_rejects(d).select(*REJECT_COLUMNS)
