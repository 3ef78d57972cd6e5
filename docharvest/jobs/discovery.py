"""Jobs over captured pages: link graph, navigation, listing blocks and candidate records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docharvest.functions.urls import url_key
from docharvest.jobs import DEFAULT_YEARS
from docharvest.operators import extract
from docharvest.operators import navigate as nav
from docharvest.operators.parse import page_anchors
from docharvest.plans.candidates import candidates_of, discover, extraction_rejects
from docharvest.session import cut_lineage, new_work_dir
from docharvest.sources.captures import PageStore
from docharvest.tables import Tables

YEARS = [str(y) for y in range(DEFAULT_YEARS[0], DEFAULT_YEARS[1] + 1)]
# The years that a listing can name: those written as '20' and two digits.
ALL_YEARS = [str(y) for y in range(2000, 2100)]
CANDIDATE_COLUMNS = extract.CANDIDATE_COLUMNS


def _store(spark: SparkSession, folder: str) -> PageStore:
    return PageStore.read(Tables(spark, folder).page_captures)


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks of the latest page of every url, unless it is cut short."""
    return extract.extract_blocks(_store(spark, folder).latest().where("complete"))


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Edge table of every latest page: one row per anchor with its role, section, text and target."""
    anchors = page_anchors(_store(spark, folder).latest())
    kind = (
        F.when(F.col("group_kind") == "lone", F.lit("tile"))
        .when(F.col("group_kind") == "group", F.lit("subsection"))
        .when(F.col("option_pos").isNotNull(), F.lit("option"))
        .when(F.col("card_pos").isNotNull(), F.lit("card"))
        .otherwise(F.lit("other"))
    )
    link_pos = F.coalesce("tile_pos", "sub_pos", "option_pos", "card_pos", "pos")
    return anchors.select(
        "page_url",
        kind.alias("kind"),
        "group_pos",
        "group_title",
        link_pos.cast("int").alias("link_pos"),
        "text",
        "target_url",
    )


def _home_sections(spark: SparkSession, folder: str) -> tuple[PageStore, DataFrame]:
    store = _store(spark, folder)
    homes = nav.home_targets(store, Tables(spark, folder).site_seeds)
    return store, cut_lineage(nav.route_sections(nav.anchors_at(store, homes)))


def route_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Wanted home-page links with their role and local category."""
    _, sections = _home_sections(spark, folder)
    return sections.select("page_url", "role", "category_local", "link_text", "target_url", F.col("link_pos").cast("int"))


def route_current_or_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Followed current/archive links of the home opinions group and of each decision option page."""
    store, sections = _home_sections(spark, folder)
    opinions = nav.follow_current_or_archive(nav.opinion_pairs(sections), YEARS)
    option_pages = sections.where(F.col("role") == "option_page").select(*nav.PATH)
    options = nav.follow_current_or_archive(nav.option_pairs(nav.anchors_at(store, option_pages)), YEARS)
    cols = ["page_url", "category_local", "role", "target_url"]
    return opinions.select(*cols).unionByName(options.select(*cols))


def select_year_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Cards to follow on every page with year cards."""
    anchors = page_anchors(_store(spark, folder).latest().drop("site_id"))
    return nav.select_year_pages(anchors, YEARS).select(
        "page_url", F.col("card_pos").cast("int"), "card_text", "card_year", "target_url"
    )


def resolve_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pages of the target years with their local category; the listing table is written."""
    t = Tables(spark, folder)
    listings = nav.resolve_listings(_store(spark, folder), t.site_seeds, YEARS)
    out = new_work_dir(spark, "listings")
    listings.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("site_id", "listing_url", "category_local")


def extract_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered content blocks of every well-formed latest page, with page title and year."""
    blocks = _blocks(spark, folder)
    return blocks.select(
        "page_url", "page_title", "page_year", "family", "parent_pos", "block_pos", "tag", "kind", "texts",
        "heading_text", "strong_text", "last_text", "links",
    )


def carry_headings(spark: SparkSession, folder: str) -> DataFrame:
    """Session date and decision status carried to every box of well-formed pages."""
    carried = extract.carry_headings(_blocks(spark, folder))
    return carried.where(F.col("kind") == "box").select(
        "page_url", F.col("block_pos").cast("int"), "session_date", "status"
    )


def attach_preceding_paragraph(spark: SparkSession, folder: str) -> DataFrame:
    """Every referral download box with its nearest earlier sibling paragraph (or NULLs)."""
    boxes = extract.attach_preceding_paragraph(_blocks(spark, folder))
    return boxes.select(
        "page_url",
        F.col("box_pos").cast("int"),
        F.col("para.para_pos").cast("int").alias("para_pos"),
        F.col("para.strong_text").alias("strong_text"),
        F.col("para.last_text").alias("last_text"),
    )


def _discovery(spark: SparkSession, folder: str, years: list[str] = YEARS):
    t = Tables(spark, folder)
    return t, discover(_store(spark, folder), t.site_seeds, years)


def _kind(spark: SparkSession, folder: str, *kinds: str) -> DataFrame:
    _, d = _discovery(spark, folder)
    return d.raw.where(F.col("kind").isin(*kinds) & F.col("source_file_url").isNotNull())


def extract_opinions(spark: SparkSession, folder: str) -> DataFrame:
    """One candidate per opinion box with a download link (page year, before the year filter)."""
    return _kind(spark, folder, extract.OPINION).select(*CANDIDATE_COLUMNS)


def extract_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """One candidate per download link of decision boxes."""
    return _kind(spark, folder, extract.DECISION).select(*CANDIDATE_COLUMNS)


def extract_decision_forms(spark: SparkSession, folder: str) -> DataFrame:
    """One candidate per plain external link of decision boxes."""
    return _kind(spark, folder, extract.FORM).select(*CANDIDATE_COLUMNS)


def extract_referrals(spark: SparkSession, folder: str) -> DataFrame:
    """Referral candidates of the target years.

    Download boxes without a link address ('no_link'), an earlier paragraph ('no_paragraph') or a year in that
    paragraph ('no_year') are written as rejects.
    """
    _, d = _discovery(spark, folder)
    rejects = extract.unusable_links(d.raw.where(F.col("kind") == extract.REFERRAL))
    rejects.select("item_url", "source_page_url", "reject_reason").write.parquet(new_work_dir(spark, "referral-rejects"))
    rows = d.filtered.where(F.col("kind") == extract.REFERRAL)
    return rows.select(*CANDIDATE_COLUMNS)


def filter_target_years(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates of the four kinds after the per-kind year rule."""
    _, d = _discovery(spark, folder)
    return d.filtered.select("source_file_url", "source_page_url", "category_local", "title", "year")


def union_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """One candidate per canonical file URL: the first by page, block, link rank and position."""
    _, d = _discovery(spark, folder)
    return extract.union_candidates(d.filtered.drop("since", "until")).select("url_key", *CANDIDATE_COLUMNS)


def extract_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates with their site's authority; candidates and rejects are written."""
    t, d = _discovery(spark, folder)
    out = new_work_dir(spark, "candidates")
    candidates_of(d, t.site_seeds).write.mode("overwrite").parquet(f"{out}/candidates")
    extraction_rejects(d).write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/candidates").select(
        "url_key", "authority", "source_file_url", "source_page_url", "title", "project", "category_local", "full_info", "year"
    )


def duplicate_file_links(spark: SparkSession, folder: str) -> DataFrame:
    """Files linked more than once among the year-filtered candidates, with the kept page.

    Counting is a grouped aggregation with map-side combining, so a file
    linked from most boxes costs one partial row per task.
    """
    _, d = _discovery(spark, folder)
    keyed = d.filtered.withColumn("url_key", url_key(F.col("source_file_url")))
    return (
        keyed.groupBy("url_key")
        .agg(
            F.count(F.lit(1)).alias("n_links"),
            F.count_distinct("source_page_url").alias("n_pages"),
            F.min_by("source_page_url", "ord").alias("kept_page"),
        )
        .where(F.col("n_links") > 1)
    )


def ledger_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger files that no current listing of 2016-2026 links to."""
    t, d = _discovery(spark, folder, [str(y) for y in range(2016, 2027)])
    linked = d.filtered.select(url_key(F.col("source_file_url")).alias("url_key"))
    return t.ledger_entries.join(linked, "url_key", "left_anti").select("source_file_url", "url_key", "last_seen")


def listing_page_changes(spark: SparkSession, folder: str) -> DataFrame:
    """File links added or removed between the two latest well-formed captures of each listing page."""
    store = _store(spark, folder)
    listings = nav.resolve_listings(store, Tables(spark, folder).site_seeds, YEARS)
    urls = listings.select(F.col("listing_url").alias("url")).distinct()
    captures = store.pages.where("complete").select("capture_id", "url", "fetched_at").join(urls, "url", "left_semi")
    # The two latest captures per url: ranking with a limit, so Spark keeps two rows per url and task.
    w = Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.desc("capture_id"))
    two = captures.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 2)
    both = two.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("url"))).where(F.col("n") == 2)
    chosen = cut_lineage(both.select("capture_id", "rank"))
    blocks = extract.extract_blocks(store.content(chosen)).where(F.col("family") == "content").join(chosen, "capture_id")
    links = blocks.select("page_url", "rank", F.explode("links").alias("l")).select(
        F.col("page_url").alias("listing_url"), "rank", url_key(F.col("l.url")).alias("url_key")
    ).where(F.col("url_key").isNotNull()).distinct()
    per_key = links.groupBy("listing_url", "url_key").agg(
        F.min("rank").alias("min_rank"), F.max("rank").alias("max_rank")
    )
    return per_key.where(F.col("min_rank") == F.col("max_rank")).select(
        "listing_url", "url_key", F.when(F.col("min_rank") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change")
    )


def listing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """What each site lists: per site, local category and listing year, the listing pages, links and files.

    Listings of every year are walked. ``n_links`` counts candidate links after the year rule and ``n_files``
    distinct canonical file URLs among them. ``n_quarantined`` counts the site's listing pages of that category
    whose latest capture is cut short or cannot be read; such pages give no links, so it is not split by year and
    repeats on each year row of the category. A category with no other pages has one row, without a year.
    """
    _, d = _discovery(spark, folder, ALL_YEARS)
    links = d.filtered.withColumn("url_key", url_key(F.col("source_file_url")))
    per_listing = links.groupBy("site_id", "category_local", "year").agg(
        F.count_distinct("source_page_url").alias("n_pages"),
        F.count(F.lit(1)).alias("n_links"),
        F.count_distinct("url_key").alias("n_files"),
    )
    unusable = extract.unusable_pages(d.listings).groupBy("site_id", "category_local")
    found = per_listing.join(unusable.agg(F.count("*").alias("n_quarantined")), ["site_id", "category_local"], "full")
    counts = ("n_pages", "n_links", "n_files", "n_quarantined")
    return found.select(
        "site_id", "category_local", "year", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts)
    )
