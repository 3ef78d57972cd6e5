"""Listing pages to candidate document records.

Listing pages are read once into blocks (one row per content element, with its
raw text nodes and resolved links). Every record rule is then a Spark
expression over those rows:

* opinions: one record per box, from its first download link;
* decisions: one record per download link of a box;
* decision forms: one record per plain external link of a box;
* referrals: one record per download box, described by the nearest earlier
  sibling paragraph.

The four kinds are built as arrays in a single projection and exploded once, so
the parsed pages are scanned once whatever the number of kinds. Each record
carries ``ord = (source_page_url, block_pos, link_rank, link_pos)``, the stable
order used to pick one record per file and to cap a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docharvest.functions.text import first_year, ustrip
from docharvest.functions.urls import url_key
from docharvest.operators.parse import page_blocks
from docharvest.profile import DEFAULT_PROFILE

OPINION, DECISION, FORM, REFERRAL = "opinion", "decision", "form", "referral"

CANDIDATE_COLUMNS = [
    "source_file_url",
    "source_page_url",
    "title",
    "project",
    "category_local",
    "full_info",
    "year",
]

# The X3 fallback: the rest of the line after the dossier label (U+00A0 before the colon).
# UNIX_LINES mode makes '\n' the only line end, so a CR stays in the match and is stripped.
DOSSIER_LINE = "(?d)Nom et formulaire du dossier\u00a0: (.*)\n"


# ---------------------------------------------------------------- pages and blocks


def extract_blocks(pages: DataFrame) -> DataFrame:
    """Stored pages -> one row per block with page title and year, keyed by ``capture_id``."""
    blocks = page_blocks(pages.select("capture_id", "url", "title", "blocks"))
    return blocks.withColumn("page_year", first_year(F.col("page_title")))


def carry_headings(blocks: DataFrame) -> DataFrame:
    """Session date and decision status carried forward from the headings above each block.

    The window is partitioned by page, so a page's blocks stay in one task,
    bounded by the size of one page.
    """
    content = blocks.where(F.col("family") == "content")
    w = Window.partitionBy("capture_id").orderBy("block_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    heading = F.col("kind") == "heading"
    text = F.col("heading_text")
    date = F.when(heading, F.coalesce(F.regexp_replace(text, "Séance du ", ""), F.lit("")))
    status = F.when(heading & text.contains("en cours"), F.lit("en cours")).when(
        heading & text.contains("décisions prises"), F.lit("décisions prises")
    )
    return content.withColumn(
        "session_date", F.last(F.when(heading, F.struct(date.alias("v"))), ignorenulls=True).over(w).getField("v")
    ).withColumn(
        "status", F.coalesce(F.last(status, ignorenulls=True).over(w), F.lit("?"))
    )


def attach_preceding_paragraph(blocks: DataFrame) -> DataFrame:
    """Each referral download box with its nearest earlier sibling paragraph, carried as one struct.

    Carrying the paragraph whole (not column by column) guarantees that the
    strong text, the last text and the position come from the same paragraph.
    """
    referral = blocks.where(F.col("family") == "referral")
    w = (
        Window.partitionBy("capture_id", "parent_pos")
        .orderBy("block_pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    para = F.when(
        F.col("kind") == "paragraph",
        F.struct(
            F.col("block_pos").alias("para_pos"),
            F.col("strong_text").alias("strong_text"),
            F.col("last_text").alias("last_text"),
        ),
    )
    return (
        referral.withColumn("para", F.last(para, ignorenulls=True).over(w))
        .where(F.col("kind") == "download")
        .withColumn("box_pos", F.col("block_pos"))
    )


# ---------------------------------------------------------------- candidate rules


def _cand(kind, url, title, project, full_info, year, rank, pos) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        url.alias("source_file_url"),
        title.alias("title"),
        project.alias("project"),
        full_info.alias("full_info"),
        year.alias("year"),
        F.lit(rank).alias("link_rank"),
        pos.alias("link_pos"),
    )


def _links_of(kind: str) -> Column:
    return F.filter(F.col("links"), lambda link: link["kind"] == F.lit(kind))


def _opinion_candidates(labels: dict) -> Column:
    downloads = _links_of("download")
    first = F.try_element_at(downloads, F.lit(1))
    project = ustrip(first["first_text"])
    title = F.when(F.lower(project).contains("cadrage préalable"), F.lit("Cadrage préalable")).otherwise(F.lit("Avis"))
    full_info = F.array_join(F.filter(F.col("texts"), lambda t: t != F.lit("NOUVEAU")), "")
    is_opinion = (
        (F.col("category_local") == F.lit(labels["opinions"]))
        & (F.col("family") == "content")
        & (F.col("kind") == "box")
        & (F.size(downloads) > 0)
    )
    cand = _cand(OPINION, first["url"], title, project, full_info, F.col("page_year"), 0, F.lit(0))
    return F.when(is_opinion, F.array(cand)).otherwise(F.array())


def decision_project(links: Column, full_info: Column) -> Column:
    """Project of a decision box: first own text of its first plain link, else the dossier line, else 'ERROR'."""
    plain = F.try_element_at(F.filter(links, lambda link: link["kind"] == F.lit("plain")), F.lit(1))
    from_link = ustrip(F.try_element_at(plain["own_texts"], F.lit(1)))
    from_line = F.when(full_info.rlike(DOSSIER_LINE), ustrip(F.regexp_extract(full_info, DOSSIER_LINE, 1)))
    return F.coalesce(from_link, from_line, F.lit("ERROR"))


def decision_title(link: Column) -> Column:
    """Title of a decision document: the text of its link, with the two outcomes spelt out."""
    text = ustrip(link["first_text"])
    return F.when(text.isin("OUI", "NON"), F.concat(F.lit("Décision ("), text, F.lit(")"))).otherwise(text)


def _decision_candidates(labels: dict) -> Column:
    full_info = F.array_join(F.col("texts"), "")
    project = decision_project(F.col("links"), full_info)
    is_decision = (
        F.col("category_local").startswith(labels["decisions_prefix"])
        & (F.col("family") == "content")
        & (F.col("kind") == "box")
    )

    def decision(link, i):
        return _cand(DECISION, link["url"], decision_title(link), project, full_info, F.col("page_year"), 0, i)

    def form(link, i):
        title = F.when(i == 0, F.lit("Formulaire")).otherwise(ustrip(link["first_text"]))
        return _cand(FORM, link["url"], title, project, full_info, F.col("page_year"), 1, i)

    both = F.concat(
        F.transform(_links_of("download"), decision),
        F.transform(_links_of("plain"), form),
    )
    return F.when(is_decision, both).otherwise(F.array())


def _referral_candidates(labels: dict) -> Column:
    downloads = _links_of("download")
    own = F.transform(F.flatten(F.transform(downloads, lambda link: link["own_texts"])), lambda t: ustrip(t))
    title = F.concat(F.lit("Accusé de reception - "), F.array_join(F.filter(own, lambda t: t != F.lit("")), ""))
    year = first_year(F.col("para.last_text"))
    is_referral = (
        (F.col("category_local") == F.lit(labels["referrals"]))
        & (F.col("family") == "referral")
        & (F.col("kind") == "download")
        & (F.size(downloads) > 0)
    )
    first = F.try_element_at(downloads, F.lit(1))
    cand = _cand(REFERRAL, first["url"], title, F.col("para.strong_text"), F.lit(None).cast("string"), year, 0, F.lit(0))
    return F.when(is_referral, F.array(cand)).otherwise(F.array())


def raw_candidates(
    blocks: DataFrame, listings: DataFrame, profile: dict | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """All candidates of the four kinds, before the year filter, in one pass over the blocks.

    ``blocks`` come from :func:`extract_blocks`; ``listings`` (site_id, listing_url, category_local, capture_id,
    since, until) decide which extractor applies to a page; ``keep`` names further columns of theirs to keep. Referral boxes first get their preceding paragraph.
    ``reject_reason`` says why a row names no document: a link without an address, a referral box without a
    paragraph, or one whose paragraph gives no year.
    """
    labels = (profile or DEFAULT_PROFILE)["labels"]
    content = blocks.where(F.col("family") == "content").withColumn("para", F.lit(None))
    referral = attach_preceding_paragraph(blocks).drop("box_pos")
    cols = content.columns
    both = content.select(*cols).unionByName(referral.select(*cols))
    facts = dict.fromkeys(["capture_id", "category_local", "site_id", "since", "until", *keep])
    both = both.join(listings.select(*facts), "capture_id")
    kept = ["site_id", "category_local", "page_title", "since", "until", *keep]
    cands = both.select(
        F.col("page_url").alias("source_page_url"),
        *kept,
        "block_pos",
        F.col("para").isNull().alias("alone"),
        F.explode(
            F.concat(
                _opinion_candidates(labels),
                _decision_candidates(labels),
                _referral_candidates(labels),
            )
        ).alias("c"),
    )
    referral_row = F.col("c.kind") == REFERRAL
    reason = (
        F.when(F.col("c.source_file_url").isNull(), F.lit("no_link"))
        .when(referral_row & F.col("alone"), F.lit("no_paragraph"))
        .when(referral_row & F.col("c.year").isNull(), F.lit("no_year"))
    )
    return cands.select(
        *kept,
        "source_page_url",
        *(f"c.{name}" for name in ("kind", "source_file_url", "title", "project", "full_info", "year")),
        F.struct(
            "source_page_url", "block_pos", F.col("c.link_rank").alias("link_rank"), F.col("c.link_pos").alias("link_pos")
        ).alias("ord"),
        reason.alias("reject_reason"),
    )


def unusable_links(raw: DataFrame) -> DataFrame:
    """Rows that name no document, each with its reason; a link without an address is known by its page."""
    item = F.coalesce("source_file_url", "source_page_url").alias("item_url")
    return raw.where(F.col("reject_reason").isNotNull()).select(
        item, "source_page_url", "site_id", "reject_reason", "since", "until"
    )


def unusable_pages(listings: DataFrame) -> DataFrame:
    """Listing pages cut short, and those that could not be read, with the full error."""
    reason = F.when(~F.col("complete"), F.lit("truncated_page")).when(
        F.col("parse_error").isNotNull(), F.lit("unreadable_page")
    )
    return listings.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull()).select(
        F.col("listing_url").alias("item_url"), F.col("listing_url").alias("source_page_url"), "site_id",
        "category_local", "reject_reason", F.col("parse_error").alias("detail"), "since", "until",
    )


def filter_target_years(raw: DataFrame, years: list[str]) -> DataFrame:
    """Apply the year range per kind.

    Opinions are kept when a target year occurs in the page title, and take
    the largest such year; referrals when their own year is a target year;
    decisions and forms are all kept with the page year. Rows with a reject_reason are left out.
    """
    ys = F.array(*[F.lit(y) for y in years])
    opinion_year = F.array_max(F.filter(ys, lambda y: F.coalesce(F.col("page_title").contains(y), F.lit(False))))
    kind = F.col("kind")
    new_year = F.when(kind == OPINION, opinion_year).otherwise(F.col("year"))
    keep = (
        F.when(kind == OPINION, opinion_year.isNotNull())
        .when(kind == REFERRAL, F.coalesce(F.col("year").isin(*years), F.lit(False)))
        .otherwise(F.lit(True))
    )
    return raw.where(keep & F.col("reject_reason").isNull()).drop("reject_reason").withColumn("year", new_year)


def union_candidates(filtered: DataFrame) -> DataFrame:
    """One candidate per url_key: the one with the smallest ``ord``.

    A grouped ``min_by`` is combined map-side, so a file linked from very many
    boxes (one shared guidance file is linked from most decision boxes) never
    sends all its links to one task.
    """
    keyed = filtered.withColumn("url_key", url_key(F.col("source_file_url")))
    payload = [c for c in filtered.columns if c != "ord"]
    best = keyed.groupBy("url_key").agg(F.min_by(F.struct(*payload, "ord"), F.col("ord")).alias("w"))
    return best.select("url_key", "w.*")
