"""The publication service's own list of documents, held against the ledger and the sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docharvest.functions.urls import filename_from_url, url_key
from docharvest.sources.ledger import LEDGER_COLUMNS


def harvested(documents: DataFrame) -> DataFrame:
    """Documents that a harvest uploaded, with the key of their file; those uploaded by hand name no file."""
    return documents.where("event_data_key is not null").withColumn("url_key", url_key(F.col("event_data_key")))


def publication_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss UTC' as an instant, NULL if malformed."""
    valid = text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC$")
    return F.when(valid, F.try_to_timestamp(F.replace(text, F.lit(" UTC"), F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ")))


def reconcile(ledger: DataFrame, documents: DataFrame) -> DataFrame:
    """One row for each file of the ledger or the service, with its state and its oldest ledger row and document.

    ``lost``: only the ledger has it. ``unrecorded``: only the service has it. ``duplicate``: uploaded more than once.
    """
    seen = F.struct("last_seen", "source_file_url", "last_modified")
    known = ledger.groupBy("url_key").agg(F.min(seen).alias("entry"))
    document = F.struct("created_at", "document_id", "event_data_key", "publication_datetime", "source_scraper_year")
    held = harvested(documents).groupBy("url_key").agg(F.count("*").alias("n_documents"), F.min(document).alias("document"))
    state = (
        F.when(F.col("document").isNull(), "lost").when(F.col("entry").isNull(), "unrecorded")
        .when(F.col("n_documents") > 1, "duplicate").otherwise("ok")
    )
    uploaded = publication_time(F.col("document.publication_datetime"))
    last_modified = F.when(F.col("entry").isNull(), uploaded).otherwise(F.col("entry.last_modified"))
    return known.join(held, "url_key", "full").select(
        "url_key", state.alias("state"), F.coalesce("n_documents", F.lit(0)).alias("n_documents"),
        F.col("document.document_id").alias("document_id"), last_modified.alias("last_modified"), "document",
    )


def repaired_ledger(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """All ledger rows unchanged, and one for each file that the service holds but the ledger does not."""
    missing = files.where("state = 'unrecorded'").select(
        F.col("document.event_data_key").alias("source_file_url"), "url_key", "last_modified",
        F.col("document.created_at").alias("last_seen"), F.col("document.source_scraper_year").alias("target_year"),
    )
    return ledger.select(*LEDGER_COLUMNS).unionByName(missing)


def moved_files(records: DataFrame, documents: DataFrame, links: DataFrame) -> DataFrame:
    """New files that are published documents at another address: same file name and publication time.

    ``records`` are dated candidates with their file names, ``links`` the files that any page links to. Only
    documents whose own address is linked no more can have moved; if several fit, the oldest counts.
    """
    published = harvested(documents)
    left = published.join(links.select("url_key").distinct(), "url_key", "left_anti")
    document = F.struct("created_at", "document_id", "event_data_key")
    left = left.withColumn("source_filename", filename_from_url(F.col("event_data_key")))
    oldest = left.groupBy("source_filename", "publication_datetime").agg(F.min(document).alias("document"))
    new = records.where("source_filename <> ''").join(published.select("url_key").distinct(), "url_key", "left_anti")
    return new.join(oldest, ["source_filename", "publication_datetime"]).select(
        "url_key", "source_file_url", F.col("document.document_id").alias("document_id"),
        F.col("document.event_data_key").alias("old_url"), "publication_datetime", "publication_timestamp",
        F.col("document.created_at").alias("created_at"), "year",
    )
