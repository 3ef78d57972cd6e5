"""Jobs that follow several authorities over years, and compare them with what the publication service holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.functions.dates import utc_text
from docharvest.functions.urls import url_key
from docharvest.jobs import default_params
from docharvest.jobs.discovery import ALL_YEARS
from docharvest.operators import enrich
from docharvest.operators.answers import answered_referrals
from docharvest.plans import catalogue, past
from docharvest.plans.harvest import Inputs, plan_run
from docharvest.plans.registry import FileRegistry
from docharvest.profile import DEFAULT_PROFILE
from docharvest.session import cut_lineage, new_work_dir
from docharvest.sinks.ledger import write_ledger_folder
from docharvest.sources.captures import PageStore
from docharvest.sources.ledger import empty_ledger, ledger_rows
from docharvest.tables import Tables


def network_inputs(spark: SparkSession, folder: str) -> Inputs:
    """The sites of all authorities, without a ledger."""
    t = Tables(spark, folder)
    return Inputs(
        spark=spark, captures=t.network_captures, seeds=t.network_seeds, probes=t.network_probes,
        ledger=ledger_rows(empty_ledger(spark)), corrections=t.field_corrections,
        gazetteer=enrich.Gazetteer.from_tables(spark, t),
    )


def dated_candidates(inputs: Inputs) -> DataFrame:
    """The candidates of all years whose files have a valid publication date."""
    params = default_params(from_year=int(ALL_YEARS[0]), to_year=int(ALL_YEARS[-1]))
    found, _ = enrich.attach_headers(plan_run(inputs, params).candidates, inputs.probes)
    return enrich.parse_publication_dates(found).where("publication_timestamp is not null")


def decision_histories(spark: SparkSession, folder: str) -> DataFrame:
    """When each case-by-case dossier appeared on its listing page, when and how it was decided, and whether it vanished."""
    t = Tables(spark, folder)
    store = PageStore.read(t.network_captures)
    return past.dossiers_over_time(store, past.listing_copies(store, t.network_seeds, ALL_YEARS))


def decisions_by_department(dossiers: DataFrame, gazetteer: enrich.Gazetteer) -> DataFrame:
    """Dossiers (with ``authority``) for each department and year of first listing, and for 'all' departments."""
    tagged = enrich.tag_departments(dossiers, gazetteer)
    own = F.coalesce(F.array_distinct("departments"), F.array(F.lit(None).cast("string")))
    counted = tagged.select(
        F.explode(F.concat(F.array(F.lit("all")), own)).alias("department"),
        utc_text(F.col("first_listed"), "yyyy").cast("int").alias("year"), "first_decided", "outcomes", "days_to_decision",
    )
    holds = lambda title: F.count_if(F.array_contains("outcomes", title))
    return counted.groupBy("department", "year").agg(
        F.count("*").alias("n_dossiers"), F.count("first_decided").alias("n_decided"),
        holds("Décision (OUI)").alias("n_yes"), holds("Décision (NON)").alias("n_no"),
        F.median("days_to_decision").alias("median_days"),
    )


def decision_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """How many dossiers each department and year had, how they were decided and how long that took."""
    t = Tables(spark, folder)
    store = PageStore.read(t.network_captures)
    copies = past.listing_copies(store, t.network_seeds, ALL_YEARS)
    sites = copies.groupBy("listing_url").agg(F.min("site_id").alias("site_id"))
    dossiers = past.dossiers_over_time(store, copies).join(sites, "listing_url")
    authorities = t.network_seeds.select("site_id", "authority")
    return decisions_by_department(dossiers.join(authorities, "site_id", "left"), enrich.Gazetteer.from_tables(spark, t))


def extraction_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pages that used to give files and give none any more."""
    t = Tables(spark, folder)
    store = PageStore.read(t.network_captures)
    copies = past.listing_copies(store, t.network_seeds, ALL_YEARS)
    return past.outages(store, copies, past.files_over_time(store, copies, ALL_YEARS))


def recover_delisted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that left their pages before any harvest published them, as they were last listed."""
    t = Tables(spark, folder)
    store = PageStore.read(t.network_captures)
    files = past.files_over_time(store, past.listing_copies(store, t.network_seeds, ALL_YEARS), ALL_YEARS)
    published = catalogue.harvested(t.catalogue_documents).select("url_key").distinct()
    gone = past.delisted_files(files, past.links_now(store), published)
    last = t.network_probes.groupBy(url_key(F.col("url")).alias("url_key")).agg(
        F.max_by(F.col("status").between(200, 299), F.struct("fetched_at", "probe_id")).alias("available")
    )
    return gone.join(last, "url_key", "left")


def match_referrals(spark: SparkSession, folder: str) -> DataFrame:
    """The opinion that answers each referral, and the referrals that still wait."""
    labels = DEFAULT_PROFILE["labels"]
    return answered_referrals(dated_candidates(network_inputs(spark, folder)), labels["referrals"], labels["opinions"])


def moved_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Published documents that a relaunched site shows at another address.

    The new addresses are written as a ledger folder, so that the next harvest knows them.
    """
    inputs = network_inputs(spark, folder)
    records = enrich.derive_filename(dated_candidates(inputs))
    documents = Tables(spark, folder).catalogue_documents
    moved = cut_lineage(catalogue.moved_files(records, documents, past.links_now(inputs.read_pages())))
    entries = moved.select(
        "source_file_url", "url_key", F.col("publication_timestamp").alias("last_modified"),
        F.col("created_at").alias("last_seen"), F.col("year").alias("target_year"),
    )
    write_ledger_folder(entries, new_work_dir(spark, "moved"), "moved")
    return moved.select("url_key", "source_file_url", "document_id", "old_url", "publication_datetime")


def reconcile_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Files lost, uploaded twice or never recorded; the repaired ledger is written."""
    t = Tables(spark, folder)
    ledger = ledger_rows(t.ledger_entries)
    files = cut_lineage(catalogue.reconcile(ledger, t.catalogue_documents))
    catalogue.repaired_ledger(ledger, files).write.parquet(new_work_dir(spark, "repaired-ledger"))
    return files.drop("document")


def file_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Where each known file is linked, how its last probe went and whether it is published.

    Captures and probes are taken in month by month, as they are delivered.
    """
    t = Tables(spark, folder)
    registry = FileRegistry(spark, new_work_dir(spark, "registry"))
    month = utc_text(F.col("fetched_at"), "yyyy-MM")
    months = t.page_captures.select(month.alias("month")).union(t.file_probes.select(month)).distinct()
    for (delivery,) in months.orderBy("month").collect():
        registry.deliver(delivery, t.page_captures.where(month == delivery), t.file_probes.where(month == delivery))
    return registry.files(t.site_seeds, ledger_rows(t.ledger_entries), ALL_YEARS)
