"""Jobs around the harvest: what a crawl still has to fetch, how runs went over time, and upkeep of published records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.functions.dates import parse_http_date
from docharvest.functions.names import folded, longest_finds, words_of
from docharvest.functions.urls import filename_from_url, url_key
from docharvest.jobs import DEFAULT_NOW, default_params
from docharvest.jobs.discovery import ALL_YEARS, ledger_orphans
from docharvest.operators import enrich
from docharvest.operators.navigate import resolve_listings
from docharvest.plans.harvest import Inputs, plan_run
from docharvest.plans.history import harvest_history
from docharvest.session import cut_lineage, new_work_dir
from docharvest.sinks.manifest import publish_manifest, write_manifest
from docharvest.sources.captures import PageStore, is_successful
from docharvest.sources.probes import last_modified_header
from docharvest.tables import Tables

FIRST_RUN = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)
LAST_RUN = dt.datetime(2027, 1, 4, tzinfo=dt.timezone.utc)


def weekly_runs(first: dt.datetime = FIRST_RUN, last: dt.datetime = LAST_RUN) -> list[dt.datetime]:
    return [first + dt.timedelta(weeks=i) for i in range((last - first).days // 7 + 1)]


def weekly_harvest_history(spark: SparkSession, folder: str) -> DataFrame:
    """When weekly harvests would have published each new file, and what held it up; every run's rejects are written."""
    inputs, params = Inputs.from_folder(spark, folder), default_params()
    history = harvest_history(inputs, params.years, weekly_runs())
    history.rejects.write.parquet(new_work_dir(spark, "history-rejects"))
    return history.files


def open_requests(asked: DataFrame, attempts: DataFrame) -> DataFrame:
    """``asked`` (key, url, done) that are not done, with what their ``attempts`` (key, ok, fetched_at) came to."""
    tried = attempts.groupBy("key").agg(F.bool_or("ok").alias("ok"), F.max("fetched_at").alias("last_tried"))
    reason = F.when(F.col("ok").isNull(), F.lit("new")).when(F.col("ok"), F.lit("unusable")).otherwise(F.lit("failed"))
    return asked.join(tried, "key", "left").select("url", reason.alias("reason"), "last_tried")


def worklist(inputs: Inputs, years: list[str]) -> DataFrame:
    """``method, url, reason, last_tried``: pages and files that a crawl still has to request.

    A page is open until a whole copy of it was captured; the walk goes on through copies that were cut short. A
    file is open until its latest successful probe gives a valid date, or the ledger holds it.
    """
    plan = plan_run(inputs, default_params(from_year=int(years[0]), to_year=int(years[-1])))
    store = plan.discovery.pages
    pages = plan.discovery.walk.requests.where("target_url is not null").select(F.col("target_url").alias("url")).distinct()
    whole = store.versions.where("complete").select("url")
    pages = pages.join(whole, "url", "left_anti").withColumn("key", F.col("url"))
    captured = inputs.captures.select(
        F.col("url").alias("key"), is_successful(F.col("status"), F.col("html")).alias("ok"), "fetched_at"
    )

    key = url_key(F.col("url"))
    success = F.col("status").between(200, 299)
    valid = parse_http_date(last_modified_header(F.col("headers"))).isNotNull()
    probes = inputs.probes.select(key.alias("key"), success.alias("ok"), valid.alias("valid"), "fetched_at", "probe_id")
    dated = probes.where("ok").groupBy("key").agg(F.max_by("valid", F.struct("fetched_at", "probe_id")).alias("dated"))
    files = plan.new.select(F.col("url_key").alias("key"), F.col("source_file_url").alias("url"))
    files = files.join(dated.where("dated"), "key", "left_anti")
    requests = open_requests(pages, captured).select(F.lit("GET").alias("method"), "*")
    return requests.unionByName(open_requests(files, probes).select(F.lit("HEAD").alias("method"), "*"))


def fetch_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """The page and file requests that a crawl still has to make, for listings of every year."""
    return worklist(Inputs.from_folder(spark, folder), ALL_YEARS)


def stale_listing_pages(
    spark: SparkSession, folder: str, max_age_days: int = 30, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Listing pages of every year whose latest successful capture is older than ``max_age_days``."""
    t = Tables(spark, folder)
    store = PageStore.read(t.page_captures)
    sites = resolve_listings(store, t.site_seeds, ALL_YEARS).groupBy("listing_url").agg(F.min("site_id").alias("site_id"))
    captured = store.versions.select(F.col("url").alias("listing_url"), F.col("fetched_at").alias("last_captured"))
    age = F.unix_micros(F.lit(now)) - F.unix_micros("last_captured")
    day = 24 * 3600 * 1_000_000
    return sites.join(captured, "listing_url").where(age > max_age_days * day).select(
        "listing_url", "site_id", "last_captured", F.floor(age / day).cast("int").alias("age_days")
    )


def suggested_departments(records: DataFrame, names: DataFrame, regions: DataFrame) -> DataFrame:
    """``url_key, code, names, source_file_url, project`` of records without departments whose project names a place.

    The gazetteers name the departments and regions of one country, so their size does not grow with the data.
    """
    places = names.select("name", F.array("code").alias("codes")).unionByName(regions.select("name", "codes"))
    spellings = places.select(folded(F.col("name")).alias("folded"), "name", F.explode("codes").alias("code")).distinct()
    known = [r["folded"] for r in spellings.select("folded").distinct().collect()]
    if not known:
        return records.sparkSession.createDataFrame(
            [], "url_key string, code string, names array<string>, source_file_url string, project string"
        )
    longest = spellings.agg(F.max(F.size(words_of(F.col("folded"))))).first()[0]
    lookup = F.map_from_arrays(F.array(*map(F.lit, known)), F.array(*(F.lit(True) for _ in known)))
    finds = longest_finds(words_of(folded(F.col("project"))), lookup, longest)
    found = records.where("departments is null and project is not null").select(
        "url_key", "source_file_url", "project", F.explode(finds).alias("folded")
    )
    return found.join(F.broadcast(spellings), "folded").groupBy("url_key", "code", "source_file_url", "project").agg(
        F.array_sort(F.collect_set("name")).alias("names")
    ).select("url_key", "code", "names", "source_file_url", "project")


def department_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Departments for new records that tagging missed, from names anywhere in the project name."""
    inputs, t = Inputs.from_folder(spark, folder), Tables(spark, folder)
    records = cut_lineage(plan_run(inputs, default_params()).records.select("url_key", "source_file_url", "project", "departments"))
    return suggested_departments(records, t.department_names, t.region_names)


def taken_down(ledger: DataFrame, probes: DataFrame) -> DataFrame:
    """``url_key, last_ok, gone_since`` of files whose last attempt says that they are gone (404 or 410).

    Attempts are ordered by time, then probe_id. All of a file's attempts are reduced in two aggregations, each
    combined before its shuffle, so a file probed very often is no burden to one task.
    """
    gone = F.col("status").isin(404, 410)
    moment = F.struct("fetched_at", "probe_id")
    tries = probes.select(url_key(F.col("url")).alias("url_key"), "status", gone.alias("gone"), moment.alias("moment"))
    ends = tries.groupBy("url_key").agg(
        F.max_by("gone", "moment").alias("last_gone"),
        F.max(F.when(F.col("status").between(200, 299), F.col("moment"))).alias("ok"),
    )
    ends = cut_lineage(ends.where("last_gone").join(ledger.select("url_key").distinct(), "url_key", "left_semi"))
    after = tries.where("gone").join(ends, "url_key").where(F.col("ok").isNull() | (F.col("moment") > F.col("ok")))
    first = after.groupBy("url_key").agg(F.min("moment.fetched_at").alias("gone_since"))
    return ends.join(first, "url_key").select("url_key", F.col("ok.fetched_at").alias("last_ok"), "gone_since")


def withdrawn_files(spark: SparkSession, folder: str) -> DataFrame:
    """Published files that were taken down since, and whether a current listing still links to them."""
    t = Tables(spark, folder)
    ledger = t.ledger_entries.select("source_file_url", "url_key")
    orphans = ledger_orphans(spark, folder).select("source_file_url", F.lit(False).alias("linked"))
    found = ledger.join(taken_down(ledger, t.file_probes), "url_key").join(orphans, "source_file_url", "left")
    return found.select(
        "source_file_url", "url_key", "last_ok", "gone_since", F.coalesce("linked", F.lit(True)).alias("still_linked")
    )


def refreshed_records(inputs: Inputs, candidates: DataFrame) -> DataFrame:
    """Current metadata of published files; address and date stay those that they were published with."""
    address = F.struct("last_seen", "source_file_url", "last_modified")
    ledger = inputs.ledger.groupBy("url_key").agg(F.min(address).alias("published"))
    known = candidates.join(ledger, "url_key").withColumns({
        "publication_timestamp": F.col("published.last_modified"),
        "source_filename": filename_from_url(F.col("published.source_file_url")),
    })
    staged = known.transform(enrich.format_publication_dates).transform(enrich.assign_category)
    usable = staged.transform(enrich.normalize_project).where("category is not null and project is not null and project <> ''")
    # Corrections name the address that listings show now.
    records = enrich.finish_records(usable, inputs.corrections, inputs.gazetteer)
    return records.withColumn("source_file_url", F.col("published.source_file_url"))


def refresh_published_records(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata of files already published, as corrections and gazetteer have it now.

    An update payload for each is written in the form of the manifest; the ledger stays as it is.
    """
    inputs = Inputs.from_folder(spark, folder)
    params = default_params(from_year=int(ALL_YEARS[0]), to_year=int(ALL_YEARS[-1]))
    records = cut_lineage(refreshed_records(inputs, plan_run(inputs, params).candidates))
    updates = publish_manifest(records, params.project, params.access)
    write_manifest(updates, new_work_dir(spark, "updates"), params.run_id)
    return records.select(
        "url_key", "source_file_url", "title", "project", "category", "publication_timestamp", "departments", "error",
        "project_id", "corrected",
    )


def timelines(records: DataFrame) -> DataFrame:
    """One row for each authority and project: its documents, pages, and first referral, opinion and decision."""
    first = lambda which: F.min(F.when(which, F.col("publication_timestamp")))
    days = F.datediff(F.to_date("first_opinion"), F.to_date("first_referral"))
    return records.where(F.lower("project") != "error").groupBy("authority", "project").agg(
        F.count("*").alias("n_documents"),
        F.count_distinct("source_page_url").alias("n_pages"),
        first(F.col("category_local") == "Saisines").alias("first_referral"),
        first(F.col("category_local") == "Avis rendus").alias("first_opinion"),
        first(F.col("title").isin("Décision (OUI)", "Décision (NON)")).alias("first_decision"),
    ).withColumn("days_to_opinion", days)


def project_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Each project across sections, pages and years, from referral to opinion or decision."""
    inputs = Inputs.from_folder(spark, folder)
    everything = inputs.with_(ledger=inputs.ledger.limit(0))
    params = default_params(from_year=int(ALL_YEARS[0]), to_year=int(ALL_YEARS[-1]))
    return timelines(plan_run(everything, params).records)
