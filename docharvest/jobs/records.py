"""Jobs over the records of one run: stages, enrichment and run-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.functions import geo
from docharvest.functions.text import normalize_project_name
from docharvest.functions.urls import file_extension, filename_from_url
from docharvest.jobs import default_params
from docharvest.operators import enrich
from docharvest.operators.report import run_report as report_of
from docharvest.plans.harvest import Inputs, plan_run
from docharvest.session import cut_lineage, new_work_dir
from docharvest.sinks.csv import export_csv, read_csv
from docharvest.sinks.manifest import MANIFEST_COLUMNS, publish_manifest as manifest_of, write_manifest

DEFAULT_EXTENSIONS = (".pdf", ".odt", ".docx")


def _plan(spark: SparkSession, folder: str, **changes):
    inputs = Inputs.from_folder(spark, folder)
    return inputs, plan_run(inputs, default_params(**changes))


def _normalized_candidates(spark: SparkSession, folder: str, keep_empty: bool = False):
    inputs, plan = _plan(spark, folder)
    named = plan.candidates.withColumn("project", normalize_project_name(F.col("project")))
    if keep_empty:
        return inputs, named
    return inputs, named.where(F.col("project").isNotNull() & (F.col("project") != ""))


def skip_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates whose canonical URL the ledger does not hold."""
    _, plan = _plan(spark, folder)
    return plan.new.select("url_key", "source_file_url", "source_page_url")


def filter_filetypes(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates whose file extension is .pdf, .odt or .docx."""
    _, plan = _plan(spark, folder)
    kept = enrich.filter_filetypes(plan.candidates, DEFAULT_EXTENSIONS)
    ext = file_extension(filename_from_url(F.col("source_file_url")))
    return kept.select("url_key", "source_file_url", ext.alias("extension"))


def attach_headers(spark: SparkSession, folder: str) -> DataFrame:
    """New candidates with the headers and Last-Modified of their latest probe; misses are written as rejects."""
    inputs, plan = _plan(spark, folder)
    ok, missing = enrich.attach_headers(plan.new, inputs.probes)
    out = new_work_dir(spark, "missing-headers")
    missing.select("url_key", "source_file_url", "source_page_url", F.lit("missing_headers").alias("reject_reason")).write.mode(
        "overwrite"
    ).parquet(out)
    return ok.select("url_key", "source_file_url", "headers", "publication_lastmodified")


def assign_category(spark: SparkSession, folder: str) -> DataFrame:
    """Published category of every candidate from its local label and raw project."""
    _, plan = _plan(spark, folder)
    return plan.candidates.select("url_key", enrich.category_of(F.col("category_local"), F.col("project")).alias("category"))


def normalize_project(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonised project names; empty or missing ones are written as 'empty_project' rejects and left out."""
    _, named = _normalized_candidates(spark, folder, keep_empty=True)
    named = cut_lineage(named)
    empty = F.col("project").isNull() | (F.col("project") == "")
    named.where(empty).select(
        F.col("source_file_url").alias("item_url"), "source_page_url", "url_key", F.lit("empty_project").alias("reject_reason")
    ).write.mode("overwrite").parquet(new_work_dir(spark, "empty-projects"))
    return named.where(~empty).select("url_key", "project")


def _tag(spark: SparkSession, folder: str, which: str) -> DataFrame:
    """One row per candidate; an empty project name simply yields no code."""
    inputs, named = _normalized_candidates(spark, folder, keep_empty=True)
    gaz = inputs.gazetteer
    project = F.col("project")
    codes = {
        "code": lambda: geo.codes_in_parentheses(project),
        "name": lambda: geo.codes_by_name(project, list(gaz.names)),
        "region": lambda: geo.codes_by_region(project, [(n, list(c)) for n, c in gaz.regions]),
    }[which]()
    return named.select("url_key", codes.alias("codes"))


def tag_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Department codes written in parentheses of each project name."""
    return _tag(spark, folder, "code")


def tag_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Department codes from gazetteer names in parentheses of each project name."""
    return _tag(spark, folder, "name")


def tag_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Department codes of regions named in each project name."""
    return _tag(spark, folder, "region")


def tag_departments(spark: SparkSession, folder: str) -> DataFrame:
    """First non-empty tier of authority, code, name and region tagging, with its provenance (one row per candidate)."""
    inputs, named = _normalized_candidates(spark, folder, keep_empty=True)
    tagged = enrich.tag_departments(named, inputs.gazetteer)
    return tagged.select("url_key", "departments", "departments_sources")


def enrich_records(spark: SparkSession, folder: str) -> DataFrame:
    """Complete records of the new candidates; rejects are written with their reasons."""
    _, plan = _plan(spark, folder)
    out = new_work_dir(spark, "records")
    plan.records.write.mode("overwrite").parquet(f"{out}/records")
    plan.rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/records").select(*enrich.RECORD_COLUMNS)


def assign_project_id(spark: SparkSession, folder: str) -> DataFrame:
    """Project id of every record (after corrections)."""
    _, plan = _plan(spark, folder)
    return plan.records.select("url_key", "project_id")


def flag_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Error flag of every record (after corrections)."""
    _, plan = _plan(spark, folder)
    return plan.records.select("url_key", "error")


def apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Title and project of every accepted record after the manual corrections."""
    inputs, plan = _plan(spark, folder)
    corrected = enrich.apply_corrections(plan.accepted, inputs.corrections)
    return corrected.select("url_key", "title", "project", "corrected")


def cap_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records kept by the cap (default: no cap)."""
    _, plan = _plan(spark, folder)
    return enrich.cap_records(plan.accepted, 0).select("url_key", "source_file_url")


def department_document_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records, flagged records and distinct projects per department code and category."""
    _, plan = _plan(spark, folder)
    per_code = plan.records.select(F.explode_outer("departments").alias("department"), "category", "error", "project_id")
    return per_code.groupBy("department", "category").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("error")).alias("n_flagged"),
        F.count_distinct("project_id").alias("n_projects"),
    )


def new_documents_digest(spark: SparkSession, folder: str) -> DataFrame:
    """New, unflagged documents with date, category, departments and project id."""
    _, plan = _plan(spark, folder)
    return plan.records.where(~F.col("error")).select(
        "source_file_url",
        "publication_date",
        "category",
        F.coalesce(F.array_join("departments", ","), F.lit("")).alias("departments"),
        "project_id",
    )


def project_dossiers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per project id with its documents' count, sorted titles, first date and error flag."""
    _, plan = _plan(spark, folder)
    return (
        plan.records.where(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(
            F.first("project").alias("project"),
            F.first("source_page_url").alias("source_page_url"),
            F.count(F.lit(1)).alias("n_documents"),
            F.array_sort(F.collect_list("title")).alias("titles"),
            F.min("publication_timestamp").alias("first_published"),
            F.bool_or("error").alias("any_error"),
        )
    )


def reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every page or candidate rejected by the run, with one reason; the table is written."""
    _, plan = _plan(spark, folder)
    rejects = plan.rejects.groupBy("item_url", "reject_reason").agg(F.min("source_page_url").alias("source_page_url"))
    out = new_work_dir(spark, "rejects")
    rejects.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("item_url", "source_page_url", "reject_reason")


def publish_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Publication payloads of the run, written under run id r1 (replacing an earlier attempt)."""
    _, plan = _plan(spark, folder)
    params = default_params()
    manifest = manifest_of(plan.records, params.project, params.access)
    path = write_manifest(manifest, new_work_dir(spark, "manifest"), params.run_id)
    return spark.read.parquet(path).select(*MANIFEST_COLUMNS)


def export_records_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The run's records written as CSV and read back as strings."""
    _, plan = _plan(spark, folder)
    path = export_csv(plan.records.select(*enrich.RECORD_COLUMNS), f"{new_work_dir(spark, 'csv')}/records")
    cols = ["source_file_url", "title", "project", "category", "publication_datetime", "departments", "error", "project_id", "full_info"]
    back = read_csv(spark, path, enrich.RECORD_COLUMNS)
    return back.select(*cols)


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report of a dry run: counts, subject and listing."""
    params = default_params(dry_run=True)
    inputs = Inputs.from_folder(spark, folder)
    plan = plan_run(inputs, params)
    return report_of(plan.records, params)


def site_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: candidates, already seen, rejected, new and flagged counts of a run."""
    inputs, plan = _plan(spark, folder)
    cands = plan.candidates.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_candidates"))
    new = plan.new.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_unseen"))
    rejected = (
        plan.rejects.where(F.col("url_key").isNotNull() & ~F.col("reject_reason").isin("no_year", "no_paragraph"))
        .groupBy("site_id")
        .agg(F.count_distinct("url_key").alias("n_rejected"))
    )
    recs = plan.records.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_new"), F.count_if(F.col("error")).alias("n_flagged")
    )
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return (
        inputs.seeds.select("site_id")
        .join(cands, "site_id", "left")
        .join(new, "site_id", "left")
        .join(rejected, "site_id", "left")
        .join(recs, "site_id", "left")
        .select(
            "site_id",
            z("n_candidates").alias("n_candidates"),
            (z("n_candidates") - z("n_unseen")).alias("n_seen"),
            z("n_rejected").alias("n_rejected"),
            z("n_new").alias("n_new"),
            z("n_flagged").alias("n_flagged"),
        )
    )


def correction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For each manual correction: whether it matched a record and which fields it changes."""
    inputs, plan = _plan(spark, folder)
    fields = [f for f in enrich.PATCHABLE_FIELDS if f in plan.accepted.columns]
    values = F.create_map(*[x for f in fields for x in (F.lit(f), F.col(f).cast("string"))])
    recs = plan.accepted.select("source_file_url", values.alias("values"), F.lit(True).alias("matched"))
    joined = inputs.corrections.join(recs, "source_file_url", "left")
    changed = F.array_sort(
        F.filter(
            F.map_keys("patch"),
            lambda k: ~F.try_element_at(F.col("values"), k).eqNullSafe(F.col("patch").getItem(k)),
        )
    )
    matched = F.coalesce(F.col("matched"), F.lit(False))
    return joined.select(
        "source_file_url",
        matched.alias("matched"),
        F.when(matched, changed).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )
