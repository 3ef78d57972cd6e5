"""Record stages: from new candidates to complete document records.

The stage order is part of the result: the category sees the raw project
name; corrected values are neither normalised nor re-categorised; department
tags, the error flag and the project id see corrected values.

    attach_headers -> parse_publication_dates -> assign_category -> derive_filename
    -> normalize_project -> (rejects split off) -> cap_records -> apply_corrections
    -> tag_departments -> flag_errors -> assign_project_id
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.functions import geo
from docharvest.functions.dates import parse_http_date, publication_fields
from docharvest.functions.text import normalize_project_name
from docharvest.functions.urls import file_extension, filename_from_url
from docharvest.profile import DEFAULT_PROFILE
from docharvest.session import cut_lineage
from docharvest.sources.probes import latest_probes

# Record fields a correction may replace.
PATCHABLE_FIELDS = (
    "title",
    "project",
    "authority",
    "category",
    "category_local",
    "source_filename",
    "source_page_url",
    "publication_date",
    "publication_time",
    "publication_datetime",
    "publication_datetime_dcformat",
    "publication_lastmodified",
    "full_info",
    "year",
)


# ---------------------------------------------------------------- ledger and headers


def skip_seen(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidates whose url_key no ledger row holds (anti join on the canonical key).

    The ledger grows run after run, so it is never hinted for broadcast;
    adaptive execution picks the strategy from its actual size.
    """
    return candidates.join(ledger.select("url_key"), "url_key", "left_anti")


def attach_headers(candidates: DataFrame, probes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join each candidate to the latest successful probe of its file.

    Probes are reduced to one row per url_key, in every task before they are
    shuffled, and joined where that reduction leaves them. Returns
    ``(with_headers, missing)``; ``missing`` holds the candidates without a
    successful probe or without a Last-Modified header.
    """
    latest = latest_probes(probes).select(
        "url_key", "headers", F.col("last_modified_raw").alias("publication_lastmodified")
    )
    # Written once: records and rejects both read it, and the probe table is the largest input.
    joined = cut_lineage(candidates.join(latest, "url_key", "left"))
    ok = joined.where(F.col("publication_lastmodified").isNotNull())
    missing = joined.where(F.col("publication_lastmodified").isNull()).drop("headers", "publication_lastmodified")
    return ok, missing


# ---------------------------------------------------------------- projections


def format_publication_dates(records: DataFrame) -> DataFrame:
    """The four publication strings of ``publication_timestamp``."""
    return records.withColumns(publication_fields(F.col("publication_timestamp")))


def parse_publication_dates(records: DataFrame, raw: str = "publication_lastmodified") -> DataFrame:
    """The parsed instant and the four publication strings; all NULL when the date is invalid."""
    return format_publication_dates(records.withColumn("publication_timestamp", parse_http_date(F.col(raw))))


def category_of(category_local: Column, project: Column, profile: dict | None = None) -> Column:
    """Published category from the local label and the raw project name; NULL for unknown labels."""
    labels = (profile or DEFAULT_PROFILE)["labels"]
    lowered = F.lower(project)
    cadrage = lowered.contains("cadrage préalable") | lowered.contains("cadrage prealable")
    return (
        F.when(category_local == F.lit(labels["opinions"]), F.when(cadrage, F.lit("Cadrage")).otherwise(F.lit("Avis")))
        .when(category_local.startswith(labels["decisions_prefix"]), F.lit("Cas par cas"))
        .when(category_local == F.lit(labels["referrals"]), F.lit("Avis"))
    )


def assign_category(records: DataFrame, profile: dict | None = None) -> DataFrame:
    return records.withColumn("category", category_of(F.col("category_local"), F.col("project"), profile))


def derive_filename(records: DataFrame) -> DataFrame:
    return records.withColumn("source_filename", filename_from_url(F.col("source_file_url")))


def normalize_project(records: DataFrame) -> DataFrame:
    return records.withColumn("project", normalize_project_name(F.col("project")))


def filter_filetypes(records: DataFrame, extensions: list[str] | tuple = ()) -> DataFrame:
    """Keep records whose lower-cased file extension is allowed; an empty list keeps everything."""
    if not extensions:
        return records
    ext = file_extension(filename_from_url(F.col("source_file_url")))
    return records.where(ext.isin(*[e.lower() for e in extensions]))


def reject_reason() -> Column:
    """First failing check of a record with headers, in order: date, category, project."""
    return (
        F.when(F.col("publication_timestamp").isNull(), F.lit("bad_date"))
        .when(F.col("category").isNull(), F.lit("no_category"))
        .when(F.col("project").isNull() | (F.col("project") == F.lit("")), F.lit("empty_project"))
    )


def cap_records(records: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` records by ``ord``; 0 keeps all. Records beyond the cap are deferred."""
    if limit < 0:
        raise ValueError(f"negative limit: {limit}")
    if limit == 0:
        return records
    return records.orderBy("ord").limit(limit)


def apply_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace fields named in a patch for records whose exact file URL has a correction.

    Corrections are a short hand-kept list; adaptive execution broadcasts them
    once their size is known, and a large list falls back to a shuffle join.
    ``corrected`` tells whether a patch was found.
    """
    patches = corrections.select("source_file_url", F.col("patch").alias("_patch"))
    joined = records.join(patches, "source_file_url", "left")
    out = joined.withColumn("corrected", F.col("_patch").isNotNull())
    for name in PATCHABLE_FIELDS:
        if name in out.columns:
            out = out.withColumn(
                name,
                F.when(
                    F.coalesce(F.map_contains_key(F.col("_patch"), F.lit(name)), F.lit(False)),
                    F.col("_patch").getItem(name),
                ).otherwise(F.col(name)),
            )
    return out.drop("_patch")


def flag_errors(records: DataFrame) -> DataFrame:
    """error: project equals 'error' or title contains it, ignoring case. Flagged records stay."""
    err = (F.lower(F.col("project")) == F.lit("error")) | F.lower(F.col("title")).contains("error")
    return records.withColumn("error", F.coalesce(err, F.lit(False)))


def project_id_of(source_page_url: Column, project: Column) -> Column:
    """SHA-256 (hex) of 'source_page_url project'; NULL if either is NULL."""
    return F.sha2(F.concat(source_page_url, F.lit(" "), project), 256)


def assign_project_id(records: DataFrame) -> DataFrame:
    return records.withColumn("project_id", project_id_of(F.col("source_page_url"), F.col("project")))


# ---------------------------------------------------------------- departments


@dataclass(frozen=True)
class Gazetteer:
    """The three lookup tables, held as plain rows for literal expressions.

    They name the departments and regions of one country, so their size does not grow with the data.
    """

    keywords: tuple
    names: tuple
    regions: tuple

    @classmethod
    def load(cls, keywords: DataFrame, names: DataFrame, regions: DataFrame) -> "Gazetteer":
        kw = keywords.select("pos", "keyword", "code").collect()
        nm = names.select("name", "code").collect()
        rg = regions.select("name", "codes").collect()
        return cls(
            keywords=tuple(sorted((r["pos"], r["keyword"], r["code"]) for r in kw)),
            names=tuple(sorted((r["name"], r["code"]) for r in nm)),
            regions=tuple(sorted((r["name"], tuple(r["codes"] or ())) for r in rg)),
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, tables) -> "Gazetteer":
        return cls.load(tables.authority_keywords, tables.department_names, tables.region_names)


def tag_departments(records: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """departments and departments_sources from the first tier with a code (authority, code, name, region)."""
    project = F.col("project")
    by_authority = geo.codes_by_authority(F.col("authority"), list(gazetteer.keywords))
    departments, sources = geo.first_tier(
        by_authority,
        [
            geo.codes_in_parentheses(project),
            geo.codes_by_name(project, list(gazetteer.names)),
            geo.codes_by_region(project, [(n, list(c)) for n, c in gazetteer.regions]),
        ],
    )
    return records.withColumn("departments", departments).withColumn("departments_sources", sources)


# ---------------------------------------------------------------- the chain


RECORD_COLUMNS = [
    "url_key",
    "source_file_url",
    "source_page_url",
    "title",
    "project",
    "authority",
    "category",
    "category_local",
    "source_filename",
    "publication_date",
    "publication_time",
    "publication_datetime",
    "publication_datetime_dcformat",
    "publication_timestamp",
    "publication_lastmodified",
    "full_info",
    "headers",
    "year",
    "departments",
    "departments_sources",
    "error",
    "project_id",
]


def prepare_records(new_candidates: DataFrame, probes: DataFrame, profile: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Stages before the cap: headers, dates, category, filename, project. Returns ``(accepted, rejects)``."""
    with_headers, missing = attach_headers(new_candidates, probes)
    staged = (
        with_headers.transform(parse_publication_dates)
        .transform(lambda df: assign_category(df, profile))
        .transform(derive_filename)
        .transform(normalize_project)
        .withColumn("reject_reason", reject_reason())
    )
    accepted = staged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = staged.where(F.col("reject_reason").isNotNull()).select(
        F.col("source_file_url").alias("item_url"), "source_page_url", "site_id", "url_key", "reject_reason"
    )
    missing_rows = missing.select(
        F.col("source_file_url").alias("item_url"), "source_page_url", "site_id", "url_key",
        F.lit("missing_headers").alias("reject_reason"),
    )
    return accepted, missing_rows.unionByName(rejected)


def finish_records(accepted: DataFrame, corrections: DataFrame, gazetteer: Gazetteer, limit: int = 0) -> DataFrame:
    """Stages from the cap on: cap, corrections, departments, error flag, project id."""
    return (
        cap_records(accepted, limit)
        .transform(lambda df: apply_corrections(df, corrections))
        .transform(lambda df: tag_departments(df, gazetteer))
        .transform(flag_errors)
        .transform(assign_project_id)
    )
