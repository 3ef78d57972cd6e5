"""Jobs over single input tables: captures, probes, ledger and its snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.functions.dates import parse_http_date, publication_fields
from docharvest.functions.urls import filename_from_url, url_key
from docharvest.functions import geo
from docharvest.jobs import DEFAULT_NOW
from docharvest.operators.enrich import Gazetteer
from docharvest.session import new_work_dir
from docharvest.sinks.ledger import compact_ledger as compact
from docharvest.sinks.ledger import export_ledger_json as export_json
from docharvest.sinks.ledger import write_snapshot
from docharvest.sources.captures import capture_rejects, latest_pages
from docharvest.sources.ledger import load_ledger as load
from docharvest.sources.ledger import load_ledger_json as load_json
from docharvest.sources.probes import last_modified_header, latest_probes, probe_rejects
from docharvest.tables import Tables


def ingest_page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Latest successful capture per url; failures are quarantined with a reason. Both are written."""
    t = Tables(spark, folder)
    out = new_work_dir(spark, "captures")
    capture_rejects(t.page_captures).write.mode("overwrite").parquet(f"{out}/quarantine")
    latest_pages(t.page_captures).write.mode("overwrite").parquet(f"{out}/latest")
    return spark.read.parquet(f"{out}/latest").select(
        "url", "base_url", "site_id", "capture_id", "status", "html", "fetched_at"
    )


def ingest_file_probes(spark: SparkSession, folder: str) -> DataFrame:
    """Latest successful probe per canonical file URL, with its Last-Modified value."""
    t = Tables(spark, folder)
    out = new_work_dir(spark, "probes")
    probe_rejects(t.file_probes).write.mode("overwrite").parquet(f"{out}/quarantine")
    return latest_probes(t.file_probes).select(
        "url_key", "probe_id", "url", "headers", "last_modified_raw", "fetched_at"
    )


def canonical_url_key(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical key of every ledger URL, and whether it equals the stored one."""
    ledger = Tables(spark, folder).ledger_entries
    computed = url_key(F.col("source_file_url"))
    return ledger.select(
        "source_file_url",
        computed.alias("url_key_computed"),
        F.coalesce(computed == F.col("url_key"), F.lit(False)).alias("matches"),
    )


def parse_publication_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Publication instant and strings of every probe's Last-Modified header."""
    probes = Tables(spark, folder).file_probes
    parsed = probes.select("probe_id", parse_http_date(last_modified_header(F.col("headers"))).alias("publication_timestamp"))
    fields = publication_fields(F.col("publication_timestamp"))
    return parsed.select("probe_id", "publication_timestamp", *[c.alias(n) for n, c in fields.items()])


def derive_filename(spark: SparkSession, folder: str) -> DataFrame:
    """File name (last path segment) of every probed URL."""
    probes = Tables(spark, folder).file_probes
    return probes.select("probe_id", filename_from_url(F.col("url")).alias("source_filename"))


def probe_header_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each probe yields a usable publication date: ok, bad_status, missing or bad_date."""
    probes = Tables(spark, folder).file_probes
    raw = last_modified_header(F.col("headers"))
    quality = (
        F.when(~F.col("status").between(200, 299), F.lit("bad_status"))
        .when(raw.isNull(), F.lit("missing"))
        .when(parse_http_date(raw).isNull(), F.lit("bad_date"))
        .otherwise(F.lit("ok"))
    )
    return probes.select("probe_id", url_key(F.col("url")).alias("url_key"), quality.alias("quality"))


def changed_published_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger files whose latest probe shows a later valid Last-Modified than recorded."""
    t = Tables(spark, folder)
    ledger = t.ledger_entries
    keys = ledger.select("url_key").distinct()
    probes = t.file_probes.withColumn("url_key", url_key(F.col("url"))).join(keys, "url_key", "left_semi").drop("url_key")
    latest = latest_probes(probes).select(
        "url_key", parse_http_date(F.col("last_modified_raw")).alias("probe_last_modified")
    )
    joined = ledger.join(latest, "url_key")
    return joined.where(
        F.col("probe_last_modified").isNotNull() & (F.col("probe_last_modified") > F.col("last_modified"))
    ).select("source_file_url", F.col("last_modified").alias("ledger_last_modified"), "probe_last_modified")


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The seen-file ledger with recomputed url_key; a missing table is an empty ledger."""
    return load(spark, Tables(spark, folder).path("ledger_entries"))


def load_ledger_json(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows from the JSON snapshots, one per (dump, member); snapshots that cannot be read are written with a reason."""
    rows, bad = load_json(Tables(spark, folder).ledger_dumps)
    bad.write.mode("overwrite").parquet(new_work_dir(spark, "unreadable-snapshots"))
    return rows


def export_ledger_json(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger as one time-stamped JSON object keyed by file URL; the snapshot file is written too."""
    ledger = Tables(spark, folder).ledger_entries
    snapshot = export_json(ledger, DEFAULT_NOW)
    out = new_work_dir(spark, "snapshots")
    write_snapshot(snapshot, out)
    return snapshot


def compact_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger table and snapshot rows merged into one row per canonical URL; the result is written.

    A snapshot that cannot be read would lose its keys unseen, so it stops the job.
    """
    t = Tables(spark, folder)
    entries = t.ledger_entries
    dumps, bad = load_json(t.ledger_dumps)
    if unreadable := [r["dump_name"] for r in bad.select("dump_name").take(10)]:
        raise ValueError(f"ledger snapshots that are no JSON object: {', '.join(unreadable)}")
    out = new_work_dir(spark, "compacted-ledger")
    compact(entries, dumps).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def tag_by_authority(spark: SparkSession, folder: str) -> DataFrame:
    """Department code of each site from keywords in its authority name."""
    t = Tables(spark, folder)
    gaz = Gazetteer.from_tables(spark, t)
    codes = geo.codes_by_authority(F.col("authority"), list(gaz.keywords))
    return t.site_seeds.select("site_id", F.try_element_at(codes, F.lit(1)).alias("code"))


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over the input tables (registered as views under their
# names) that state what the jobs above return; the tests compare both.

# The canonical key: fragment cut at the first '#', query parameters sorted.
_URL_KEY_SQL = """
    CASE WHEN strpos(split_part({u}, '#', 1), '?') > 0
         THEN substr(split_part({u}, '#', 1), 1, strpos(split_part({u}, '#', 1), '?'))
              || array_to_string(list_sort(string_split(substr(split_part({u}, '#', 1),
                                 strpos(split_part({u}, '#', 1), '?') + 1), '&')), '&')
         ELSE split_part({u}, '#', 1) END"""

# The Last-Modified value, header name compared without case; smallest name wins.
_LAST_MODIFIED_SQL = """
    (list_sort(list_filter(map_entries(headers), lambda e: lower(e.key) = 'last-modified')))[1].value"""

# An HTTP date: weekday and month abbreviations, two-digit fields, 'GMT'.
_HTTP_DATE_SQL = """
    CASE WHEN regexp_matches({v}, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), [0-9]{{2}} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} GMT$')
         THEN try_strptime(substr({v}, 6, 20), '%d %b %Y %H:%M:%S') END"""

CANONICAL_URL_KEY_SQL = f"""
SELECT source_file_url,
       {_URL_KEY_SQL.format(u="source_file_url")} AS url_key_computed,
       coalesce({_URL_KEY_SQL.format(u="source_file_url")} = url_key, false) AS matches
FROM ledger_entries
"""

LOAD_LEDGER_SQL = f"""
SELECT source_file_url, {_URL_KEY_SQL.format(u="source_file_url")} AS url_key,
       last_modified, last_seen, target_year
FROM ledger_entries
"""

DERIVE_FILENAME_SQL = r"""
SELECT probe_id,
       split_part(regexp_extract(regexp_replace(regexp_replace(url, '[?#].*$', ''),
                                                '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', ''),
                                 '[^/]*$'), ';', 1) AS source_filename
FROM file_probes
"""

PARSE_PUBLICATION_DATES_SQL = f"""
WITH p AS (
  SELECT probe_id, {_HTTP_DATE_SQL.format(v=_LAST_MODIFIED_SQL)} AS ts FROM file_probes
)
SELECT probe_id,
       ts AS publication_timestamp,
       strftime(ts, '%Y-%m-%d') AS publication_date,
       strftime(ts, '%H:%M:%S') || ' UTC' AS publication_time,
       strftime(ts, '%Y-%m-%d') || ' ' || strftime(ts, '%H:%M:%S') || ' UTC' AS publication_datetime,
       strftime(ts, '%Y-%m-%dT%H:%M:%S') || '.000000Z' AS publication_datetime_dcformat
FROM p
"""

PROBE_HEADER_QUALITY_SQL = f"""
SELECT probe_id, {_URL_KEY_SQL.format(u="url")} AS url_key,
       CASE WHEN status NOT BETWEEN 200 AND 299 THEN 'bad_status'
            WHEN {_LAST_MODIFIED_SQL} IS NULL THEN 'missing'
            WHEN {_HTTP_DATE_SQL.format(v=_LAST_MODIFIED_SQL)} IS NULL THEN 'bad_date'
            ELSE 'ok' END AS quality
FROM file_probes
"""

INGEST_FILE_PROBES_SQL = f"""
WITH ok AS (
  SELECT *, {_URL_KEY_SQL.format(u="url")} AS url_key FROM file_probes WHERE status BETWEEN 200 AND 299
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url_key ORDER BY fetched_at DESC, probe_id DESC) AS rk FROM ok
)
SELECT url_key, probe_id, url, headers, {_LAST_MODIFIED_SQL} AS last_modified_raw, fetched_at
FROM ranked WHERE rk = 1
"""

INGEST_PAGE_CAPTURES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) AS rk
  FROM page_captures WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL
)
SELECT url, coalesce(final_url, url) AS base_url, site_id, capture_id, status, html, fetched_at
FROM ranked WHERE rk = 1
"""

TAG_BY_AUTHORITY_SQL = """
SELECT s.site_id,
       (SELECT k.code FROM authority_keywords k WHERE contains(s.authority, k.keyword) ORDER BY k.pos DESC LIMIT 1) AS code
FROM site_seeds s
"""

CHANGED_PUBLISHED_FILES_SQL = f"""
WITH ok AS (
  SELECT *, {_URL_KEY_SQL.format(u="url")} AS url_key FROM file_probes WHERE status BETWEEN 200 AND 299
), latest AS (
  SELECT url_key, {_HTTP_DATE_SQL.format(v=_LAST_MODIFIED_SQL)} AS probe_last_modified,
         row_number() OVER (PARTITION BY url_key ORDER BY fetched_at DESC, probe_id DESC) AS rk
  FROM ok
)
SELECT l.source_file_url, l.last_modified AS ledger_last_modified, p.probe_last_modified
FROM ledger_entries l JOIN latest p ON p.url_key = l.url_key AND p.rk = 1
WHERE p.probe_last_modified > l.last_modified
"""


def ledger_growth_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Files added to the ledger per run and listing year, with the first and last publication time."""
    ledger = Tables(spark, folder).ledger_entries
    return ledger.groupBy("run_id", "target_year").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min("last_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


LEDGER_GROWTH_BY_RUN_SQL = """
SELECT run_id, target_year, count(*) AS n_files, min(last_seen) AS first_seen, max(last_seen) AS last_seen
FROM ledger_entries
GROUP BY run_id, target_year
"""

# Snapshot members: one row per key of each dump's top-level object (JSON pointer per key).
_SNAPSHOT_ROWS_SQL = f"""
WITH members AS (SELECT dump_name, body, unnest(json_keys(body)) AS k FROM ledger_dumps),
pointed AS (SELECT *, '/' || replace(replace(k, '~', '~0'), '/', '~1') AS p FROM members)
SELECT dump_name,
       k AS source_file_url,
       {_URL_KEY_SQL.format(u="k")} AS url_key,
       try_strptime(json_extract_string(body, p || '/last_modified'), '%Y-%m-%dT%H:%M:%S') AS last_modified,
       try_strptime(json_extract_string(body, p || '/last_seen'), '%Y-%m-%dT%H:%M:%S') AS last_seen,
       json_extract_string(body, p || '/target_year') AS target_year
FROM pointed
"""

LOAD_LEDGER_JSON_SQL = _SNAPSHOT_ROWS_SQL

COMPACT_LEDGER_SQL = f"""
WITH dumps AS ({_SNAPSHOT_ROWS_SQL}),
rows AS (
  SELECT url_key, source_file_url, last_modified::TIMESTAMP AS last_modified, last_seen::TIMESTAMP AS last_seen,
         target_year, 0 AS origin
  FROM ledger_entries
  UNION ALL
  SELECT url_key, source_file_url, last_modified, last_seen, target_year, 1 AS origin FROM dumps
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url_key ORDER BY last_seen NULLS LAST, origin, source_file_url) AS rk
  FROM rows
)
SELECT url_key, source_file_url, last_modified, last_seen, target_year FROM ranked WHERE rk = 1
"""
