"""Explicit schemas of the input tables and of the intermediate tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BooleanType()
STR_MAP = T.MapType(S, S, True)
STR_ARRAY = T.ArrayType(S, True)

SITE_SEEDS = T.StructType(
    [T.StructField("site_id", L), T.StructField("home_url", S), T.StructField("authority", S), T.StructField("added_at", TS)]
)
PAGE_CAPTURES = T.StructType(
    [
        T.StructField("capture_id", L),
        T.StructField("site_id", L),
        T.StructField("url", S),
        T.StructField("final_url", S),
        T.StructField("status", I),
        T.StructField("html", S),
        T.StructField("fetched_at", TS),
    ]
)
FILE_PROBES = T.StructType(
    [
        T.StructField("probe_id", L),
        T.StructField("url", S),
        T.StructField("status", I),
        T.StructField("headers", STR_MAP),
        T.StructField("fetched_at", TS),
    ]
)
LEDGER = T.StructType(
    [
        T.StructField("source_file_url", S),
        T.StructField("url_key", S),
        T.StructField("last_modified", TS),
        T.StructField("last_seen", TS),
        T.StructField("target_year", S),
        T.StructField("run_id", S),
    ]
)
LEDGER_DUMPS = T.StructType([T.StructField("dump_name", S), T.StructField("body", S)])
FIELD_CORRECTIONS = T.StructType([T.StructField("source_file_url", S), T.StructField("patch", STR_MAP)])
DEPARTMENT_NAMES = T.StructType([T.StructField("name", S), T.StructField("code", S)])
AUTHORITY_KEYWORDS = T.StructType([T.StructField("pos", I), T.StructField("keyword", S), T.StructField("code", S)])
REGION_NAMES = T.StructType([T.StructField("name", S), T.StructField("codes", STR_ARRAY)])
CATALOGUE_DOCUMENTS = T.StructType(
    [
        T.StructField("document_id", L),
        T.StructField("title", S),
        T.StructField("access", S),
        T.StructField("created_at", TS),
        T.StructField("event_data_key", S),
        T.StructField("publication_datetime", S),
        T.StructField("source_scraper_year", S),
    ]
)

TABLE_SCHEMAS = {
    "site_seeds": SITE_SEEDS,
    "page_captures": PAGE_CAPTURES,
    "file_probes": FILE_PROBES,
    "ledger_entries": LEDGER,
    "ledger_dumps": LEDGER_DUMPS,
    "field_corrections": FIELD_CORRECTIONS,
    "department_names": DEPARTMENT_NAMES,
    "authority_keywords": AUTHORITY_KEYWORDS,
    "region_names": REGION_NAMES,
    "network_seeds": SITE_SEEDS,
    "network_captures": PAGE_CAPTURES,
    "network_probes": FILE_PROBES,
    "catalogue_documents": CATALOGUE_DOCUMENTS,
}

# One JSON ledger snapshot: file URL -> its three fields as strings.
LEDGER_JSON = T.MapType(
    S,
    T.StructType([T.StructField("last_modified", S), T.StructField("last_seen", S), T.StructField("target_year", S)]),
)

LINK = T.StructType(
    [
        T.StructField("kind", S),
        T.StructField("pos", I),
        T.StructField("href", S),
        T.StructField("url", S),
        T.StructField("first_text", S),
        T.StructField("own_texts", STR_ARRAY),
    ]
)
ANCHOR = T.StructType(
    [
        T.StructField("pos", I),
        T.StructField("href", S),
        T.StructField("target_url", S),
        T.StructField("text", S),
        T.StructField("group_pos", I),
        T.StructField("group_kind", S),
        T.StructField("group_title", S),
        T.StructField("tile_pos", I),
        T.StructField("sub_pos", I),
        T.StructField("option_pos", I),
        T.StructField("card_pos", I),
    ]
)
BLOCK = T.StructType(
    [
        T.StructField("family", S),
        T.StructField("parent_pos", I),
        T.StructField("block_pos", I),
        T.StructField("tag", S),
        T.StructField("kind", S),
        T.StructField("texts", STR_ARRAY),
        T.StructField("heading_text", S),
        T.StructField("strong_text", S),
        T.StructField("last_text", S),
        T.StructField("links", T.ArrayType(LINK)),
    ]
)
# One parsed page: the page's keys are carried through, the content is read once.
PARSED_PAGE_FIELDS = [
    T.StructField("title", S),
    T.StructField("anchors", T.ArrayType(ANCHOR)),
    T.StructField("blocks", T.ArrayType(BLOCK)),
    T.StructField("parse_error", S),
]

# The candidate record produced by the listing extractors.
ORD = T.StructType(
    [
        T.StructField("source_page_url", S),
        T.StructField("block_pos", I),
        T.StructField("link_rank", I),
        T.StructField("link_pos", I),
    ]
)

# A finished record, with its place among the links and the site that lists it.
RECORD_FIELDS = [
    *(T.StructField(name, S) for name in (
        "url_key", "source_file_url", "source_page_url", "title", "project", "authority", "category", "category_local",
        "source_filename", "publication_date", "publication_time", "publication_datetime",
        "publication_datetime_dcformat",
    )),
    T.StructField("publication_timestamp", TS),
    T.StructField("publication_lastmodified", S),
    T.StructField("full_info", S),
    T.StructField("headers", STR_MAP),
    T.StructField("year", S),
    T.StructField("departments", STR_ARRAY),
    T.StructField("departments_sources", STR_ARRAY),
    T.StructField("error", B),
    T.StructField("project_id", S),
    T.StructField("ord", ORD),
    T.StructField("site_id", L),
]
