"""Single-table jobs compared with DuckDB statements of their expected results, on the same files."""

import datetime as dt
import os

import duckdb
import pytest

from docharvest.jobs import ingest

CASES = {
    "canonical_url_key": (ingest.canonical_url_key, ingest.CANONICAL_URL_KEY_SQL),
    "load_ledger": (ingest.load_ledger, ingest.LOAD_LEDGER_SQL),
    "derive_filename": (ingest.derive_filename, ingest.DERIVE_FILENAME_SQL),
    "parse_publication_dates": (ingest.parse_publication_dates, ingest.PARSE_PUBLICATION_DATES_SQL),
    "probe_header_quality": (ingest.probe_header_quality, ingest.PROBE_HEADER_QUALITY_SQL),
    "ingest_file_probes": (ingest.ingest_file_probes, ingest.INGEST_FILE_PROBES_SQL),
    "ingest_page_captures": (ingest.ingest_page_captures, ingest.INGEST_PAGE_CAPTURES_SQL),
    "tag_by_authority": (ingest.tag_by_authority, ingest.TAG_BY_AUTHORITY_SQL),
    "changed_published_files": (ingest.changed_published_files, ingest.CHANGED_PUBLISHED_FILES_SQL),
    "ledger_growth_by_run": (ingest.ledger_growth_by_run, ingest.LEDGER_GROWTH_BY_RUN_SQL),
    "load_ledger_json": (ingest.load_ledger_json, ingest.LOAD_LEDGER_JSON_SQL),
    "compact_ledger": (ingest.compact_ledger, ingest.COMPACT_LEDGER_SQL),
}


def normal(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, list):
        return tuple(value)
    return value


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("page_captures", "file_probes", "ledger_entries", "ledger_dumps", "site_seeds", "authority_keywords"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "../odd"])
def test_matches_duckdb_sql(spark, data_dir, name, scale):
    folder = os.path.normpath(os.path.join(os.path.dirname(data_dir), scale if scale != "../odd" else "odd"))
    job, sql = CASES[name]
    df = job(spark, folder)
    cols, expected = duck(folder, sql)
    assert df.columns == cols
    got = sorted((tuple(normal(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(normal(v) for v in r) for r in expected), key=repr)
    assert got == want
