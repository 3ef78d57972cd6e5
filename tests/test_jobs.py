"""Every job on one small made-up site, with the rows it must return."""

import json
import os
import tempfile

import pytest

from docharvest import schemas
from docharvest.jobs import discovery, records
from tests.made_up_site import BASE, CARDS, GOOD, HOME, OPTIONS, day, page

OPINIONS, DECISIONS = f"{BASE}/avis/2025", f"{BASE}/cas/now"


def boxes(title, *contents):
    inner = "".join(f'<div class="texteencadre-spip">{c}</div>' for c in contents)
    return page(f'<div class="contenu-article"><div class="texte-article">{inner}</div></div>', title)


def download(href, text):
    return f'<a class="fr-download__link" {href and f"href={href}"}>{text}</a>'


@pytest.fixture(scope="module")
def folder(spark):
    older = boxes("Avis 2025", download("/a.pdf", "Port (35)"), download("/b.pdf", "Pont"))
    newer = boxes(
        "Avis 2025", download("/a.pdf", "Port (35)"), download("/c.pdf", "Digue."), download("/seen.pdf", "Route"),
        download("", "Sans adresse"), "Sans lien",
    )
    decided = '<a class="spip_out" href="/form.zip">Canal</a>' + download("/dec.pdf", "OUI") + download("/a.pdf#p=1", "NON")
    captures = [
        ("/", HOME, 0), ("/avis/", CARDS, 0), ("/avis/2025", older, 1), ("/avis/2025", newer, 5), ("/cas/", OPTIONS, 0),
        ("/cas/now", boxes("Décisions 2025", decided), 2), ("/saisines/", CARDS.replace("/avis/", "/saisines/"), 0),
        ("/saisines/2025", boxes("Saisines 2025")[:-7], 3),
    ]
    probes = [("/a.pdf", GOOD), ("/c.pdf", None), ("/dec.pdf", "soon"), ("/form.zip", GOOD)]
    known = lambda path: (BASE + path, BASE + path, day(0), day(0), "2024", None)
    patches = [(f"{BASE}/a.pdf", {"title": "Avis", "project": "Port neuf (35)"}), (f"{BASE}/none.pdf", {"title": "x"})]
    tables = {
        "site_seeds": [(1, f"{BASE}/", "Autorité", day(0)), (2, "https://empty.example.org/", "Autre", day(0))],
        "page_captures": [(i, 1, BASE + p, BASE + p, 200, html, day(n)) for i, (p, html, n) in enumerate(captures)],
        "file_probes": [(i, BASE + p, 200, {"Last-Modified": m} if m else {}, day(6)) for i, (p, m) in enumerate(probes)],
        "ledger_entries": [known("/seen.pdf"), known("/old.pdf")],
        "field_corrections": patches,
        "department_names": [("Var", "83")],
        "authority_keywords": [(1, "Nulle part", "99")],
        "region_names": [("Bretagne", ["35"])],
    }
    root = tempfile.mkdtemp(prefix="docharvest-site-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


EXPECTED = {
    discovery.route_sections: {
        (f"{BASE}/", "year_page", "Saisines", "Les saisines", f"{BASE}/saisines/", 0),
        (f"{BASE}/", "current", "Avis rendus", "Avis 2025", f"{BASE}/avis/", 0),
        (f"{BASE}/", "option_page", *["Décisions de cas par cas sur des projets"] * 2, f"{BASE}/cas/", 0),
    },
    discovery.resolve_listings: {
        (1, OPINIONS, "Avis rendus"), (1, f"{BASE}/saisines/2025", "Saisines"),
        (1, DECISIONS, "Décisions de cas par cas sur des projets"),
    },
    discovery.duplicate_file_links: {(f"{BASE}/a.pdf", 2, 2, OPINIONS)},
    discovery.listing_page_changes: {
        (OPINIONS, f"{BASE}/b.pdf", "removed"), (OPINIONS, f"{BASE}/c.pdf", "added"), (OPINIONS, f"{BASE}/seen.pdf", "added")
    },
    discovery.ledger_orphans: {(f"{BASE}/old.pdf", f"{BASE}/old.pdf", day(0).replace(tzinfo=None))},
    records.filter_filetypes: {(BASE + p, BASE + p, ".pdf") for p in ("/a.pdf", "/c.pdf", "/seen.pdf", "/dec.pdf")},
    records.attach_headers: {
        (BASE + p, BASE + p, str({"Last-Modified": m}), m) for p, m in (("/a.pdf", GOOD), ("/dec.pdf", "soon"), ("/form.zip", GOOD))
    },
    records.reject_quarantine: {
        (f"{BASE}/saisines/2025", f"{BASE}/saisines/2025", "truncated_page"), (OPINIONS, OPINIONS, "no_link"),
        (f"{BASE}/c.pdf", OPINIONS, "missing_headers"), (f"{BASE}/dec.pdf", DECISIONS, "bad_date"),
    },
    records.site_run_summary: {(1, 5, 1, 2, 2, 0), (2, 0, 0, 0, 0, 0)},
    records.correction_coverage: {(f"{BASE}/a.pdf", True, "['project']"), (f"{BASE}/none.pdf", False, "[]")},
    records.department_document_counts: {("35", "Avis", 1, 0, 1), (None, "Cas par cas", 1, 0, 1)},
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows(spark, folder, job):
    rows = job(spark, folder).collect()
    plain = lambda v: str(v) if isinstance(v, (list, dict)) else v
    found = {tuple(map(plain, r)) for r in rows}
    assert found == EXPECTED[job] and len(found) == len(rows)


def test_dossiers_and_payloads(spark, folder):
    dossiers = {r.project: r for r in records.project_dossiers(spark, folder).collect()}
    assert {p: (r.n_documents, r.titles, r.any_error) for p, r in dossiers.items()} == {
        "Port neuf (35)": (1, ["Avis"], False), "Canal": (1, ["Formulaire"], False)
    }
    payloads = {r.file_url: r for r in records.publish_manifest(spark, folder).collect()}
    assert set(payloads) == {f"{BASE}/a.pdf", f"{BASE}/form.zip"}
    sent = payloads[f"{BASE}/a.pdf"]
    assert (sent.project, sent.title, sent.description, sent.access, sent.language, sent.source) == (
        "catalogue", "Avis", "Port neuf (35)", "private", "fra", "docs.example.org"
    )
    assert sent.publish_at == "2025-01-01T10:00:00.000000Z"
    assert json.loads(sent.data_json) == {
        "authority": "Autorité", "category": "Avis", "category_local": "Avis rendus", "event_data_key": f"{BASE}/a.pdf",
        "publication_date": "2025-01-01", "publication_time": "10:00:00 UTC",
        "publication_datetime": "2025-01-01 10:00:00 UTC", "source_scraper": "Authority Scraper",
        "source_scraper_year": "2025", "source_file_url": f"{BASE}/a.pdf", "source_filename": "a.pdf",
        "source_page_url": OPINIONS, "project_id": dossiers["Port neuf (35)"].project_id, "departments": ["35"],
        "departments_sources": ["regex"],
    }
