"""Listing extraction and navigation on small pages written for the tests (all content is made up)."""

import datetime as dt
import gc
import tracemalloc

import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from docharvest import schemas
from docharvest.operators import extract, htmlpage
from docharvest.operators import navigate as nav
from docharvest.operators.parse import page_anchors
from docharvest.profile import DEFAULT_PROFILE
from docharvest.sources.captures import PageStore, read_pages

SHELL = (
    '<html><head><title>{title}</title></head><body><main id="main"><div id="contenu">'
    '<div class="contenu-article"><div class="texte-article">{body}</div></div>'
    "</div></main></body></html>"
)

OPINIONS = """<h2>Séance du 7 mars 2024</h2>
<div class="texteencadre-spip"><b>NOUVEAU</b><a class="fr-download__link" href="/f/a.pdf">Liaison ferroviaire (35)</a><a class="fr-download__link" href="/f/ignored.pdf">Annexe</a></div>
<div class="texteencadre-spip"><a class="fr-download__link" href="b.pdf">Cadrage préalable du port</a></div>
<div class="texteencadre-spip">Sans lien</div>"""

DECISIONS = """<h2>Dossiers en cours</h2>
<div class="texteencadre-spip"><a class="spip_out" href="/f/c.pdf">Digue (Var)</a><a class="fr-download__link" href="/f/d.pdf">OUI</a><a class="spip_out" href="/f/e.pdf">Recours</a></div>
<div class="texteencadre-spip">Nom et formulaire du dossier&nbsp;: Canal (60)\r
<a class="fr-download__link" href="/f/f.pdf">NON</a></div>
<div class="texteencadre-spip">Nom et formulaire du dossier : espace ordinaire
<a class="fr-download__link" href="/f/g.pdf">Lettre</a></div>"""

REFERRALS = """<p><strong>Parc éolien</strong> reçu le 2 mai 2024</p>
<div class="fr-download"><a class="fr-download__link" href="/f/h.pdf"> Courrier <span>PDF</span></a></div>
<p><strong>Barrage</strong> reçu le 9 juin 2023</p>
<div class="fr-download"><a class="fr-download__link" href="/f/old.pdf">Courrier</a></div>
<p>Sans date</p>
<div class="fr-download"><a class="fr-download__link" href="/f/nodate.pdf">Courrier</a></div>
<p><strong>Tunnel</strong> reçu le 3 mai 2024</p>
<div class="fr-download"><a class="fr-download__link" href="/f/i.pdf">Lettre <b>1</b> A </a><a class="fr-download__link" href="/f/j.pdf"> B</a></div>
<div class="fr-download"><a class="fr-download__link">Sans adresse</a></div>
<div class="fr-grid"><div class="fr-download"><a class="fr-download__link" href="/f/alone.pdf">Courrier</a></div></div>"""

BASE = "https://docs.example.org"


def pages_df(spark, rows):
    t = dt.datetime(2024, 6, 1)
    data = [(i + 1, 1, url, url, 200, html, t) for i, (url, html) in enumerate(rows)]
    return spark.createDataFrame(
        data, "capture_id long, site_id long, url string, final_url string, status int, html string, fetched_at timestamp"
    )


@pytest.fixture(scope="module")
def listing_result(spark):
    pages = [
        (f"{BASE}/list/opinions.html", SHELL.format(title="Documents 2024", body=OPINIONS)),
        (f"{BASE}/list/decisions.html", SHELL.format(title="Décisions 2024", body=DECISIONS)),
        (f"{BASE}/list/referrals.html", SHELL.format(title="Saisines 2024", body=REFERRALS)),
    ]
    listings = spark.createDataFrame(
        [
            (1, 1, "Avis rendus", 0, 1),
            (1, 2, "Décisions de cas par cas sur des projets", 0, 1),
            (1, 3, "Saisines", 0, 1),
        ],
        "site_id long, capture_id long, category_local string, since int, until int",
    )
    blocks = extract.extract_blocks(read_pages(pages_df(spark, pages)))
    raw = extract.raw_candidates(blocks, listings)
    return raw, extract.filter_target_years(raw, ["2024"])


def test_golden_listing_candidates(listing_result):
    _, filtered = listing_result
    got = sorted(
        (r["kind"], r["source_file_url"].replace(BASE, ""), r["title"], r["project"], r["year"]) for r in filtered.collect()
    )
    expected = sorted(
        [
            ("opinion", "/f/a.pdf", "Avis", "Liaison ferroviaire (35)", "2024"),
            ("opinion", "/list/b.pdf", "Cadrage préalable", "Cadrage préalable du port", "2024"),
            ("decision", "/f/d.pdf", "Décision (OUI)", "Digue (Var)", "2024"),
            ("form", "/f/c.pdf", "Formulaire", "Digue (Var)", "2024"),
            ("form", "/f/e.pdf", "Recours", "Digue (Var)", "2024"),
            ("decision", "/f/f.pdf", "Décision (NON)", "Canal (60)", "2024"),
            ("decision", "/f/g.pdf", "Lettre", "ERROR", "2024"),
            ("referral", "/f/h.pdf", "Accusé de reception - Courrier", "Parc éolien", "2024"),
            ("referral", "/f/i.pdf", "Accusé de reception - LettreAB", "Tunnel", "2024"),
        ]
    )
    assert got == expected


def test_full_info_rules(listing_result):
    raw, _ = listing_result
    rows = {r["source_file_url"].replace(BASE, ""): r for r in raw.where("source_file_url is not null").collect()}
    assert rows["/f/a.pdf"]["full_info"] == "Liaison ferroviaire (35)Annexe"
    assert rows["/f/f.pdf"]["full_info"].startswith("Nom et formulaire du dossier")
    assert rows["/f/h.pdf"]["full_info"] is None


def test_unusable_referral_boxes_are_rejected_with_the_first_reason(listing_result):
    raw, _ = listing_result
    rejects = {(r["item_url"].replace(BASE, ""), r["reject_reason"]) for r in extract.unusable_links(raw).collect()}
    assert rejects == {
        ("/f/nodate.pdf", "no_year"),
        ("/list/referrals.html", "no_link"),
        ("/f/alone.pdf", "no_paragraph"),
    }


def test_union_keeps_first_link(spark, listing_result):
    _, filtered = listing_result
    dup = filtered.unionByName(
        filtered.where(F.col("kind") == "opinion").withColumn("source_file_url", F.concat("source_file_url", F.lit("#page=2")))
        .withColumn("ord", F.struct(F.lit("zzz").alias("source_page_url"), F.lit(0).alias("block_pos"), F.lit(0).alias("link_rank"), F.lit(0).alias("link_pos")))
    )
    out = extract.union_candidates(dup)
    assert out.count() == filtered.count()
    assert out.where(F.col("source_file_url").contains("#")).count() == 0


def test_headings_carry_forward(spark):
    body = (
        "<h2>Séance du 1 mars 2024</h2><div class='texteencadre-spip'>a</div>"
        "<div><h2>Dossiers en cours</h2></div><div class='texteencadre-spip'>b</div>"
        "<h2>Autre</h2><div class='texteencadre-spip'>c</div>"
    )
    latest = read_pages(pages_df(spark, [(f"{BASE}/x.html", SHELL.format(title="T 2024", body=body))]))
    rows = extract.carry_headings(extract.extract_blocks(latest)).where(F.col("kind") == "box").orderBy("block_pos").collect()
    assert [(r["session_date"], r["status"]) for r in rows] == [
        ("1 mars 2024", "?"),
        ("Dossiers en cours", "en cours"),
        ("Autre", "en cours"),
    ]


def test_preceding_paragraph_is_one_struct(spark):
    body = (
        "<p><strong>Ancien</strong> reçu le 1 mai 2024</p><div class='fr-download'><a class='fr-download__link' href='/a.pdf'>A</a></div>"
        "<p>Sans gras reçu le 3 mai 2024</p><div class='fr-download'><a class='fr-download__link' href='/b.pdf'>B</a></div>"
    )
    latest = read_pages(pages_df(spark, [(f"{BASE}/r.html", SHELL.format(title="S 2024", body=body))]))
    rows = extract.attach_preceding_paragraph(extract.extract_blocks(latest)).orderBy("box_pos").collect()
    assert rows[0]["para"]["strong_text"] == "Ancien"
    assert rows[1]["para"]["strong_text"] is None
    assert rows[1]["para"]["para_pos"] == 2


def anchors_of(spark, html, url=f"{BASE}/p.html"):
    return page_anchors(read_pages(pages_df(spark, [(url, html)])).drop("site_id"))


@pytest.mark.parametrize(
    "text, roles",
    [("2023-2024", ["current"]), ("Avis 2024", ["archive", "current"]), ("Avis 2025", ["archive"])],
)
def test_current_or_archive(spark, text, roles):
    pairs = spark.createDataFrame(
        [("home", 1, "Avis rendus", text, "cur", "arch")],
        "page_url string, site_id long, category_local string, current_text string, current_url string, archive_url string",
    )
    got = sorted(r["role"] for r in nav.follow_current_or_archive(pairs, ["2023", "2024"]).collect())
    assert got == roles


def test_year_cards(spark):
    cards = "".join(
        f'<div class="fr-card"><a class="fr-card__link" href="/y/{i}.html">{t}</a></div>'
        for i, t in enumerate(["2024", "2023-2024", "Autres"])
    )
    lone = '<div class="fr-card"><a class="fr-card__link" href="/y/old.html">2019</a></div>'
    many = nav.select_year_pages(anchors_of(spark, SHELL.format(title="Y", body=cards)), ["2024"]).collect()
    one = nav.select_year_pages(anchors_of(spark, SHELL.format(title="Y", body=lone), f"{BASE}/q.html"), ["2024"]).collect()
    assert [r["target_url"] for r in many] == [f"{BASE}/y/0.html"]
    assert [r["target_url"] for r in one] == [f"{BASE}/y/old.html"]


def test_truncated_page_reader_does_not_fail(spark):
    html = SHELL.format(title="T 2024", body=OPINIONS)[:200]
    parsed = read_pages(pages_df(spark, [(f"{BASE}/cut.html", html)])).first()
    assert parsed["parse_error"] is None and not parsed["complete"]


def test_an_unreadable_page_is_a_reject_with_its_full_error(spark, monkeypatch):
    def fail(html, base_url, profile):
        raise ValueError("x" * 5000)

    monkeypatch.setattr(htmlpage, "read_page", fail)
    page = read_pages(pages_df(spark, [(f"{BASE}/bad.html", SHELL)])).selectExpr(
        "url as listing_url", "site_id", "'Saisines' as category_local", "complete", "parse_error", "0 as since", "1 as until"
    )
    rejects = extract.unusable_pages(page).collect()
    assert [(r.item_url, r.reject_reason, r.detail) for r in rejects] == [
        (f"{BASE}/bad.html", "unreadable_page", "ValueError: " + "x" * 5000)
    ]


def _links(spark, links):
    schema = "links array<struct<kind: string, url: string, first_text: string, own_texts: array<string>>>, info string"
    return spark.createDataFrame([(links, "Dossier")], schema)


def test_decision_project_reads_only_the_first_plain_link(spark):
    links = [("plain", "a", None, []), ("plain", "b", "Second", ["Second"])]
    df = _links(spark, links).select(extract.decision_project(F.col("links"), F.col("info")).alias("p"))
    assert df.first()["p"] == "ERROR"


def test_content_of_a_large_batch_is_handed_on_in_portions():
    import pyarrow as pa

    # Made-up pages of 400,000 characters each.
    pages = [SHELL.format(title=f"Avis {n}", body="<p>text</p>" + " " * 400_000) for n in range(7)] + [None]
    batch = pa.RecordBatch.from_pydict({"capture_id": list(range(8)), "base_url": [BASE] * 8, "html": pages})
    read = htmlpage.arrow_page_reader(DEFAULT_PROFILE, ["capture_id"], {"title": pa.string(), "parse_error": pa.string()})
    portions = list(read([batch]))
    assert [p.num_rows for p in portions] == [3, 3, 2]
    rows = [row for p in portions for row in p.to_pylist()]
    assert rows == [{"capture_id": n, "title": f"Avis {n}" if n < 7 else None, "parse_error": None} for n in range(8)]


def test_the_tree_of_a_page_is_freed_once_it_is_read():
    gc.collect()
    gc.disable()
    try:
        htmlpage.read_page(SHELL.format(title="Avis 2024", body="<p><a href='/x.pdf'>x</a></p>"), BASE, DEFAULT_PROFILE)
        assert not [o for o in gc.get_objects() if isinstance(o, htmlpage.Node)]
    finally:
        gc.enable()


def test_a_long_page_is_read_in_a_few_times_its_own_memory():
    import pyarrow as pa

    # A made-up listing of 8,000 boxes.
    boxes = "".join(
        f'<div class="texteencadre-spip"><p><a class="spip_out" href="/f/{n}.pdf">Digue {n}</a></p><p>Texte {n}</p></div>' for n in range(8000)
    )
    html = SHELL.format(title="Décisions 2024", body=boxes)
    batch = pa.RecordBatch.from_pydict({"capture_id": [1], "base_url": [BASE], "html": [html]})
    types = {f.name: to_arrow_type(f.dataType) for f in schemas.PARSED_PAGE_FIELDS}
    read = htmlpage.arrow_page_reader(DEFAULT_PROFILE, ["capture_id"], types)
    tracemalloc.start()
    try:
        (page,) = read([batch])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    blocks, anchors = page.column("blocks")[0].as_py(), page.column("anchors")[0].as_py()
    assert [b["texts"] for b in blocks] == [[f"Digue {n}", f"Texte {n}"] for n in range(8000)]
    assert [a["target_url"] for a in anchors] == [f"{BASE}/f/{n}.pdf" for n in range(8000)]
    assert peak < 15 * len(html)


def test_pages_reach_the_reader_in_small_batches(spark, monkeypatch):
    def batch_sizes(profile, keep, arrow_types):
        def read(batches):
            import pyarrow as pa

            for batch in batches:
                found = {"title": [str(batch.num_rows)] * batch.num_rows}
                content = [pa.array(found.get(name, [None] * batch.num_rows), type=t) for name, t in arrow_types.items()]
                yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *content], names=[*keep, *arrow_types])

        return read

    monkeypatch.setattr(htmlpage, "arrow_page_reader", batch_sizes)
    setting = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    # Made-up pages of a million characters each.
    captures = pages_df(spark, [(f"{BASE}/{n}.html", "x") for n in range(40)]).coalesce(1)
    store = PageStore.read(captures.withColumn("html", F.repeat("html", 1_000_000)))
    sizes = [int(row["title"]) for row in store.pages.select("title").collect()]
    assert len(sizes) == 40 and max(sizes) <= 5
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == setting
