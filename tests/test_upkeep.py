"""Upkeep jobs on small made-up sites, ledgers and probes."""

import tempfile

from pyspark.sql import functions as F

from docharvest import schemas
from docharvest.jobs import default_params, upkeep
from docharvest.operators.enrich import Gazetteer
from docharvest.plans.harvest import Inputs, harvest
from docharvest.plans.history import harvest_history
from tests.made_up_site import BASE, CARDS, GOOD, HOME, OPTIONS, day, listing


def made_up_inputs(spark, captures=(), probes=(), ledger=(), corrections=()):
    pages = [(i, 1, url, url, status, html, at) for i, (url, status, html, at) in enumerate(captures)]
    return Inputs(
        spark=spark,
        captures=spark.createDataFrame(pages, schemas.PAGE_CAPTURES),
        seeds=spark.createDataFrame([(1, f"{BASE}/", "Autorité", day(0))], schemas.SITE_SEEDS),
        probes=spark.createDataFrame(list(enumerate_probes(probes)), schemas.FILE_PROBES),
        ledger=spark.createDataFrame(list(ledger), schemas.LEDGER),
        corrections=spark.createDataFrame(list(corrections), schemas.FIELD_CORRECTIONS),
        gazetteer=Gazetteer((), (), ()),
    )


def enumerate_probes(probes):
    for i, (path, status, modified, at) in enumerate(probes):
        yield i, BASE + path, status, {"last-modified": modified} if modified else {}, at


def test_worklist_names_what_each_hop_still_needs(spark):
    cut = listing("/x.pdf")[:-10]
    captures = [
        (f"{BASE}/", 200, HOME, day(0)),
        (f"{BASE}/avis/", 200, CARDS.replace("</html>", ""), day(1)),
        (f"{BASE}/avis/2025", 200, listing("/a.pdf", "/b.pdf", "/c.pdf", "/d.pdf", "/seen.pdf"), day(1)),
        (f"{BASE}/avis/2024", 500, None, day(1)),
        (f"{BASE}/avis/2024", 404, None, day(3)),
        (f"{BASE}/cas/", 200, OPTIONS, day(1)),
        (f"{BASE}/cas/now", 200, cut, day(2)),
    ]
    probes = [("/a.pdf", 200, GOOD, day(1)), ("/b.pdf", 200, GOOD, day(1)), ("/b.pdf#p", 200, "soon", day(2)), ("/c.pdf", 404, GOOD, day(2))]
    ledger = [(f"{BASE}/seen.pdf", f"{BASE}/seen.pdf", day(0), day(0), "2025", None)]
    inputs = made_up_inputs(spark, captures, probes, ledger)
    found = upkeep.worklist(inputs, ["2000", "2099"]).collect()
    rows = {(r.method, r.url.removeprefix(BASE)): (r.reason, r.last_tried and (r.last_tried.day, r.last_tried.month)) for r in found}
    assert len(rows) == len(found)
    assert rows == {
        ("GET", "/saisines/"): ("new", None),
        ("GET", "/avis/"): ("unusable", (2, 1)),
        ("GET", "/avis/2024"): ("failed", (4, 1)),
        ("GET", "/cas/old"): ("new", None),
        ("GET", "/cas/now"): ("unusable", (3, 1)),
        ("HEAD", "/b.pdf"): ("unusable", (3, 1)),
        ("HEAD", "/c.pdf"): ("failed", (3, 1)),
        ("HEAD", "/d.pdf"): ("new", None),
    }
    # Without a home page, that page is all there is to ask for.
    assert [r.url for r in upkeep.worklist(made_up_inputs(spark), ["2000", "2099"]).collect()] == [f"{BASE}/"]


def test_history_equals_separate_runs(spark):
    captures = [
        (f"{BASE}/", 200, HOME, day(0)),
        (f"{BASE}/avis/", 200, CARDS, day(0)),
        (f"{BASE}/avis/2025", 200, listing("/a.pdf", "/b.pdf", "/moved.pdf"), day(1)),
        (f"{BASE}/avis/2025", 200, listing("/a.pdf", "/b.pdf", "/c.pdf", "/d.pdf")[:-9], day(8)),
        (f"{BASE}/avis/2025", 200, listing("/b.pdf", "/c.pdf", "/d.pdf", ""), day(15)),
        (f"{BASE}/avis/2025", 200, listing("/c.pdf", "/d.pdf", "/a.pdf", "/e.pdf"), day(22)),
    ]
    probes = [
        ("/a.pdf", 200, "soon", day(2)), ("/a.pdf", 200, GOOD, day(16)), ("/b.pdf", 404, GOOD, day(2)),
        ("/b.pdf", 200, GOOD, day(9)), ("/b.pdf", 200, "Thu, 02 Jan 2025 10:00:00 GMT", day(20)),
        ("/c.pdf", 200, None, day(3)), ("/c.pdf", 200, GOOD, day(28)), ("/e.pdf", 200, GOOD, day(21)),
    ]
    inputs = made_up_inputs(spark, captures, probes)
    runs = [day(7 * i) for i in range(6)]
    history = harvest_history(inputs, ["2025"], runs)
    found = {r.url_key: tuple(r)[1:] for r in history.files.collect()}
    rejects = {(r.run, r.item_url, r.source_page_url, r.reject_reason) for r in history.rejects.collect()}

    out, expected, expected_rejects = tempfile.mkdtemp(prefix="docharvest-weeks-"), {}, set()
    for i, run in enumerate(runs):
        before = F.col("fetched_at") < F.lit(run)
        then = inputs.with_(captures=inputs.captures.where(before), probes=inputs.probes.where(before))
        result = harvest(then, default_params(from_year=2025, to_year=2025, run_id=f"r{i}"), out)
        at = run.replace(tzinfo=None)
        for r in result.rejects.collect():
            expected_rejects.add((at, r.item_url, r.source_page_url, r.reject_reason))
            if r.url_key:
                first, waits = expected.get(r.url_key, (at, 0))[:2]
                expected[r.url_key] = (first, waits + 1, r.reject_reason, None, None)
        for r in result.records.collect():
            first, waits, reason = expected.get(r.url_key, (at, 0, None))[:3]
            expected[r.url_key] = (first, waits, reason, at, r.publication_datetime)
    assert found == expected and len({v[3] for v in found.values()}) > 3
    assert rejects == expected_rejects


def test_longest_name_wins_anywhere_in_the_project(spark):
    names = spark.createDataFrame([("Savoie", "73"), ("Haute-Savoie", "74"), ("Var", "83"), ("VAR", "83")], schemas.DEPARTMENT_NAMES)
    regions = spark.createDataFrame([("Pays de l'Été", ["74", "85"])], schemas.REGION_NAMES)
    projects = {
        "a": "Route en HAUTE  savoie", "b": "Savoie, puis Haute-Savoie", "c": "Varennes et Bolvar", "d": "Digue (Var)",
        "e": "Pays-de l'ete", "f": None, "g": "", "tagged": "Var",
    }
    rows = [(k, k, p, ["83"] if k == "tagged" else None) for k, p in projects.items()]
    records = spark.createDataFrame(rows, "url_key string, source_file_url string, project string, departments array<string>")
    found = {(r.url_key, r.code): r.names for r in upkeep.suggested_departments(records, names, regions).collect()}
    assert found == {
        ("a", "74"): ["Haute-Savoie"], ("b", "73"): ["Savoie"], ("b", "74"): ["Haute-Savoie"], ("d", "83"): ["VAR", "Var"],
        ("e", "74"): ["Pays de l'Été"], ("e", "85"): ["Pays de l'Été"],
    }
    assert upkeep.suggested_departments(records, names.limit(0), regions.limit(0)).collect() == []


def test_files_are_gone_if_the_last_attempt_says_so(spark):
    tries = {
        "/gone": [200, 404, 500, 410], "/back": [404, 200], "/error": [200, 404, 500], "/never": [403, 404, 404],
        "/again": [200, 404, 200, 404], "/fine": [200], "/other": [404],
    }
    probes = [(path, status, None, day(i)) for path, each in tries.items() for i, status in enumerate(each)]
    inputs = made_up_inputs(spark, probes=probes)
    ledger = spark.createDataFrame([(BASE + p,) for p in [*tries, "/unprobed"] if p != "/other"], "url_key string")
    found = {r.url_key.removeprefix(BASE): (r.last_ok and r.last_ok.day, r.gone_since.day) for r in upkeep.taken_down(ledger, inputs.probes).collect()}
    assert found == {"/gone": (1, 2), "/never": (None, 2), "/again": (3, 4)}


def test_a_later_correction_reaches_a_published_file(spark):
    ledger = [
        (f"{BASE}/a.pdf#page=2", f"{BASE}/a.pdf", day(0), day(1), "2025", None),
        (f"{BASE}/a.pdf", f"{BASE}/a.pdf", day(5), day(6), "2025", None),
    ]
    inputs = made_up_inputs(spark, ledger=ledger, corrections=[(f"{BASE}/a.pdf", {"project": "Corrigé."})])
    columns = "url_key string, source_file_url string, source_page_url string, title string, project string, authority string, category_local string, ord int"
    rows = [(BASE + p, BASE + p, "page", "Avis", name, "A", "Avis rendus", 1) for p, name in (("/a.pdf", "port"), ("/new.pdf", "digue"))]
    found = upkeep.refreshed_records(inputs, spark.createDataFrame(rows, columns)).collect()
    assert [(r.source_file_url, r.project, r.corrected, r.publication_date) for r in found] == [
        (f"{BASE}/a.pdf#page=2", "Corrigé.", True, "2025-01-01")
    ]


def test_one_timeline_for_a_project_on_several_pages(spark):
    rows = [
        ("A", "Port", "p1", "Saisines", "Accusé", day(0, 23)), ("A", "Port", "p2", "Avis rendus", "Avis", day(2, 1)),
        ("A", "Port", "p2", "Avis rendus", "Avis", day(9)), ("A", "Digue", "p3", "Cas", "Décision (OUI)", day(1)),
        ("B", "Port", "p4", "Avis rendus", "Avis", day(1)), ("A", "Error", "p4", "Avis rendus", "Avis", day(1)),
    ]
    columns = "authority string, project string, source_page_url string, category_local string, title string, publication_timestamp timestamp"
    found = {(r.authority, r.project): r for r in upkeep.timelines(spark.createDataFrame(rows, columns)).collect()}
    assert set(found) == {("A", "Port"), ("A", "Digue"), ("B", "Port")}
    port = found["A", "Port"]
    assert (port.n_documents, port.n_pages, port.days_to_opinion, port.first_decision) == (3, 2, 2, None)
    assert found["A", "Digue"].first_decision and found["B", "Port"].days_to_opinion is None
