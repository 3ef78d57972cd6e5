"""Jobs over several years and authorities, on small made-up sites, probes and catalogues."""

import random
import tempfile
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from docharvest import schemas
from docharvest.jobs import network
from docharvest.operators.answers import answered_referrals
from docharvest.operators.enrich import Gazetteer
from docharvest.plans import catalogue, past
from docharvest.plans.registry import FileRegistry
from docharvest.sources.captures import PageStore
from tests.made_up_site import BASE, CARDS, GOOD, HOME, OPTIONS, day, listing, page
from tests.test_upkeep import made_up_inputs

YEARS = ["2024", "2025"]


def box(name, outcome=None):
    decision = f'<a class="fr-download__link" href="/d/{name}.pdf">{outcome}</a>' if outcome else ""
    return f'<div class="texteencadre-spip"><a class="spip_out" href="/form/{name}">{name}</a>{decision}</div>'


def dossiers(*pending, decided=""):
    body = f'<h2>Dossiers en cours</h2>{"".join(pending)}<h2>Dossiers avec décisions prises</h2>{decided}'
    return page(f'<div class="contenu-article"><div class="texte-article">{body}</div></div>', "Décisions 2025")


@pytest.fixture(scope="module")
def site(spark):
    cas, avis = f"{BASE}/cas/now", f"{BASE}/avis/2025"
    captures = [
        (f"{BASE}/", 200, HOME, day(0)), (f"{BASE}/avis/", 200, CARDS, day(0)), (f"{BASE}/cas/", 200, OPTIONS, day(0)),
        (cas, 200, dossiers(box("Port"), box("Digue"), box("Canal"), box("ERROR")), day(1, 23)),
        (cas, 200, dossiers(box("Tunnel")).replace("</html>", ""), day(5)),
        (cas, 404, dossiers(box("Tunnel")), day(6)),
        (cas, 200, dossiers(box("Digue"), decided=box("Port.", "OUI")), day(8)),
        (cas, 200, page('<a href="/form/Digue#top">Digue</a>'), day(20)),
        (avis, 200, listing("/x/a.pdf", "/x/b.pdf", "/x/c.pdf", "/x/d.pdf"), day(1)),
        (avis, 200, listing("/x/b.pdf", "/x/d.pdf"), day(3)),
        (avis, 200, listing("/new/a.pdf", "/x/d.pdf#page=2"), day(9)),
    ]
    inputs = made_up_inputs(spark, captures)
    store = PageStore.read(inputs.captures)
    return inputs, store, past.listing_copies(store, inputs.seeds, YEARS)


def test_dossiers_from_first_listing_to_decision(site):
    _, store, copies = site
    found = {r.project: r for r in past.dossiers_over_time(store, copies).collect()}
    assert set(found) == {"Port", "Digue", "Canal"}
    port, digue, canal = found["Port"], found["Digue"], found["Canal"]
    assert (port.first_listed.day, port.last_listed.day, port.first_decided.day, port.days_to_decision) == (2, 9, 9, 7)
    assert (port.outcomes, port.vanished) == (["Décision (OUI)"], False)
    assert (digue.first_decided, digue.days_to_decision, digue.outcomes, digue.vanished) == (None, None, [], False)
    assert canal.vanished and canal.last_listed.day == 2


def test_decisions_count_under_each_department_and_once_for_all(spark):
    rows = [
        ("Port (29)", day(0), day(3), ["Décision (OUI)"], 3), ("Pont (29, 56)", day(0), day(8), ["Décision (NON)", "Décision (OUI)"], 8),
        ("Digue", day(0), None, [], None),
    ]
    columns = "project string, first_listed timestamp, first_decided timestamp, outcomes array<string>, days_to_decision int"
    given = spark.createDataFrame(rows, columns).withColumn("authority", F.lit("Autorité"))
    found = {r.department: tuple(r)[2:] for r in network.decisions_by_department(given, Gazetteer((), (), ())).collect()}
    assert found == {"all": (3, 2, 2, 1, 5.5), "29": (2, 2, 2, 1, 5.5), "56": (1, 1, 1, 1, 8.0), None: (1, 0, 0, 0, None)}


def test_outage_starts_after_the_last_copy_with_files(site):
    _, store, copies = site
    found = past.outages(store, copies, past.files_over_time(store, copies, YEARS)).collect()
    assert [(r.listing_url, r.last_good.day, r.broken_since.day, r.n_files, r.n_still_linked) for r in found] == [
        (f"{BASE}/cas/now", 9, 21, 3, 1)
    ]


def test_delisted_files_are_neither_linked_nor_published(spark, site):
    _, store, copies = site
    files = past.files_over_time(store, copies, YEARS).where("category_local = 'Avis rendus'")
    published = spark.createDataFrame([(f"{BASE}/x/c.pdf",)], "url_key string")
    found = past.delisted_files(files, past.links_now(store), published).collect()
    assert [(r.url_key, r.project, r.last_listed.day) for r in found] == [(f"{BASE}/x/b.pdf", "Port de /x/b.pdf", 4)]


def test_referrals_meet_the_answers_that_comparing_all_pairs_finds(spark):
    rng = random.Random(5)
    words = ["Projet", "de", "Parc", "éolien", "Rivière", "port", "Été", "canal", "digue", "12"]
    rows = [("none", "A", None, "Saisines", day(0)), ("blank", "A", "...", "Saisines", day(0)), ("dots", "A", "--", "Avis rendus", day(1))]
    for i in range(160):
        name = rng.sample(words, rng.choice([1, 3, 5, 6, 7]))
        spelt = rng.choice([" ", " - ", ", "]).join(rng.choice([str, str.upper])(w) for w in name)
        kind = rng.choice(["Saisines", "Avis rendus", "Avis rendus", "Autres"])
        rows.append((f"u{i:03}", rng.choice("AB"), spelt, kind, day(rng.randrange(12), rng.randrange(3))))
    columns = "url_key string, authority string, project string, category_local string, publication_timestamp timestamp"
    records = spark.createDataFrame(rows, columns)
    found = {r.url_key: tuple(r)[3:] for r in answered_referrals(records, "Saisines", "Avis rendus").collect()}

    def word_set(name):
        plain = (name or "").lower().replace("é", "e").replace("è", "e")
        return frozenset("".join(c if c.isalnum() else " " for c in plain).split())

    expected = {}
    for key, authority, name, kind, at in rows:
        if kind == "Saisines":
            options = []
            for other, other_authority, other_name, other_kind, then in rows:
                a, b = word_set(name), word_set(other_name)
                if other_kind == "Avis rendus" and authority == other_authority and then >= at and a and b:
                    options.append((-Fraction(len(a & b), len(a | b)), then, other))
            best = min((o for o in options if o[0] <= Fraction(-4, 5)), default=None)
            expected[key] = (best[2], float(-best[0]), (best[1].date() - at.date()).days) if best else (None, None, None)
    assert found == expected and len({v[1] for v in found.values()}) > 2


DOCUMENTS = [
    # id, file, publication time
    (1, f"{BASE}/old/a.pdf", "2025-01-01 10:00:00 UTC"), (2, f"{BASE}/old/a.pdf#p", "2025-01-01 10:00:00 UTC"),
    (3, f"{BASE}/old/linked.pdf", "2025-01-01 10:00:00 UTC"), (4, f"{BASE}/late.pdf", "2025-02-30 10:00:00 UTC"), (5, None, None),
]


def documents(spark):
    rows = [(i, "Avis", "public", day(i), url, at, "2025") for i, url, at in DOCUMENTS]
    return spark.createDataFrame(rows, schemas.CATALOGUE_DOCUMENTS)


def test_catalogue_and_ledger_are_reconciled(spark):
    ledger = [(f"{BASE}/{name}", f"{BASE}/{name}", day(0), day(n), "2025", None) for n, name in enumerate(["old/a.pdf", "lost.pdf", "old/linked.pdf"])]
    ledger = spark.createDataFrame(ledger, schemas.LEDGER)
    files = catalogue.reconcile(ledger, documents(spark))
    found = {r.url_key.removeprefix(BASE): (r.state, r.n_documents, r.document_id, r.last_modified and r.last_modified.day) for r in files.collect()}
    assert found == {
        "/old/a.pdf": ("duplicate", 2, 1, 1), "/lost.pdf": ("lost", 0, None, 1), "/old/linked.pdf": ("ok", 1, 3, 1),
        "/late.pdf": ("unrecorded", 1, 4, None),
    }
    repaired = catalogue.repaired_ledger(ledger, files)
    assert repaired.count() == 4
    # The repaired ledger has nothing left to record.
    assert catalogue.reconcile(repaired, documents(spark)).where("state = 'unrecorded'").count() == 0


def test_a_moved_file_keeps_its_name_and_time(spark):
    time = "2025-01-01 10:00:00 UTC"
    rows = [("/new/a.pdf", "a.pdf", time), ("/new/linked.pdf", "linked.pdf", time), ("/other/a.pdf", "a.pdf", "2025-01-01 10:00:01 UTC"), ("/old/a.pdf", "a.pdf", time), ("/new/", "", time)]
    records = spark.createDataFrame(
        [(BASE + path, BASE + path, name, at, day(0), "2025") for path, name, at in rows],
        "url_key string, source_file_url string, source_filename string, publication_datetime string, publication_timestamp timestamp, year string",
    )
    links = spark.createDataFrame([(f"{BASE}/old/linked.pdf",)], "url_key string")
    found = catalogue.moved_files(records, documents(spark), links).collect()
    assert [(r.url_key, r.document_id, r.old_url) for r in found] == [(f"{BASE}/new/a.pdf", 1, f"{BASE}/old/a.pdf")]


def test_registry_of_many_deliveries_equals_that_of_one(spark):
    avis = f"{BASE}/avis/2025"
    captures = [
        (f"{BASE}/", 200, HOME, day(0)), (f"{BASE}/avis/", 200, CARDS, day(0)),
        (avis, 200, listing("/a.pdf", "/b.pdf"), day(1)), (f"{BASE}/avis/2024", 200, listing("/b.pdf", "/c.pdf"), day(40)),
        (avis, 200, listing("/b.pdf"), day(70)),
    ]
    probes = [("/a.pdf", 200, GOOD, day(2)), ("/b.pdf", 200, GOOD, day(2)), ("/b.pdf#x", 404, None, day(41)), ("/d.pdf", 500, None, day(71))]
    ledger = [(f"{BASE}/seen.pdf", f"{BASE}/seen.pdf", day(0), day(0), "2025", None)]
    inputs = made_up_inputs(spark, captures, probes, ledger)
    month = F.date_format("fetched_at", "yyyy-MM")

    def registry(deliveries):
        kept = FileRegistry(spark, tempfile.mkdtemp(prefix="docharvest-registry-"))
        for name in deliveries:
            which = month.startswith(name)
            kept.deliver(name, inputs.captures.where(which), inputs.probes.where(which))
        rows = kept.files(inputs.seeds, inputs.ledger, YEARS).collect()
        return {r.url_key.removeprefix(BASE): tuple(r)[1:] for r in rows}

    once = registry(["2025"])
    assert once == {
        "/a.pdf": (0, 1, 200, GOOD, False), "/b.pdf": (2, 2, 404, GOOD, False), "/c.pdf": (1, 0, None, None, False),
        "/d.pdf": (0, 1, 500, None, False), "/seen.pdf": (0, 0, None, None, True),
    }
    assert registry(["2025-01", "2025-02", "2025-01", "2025-03", "2025-03"]) == once
