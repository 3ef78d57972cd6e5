"""Golden cases for the column rules, worked out from the rules themselves."""

import pytest
from pyspark.sql import functions as F

from docharvest.functions import geo
from docharvest.functions.dates import parse_http_date, publication_fields
from docharvest.functions.text import normalize_project_name
from docharvest.functions.urls import file_extension, filename_from_url, url_key
from docharvest.operators import enrich


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("Tue, 05 Mar 2024 09:07:01 GMT", ("2024-03-05", "09:07:01 UTC", "2024-03-05 09:07:01 UTC", "2024-03-05T09:07:01.000000Z")),
        ("Thu, 29 Feb 2024 23:59:59 GMT", ("2024-02-29", "23:59:59 UTC", "2024-02-29 23:59:59 UTC", "2024-02-29T23:59:59.000000Z")),
        ("Mon, 05 Mar 2024 09:07:01 GMT", ("2024-03-05", "09:07:01 UTC", "2024-03-05 09:07:01 UTC", "2024-03-05T09:07:01.000000Z")),
        ("Sat, 31 Feb 2024 09:07:01 GMT", None),
        ("2024-03-05", None),
        ("Tue, 05 March 2024 09:07:01 GMT", None),
        (None, None),
    ],
)
def test_publication_dates(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string").select(parse_http_date(F.col("v")).alias("ts"))
    fields = publication_fields(F.col("ts"))
    row = df.select(*[c.alias(n) for n, c in fields.items()]).first()
    got = tuple(row) if row[0] is not None else None
    if expected is None:
        assert all(v is None for v in row)
    else:
        assert got == expected


@pytest.mark.parametrize(
    "url, name, ext",
    [
        ("https://h.example.org/a/b.PDF?x=1#p2", "b.PDF", ".pdf"),
        ("https://h.example.org/a%20b.pdf", "a%20b.pdf", ".pdf"),
        ("https://h.example.org/a b.pdf", "a b.pdf", ".pdf"),
        ("https://h.example.org/b.pdf;v=1", "b.pdf", ".pdf"),
        ("https://h.example.org/a/", "", ""),
        ("https://h.example.org/x/a.tar.gz", "a.tar.gz", ".gz"),
        ("https://h.example.org/x/.pdf", ".pdf", ""),
        ("https://h.example.org/x/readme", "readme", ""),
    ],
)
def test_filename_and_extension(spark, url, name, ext):
    assert one(spark, filename_from_url, url) == name
    assert one(spark, lambda c: file_extension(filename_from_url(c)), url) == ext


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://h.example.org/f.pdf#page=3", "https://h.example.org/f.pdf"),
        ("https://h.example.org/f.pdf?v=2&a=1#x", "https://h.example.org/f.pdf?a=1&v=2"),
        ("https://h.example.org/f%20g.pdf?b=&a=", "https://h.example.org/f%20g.pdf?a=&b="),
        ("https://h.example.org/F.PDF", "https://h.example.org/F.PDF"),
    ],
)
def test_url_key_is_canonical_and_idempotent(spark, url, key):
    assert one(spark, url_key, url) == key
    assert one(spark, lambda c: url_key(url_key(c)), url) == key


@pytest.mark.parametrize(
    "raw, expected",
    [
        (" aménagement de l\u2019A7\u00a0\u2013 ZAC., ", "Aménagement de l'A7 - ZAC"),
        ("éolien en mer", "Éolien en mer"),
        ("port .", "Port "),
        (".,", ""),
        ("\tdigue\r\n", "Digue"),
    ],
)
def test_normalize_project(spark, raw, expected):
    assert one(spark, normalize_project_name, raw) == expected


def test_project_id(spark):
    df = spark.createDataFrame(
        [("https://docs.example.org/avis/2024.html", "Liaison ferroviaire (35)"), ("https://docs.example.org/a", None)],
        "p string, n string",
    )
    got = [r[0] for r in df.select(enrich.project_id_of(F.col("p"), F.col("n"))).collect()]
    assert got == ["90ad2e2dfaa812ebe092d44c39e554582cb2be8b65c6e6f45652ccdcb26f834a", None]


@pytest.mark.parametrize(
    "project, codes",
    [
        ("Pont (35)", ["35"]),
        ("Pont (56, 22 et 35)", ["22", "35", "56"]),
        ("Pont (2B/2A)", ["2A", "2B"]),
        ("Pont (60+80) (60)", ["60", "80"]),
        ("Pont (22-29)", ["22", "29"]),
        ("Pont (977)", ["977"]),
        ("Pont (A 10)", ["10"]),
        ("Pont (22 et29)", ["22"]),
        ("Pont (29) (2A) (30)", ["29", "2A", "30"]),
        ("Pont (20)", None),
        ("Pont (96)", None),
        ("Pont (2024)", None),
        ("Pont (35000)", None),
        ("Pont (A10)", None),
        ("Pont (2a)", None),
        ("Pont (Rennes 35)", None),
        ("Pont (22 et 29 et 35)", None),
        ("Pont (22 et 29+35)", None),
    ],
)
def test_codes_in_parentheses(spark, project, codes):
    assert one(spark, geo.codes_in_parentheses, project) == codes


# A made-up gazetteer for the tests.
NAMES = [("Haute-Savoie", "74"), ("Var", "83"), ("Corse-du-Sud", "2A"), ("Corse du Sud", "2A")]
REGIONS = [("Bretagne", ["22", "29", "35", "56"]), ("Grand Est", ["08", "10"]), ("Île-de-France", ["75", "77"])]
KEYWORDS = [(1, "Guyane", "973"), (2, "Mayotte", "976"), (3, "Guadeloupe", "971")]


@pytest.mark.parametrize(
    "project, codes",
    [
        ("Pont (haute-savoie) nord", ["74"]),
        ("Pont (Haute Savoie)", ["74"]),
        ("Pont (Haute Savoie) nord", None),
        ("Digue (VAR)", ["83"]),
        ("Port (Corse-du-Sud)", ["2A"]),
        ("Var sans parenthèse", None),
    ],
)
def test_codes_by_name(spark, project, codes):
    assert one(spark, lambda c: geo.codes_by_name(c, NAMES), project) == codes


@pytest.mark.parametrize(
    "project, codes",
    [
        ("Plan RÉGION BRETAGNE", ["22", "29", "35", "56"]),
        ("Plan région de Bretagne", None),
        ("Plan région Grand-Est", None),
        ("Plan région Ile-de-France", None),
        ("Plan région Île de France", ["75", "77"]),
        ("Plan régionBretagne", None),
        ("Plan région Bretagnes", None),
    ],
)
def test_codes_by_region(spark, project, codes):
    assert one(spark, lambda c: geo.codes_by_region(c, REGIONS), project) == codes


@pytest.mark.parametrize(
    "authority, code",
    [("Préfet de Guyane", "973"), ("Mayotte et Guadeloupe", "971"), ("guyane", None)],
)
def test_codes_by_authority_last_match_wins(spark, authority, code):
    got = one(spark, lambda c: geo.codes_by_authority(c, KEYWORDS), authority)
    assert (got[0] if got else None) == code


def test_tiers_are_never_merged(spark):
    gaz = enrich.Gazetteer(keywords=tuple(KEYWORDS), names=tuple(NAMES), regions=tuple((n, tuple(c)) for n, c in REGIONS))
    df = spark.createDataFrame(
        [("a", "Pont (Var) (06)", "Autorité"), ("b", "Pont", "Autorité"), ("c", "Pont (35)", "Préfet de Guyane")],
        "k string, project string, authority string",
    )
    rows = {r["k"]: r for r in enrich.tag_departments(df, gaz).collect()}
    assert rows["a"]["departments"] == ["06"] and rows["a"]["departments_sources"] == ["regex"]
    assert rows["b"]["departments"] is None and rows["b"]["departments_sources"] is None
    assert rows["c"]["departments"] == ["973"] and rows["c"]["departments_sources"] == ["authority"]


@pytest.mark.parametrize(
    "label, project, category",
    [
        ("Avis rendus", "Cadrage prealable du port", "Cadrage"),
        ("Avis rendus", "Cadrage\u00a0préalable", "Avis"),
        ("Avis rendus", "Port (35)", "Avis"),
        ("Décisions de cas par cas sur des projets", "x", "Cas par cas"),
        ("Saisines", "Cadrage préalable", "Avis"),
        ("Autres décisions", "x", None),
    ],
)
def test_category(spark, label, project, category):
    df = spark.createDataFrame([(label, project)], "l string, p string")
    assert df.select(enrich.category_of(F.col("l"), F.col("p"))).first()[0] == category


@pytest.mark.parametrize(
    "project, title, error",
    [("ERROR", "Avis", True), ("Error bridge", "Avis", False), ("Port", "Plan antiterroriste", True), ("Port", "Avis", False)],
)
def test_flag_errors(spark, project, title, error):
    df = spark.createDataFrame([(project, title)], "project string, title string")
    assert enrich.flag_errors(df).first()["error"] is error


def test_corrections_apply_after_normalisation_and_before_tags(spark):
    gaz = enrich.Gazetteer(keywords=(), names=(), regions=())
    df = spark.createDataFrame(
        [("u1", "ERROR", "Avis", "p", "A"), ("u2", "Port (35)", "Avis", "p", "A")],
        "source_file_url string, project string, title string, source_page_url string, authority string",
    )
    # A made-up correction for the test.
    corrections = spark.createDataFrame([("u1", {"project": "port (13)."}), ("zz", {"title": "x"})], "source_file_url string, patch map<string,string>")
    out = {r["source_file_url"]: r for r in enrich.finish_records(df.withColumn("ord", F.lit(1)), corrections, gaz).collect()}
    assert out["u1"]["project"] == "port (13)."
    assert out["u1"]["departments"] == ["13"]
    assert out["u1"]["error"] is False
    assert out["u1"]["corrected"] is True and out["u2"]["corrected"] is False
    assert len(out) == 2


@pytest.mark.parametrize("limit, n", [(0, 5), (3, 3), (9, 5)])
def test_cap_records(spark, limit, n):
    df = spark.range(5).select(F.struct(F.col("id").alias("a")).alias("ord"))
    assert enrich.cap_records(df, limit).count() == n


def test_negative_cap_is_an_error(spark):
    with pytest.raises(ValueError):
        enrich.cap_records(spark.range(1), -1)
