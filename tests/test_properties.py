"""Property tests: Spark column rules against plain Python statements of the same rules.

Each example is a batch of generated strings evaluated in one Spark job.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docharvest.functions import geo
from docharvest.functions.text import normalize_project_name
from docharvest.functions.urls import url_key

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

URL_TEXT = st.text(alphabet="ab/?#&=.%2 A", min_size=0, max_size=24).map(lambda s: "https://h.example.org/" + s)
NAME_TEXT = st.text(alphabet="aéZ \t\u00a0\u2019\u2013.,()-", min_size=0, max_size=16)
# Project names built from known codes, so the expected codes are known before any text is read.
CODES = st.lists(st.sampled_from(["01", "09", "10", "19", "21", "29", "2A", "2B", "35", "95", "971", "978"]), min_size=1, max_size=5)
SEPARATORS = st.sampled_from([", ", ",", " - ", ";", "/", " + ", " "])
NO_CODES = st.sampled_from(["", " (Nord)", " (20)", " (2a)", " (35 ou 56)", " (A10)", " 35", " (96)", " (979)", " ()"])


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def python_url_key(u):
    u = u.split("#", 1)[0]
    if "?" not in u:
        return u
    head, query = u.split("?", 1)
    return head + "?" + "&".join(sorted(query.split("&")))


def python_normalize(p):
    p = p.strip()
    p = p.replace("\u00a0", " ").replace("\u2019", "'").replace("\u2013", "-")
    p = p.rstrip(".,")
    return p[:1].upper() + p[1:]


@SETTINGS
@given(st.lists(URL_TEXT, min_size=1, max_size=60))
def test_url_key_matches_rule_and_is_idempotent(spark, urls):
    got = spark_values(spark, urls, url_key)
    assert got == [python_url_key(u) for u in urls]
    assert spark_values(spark, got, url_key) == got


@SETTINGS
@given(st.lists(NAME_TEXT, min_size=1, max_size=60))
def test_normalize_matches_rule(spark, names):
    assert spark_values(spark, names, normalize_project_name) == [python_normalize(n) for n in names]


@SETTINGS
@given(st.lists(st.tuples(NO_CODES, CODES, SEPARATORS, st.booleans()), min_size=1, max_size=60))
def test_codes_in_parentheses_are_those_written_there(spark, parts):
    def name(other, codes, separator, et):
        head, last = codes[:-1], codes[-1]
        text = separator.join(head) + " et " + last if et and head else separator.join(codes)
        return f"Pont{other} ({text})"

    projects = [name(*p) for p in parts]
    assert spark_values(spark, projects, geo.codes_in_parentheses) == [sorted(set(p[1])) for p in parts]
    without = [f"Pont{p[0]}" for p in parts]
    assert spark_values(spark, without, geo.codes_in_parentheses) == [None] * len(parts)
