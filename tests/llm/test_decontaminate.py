import random

import pytest
from pyspark.sql import functions as F

from docharvest.llm import decontaminate
from docharvest.llm.decontaminate import find_benchmark_passages, remove_benchmark_passages, words_of
from tests.llm.conftest import ODD_ROWS


def brute_force(rows, items, window=10):
    """Hit words and items of each document by comparing every window with every position."""
    windows = {}
    for item, text in items:
        words = words_of((text or "").encode())
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + window]), set()).add(item)
    result = set()
    for doc, text in rows:
        words, hit, found = words_of((text or "").encode()), set(), set()
        for i in range(len(words)):
            for n in range(1, window + 1):
                if (owners := windows.get(tuple(words[i : i + n]))) and i + n <= len(words):
                    hit.update(range(i, i + n))
                    found |= owners
        result.add((doc, len(words), len(hit), tuple(sorted(i for i in found if i))))
    return result


@pytest.fixture
def tables(spark, documents):
    rng = random.Random(8)
    words = lambda n: " ".join(rng.choice("Ab cd é1 gh-ij 42".split()) + str(rng.randrange(9)) for _ in range(n))
    items = [(str(i), words(n)) for i, n in enumerate([4, 9, 10, 11, 30, 45])]
    items += [("a", items[4][1]), ("b", None), ("c", " ,. "), (None, "only here without an id"), ("d", "(Short)")]
    rows = [(i, f"{words(rng.randint(0, 25))}, {rng.choice(items[:6])[1]} {words(5)}") for i in range(80)]
    rows += [(100, items[5][1][20:90]), (101, "it is only here WITHOUT an id"), (102, "short"), *ODD_ROWS]
    return documents(rows), spark.createDataFrame(items, "item_id string, text string"), rows, items


def results(found):
    return {(r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found.collect()}


def test_hits_equal_a_search_of_every_position(tables):
    docs, benchmark, rows, items = tables
    assert results(find_benchmark_passages(docs, benchmark)) == brute_force(rows, items)


def test_a_large_benchmark_is_searched_in_blocks(tables, monkeypatch):
    docs, benchmark, rows, items = tables
    whole = {(r.doc_id, r.text) for r in remove_benchmark_passages(docs, benchmark).collect()}
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 1000)
    assert decontaminate.count_blocks(decontaminate.benchmark_phrases(benchmark, 10)) > 3
    assert results(find_benchmark_passages(docs, benchmark)) == brute_force(rows, items)
    assert {(r.doc_id, r.text) for r in remove_benchmark_passages(docs, benchmark).collect()} == whole


def test_removal_cuts_passages_and_nothing_else(spark, documents):
    benchmark = spark.createDataFrame([("1", " ".join(f"q{i}" for i in range(12)))], "item_id string, text string")
    passage = ", ".join(f"Q{i}" for i in range(12))
    rows = [(1, f"Before ({passage})! After."), (2, "clean — text"), (3, None), (None, passage)]
    docs = documents(rows).withColumns({"clean": F.lit("c"), "marked": F.lit("m"), "a.b": F.lit(1)})
    cleaned = remove_benchmark_passages(docs, benchmark)
    assert cleaned.columns == docs.columns and {(r.clean, r.marked, r["a.b"]) for r in cleaned.collect()} == {("c", "m", 1)}
    assert {(r.doc_id, r.text) for r in cleaned.collect()} == {(1, "Before ()! After."), (2, "clean — text"), (3, None), (None, "")}
    empty = benchmark.limit(0)
    assert results(find_benchmark_passages(documents(rows), empty)) == brute_force(rows, [])
    assert find_benchmark_passages(documents([]), benchmark).collect() == []
