import random

from pyspark.sql import functions as F

from docharvest.llm.repeated_passages import WINDOW, repeated_passages
from tests.llm.conftest import ODD_ROWS


def brute_force(rows):
    """Words that stay in each document when every repeated window is looked up in a set."""
    seen, kept = {}, {}
    for doc, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for start in range(len(words) - WINDOW + 1):
            if seen.setdefault(tuple(words[start : start + WINDOW]), (doc, start)) != (doc, start):
                gone.update(range(start, start + WINDOW))
        kept[doc] = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return kept


def left(found):
    """The text that stays of each row, by id."""
    return {r.doc_id: r.kept_words for r in found}


def test_what_stays_equals_a_search_of_all_windows(documents):
    rng = random.Random(2)
    words = lambda n: [rng.choice("ab cd ef gh ij kl mn".split()) + str(rng.randrange(40)) for _ in range(n)]
    passages = [words(n) for n in (19, 20, 21, 35, 80)]
    rows = []
    for i in range(60):
        parts = [p for _ in range(rng.randint(1, 4)) for p in (words(rng.randint(0, 30)), rng.choice(passages))]
        rows.append((i, " ".join(w for p in parts for w in p)))
    rows += [(100 + i, rows[i][1]) for i in range(8)]
    rows += [(200, " ".join(["again"] * 90)), (201, " ".join(["again"] * 30)), (202, None), (203, "short")]
    found = repeated_passages(documents(rows))
    whole = documents(rows).select("doc_id", F.array_join(F.split(F.trim("text"), r"\s+"), " ").alias("all"))
    joined = found.join(whole, "doc_id").withColumn("kept_words", F.coalesce("kept_words", "all", F.lit("")))
    assert left(joined.collect()) == brute_force(rows)


def test_spans_are_maximal(documents):
    passage = " ".join(f"p{i}" for i in range(50))
    rows = [(1, f"a b {passage} c"), (2, f"{passage} d"), (3, f"e {passage}")]
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in repeated_passages(documents(rows)).collect()}
    assert spans == {1: [], 2: [(0, 50)], 3: [(1, 51)]}


def test_odd_rows(documents):
    found = repeated_passages(documents(ODD_ROWS)).collect()
    assert len(found) == len(ODD_ROWS)
    # The long text runs through its 9973 words again and again: only the first round stays.
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in found}
    assert spans.pop(7) == [(9973, 60_000)]
    assert not any(spans.values())
    assert repeated_passages(documents([])).collect() == []
