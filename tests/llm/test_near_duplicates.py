import random

import numpy as np

from corpus_pipeline import keep_one_of_each_group
from docharvest.llm.near_duplicates import bands_for, connected_components, near_duplicates, parities, shingles
from tests.llm.conftest import ODD_ROWS


def brute_force(rows, percent=85, size=3):
    """Component of each id by comparing all pairs."""
    sets = {i: set(shingles((t or "").encode(), size).tolist()) for i, t in rows if i is not None}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_groups_equal_a_comparison_of_all_pairs(documents):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    base = [word() for _ in range(120)]
    rows = [(i, " ".join(word() for _ in range(rng.randint(1, 80)))) for i in range(100, 140)]
    # Near copies at changing distances from one text, so that some are linked only through others.
    for i in range(60):
        text = list(base)
        for _ in range(i % 8):
            text[rng.randrange(len(text))] = word()
        rows.append((i, " ".join(text)))
    rows += [(200, "Same Words"), (201, "same  words\n"), (202, "same"), *ODD_ROWS[:5]]
    found = near_duplicates(documents(rows)).collect()
    expected = brute_force(rows)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert len(found) == len(rows)


def test_training_text_keeps_one_of_two_copies_that_differ_in_a_passage(spark, documents):
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choices("abcdefg", k=6)) for _ in range(n))
    bases = [words(100) for _ in range(20)]
    rows = [(i, base) for i, base in enumerate(bases)]
    rows += [(100 + i, f"{base} {words(21)}") for i, base in enumerate(bases)]
    rows += [(200 + i, f"{words(30)} {base}") for i, base in enumerate(bases[:5])]
    expected = brute_force(rows, 80, 5)
    assert expected[100] == 0 and expected[200] == 200
    kept = keep_one_of_each_group(spark, documents(rows), "").collect()
    assert {r.doc_id for r in kept} == set(expected.values())


def test_bands_miss_hardly_any_pair():
    assert bands_for(85) == 28
    for percent in (50, 80, 85, 100):
        assert (1 - (percent / 100) ** 6) ** bands_for(percent) <= 2.5e-6


def test_odd_rows(documents):
    found = near_duplicates(documents(ODD_ROWS)).collect()
    assert len(found) == len(ODD_ROWS)
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id in (1, 2, 3, 4)} == {1: 0, 2: 0, 3: 0, 4: 1}
    assert all(r.kept for r in found)
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert near_duplicates(documents([])).collect() == []


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 150)]
    links = spark.createDataFrame(chain + star + [(7, 3), (149, 120)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_parities_differ_in_no_more_classes_than_shingles():
    rng = random.Random(2)
    for size in (1, 30, 800, 5000):
        base = np.array([rng.getrandbits(64) for _ in range(size)], np.uint64)
        for changed in (0, 1, size // 10, size):
            other = np.array([rng.getrandbits(64) for _ in range(changed)], np.uint64)
            x, y = base, np.concatenate([base[changed:], other])
            apart = sum(((a ^ b) & (2**64 - 1)).bit_count() for a, b in zip(parities(x), parities(y)))
            assert apart <= 2 * changed
            assert (apart > 0) == (changed > 0)
