import random

import numpy as np
import xxhash

from docharvest.llm.simhash import bucketed, close_pairs, fingerprint, finer_masks, simhash_groups
from tests.llm.conftest import ODD_ROWS


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    root = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_groups_equal_a_comparison_of_all_pairs(documents):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    base = [word() for _ in range(400)]
    rows = [(i, " ".join(word() for _ in range(rng.randint(1, 30)))) for i in range(200, 240)]
    for i in range(120):
        text = list(base)
        for _ in range(i % 6):
            text[rng.randrange(len(text))] = word()
        rows.append((1000 + i, " ".join(text)))
    rows += [(300, "Same Words"), (301, "same  words\n"), *ODD_ROWS[:5], ODD_ROWS[7], ODD_ROWS[8], ODD_ROWS[9]]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = components(prints)
    found = simhash_groups(documents(rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in prints
    }


def test_odd_rows(documents):
    found = simhash_groups(documents(ODD_ROWS)).collect()
    assert len(found) == len(ODD_ROWS)
    assert {(r.fingerprint, r.component_id) for r in found if r.doc_id in (1, 2, 3)} == {("0" * 16, 1)}
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert simhash_groups(documents([])).collect() == []


def test_shifted_planes_find_all_close_pairs_of_each_bucket():
    rng = random.Random(4)
    sizes = [2, 3, 70, 5, 1, 130]
    prints = []
    for size in sizes:
        centre = rng.getrandbits(64)
        prints += [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(size)]
    owner = np.repeat(range(len(sizes)), sizes)
    for radius in (1, 2, 3, 5):
        expected = {
            (a, b)
            for a in range(len(prints))
            for b in range(a + 1, len(prints))
            if owner[a] == owner[b] and (prints[a] ^ prints[b]).bit_count() <= radius
        }
        assert set(close_pairs(np.array(prints, np.uint64), sizes, radius)) == expected


def test_divided_buckets_lose_no_pair(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    prints = sorted({centre ^ sum(1 << b for b in rng.sample(range(60), rng.randint(0, 4))) for _ in range(300)})
    table = spark.createDataFrame([(p, p) for p in prints], "fingerprint long, node long")
    buckets = [{m.fingerprint for m in r.members} for r in bucketed(table, 2, most=16).collect()]
    assert max(map(len, buckets)) < len(prints) / 2
    for i, a in enumerate(prints):
        for b in prints[:i]:
            assert (a ^ b).bit_count() > 2 or any(a in bucket and b in bucket for bucket in buckets)


def test_masks_of_a_level_keep_what_is_fixed():
    for mask in finer_masks(0, 2):
        assert mask.bit_count() == 32
        assert all(finer & mask == mask and finer.bit_count() == 48 for finer in finer_masks(mask, 2))


def test_a_fingerprint_of_a_long_text_equals_the_plain_one():
    text = " ".join(f"w{i % 977}" for i in range(10_000))
    assert fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)
