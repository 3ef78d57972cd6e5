import hashlib
import random

import pytest

from docharvest.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, print string, depth long"
BRANCHES = "conv_id long, base_id long, head int"


def plain_trie(turns, branches):
    own = {}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)):
        own.setdefault(conv, []).append((role or "", text or ""))
    own.pop(None, None)
    taken = {c: (b, h) for c, b, h in branches}
    whole = {}
    for conv, mine in own.items():
        base, head = taken.get(conv, (None, 0))
        whole[conv] = tuple(own.get(base, [])[:head] + mine[head:])
    members = {}
    for conv, path in whole.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    rows = {}
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = ",".join(map(str, sorted(c for c in convs if whole[c] == path)))
        rows[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None,
            len(convs),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p for q in below if q) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return rows


def built(spark, turns, branches):
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], TURNS)
    found = trie.prefix_trie(table, spark.createDataFrame(branches, BRANCHES)).collect()
    rows = {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
        for r in found
    }
    assert len(rows) == len(found)
    return rows


def made_up_turns(seed):
    """Invented turns of few words, so that many conversations begin alike."""
    rng = random.Random(seed)
    turns = []
    for conv in rng.sample(range(200), 60):
        for turn in range(rng.randint(1, 9)):
            number = None if turn == 0 and conv % 7 == 0 else turn * rng.choice([1, 1, 700])
            turns.append((conv, number, rng.choice(["user", None]), rng.choice(["yes", "é no", None, ""])))
    # Turns of one number have no order of their own.
    return list({(t[0], t[1]): t for t in turns}.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_the_trie_equals_one_of_rebuilt_conversations(spark, monkeypatch, seed):
    monkeypatch.setattr(trie, "IDS", 10)
    turns = made_up_turns(seed)
    rng = random.Random(seed)
    branches = [(c, rng.randrange(200), rng.randint(0, 8)) for c in {t[0] for t in turns} if c % 3]
    assert built(spark, turns, branches) == plain_trie(turns, branches)


def test_odd_rows(spark):
    # Made-up turns: a row without an id, a base without turns, and a branch that takes more turns than there are.
    turns = [(1, 0, "user", "a"), (1, 1, None, None), (None, 0, "user", "a"), (2, 0, "user", "a"), (3, None, None, "b")]
    branches = [(2, 99, 1), (3, 1, 5), (98, 1, 1)]
    assert built(spark, turns, branches) == plain_trie(turns, branches)
    assert built(spark, turns, []) == plain_trie(turns, [])
    assert built(spark, [], []) == {}


def test_unequal_turns_with_one_fingerprint_start_again(spark, monkeypatch):
    turns = [(i, 0, "user", str(i)) for i in range(40)]
    expected = plain_trie(turns, [])
    tried = []

    class Weak(trie.Powers):
        def __init__(self, attempt):
            super().__init__(attempt)
            tried.append(attempt)

        def moved(self, remainder, i, places, back=False):
            return super().moved(remainder % 5 if len(tried) == 1 else remainder, i, places, back)

    monkeypatch.setattr(trie, "Powers", Weak)
    assert built(spark, turns, []) == expected
    assert tried == [0, 1]
