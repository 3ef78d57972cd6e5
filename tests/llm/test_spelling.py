import random
import re
from collections import Counter

import pytest

from docharvest.llm.spelling import spelling_variants
from tests.llm.conftest import ODD_ROWS


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    lower = {c: c + 32 for c in range(65, 91)}
    runs = Counter(r.translate(lower) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in runs.items() if len(w) >= 7 and k >= 2}
    near = {w: [o for o in n if one_apart(w, o)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    rows = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return rows


def made_up_texts():
    """Invented words with misspellings, some of them chains of ever rarer ones."""
    rng = random.Random(6)
    words = ["".join(rng.choices("aeiosté", k=rng.randint(6, 13))) for _ in range(60)] + ["aaaaaaaaa", "Éaaaaaaa"]
    texts = []
    for word in words:
        often, variants = rng.choice([2, 30, 400]), [word]
        for _ in range(6):
            at, base = rng.randrange(len(word)), rng.choice(variants)
            variants.append(rng.choice([base[:at] + base[at + 1 :], base[:at] + "x" + base[at:], base[:at] + "y" + base[at + 1 :]]))
        texts += [" ".join([v] * max(often // 12**i, 1)) + ", " + v.upper() for i, v in enumerate(variants)]
    return texts


@pytest.mark.parametrize("tile", [2048, 3])
def test_variants_equal_a_comparison_of_all_words(documents, tile):
    texts = made_up_texts()
    expected = plain_variants(texts)
    assert sum(r[1] != w for w, r in expected.items()) > 20
    assert any(r[0] and r[0] != r[1] for r in expected.values())
    found = spelling_variants(documents(list(enumerate(texts))), tile=tile).collect()
    assert len(found) == len(expected)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected


def test_odd_rows(documents):
    found = spelling_variants(documents(ODD_ROWS)).collect()
    assert {r.word: r.n for r in found} == {"sentence": 2}
    assert found[0].root == "sentence" and found[0].form is None and found[0].n_near == 0
    assert spelling_variants(documents([])).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(documents([]), factor=1)
