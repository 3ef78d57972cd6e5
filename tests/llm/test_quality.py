import random
import re

from docharvest.llm.quality import quality_verdicts
from tests.llm.conftest import ODD_ROWS

COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for"),
    "de": ("der", "die", "und", "das", "von", "den", "mit", "ist"),
    "fr": ("le", "les", "et", "des", "est", "une", "que", "la"),
    "es": ("el", "los", "y", "las", "por", "del", "con", "de"),
    "pl": ("i", "w", "nie", "na", "się", "z", "do", "to"),
    "he": ("של", "את", "על", "לא", "הוא", "זה", "עם", "כי"),
}
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def base_counts(text):
    """The base counts by plain loops over the words."""
    words = WORDS.findall(text or "")
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def prose(rng, lang, n):
    letters = "אבגדהוזחטיכלמנ" if lang == "he" else "abdeginorstu"
    word = lambda: "".join(rng.choices(letters, k=rng.randint(3, 9)))
    words = [rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.4 else word() for _ in range(n)]
    return " ".join(words).capitalize() + "."


def test_base_counts_and_verdicts(documents):
    rng = random.Random(6)
    clean = [(i, " ".join(prose(rng, lang, 12) for _ in range(12)), lang) for i, lang in enumerate(["en", "de", "fr"] * 40)]
    text = lambda: " ".join(prose(rng, "en", 12) for _ in range(12))
    noise = [(1000 + i, text().upper(), "en") for i in range(5)]
    noise += [(1100 + i, " ".join(w + "&&&" for w in text().split()), "en") for i in range(5)]
    noise += [(1200 + i, " | ".join(w for w in text().split() if len(w) > 3), "en") for i in range(5)]
    repeats = [(2000, "a b c d e f a b c d e g h i j k"), (2001, "x y\nx y\n\n \nx y\r\nx y"), (2002, "a " * 500)]
    rows = [*clean, *noise, *repeats, *ODD_ROWS]
    found = quality_verdicts(documents(rows)).collect()
    assert len(found) == len(rows)
    count = lambda r: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
    assert {(r.doc_id, *count(r)) for r in found} == {(r[0], *base_counts(r[1])) for r in rows}
    kept = {r.doc_id for r in found if r.kept}
    assert kept >= {r[0] for r in clean}
    assert not kept & {r[0] for r in noise}


def test_only_base_rules_without_known_languages(documents):
    found = quality_verdicts(documents(ODD_ROWS)).collect()
    assert all(r.kept == (not r.base_failed) for r in found)
    assert quality_verdicts(documents([])).collect() == []


def test_every_language_of_the_corpus_has_a_reference(documents):
    rng = random.Random(8)
    text = lambda lang: " ".join(prose(rng, lang, 12) for _ in range(12))
    clean = [(i, text(lang), lang) for i, lang in enumerate(["en"] * 8 + ["pl", "he"] * 60)]
    clean += [(500, text("he"), None), (501, text("pl"), "en")]
    shouted = [(1000 + i, text("pl").upper(), "pl") for i in range(5)]
    kept = {r.doc_id for r in quality_verdicts(documents([*clean, *shouted])).collect() if r.kept}
    assert kept >= {500, 501}
    assert kept >= {r[0] for r in clean if r[2] == "he"}
    assert kept >= {r[0] for r in clean if r[2] == "pl"}
    assert not kept & {r[0] for r in shouted}


def test_noise_without_a_language_goes(documents):
    rng = random.Random(10)
    text = lambda lang, n=12: " ".join(prose(rng, lang, 12) for _ in range(n))
    clean = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 60)]
    unnamed = [(300 + i, text(lang), None) for i, lang in enumerate(["en", "de"] * 10)]
    shouted = [(400 + i, text("en").upper(), None) for i in range(20)]
    # A language that the corpus does not know otherwise, and a text too short to show one.
    others = [(500, text("fr"), "xx"), (501, text("en", 1).upper(), None)]
    kept = {r.doc_id for r in quality_verdicts(documents([*clean, *unnamed, *shouted, *others])).collect() if r.kept}
    assert kept >= {r[0] for r in [*clean, *unnamed]} | {501}
    assert not kept & {r[0] for r in shouted}


def test_small_language_beside_many_copies_keeps_its_reference(documents):
    rng = random.Random(9)
    text = lambda lang, n: " ".join(prose(rng, lang, 12) for _ in range(n))
    copies = [(i, copy, "en") for copy in [text("en", 100)] for i in range(100)]
    clean = [(500 + i, text("pl", 8), "pl") for i in range(20)]
    shouted = [(1000 + i, text("pl", 8).upper(), "pl") for i in range(3)]
    kept = {r.doc_id for r in quality_verdicts(documents([*copies, *clean, *shouted])).collect() if r.kept}
    assert kept == {r[0] for r in [*copies, *clean]}
