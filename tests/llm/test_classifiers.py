"""Held-out accuracy of the trained operators on made-up texts with known answers."""

import random

from docharvest.llm.language import identify_languages, train_language_model
from docharvest.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.conftest import ODD_ROWS

SOUNDS = {
    "en": "the of and to th ing wh ough ness ly with that er sh",
    "de": "der die und sch ung keit ich ein mit ver ß ü pf tz",
    "fr": "le les des et que eau eux ç é è ment une ai oi",
    "es": "el los las y que ción ñ ó í mente del rr ll os",
    "xx": "qa qe qi zu zo za vx vy vz kk kq qq zz xx",
}


def sentence(rng, sounds, n):
    return " ".join("".join(rng.choices(sounds.split(), k=rng.randint(1, 3))) for _ in range(n))


def test_languages_of_texts_not_trained_on(documents):
    rng = random.Random(3)
    texts = [(i, sentence(rng, SOUNDS[lang], rng.randint(5, 60)), lang) for i in range(300) for lang in SOUNDS]
    model = train_language_model(documents([t for t in texts if t[0] < 200] + [(1, None, "en"), (2, "x", None)]))
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"], "xx": ["xx"]}
    held_out = [(i, text, lang) for i, (n, text, lang) in enumerate(texts) if n >= 200]
    found = {r.doc_id: r for r in identify_languages(documents(held_out), model).collect()}
    right = sum(found[i].lang_pred == lang for i, _, lang in held_out)
    assert right >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_languages_of_odd_rows(documents):
    one = train_language_model(documents([(1, "some text", "en"), (2, "more text", "en")]))
    found = identify_languages(documents([*ODD_ROWS, (9, "123 !? 456")]), one).collect()
    assert len(found) == len(ODD_ROWS) + 1
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {1, 2, 3, 9}
    nothing = train_language_model(documents([]))
    assert {(r.lang_pred, r.score) for r in identify_languages(documents(ODD_ROWS), nothing).collect()} == {("und", 0.0)}


def test_toxicity_of_texts_not_trained_on(spark, documents):
    rng = random.Random(4)
    # Made-up insults, so that the test holds no real ones.
    insults = ["grubbox", "flumpet", "snorkwit", "mudbrain"]
    rows, labels = [], []
    for i in range(500):
        words = sentence(rng, SOUNDS["en"], rng.randint(20, 120)).split()
        toxic = i % 5 == 0
        for _ in range(rng.randint(3, 6) if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(insults)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    marks = spark.createDataFrame([*labels[:350], (None, 1), (9999, 1), (3, None)], "doc_id long, toxic int")
    model = train_toxicity_model(documents(rows), marks)
    found = {r.doc_id: r for r in score_toxicity(documents(rows[350:]), model).collect()}
    toxic = [found[i].predicted for i, t in labels[350:] if t]
    clean = [found[i].predicted for i, t in labels[350:] if not t]
    assert sum(toxic) >= 0.85 * len(toxic) and sum(clean) <= 0.05 * len(clean)
    odd = score_toxicity(documents(ODD_ROWS), model).collect()
    assert len(odd) == len(ODD_ROWS) and all(0 <= r.score <= 1 and r.predicted == 0 for r in odd)
    nothing = train_toxicity_model(documents(rows), marks.limit(0))
    assert {r.score for r in score_toxicity(documents(ODD_ROWS), nothing).collect()} == {0.0}


def test_toxic_words_of_a_rare_language_count(spark, documents):
    rng = random.Random(6)
    # Made-up insults; those of the second language are in 2 percent of the toxic texts.
    rows, labels = [], []
    for i in range(1600):
        rare = i % 50 == 0
        words = sentence(rng, SOUNDS["xx" if rare else "en"], 40).split()
        toxic = i % 2 == 0
        for _ in range(5 if toxic else 0):
            words[rng.randrange(len(words))] = "blorvaxu" if rare else "grubbox"
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    rows += [(5000 + i, sentence(rng, SOUNDS["xx"], 40)) for i in range(40)]
    labels += [(5000 + i, 0) for i in range(40)]
    model = train_toxicity_model(documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert b" blorv" in model.toxic
