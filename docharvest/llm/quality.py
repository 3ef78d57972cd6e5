"""Quality rules from distribution divergence, in DataFrame functions only.

Every text gets two histograms: its visible characters by class, and the words most common in a language. Each
is compared with references by Jensen-Shannon distance. Ordinary prose lies close to its language; tables,
shouting, symbol noise and word salad do not. The common words and the references are learned from the corpus
itself, for every language that it names. Short texts have rough histograms, so each comparison has a minimum
length and a margin that shrinks with it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docharvest.llm.common import read_table
from docharvest.session import cut_lineage

# Words that stand for a language: those that most of its documents hold.
COMMON_WORDS = 8
# Visible characters by class, a last class taking the rest. Digits are left out: clean texts quote long numbers.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{Ll}", r"[#*$%&|<>]", r"[.,;:!?]")
DIGITS = r"\p{N}"

WORD = r"[^\x20\x09-\x0D]"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Least words for each comparison, the largest distance there, and what a text of n words may have beyond: room / sqrt(n).
CLASS_GUARD, CLASS_LIMIT, CLASS_ROOM = 10, 0.06, 1.0
WORD_GUARD, WORD_LIMIT, WORD_ROOM = 50, 0.06, 2.6
# How often references are learned again, and how fast a text's weight falls with its distance.
ROUNDS, SHARPNESS = 2, 2.0


@dataclass
class Reference:
    """A language's histograms as shares; ``places`` are those of its common words among all common words."""

    lang: str
    places: list[int]
    classes: list[float]
    common: list[float]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)


def repeated_words(words: Column, window: int = 5) -> Column:
    """Words inside windows that occur twice or more in the text, the first occurrence included."""

    def covered(starts: Column) -> Column:
        gap = lambda at, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - at, F.lit(window)))
        return total(F.transform(starts, lambda at, i: gap(at, i).cast("long")))

    def among(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["key"] == x["key"], F.lit(False))
        found = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return let(F.sort_array(F.transform(found, lambda x: x["at"])), covered)

    def of_windows(keys: Column) -> Column:
        places = F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at")))
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), let(F.sort_array(places), among)).otherwise(0)

    def of_hashes(hashes: Column) -> Column:
        key = lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, window)))
        return let(F.slice(F.transform(hashes, key), 1, F.size(hashes) - window + 1), of_windows)

    return F.when(F.size(words) > window, let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)).otherwise(0)


def split_words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def plain_words(words: Column) -> Column:
    return F.transform(words, lambda w: F.lower(F.rtrim(w, F.lit(".,"))))


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The words that most documents of a language hold, for every language: COMMON_WORDS each at most."""
    words = F.explode(F.array_distinct(plain_words(split_words(F.col("text"))))).alias("word")
    counts = docs.where("lang is not null").select("lang", words).where("word <> ''").groupBy("lang", "word").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    found = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS).collect():
        found.setdefault(row["lang"], []).append(row["word"])
    return found


def word_statistics(words: Column, common: list[str]) -> Column:
    """Counts that need the list of words, which is split once."""
    plain = F.filter(plain_words(words), lambda w: w.isin(common))
    count = lambda found, c: F.size(F.filter(found, lambda w: w == c))
    of_each = lambda found: let(
        F.array_distinct(found),
        lambda held: F.transform(
            F.array(*map(F.lit, common)).cast("array<string>"),
            lambda c: F.when(F.array_contains(held, c), count(found, c)).otherwise(0).cast("long"),
        ),
    )
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
        let(plain, of_each).alias("common"),
    )


def characters(text: Column, kind: str) -> Column:
    """How many characters of a class the text has."""
    return (F.length(text) - F.length(F.regexp_replace(text, f"{kind}+", ""))).cast("long")


def text_statistics(docs: DataFrame, common: list[str]) -> DataFrame:
    """``doc_id``, lang, the counts of the base rules and the two histograms of every text; null has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    repeats = lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("long")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "lang",
        let(split_words(text), lambda words: word_statistics(words, common)).alias("w"),
        let(lines, repeats).alias("n_dup_lines"),
        F.array(*(characters(text, kind) for kind in CHARACTER_CLASSES)).alias("classes"),
        characters(text, DIGITS).alias("digits"),
    )
    n_words, repeated = F.col("w.n_words"), F.col("w.n_repeat_words")
    return rows.select(
        "doc_id",
        "lang",
        "w.n_words",
        "w.word_chars",
        F.col("classes")[2].alias("n_symbols"),
        "n_dup_lines",
        "w.n_repeat_words",
        ((n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)).alias("base_failed"),
        F.concat("classes", F.array(F.col("w.word_chars") - F.col("digits") - total(F.col("classes")))).alias("classes"),
        "w.common",
    )


def with_rest(counts: Column) -> Column:
    """Counts of some words, and of all other words of the document."""
    return let(counts, lambda c: F.concat(c, F.array(F.col("n_words") - total(c))))


def counts_at(places: Column) -> Column:
    return with_rest(F.transform(places, lambda i: F.get(F.col("common"), i)))


def language_references(
    statistics: DataFrame, places: dict[str, list[int]], weight: Column | None = None
) -> list[Reference]:
    """The weighted sums of each language's histograms, the language with most words first."""
    if not places:
        return []
    of_lang = F.create_map(*(F.lit(x) for pair in places.items() for x in pair))
    known = statistics.where(~F.col("base_failed") & F.col("lang").isNotNull())
    known = known.withColumn("own", counts_at(F.try_element_at(of_lang, F.col("lang"))))
    known = known.withColumn("weight", F.lit(1) if weight is None else weight)
    sums = [
        F.array(*(F.sum(F.coalesce(F.get(c, F.lit(i)), F.lit(0)) * F.col("weight")) for i in range(n))).alias(c)
        for c, n in (("classes", len(CHARACTER_CLASSES) + 1), ("own", COMMON_WORDS + 1))
    ]
    share = lambda counts: [n / (sum(counts) or 1) for n in counts]
    found = sorted(known.groupBy("lang").agg(*sums).collect(), key=lambda r: (-sum(r["own"]), r["lang"]))
    size = lambda r: len(places[r["lang"]]) + 1
    return [Reference(r["lang"], places[r["lang"]], share(r["classes"]), share(r["own"][: size(r)])) for r in found]


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of a histogram of counts from a reference of shares."""
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    pair = lambda p, q: let((p + q) / 2, lambda m: (part(p, m) + part(q, m)) / 2)
    of_shares = lambda n: F.zip_with(
        counts, reference, lambda c, q: let(c / F.greatest(n, F.lit(1)), lambda p: pair(p, q))
    )
    return F.sqrt(F.greatest(F.aggregate(let(total(counts), of_shares), F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def apart_by_words(r: Column) -> Column:
    """Distance of the common words from a reference, in parts of the largest that a text of this length may have."""
    return distance(counts_at(r["places"]), r["common"]) / allowed(WORD_LIMIT, WORD_ROOM)


def apart_by_classes(r: Column) -> Column:
    """The same for the classes of characters."""
    return distance(F.col("classes"), r["classes"]) / allowed(CLASS_LIMIT, CLASS_ROOM)


def allowed(limit: float, room: float) -> Column:
    return limit + room / F.sqrt(F.greatest(F.col("n_words"), F.lit(1)))


def close_to(r: Column) -> Column:
    n = F.col("n_words")
    return ((n < CLASS_GUARD) | (apart_by_classes(r) <= 1)) & ((n < WORD_GUARD) | (apart_by_words(r) <= 1))


def as_column(reference: Reference) -> Column:
    return F.struct(*(F.lit(v).alias(k) for k, v in vars(reference).items()))


def closeness(references: list[Reference]) -> Column:
    """Weight of a document in its language's next reference: near 1 for typical ones, small for noise, never 0."""
    own = F.try_element_at(F.create_map(*(x for r in references for x in (F.lit(r.lang), as_column(r)))), F.col("lang"))
    part = lambda apart: 1 / (1 + F.pow(apart * SHARPNESS, F.lit(4)))
    return let(own, lambda r: part(apart_by_classes(r)) * part(apart_by_words(r)))


def close_to_any(references: list[Reference]) -> Column:
    """Whether the document lies close to its own language, or to another one.

    A wrong label should not cost a document its place, but a text too short for its words to show a language
    is only held against its own, and not at all without a label. Where the corpus has no reference for the
    language that a label names, there is nothing to test.
    """
    if not references:
        return F.lit(True)
    long = F.col("n_words") >= WORD_GUARD
    fits = lambda r: (long | (r["lang"] == F.col("lang"))) & close_to(r)
    tested = F.coalesce(F.col("lang").isin([r.lang for r in references]), long)
    return ~tested | F.exists(F.array(*map(as_column, references)), fits)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The base counts of every document, ``base_failed`` and whether it is ``kept``.

    A document is kept if it passes the base rules and one language lies close to it in both histograms.
    Noise among the texts blurs the references, so they are learned again from all texts, each weighted by how
    close it lies to its language's last reference. A document without a language is held against all of them if
    it is long enough. Where the corpus has no reference for the language named, only the base rules decide.
    """
    words = common_words(docs)
    common = sorted({w for found in words.values() for w in found})
    places = {lang: [common.index(w) for w in found] for lang, found in words.items()}
    statistics = cut_lineage(text_statistics(docs, common))
    references = language_references(statistics, places)
    for _ in range(ROUNDS if references else 0):
        references = language_references(statistics, places, closeness(references))
    close = close_to_any(references)
    return statistics.withColumn("kept", ~F.col("base_failed") & close).drop("lang", "classes", "common")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of all documents, to keep boilerplate and noise out of training text."""
    return quality_verdicts(read_table(spark, folder, "documents"))
