"""Spelling variants of words: near words at edit distance one, found by a bit-sliced position index.

Words one edit apart share two of three parts: the first two, the last two, or the first and the last. These
parts are their common keys, so near words meet in at least one bucket. A bucket keeps one set of words, as the
bits of an integer, for every position and letter. A word is looked up letter by letter: the words that match
without an error, and those with one replaced, inserted or deleted letter, are all followed at once with a few
operations on whole sets, the last two with positions shifted by one.

Buckets with very many words are divided into tiles, and every pair of tiles is compared in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import map_texts
from docharvest.session import cut_lineage

LETTERS = "A-Za-z\\u00C0-\\u00FF"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST, TIMES, FACTOR = 7, 2, 10
# Words of a tile; a bucket with more is divided.
TILE = 2048


def word_counts(docs: DataFrame, shortest: int = SHORTEST, times: int = TIMES) -> DataFrame:
    """``word, n``: words of ``shortest`` letters or more that occur ``times`` times or more in all texts.

    A word is a maximal run of Latin letters with A-Z in lower case. Null and empty texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), 0)
    written = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    words = written.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= times)


def keyed_words(words: DataFrame) -> DataFrame:
    """``key, word, n``: every word under the keys of pairs in which it is the shorter one, or one letter longer."""
    length = F.length("word")
    keys = []
    for shorter in (length, length - 1):
        part = F.floor(shorter / 3).cast("int")
        head = lambda size: F.substring("word", F.lit(1), size)
        tail = lambda size: F.substring("word", length - size + 1, size)
        for kind, shared in enumerate((head(2 * part), F.concat(head(part), tail(part)), tail(2 * part))):
            keys.append(F.struct(shorter.alias("m"), F.lit(kind).alias("kind"), shared.alias("shared")))
    return words.select(F.explode(F.array(*keys)).alias("key"), "word", "n")


def tiled(keyed: DataFrame, tile: int = TILE) -> DataFrame:
    """``m, kind, left, right``: the words of each bucket, or of each pair of its tiles if there are many."""
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size"))
    large = cut_lineage(sizes.where(F.col("size") > tile))
    tiles = F.ceil(F.coalesce("size", F.lit(1)) / tile).cast("int")
    placed = keyed.join(large, "key", "left").withColumn("tiles", tiles)
    own = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    # A word meets all tiles: as one of the left words those from its own on, as a right one those before.
    others = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1),
        lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b"), own.alias("own")),
    )
    met = placed.select("key", "word", "n", F.explode(others).alias("t"))
    members = F.collect_list(F.struct("word", "n", (F.col("t.own") == F.col("t.a")).alias("first")))
    groups = met.groupBy("key", "t.a", "t.b").agg(members.alias("members"))
    return groups.where(F.size("members") > 1).select(
        F.struct("key.m", "key.kind", (F.col("a") == F.col("b")).alias("whole"), "members").alias("bucket")
    )


class PositionIndex:
    """Sets of words, as bits of integers, by position and letter and by length."""

    def __init__(self, words: list[str]):
        self.at: dict[tuple[int, str], int] = {}
        self.long: dict[int, int] = {}
        for i, word in enumerate(words):
            bit = 1 << i
            self.long[len(word)] = self.long.get(len(word), 0) | bit
            for place in enumerate(word):
                self.at[place] = self.at.get(place, 0) | bit
        self.all = (1 << len(words)) - 1

    def near(self, word: str) -> int:
        """The set of words that differ from ``word`` by exactly one replaced, inserted or deleted letter."""
        at = self.at.get
        exact, replaced, longer, shorter = self.all, 0, 0, 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            longer = (longer | exact) & at((i + 1, letter), 0)
            shorter = shorter & at((i - 1, letter), 0) | exact
            replaced = replaced & here | exact & ~here
            exact &= here
            if not exact | replaced | longer | shorter:
                return 0
        size, long = len(word), self.long.get
        return replaced & long(size, 0) | (longer | exact) & long(size + 1, 0) | shorter & long(size - 1, 0)


def met_before(a: str, b: str, kind: int, part: int) -> bool:
    """Whether two words also share a key of an earlier kind, where the pair counts already."""
    if kind and a[: 2 * part] == b[: 2 * part]:
        return True
    return kind == 2 and a[:part] == b[:part] and a[-part:] == b[-part:]


def near_in_bucket(bucket: dict, factor: int) -> list[dict]:
    """``word, n_near, form, form_n`` of the words of a bucket that have near words in it."""
    m, kind, members = bucket["m"], bucket["kind"], bucket["members"]
    sides = [members, members] if bucket["whole"] else [
        [w for w in members if w["first"]], [w for w in members if not w["first"]]
    ]
    found = []
    for asking, asked in (sides,) if bucket["whole"] else (sides, sides[::-1]):
        index = PositionIndex([w["word"] for w in asked])
        for member in asking:
            word, near, best = member["word"], 0, None
            hits = index.near(word)
            while hits:
                other = asked[(hits & -hits).bit_length() - 1]
                hits &= hits - 1
                if min(len(word), len(other["word"])) == m and not met_before(word, other["word"], kind, m // 3):
                    near += 1
                    if other["n"] >= factor * member["n"]:
                        best = min(best or (0, ""), (-other["n"], other["word"]))
            if near:
                n, form = best or (None, None)
                found.append({"word": word, "n_near": near, "form": form, "form_n": n and -n})
    return found


def followed(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that forms lead to. Each step doubles the distance looked ahead."""
    ahead = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(ahead.join(further, "root", "left").select("word", "root", "next"))
        if moved.where("next is not null").isEmpty():
            return ahead
        ahead = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    docs: DataFrame, shortest: int = SHORTEST, times: int = TIMES, factor: int = FACTOR, tile: int = TILE
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of :func:`word_counts`.

    Two words are near if they differ by one inserted, deleted or replaced letter. ``form`` is a word's most
    frequent near word (the first in code-point order on a tie) if that is ``factor`` times as frequent or
    more; ``root`` follows forms to the last, and is the word itself if it has no form.
    """
    if shortest < 3 or factor < 2:
        raise ValueError("words need three letters or more, and forms twice the frequency or more")
    words = cut_lineage(word_counts(docs, shortest, times))
    keyed = keyed_words(words).where(F.col("key.m") >= shortest)

    def apply(buckets):
        return {"found": [near_in_bucket(b, factor) for b in buckets]}

    near = "found array<struct<word: string, n_near: long, form: string, form_n: long>>"
    found = map_texts(tiled(keyed, tile), lambda: apply, near, carry=0).select(F.inline("found"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), "form"))).alias("best")
    per_word = cut_lineage(found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best))
    roots = followed(per_word.where("best is not null").select("word", "best.form"))
    return words.join(per_word, "word", "left").join(roots, "word", "left").select(
        "word",
        "best.form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-F.col("best.n")).alias("form_n"),
    )
