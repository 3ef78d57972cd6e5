"""Names of a gazetteer found anywhere in a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A letter with marks is decomposed, and the marks go.
ACCENTED = "àâäáãåçéèêëíìîïñóòôöõúùûüýÿ"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"


def folded(text: Column) -> Column:
    """Lower case without accents, with every run of hyphens and white space as one space."""
    plain = F.translate(F.lower(text), ACCENTED, PLAIN)
    plain = F.replace(F.replace(plain, F.lit("œ"), F.lit("oe")), F.lit("æ"), F.lit("ae"))
    return F.regexp_replace(plain, r"(?U)[-\s]+", " ")


def words_of(text: Column) -> Column:
    """Tokens of a folded text: runs of letters and digits, and every other character by itself."""
    return F.regexp_extract_all(text, F.lit(r"(?U)[\p{L}\p{N}]+|[^\p{L}\p{N}]"), 0)


def name_words(text: Column) -> Column:
    """The distinct words (runs of letters and digits) of a name, without case, accents or order."""
    plain = folded(F.regexp_replace(text, r"\p{M}+", ""))
    return F.array_sort(F.array_distinct(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{N}]+"), 0)))


def longest_finds(tokens: Column, names: Column, longest: int) -> Column:
    """Keys of the map ``names`` found as whole tokens, without finds that lie inside a longer one.

    Every stretch of up to ``longest`` tokens is looked up once, however many names there are.
    """
    size = F.size(tokens)

    def from_token(start: Column) -> Column:
        lengths = F.sequence(F.lit(1), F.least(F.lit(longest), size - start))
        spans = F.transform(
            lengths,
            lambda n: F.struct(
                start.alias("start"), (start + n).alias("end"), F.array_join(F.slice(tokens, start + 1, n), "").alias("name")
            ),
        )
        return F.filter(spans, lambda s: F.map_contains_key(names, s["name"]))

    starts = F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))
    found = F.flatten(F.transform(starts, from_token))
    inside = lambda a, b: (b["start"] <= a["start"]) & (a["end"] <= b["end"]) & (b["end"] - b["start"] > a["end"] - a["start"])
    outer = F.filter(found, lambda a: ~F.exists(found, lambda b: inside(a, b)))
    return F.array_distinct(F.transform(outer, lambda s: s["name"]))
