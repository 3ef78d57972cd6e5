"""Department tagging expressions: authority keywords, codes, names and regions.

The gazetteers are small fixed tables. Their rows are turned into literal
expressions (patterns or a map), so tagging a record is a plain
projection evaluated in whole-stage code, with no join and no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text between two parentheses with none inside.
IN_PARENTHESES = r"\(([^()]*)\)"
# What a parenthesis with department codes holds besides codes; a part after " et" has no plus sign.
CODE_CHARACTERS = "AB0123456789 -,;/+"
# Codes that projects name: two digits from 01 to 95 (Corsica has 2A and 2B for 20), and overseas 971 to 978.
CODES = [f"{n:02}" for n in range(1, 96) if n != 20] + ["2A", "2B"] + [str(n) for n in range(971, 979)]


def _quote(text: str) -> str:
    """A regex that matches ``text`` literally (Java quoting)."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def _sorted_distinct(codes: Column) -> Column:
    """Distinct codes in string order, NULL when there are none."""
    arr = F.array_sort(F.array_distinct(codes))
    return F.when(F.size(arr) > 0, arr)


def codes_by_authority(authority: Column, keywords: list[tuple[int, str, str]]) -> Column:
    """Code of the last keyword (in ``pos`` order) that is a case-sensitive substring of ``authority``."""
    result = F.lit(None).cast("string")
    for _, keyword, code in sorted(keywords):
        result = F.when(authority.contains(keyword), F.lit(code)).otherwise(result)
    return F.when(result.isNotNull(), F.array(result))


def _codes_in(group: Column) -> Column:
    """The department codes of one parenthesis, none if it holds anything but codes and separators."""
    parts = F.split(group, " et")
    only = lambda part, allowed: (part != "") & (F.translate(part, allowed, "") == "")
    tail = F.get(parts, F.lit(1))
    holds_codes = (
        (F.size(parts) <= 2)
        & only(F.get(parts, F.lit(0)), CODE_CHARACTERS)
        & (tail.isNull() | only(tail, CODE_CHARACTERS.replace("+", "")))
    )
    tokens = F.split(F.translate(group, "-,;/+", "     "), " ")
    return F.when(holds_codes, F.array_intersect(tokens, F.array(*map(F.lit, CODES)))).otherwise(F.array())


def codes_in_parentheses(project: Column) -> Column:
    """Department codes written inside qualifying parentheses, distinct and sorted, NULL if none."""
    groups = F.regexp_extract_all(project, F.lit(IN_PARENTHESES), 1)
    return _sorted_distinct(F.flatten(F.transform(groups, _codes_in)))


def codes_by_name(project: Column, names: list[tuple[str, str]]) -> Column:
    """Codes of gazetteer names written as '(Name)' anywhere, or '(Name with spaces)' at the end.

    Case is ignored, accents are not. Each text in parentheses is looked up once, however many names there are.
    """
    if not names:
        return F.lit(None).cast("array<string>")

    def lookup(spelling):
        codes: dict[str, set[str]] = {}
        for name, code in names:
            codes.setdefault(spelling(name).lower(), set()).add(code)
        entries = [(F.lit(name), F.array(*map(F.lit, sorted(found)))) for name, found in sorted(codes.items())]
        return F.create_map(*(part for entry in entries for part in entry))

    anywhere = F.regexp_extract_all(F.lower(project), F.lit(IN_PARENTHESES), 1)
    at_end = F.regexp_extract(F.lower(project), IN_PARENTHESES + r"\z", 1)
    hits = F.transform(anywhere, lambda text: F.try_element_at(lookup(str), text))
    last = F.try_element_at(lookup(lambda name: name.replace("-", " ")), at_end)
    return _sorted_distinct(F.flatten(F.array_compact(F.concat(hits, F.array(last)))))


def codes_by_region(project: Column, regions: list[tuple[str, list[str]]]) -> Column:
    """Codes of every region named as 'région Name' (or with spaces for hyphens) between word boundaries."""
    hits = []
    for name, codes in regions:
        variants = sorted({name, name.replace("-", " ")})
        alternatives = "|".join(_quote(v) for v in variants)
        pattern = r"(?iU)\brégion (?:" + alternatives + r")\b"
        hits.append(F.when(project.rlike(pattern), F.array(*[F.lit(c) for c in codes])))
    if not hits:
        return F.lit(None).cast("array<string>")
    return _sorted_distinct(F.flatten(F.array_compact(F.array(*hits))))


def first_tier(authority_codes: Column, project_codes: list[Column]) -> tuple[Column, Column]:
    """(departments, departments_sources) from the first tier that yields a code; tiers are never merged."""
    regex = F.coalesce(*project_codes) if project_codes else F.lit(None).cast("array<string>")
    departments = F.coalesce(authority_codes, regex)
    sources = (
        F.when(authority_codes.isNotNull(), F.array(F.lit("authority")))
        .when(regex.isNotNull(), F.array(F.lit("regex")))
    )
    return departments, sources
