"""Text expressions: Unicode strip, years, and project-name harmonisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end (trim() only removes ASCII spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def ustrip(c: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def first_year(c: Column) -> Column:
    """First '20' followed by two digits, NULL when there is none."""
    return F.when(c.rlike("20[0-9][0-9]"), F.regexp_extract(c, "(20[0-9][0-9])", 1))


def normalize_project_name(c: Column) -> Column:
    """Harmonise a project name.

    In order: strip Unicode white space; replace U+00A0 with a space, U+2019
    with an apostrophe and U+2013 with '-'; drop every trailing '.' and ',';
    upper-case the first character only. There is no second strip, so the
    rule is not idempotent ('port .' gives 'Port ').
    """
    s = ustrip(c)
    s = F.translate(s, "\u00a0\u2019\u2013", " '-")
    s = F.regexp_replace(s, r"[.,]+$", "")
    return F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, 2, 1 << 30))
