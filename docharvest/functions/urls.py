"""URL expressions: canonical key, path, file name, extension and host.

Spark's parse_url rejects URLs holding raw spaces, which the sites publish, so
these rules work on the string with plain string and regex functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_key(url: Column) -> Column:
    """The URL without its fragment and with its query parameters sorted.

    Everything from the first '#' is removed; if a '?' remains, the part after
    the first '?' is split on '&', sorted by code point and joined again. Case,
    escapes, spaces and empty parameters are kept, so the rule is idempotent.
    """
    no_fragment = F.substring_index(url, "#", 1)
    qpos = F.instr(no_fragment, "?")
    head = F.substring(no_fragment, F.lit(1), qpos)  # up to and including '?'
    query = F.substring(no_fragment, qpos + 1, F.lit(1 << 30))
    sorted_query = F.array_join(F.array_sort(F.split(query, "&", -1)), "&")
    return F.when(qpos > 0, F.concat(head, sorted_query)).otherwise(no_fragment)


def _path(url: Column) -> Column:
    """The path of an absolute URL (after scheme and host), before '?' or '#'."""
    no_tail = F.regexp_replace(url, r"[?#].*$", "")
    return F.regexp_replace(no_tail, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*", "")


def filename_from_url(url: Column) -> Column:
    """Last '/'-segment of the path with ';params' removed; not percent-decoded."""
    last = F.substring_index(_path(url), "/", -1)
    return F.substring_index(last, ";", 1)


def file_extension(filename: Column) -> Column:
    """From the last '.' of the file name, lower-cased; '' when there is none or the name starts with its only dot."""
    ext = F.regexp_extract(filename, r"(?s)^.+(\.[^.]*)$", 1)
    return F.lower(ext)


def url_host(url: Column) -> Column:
    """Host (network location without credentials or port) of an absolute URL."""
    netloc = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    host = F.regexp_replace(netloc, r"^.*@", "")
    return F.regexp_replace(host, r":[0-9]*$", "")
