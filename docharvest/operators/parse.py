"""Read captured pages once, in Arrow batches, into anchors and content blocks.

This is the job's only Python stage. Callers write its result, so that later
steps read only the columns they need of it.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from docharvest import schemas
from docharvest.operators import htmlpage
from docharvest.profile import DEFAULT_PROFILE

# Ship the reader by value: executors need neither this package nor any HTML library.
cloudpickle.register_pickle_by_value(htmlpage)


def parse_pages(pages: DataFrame, profile: dict | None = None) -> DataFrame:
    """Pages with ``base_url`` and ``html`` -> the same rows without ``html``, plus title, anchors, blocks and parse_error.

    Pages are read where their rows lie; bodies are never moved to another task.
    """
    keep = [c for c in pages.columns if c != "html"]
    out_schema = T.StructType([pages.schema[c] for c in keep] + schemas.PARSED_PAGE_FIELDS)
    arrow_types = {f.name: to_arrow_type(f.dataType) for f in schemas.PARSED_PAGE_FIELDS}
    reader = htmlpage.arrow_page_reader(profile or DEFAULT_PROFILE, keep, arrow_types)
    return pages.mapInArrow(reader, out_schema)


def page_anchors(parsed: DataFrame) -> DataFrame:
    """One row per anchor of each parsed page (``page_url`` is the requested url)."""
    return parsed.select(F.col("url").alias("page_url"), *_carried(parsed), F.inline("anchors"))


def page_blocks(parsed: DataFrame) -> DataFrame:
    """One row per block of each parsed page, with the page title."""
    return parsed.select(
        F.col("url").alias("page_url"), *_carried(parsed), F.col("title").alias("page_title"), F.inline("blocks")
    )


def _carried(parsed: DataFrame) -> list[str]:
    """Page columns carried through the reader (everything but the url and the parsed content)."""
    produced = {f.name for f in schemas.PARSED_PAGE_FIELDS} | {"url"}
    return [c for c in parsed.columns if c not in produced]
