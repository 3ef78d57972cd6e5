"""HTTP date parsing and the publication date strings derived from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'Www, DD Mon YYYY HH:MM:SS GMT' with English day and month abbreviations.
HTTP_DATE_PATTERN = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), "
    r"([0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}) GMT$"
)


def parse_http_date(raw: Column) -> Column:
    """The instant of an HTTP date, NULL when the text or the calendar date is invalid.

    The weekday is only checked for form. The day-month-year part is parsed
    with an explicit UTC offset, so the result does not depend on the session
    time zone; impossible dates such as 31 Feb give NULL.
    """
    body = F.regexp_extract(raw, HTTP_DATE_PATTERN, 2)
    return F.when(
        raw.rlike(HTTP_DATE_PATTERN),
        F.try_to_timestamp(F.concat(body, F.lit(" +0000")), F.lit("dd MMM yyyy HH:mm:ss Z")),
    )


def utc_text(ts: Column, pattern: str) -> Column:
    """An instant formatted as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def publication_fields(ts: Column) -> dict[str, Column]:
    """The four publication strings of an instant, formatted in UTC."""
    date = utc_text(ts, "yyyy-MM-dd")
    time = F.concat(utc_text(ts, "HH:mm:ss"), F.lit(" UTC"))
    return {
        "publication_date": date,
        "publication_time": time,
        "publication_datetime": F.concat(date, F.lit(" "), time),
        "publication_datetime_dcformat": F.concat(utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit(".000000Z")),
    }


def days_between(start: Column, end: Column) -> Column:
    """Days from the UTC date of ``start`` to that of ``end``, whatever the session time zone."""
    day = lambda ts: F.floor(F.unix_seconds(ts) / 86400)
    return (day(end) - day(start)).cast("int")
