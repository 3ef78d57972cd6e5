"""Column expressions (built-in Spark functions only) shared by the operators."""

from docharvest.functions.dates import parse_http_date, publication_fields
from docharvest.functions.text import first_year, normalize_project_name, ustrip
from docharvest.functions.urls import file_extension, filename_from_url, url_host, url_key

__all__ = [
    "file_extension",
    "filename_from_url",
    "first_year",
    "normalize_project_name",
    "parse_http_date",
    "publication_fields",
    "url_host",
    "url_key",
    "ustrip",
]
