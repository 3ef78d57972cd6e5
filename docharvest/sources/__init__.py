"""Sources: page captures, HEAD probes and the ledger of published files."""

from docharvest.sources.captures import capture_rejects, latest_pages
from docharvest.sources.ledger import ledger_rows, load_ledger, load_ledger_json, read_ledger_folders
from docharvest.sources.probes import last_modified_header, latest_probes, probe_rejects

__all__ = [
    "capture_rejects",
    "last_modified_header",
    "latest_pages",
    "latest_probes",
    "ledger_rows",
    "load_ledger",
    "load_ledger_json",
    "probe_rejects",
    "read_ledger_folders",
]
