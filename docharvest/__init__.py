"""docharvest: an incremental catalogue of public documents built from captured web pages.

The package turns captures of listing pages and HTTP HEAD probes into one
cleaned, categorised, geo-tagged record per new document link, a publication
manifest, an updated ledger of published files and a run report. Every stage is
a DataFrame transformation; the only Python that sees page content is a
per-page HTML reader run through ``mapInArrow``.
"""

__version__ = "0.1.0"
