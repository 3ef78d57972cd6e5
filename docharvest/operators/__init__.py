"""DataFrame operators of the harvest: parsing, navigation, extraction, enrichment, tagging, reports."""
