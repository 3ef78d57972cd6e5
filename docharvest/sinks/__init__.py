"""Sinks: publication manifest, ledger folders and snapshots, CSV export."""
