"""Run parameters of a harvest, validated before any data is read."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

ACCESS_LEVELS = ("public", "organization", "private")


def _this_year() -> int:
    return dt.datetime.now(dt.timezone.utc).year


@dataclass(frozen=True)
class RunParams:
    """What one harvest run does.

    ``from_year``/``to_year`` bound the listing years (inclusive, default the
    current year); ``limit`` caps the records published by the run (0: none);
    a ``dry_run`` writes only the report; ``now`` is the run's clock in UTC.
    """

    from_year: int = field(default_factory=_this_year)
    to_year: int = field(default_factory=_this_year)
    limit: int = 0
    dry_run: bool = False
    run_id: str = "r1"
    run_name: str = "no name"
    now: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))
    project: str = "catalogue"
    access: str = "private"
    extensions: tuple = ()
    export_ledger_json: bool = False
    report_label: str = "Authority Scraper"

    def validate(self) -> "RunParams":
        if self.from_year > self.to_year:
            raise ValueError(f"reversed year range: {self.from_year} > {self.to_year}")
        if self.limit < 0:
            raise ValueError(f"negative limit: {self.limit}")
        if self.access not in ACCESS_LEVELS:
            raise ValueError(f"access must be one of {ACCESS_LEVELS}, not {self.access!r}")
        if not self.run_id:
            raise ValueError("run_id is required")
        return self

    @property
    def years(self) -> list[str]:
        return [str(y) for y in range(self.from_year, self.to_year + 1)]

    def with_(self, **changes) -> "RunParams":
        return replace(self, **changes)
