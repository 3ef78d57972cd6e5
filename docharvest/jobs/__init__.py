"""Ready-to-run jobs: each takes ``(spark, folder)``, reads the input tables there and returns a DataFrame.

Jobs use the documented defaults: target years 2025-2026, no cap, run id
``r1`` and run time 2027-01-01 00:00:00 UTC. Outputs that a job writes go to
a new folder under the session's ``spark.checkpoint.dir``.
"""

import datetime as dt

from docharvest.params import RunParams

DEFAULT_YEARS = (2025, 2026)
DEFAULT_NOW = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def default_params(**changes) -> RunParams:
    base = RunParams(
        from_year=DEFAULT_YEARS[0],
        to_year=DEFAULT_YEARS[1],
        limit=0,
        dry_run=False,
        run_id="r1",
        run_name="no name",
        now=DEFAULT_NOW,
    )
    return base.with_(**changes)
