r"""Command line: run one harvest over a folder of input tables.

    python -m docharvest --input /data/harvest --output /shared/harvest \
        --from-year 2025 --to-year 2026 --run-id 2027-01-08 [--limit 500] [--dry-run] [--master local[8]]

On a cluster, ship the package with ``--py-files`` and submit this file with
``spark-submit`` and the same arguments. The run writes its records,
rejects, report, manifest, CSV export and, last, its ledger folder under
``--output``; a rerun with the same run id replaces the outputs of an
interrupted attempt.
"""

from __future__ import annotations

import argparse
import datetime as dt

from docharvest.params import ACCESS_LEVELS, RunParams


def parse_args(argv=None) -> argparse.Namespace:
    this_year = dt.datetime.now(dt.timezone.utc).year
    p = argparse.ArgumentParser(prog="docharvest", description="Run one incremental document harvest.")
    p.add_argument("--input", required=True, help="folder holding <table>.parquet for every input table")
    p.add_argument("--output", required=True, help="shared folder for the run's outputs and the ledger folders")
    p.add_argument("--from-year", type=int, default=this_year)
    p.add_argument("--to-year", type=int, default=this_year)
    p.add_argument("--limit", type=int, default=0, help="most records to publish in this run; 0 means no limit")
    p.add_argument("--run-id", required=True)
    p.add_argument("--run-name", default="no name")
    p.add_argument("--project", default="catalogue")
    p.add_argument("--access", default="private", choices=ACCESS_LEVELS)
    p.add_argument("--extensions", default="", help="comma-separated allowed file extensions, e.g. .pdf,.odt")
    p.add_argument("--dry-run", action="store_true", help="write only the report")
    p.add_argument("--export-ledger-json", action="store_true", help="also write a JSON snapshot of the ledger")
    p.add_argument("--master", default=None, help="Spark master for a local run; leave unset under spark-submit")
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    params = RunParams(
        from_year=args.from_year,
        to_year=args.to_year,
        limit=args.limit,
        dry_run=args.dry_run,
        run_id=args.run_id,
        run_name=args.run_name,
        project=args.project,
        access=args.access,
        extensions=tuple(e.strip() for e in args.extensions.split(",") if e.strip()),
        export_ledger_json=args.export_ledger_json,
    ).validate()

    from docharvest.plans.harvest import Inputs, harvest
    from docharvest.session import build_session, temporary_copies

    spark = build_session(args.master)
    with temporary_copies(spark):
        result = harvest(Inputs.from_folder(spark, args.input), params, args.output)
    report = result.report.first()
    print(report["subject"])
    for name, path in sorted(result.paths.items()):
        print(f"{name}: {path}")


if __name__ == "__main__":
    main()
