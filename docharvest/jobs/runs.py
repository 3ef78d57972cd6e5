"""Jobs that execute whole harvest runs and write their outputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.jobs import default_params
from docharvest.plans.harvest import Inputs, check_once, harvest, materialize_run, plan_run, published, write_outputs
from docharvest.plans.series import harvest_series
from docharvest.session import new_work_dir
from docharvest.sources.keyed_ledger import KeyedLedger
from docharvest.sources.ledger import ledger_rows, load_ledger_json
from docharvest.tables import Tables

BATCH_COLUMNS = [
    "url_key",
    "source_file_url",
    "title",
    "project",
    "category",
    "publication_datetime",
    "departments",
    "error",
    "project_id",
]


def harvest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One run over the captured sites: records, manifest, CSV, report and ledger folder are written."""
    out = new_work_dir(spark, "harvest")
    result = harvest(Inputs.from_folder(spark, folder), default_params(), out)
    return result.records.select(*BATCH_COLUMNS)


def harvest_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """A preview run: same records, only the report is written."""
    out = new_work_dir(spark, "dry-run")
    result = harvest(Inputs.from_folder(spark, folder), default_params(dry_run=True), out)
    return result.records.select("url_key", "source_file_url", "title", "project", "error")


def harvest_replay_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A run stopped after its manifest and before its ledger, then rerun with the same run id.

    The rerun excludes its own (absent) ledger folder from the seen test, finds
    the same new files and replaces the manifest of the stopped attempt.
    """
    out = new_work_dir(spark, "replay")
    inputs = Inputs.from_folder(spark, folder)
    params = default_params()
    write_outputs(materialize_run(inputs, params, out), params, out)  # the stopped attempt: no ledger commit
    result = harvest(inputs, params, out)
    manifest = published(spark, out).where(F.col("run_id") == params.run_id)
    ids = result.records.select("url_key", "source_file_url", "project_id")
    return ids.join(manifest.select(F.col("file_url").alias("source_file_url")), "source_file_url", "left_semi").select(
        "url_key", "source_file_url", "project_id"
    )


PROBES_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def missing_header_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Records published by a second run whose files lacked a probe in the first run."""
    out = new_work_dir(spark, "backfill")
    inputs = Inputs.from_folder(spark, folder)
    early = inputs.with_(probes=inputs.probes.where(F.col("fetched_at") < F.lit(PROBES_CUTOFF)))
    first = harvest(early, default_params(run_id="r1"), out)
    second = harvest(inputs, default_params(run_id="r2"), out)
    waited = first.rejects.where(F.col("reject_reason") == "missing_headers").select("url_key").distinct()
    return second.records.join(waited, "url_key", "left_semi").select("url_key", "source_file_url", "publication_datetime")


def capped_run_sequence(spark: SparkSession, folder: str, limit: int = 500) -> DataFrame:
    """Capped runs repeated until one publishes nothing; each record with the number of its run.

    Pages and probes are read once, and the outputs of all runs are written in one pass, however many these are.
    """
    out = new_work_dir(spark, "capped")
    inputs = Inputs.from_folder(spark, folder)
    params = default_params(limit=limit)
    result = harvest_series(inputs, params, out, check_once(inputs, params))
    return result.records.select("url_key", F.regexp_extract("run_id", "^r([0-9]+)$", 1).cast("int").alias("run_no"))


def update_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after one run: every existing row plus one row per newly published file.

    The run writes its manifest, then its ledger folder last; the result is
    the existing table followed by that folder.
    """
    out = new_work_dir(spark, "ledger-update")
    inputs = Inputs.from_folder(spark, folder)
    params = default_params()
    result = harvest(inputs, params, out)
    cols = ["source_file_url", "url_key", "last_modified", "last_seen", "target_year"]
    existing = Tables(spark, folder).ledger_entries.select(*cols, "run_id")
    added = spark.read.parquet(result.paths["ledger"]).select(*cols).withColumn("run_id", F.lit(params.run_id))
    return existing.unionByName(added)


def never_published_files(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates that neither the ledger nor any of its old snapshots holds.

    Both are first merged into a ledger stored by key, as a service would keep it from run to run. A file that got
    lost from the ledger but stands in a snapshot was published once, so it is left out here.
    """
    t = Tables(spark, folder)
    known = KeyedLedger(spark, new_work_dir(spark, "keyed-ledger"))
    known.add(ledger_rows(t.ledger_entries))
    known.add(load_ledger_json(t.ledger_dumps)[0])
    candidates = plan_run(Inputs.from_folder(spark, folder), default_params()).candidates
    return known.unseen(candidates).select("url_key", "source_file_url", "source_page_url")
