"""One incremental harvest run: captured sites to published records, manifest, ledger and report.

A :class:`RunPlan` builds each table of a run when it is first asked for;
:func:`harvest` executes it with the run's sinks in a crash-safe order:

1. the run's records are written once to ``records/run_id=<id>`` and read back,
   so every sink reads the same rows and the lineage (HTML reading included)
   is cut;
2. rejects, manifest (``manifest/run_id=<id>``, replacing an earlier attempt),
   CSV export and report are written;
3. the ledger folder ``ledger/run_id=<id>`` is written last.

A run stopped before step 3 left no ledger rows, and its rerun excludes its own
ledger folder from the seen test, so it finds the same new files and replaces
its manifest. A dry run writes only its report.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.operators import enrich
from docharvest.operators.report import run_report
from docharvest.params import RunParams
from docharvest.plans.candidates import REJECT_COLUMNS, Discovery, candidates_of, discover, extraction_rejects
from docharvest.session import cut_lineage, new_work_dir
from docharvest.sinks.csv import export_csv
from docharvest.sinks.ledger import export_ledger_json, ledger_additions, write_ledger_folder, write_snapshot
from docharvest.sinks.manifest import publish_manifest, write_manifest
from docharvest.sources.captures import PageStore
from docharvest.sources.ledger import LEDGER_COLUMNS, ledger_rows, path_exists, read_ledger_folders
from docharvest.tables import Tables


@dataclass
class Inputs:
    """The input tables of a harvest."""

    spark: SparkSession
    captures: DataFrame
    seeds: DataFrame
    probes: DataFrame
    ledger: DataFrame  # ledger rows with url_key recomputed from the file URL
    corrections: DataFrame
    gazetteer: enrich.Gazetteer
    pages: PageStore | None = None  # the captures once they are read

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        t = Tables(spark, folder)
        return cls(
            spark=spark,
            captures=t.page_captures,
            seeds=t.site_seeds,
            probes=t.file_probes,
            ledger=ledger_rows(t.ledger_entries),
            corrections=t.field_corrections,
            gazetteer=enrich.Gazetteer.from_tables(spark, t),
        )

    def with_(self, **changes) -> "Inputs":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        if "captures" in changes:
            values["pages"] = None
        values.update(changes)
        return Inputs(**values)

    def read_pages(self, profile: dict | None = None) -> PageStore:
        """The captures as anchors and blocks; later runs over the same inputs use them again."""
        if self.pages is None:
            self.pages = PageStore.read(self.captures, profile)
        return self.pages


@dataclass
class Checked:
    """Candidates after all checks, which further runs over unchanged inputs can start from."""

    accepted: DataFrame
    rejects: DataFrame


class RunPlan:
    """The tables of one run. Each is built when first used, so a report reads only the inputs it needs."""

    def __init__(
        self, inputs: Inputs, params: RunParams, ledger: DataFrame, profile: dict | None = None, checked: Checked | None = None
    ):
        self.inputs, self.params, self.ledger, self.profile = inputs, params, ledger, profile
        if checked:
            self.checked = checked

    @cached_property
    def discovery(self) -> Discovery:
        return discover(self.inputs.read_pages(self.profile), self.inputs.seeds, self.params.years, self.profile)

    @cached_property
    def candidates(self) -> DataFrame:
        """One candidate per url_key, with authority."""
        return enrich.filter_filetypes(candidates_of(self.discovery, self.inputs.seeds), self.params.extensions)

    @cached_property
    def new(self) -> DataFrame:
        """Candidates that the ledger does not hold."""
        return enrich.skip_seen(self.candidates, self.ledger)

    @cached_property
    def checked(self) -> Checked:
        """New candidates that pass the header, date, category and project checks, and everything left out."""
        accepted, rejects = enrich.prepare_records(self.new, self.inputs.probes, self.profile)
        rejects = rejects.withColumn("detail", F.lit(None).cast("string")).select(*REJECT_COLUMNS)
        return Checked(accepted, extraction_rejects(self.discovery).unionByName(rejects))

    @property
    def accepted(self) -> DataFrame:
        return self.checked.accepted

    @property
    def rejects(self) -> DataFrame:
        """item_url, source_page_url, site_id, url_key, reject_reason and perhaps a detail."""
        return self.checked.rejects

    @cached_property
    def records(self) -> DataFrame:
        """Published records, after the cap."""
        fresh = enrich.skip_seen(self.accepted, self.ledger)
        records = enrich.finish_records(fresh, self.inputs.corrections, self.inputs.gazetteer, self.params.limit)
        return records.select(*enrich.RECORD_COLUMNS, "ord", "site_id")


def plan_run(
    inputs: Inputs,
    params: RunParams,
    ledger: DataFrame | None = None,
    profile: dict | None = None,
    checked: Checked | None = None,
) -> RunPlan:
    """The plan of one run. ``checked`` may hold what an earlier plan over the same inputs and years checked."""
    return RunPlan(inputs, params.validate(), inputs.ledger if ledger is None else ledger, profile, checked)


def check_once(inputs: Inputs, params: RunParams, profile: dict | None = None) -> Checked:
    """The checked candidates as written tables, for several runs that differ only in their ledger."""
    checked = plan_run(inputs, params, profile=profile).checked
    return Checked(cut_lineage(checked.accepted), cut_lineage(checked.rejects))


def run_ledger(inputs: Inputs, out_root: str, run_id: str) -> DataFrame:
    """Initial ledger plus the ledger folders of completed runs, except the folder of ``run_id``."""
    done = read_ledger_folders(inputs.spark, f"{out_root}/ledger", exclude_run=run_id)
    return inputs.ledger.select(*LEDGER_COLUMNS).unionByName(ledger_rows(done).select(*LEDGER_COLUMNS))


@dataclass
class HarvestOutput:
    records: DataFrame
    rejects: DataFrame
    report: DataFrame
    paths: dict
    ledger: DataFrame | None = None  # the ledger the run tested against


def materialize_run(
    inputs: Inputs, params: RunParams, out_root: str, profile: dict | None = None, checked: Checked | None = None
) -> HarvestOutput:
    """Step 1: write the run's records and rejects once and read them back."""
    ledger = run_ledger(inputs, out_root, params.validate().run_id)
    plan = plan_run(inputs, params, ledger, profile, checked)
    return write_run(plan.records, plan.rejects, ledger, params, out_root)


def write_run(records: DataFrame, rejects: DataFrame, ledger: DataFrame, params: RunParams, out_root: str) -> HarvestOutput:
    """Write records and rejects under the run id, replacing an earlier attempt, and continue from the written rows."""
    spark = records.sparkSession
    run = params.run_id
    # A dry run leaves only its report in the output folder; its working copies go to the work folder.
    work = f"{out_root}/dry-runs" if params.dry_run else f"{out_root}/runs"
    copies = new_work_dir(spark, "preview") if params.dry_run else work
    paths = {
        "records": f"{copies}/records/run_id={run}",
        "rejects": f"{copies}/rejects/run_id={run}",
        "report": f"{work}/reports/run_id={run}",
    }
    records.write.mode("overwrite").parquet(paths["records"])
    rejects.write.mode("overwrite").parquet(paths["rejects"])
    records = spark.read.parquet(paths["records"])
    rejects = spark.read.parquet(paths["rejects"])
    return HarvestOutput(records, rejects, None, paths, ledger)


def write_outputs(run: HarvestOutput, params: RunParams, out_root: str) -> HarvestOutput:
    """Step 2: report always; manifest (replacing an earlier attempt) and CSV for a real run."""
    spark = run.records.sparkSession
    run_report(run.records, params).write.mode("overwrite").parquet(run.paths["report"])
    run.report = spark.read.parquet(run.paths["report"])
    if not params.dry_run:
        manifest = publish_manifest(run.records, params.project, params.access)
        run.paths["manifest"] = write_manifest(manifest, f"{out_root}/manifest", params.run_id)
        run.paths["csv"] = export_csv(run.records.drop("ord", "site_id"), f"{out_root}/csv")
    return run


def commit_ledger(inputs: Inputs, run: HarvestOutput, params: RunParams, out_root: str) -> HarvestOutput:
    """Step 3, last: the run's ledger folder; then the optional JSON snapshot. A dry run commits nothing."""
    if params.dry_run:
        return run
    additions = ledger_additions(run.ledger, run.records, params.now, params.run_id)
    run.paths["ledger"] = write_ledger_folder(additions, f"{out_root}/ledger", params.run_id)
    if params.export_ledger_json:
        after = run_ledger(inputs, out_root, run_id="")
        run.paths["snapshot"] = write_snapshot(export_ledger_json(after, params.now), f"{out_root}/snapshots")
    return run


def harvest(
    inputs: Inputs, params: RunParams, out_root: str, profile: dict | None = None, checked: Checked | None = None
) -> HarvestOutput:
    """Execute one run and write its outputs under ``out_root``; see the module docstring for the order."""
    params.validate()
    run = materialize_run(inputs, params, out_root, profile, checked)
    run = write_outputs(run, params, out_root)
    return commit_ledger(inputs, run, params, out_root)


def published(spark: SparkSession, out_root: str) -> DataFrame:
    """Every manifest row written under ``out_root``, with the run it belongs to."""
    root = f"{out_root}/manifest"
    if not path_exists(spark, root):
        return spark.createDataFrame([], "file_url string, run_id string")
    return spark.read.option("basePath", root).parquet(root)
