"""Capped runs, repeated until nothing is left, with the outputs of all of them written in one pass.

Runs over the same inputs differ only by what earlier ones put into the ledger. So the first publishes the first
``limit`` new records by ``ord``, the next one those that follow, and the last one nothing. Each record gets the run
that publishes it, and every step then works on the records of all runs at once, however many these are. Outputs lie
in one folder for each run, as :func:`docharvest.plans.harvest.harvest` writes them, with two differences: every run
keeps its CSV export, and the rejects, the same in all runs, stand once, under the first run and with the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docharvest.operators import enrich
from docharvest.operators.report import run_reports
from docharvest.params import RunParams
from docharvest.plans.harvest import Checked, HarvestOutput, Inputs, run_ledger
from docharvest.session import cut_lineage
from docharvest.sinks.csv import CSV_OPTIONS, csv_rows
from docharvest.sinks.ledger import ledger_additions, mark_whole
from docharvest.sinks.manifest import publish_manifest

# monotonically_increasing_id counts the rows of a partition in its lower 33 bits.
ROW_BITS = 33


def number_runs(records: DataFrame, limit: int) -> DataFrame:
    """``records`` with the ``run_no``, from 1, of the capped run that publishes them, ``limit`` a run by ``ord``.

    Sorted partitions number their own rows; only their sizes are added up in one place.
    """
    if limit < 1:
        raise ValueError(f"a series of capped runs needs a limit, not {limit}")
    placed = cut_lineage(records.orderBy("ord", "url_key").withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("stretch", F.shiftright("place", ROW_BITS))
    sizes = placed.groupBy("stretch").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("stretch")) - F.col("size")
    starts = F.broadcast(sizes.select("stretch", before.alias("before")))
    place = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    numbered = placed.join(starts, "stretch").withColumn("run_no", (F.floor(place / limit) + 1).cast("int"))
    return numbered.drop("place", "stretch", "before")


def write_runs(rows: DataFrame, path: str, fmt: str = "parquet", **options) -> str:
    """Write the rows of each run to ``<path>/run_id=<id>``, replacing an earlier attempt; a run has few of them."""
    writer = rows.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.options(**options).partitionBy("run_id").format(fmt).save(path)
    return path


def harvest_series(inputs: Inputs, params: RunParams, out_root: str, checked: Checked) -> HarvestOutput:
    """Execute runs ``r1``, ``r2``, ... of ``params.limit`` records each until one publishes nothing.

    The order of writing is that of a single run: records and rejects, then reports, manifests and CSV, and the
    ledger folders last.
    """
    if params.validate().dry_run:
        raise ValueError("dry runs leave no ledger, so a series of them would not end")
    spark = inputs.spark
    ledger = run_ledger(inputs, out_root, run_id="")
    fresh = number_runs(enrich.skip_seen(checked.accepted, ledger), params.limit)
    run_nos = range(1, fresh.agg(F.coalesce(F.max("run_no"), F.lit(0))).first()[0] + 1)
    last = f"r{len(run_nos) + 1}"  # it finds nothing new

    records = enrich.finish_records(fresh, inputs.corrections, inputs.gazetteer)
    records = records.select(*enrich.RECORD_COLUMNS, "ord", "site_id", F.format_string("r%d", "run_no").alias("run_id"))
    paths = {"records": write_runs(records, f"{out_root}/runs/records"), "rejects": f"{out_root}/runs/rejects/run_id=r1"}
    records = spark.read.schema(records.schema).parquet(paths["records"])
    checked.rejects.withColumn("last_run", F.lit(last)).write.mode("overwrite").parquet(paths["rejects"])

    run_ids = spark.range(1, len(run_nos) + 2).select(F.format_string("r%d", "id").alias("run_id"))
    paths["report"] = write_runs(run_reports(records, run_ids, params), f"{out_root}/runs/reports")
    manifest = publish_manifest(records, params.project, params.access, keep=("run_id",))
    paths["manifest"] = write_runs(manifest, f"{out_root}/manifest")
    paths["csv"] = write_runs(csv_rows(records.drop("ord", "site_id")), f"{out_root}/csv", "csv", **CSV_OPTIONS)

    additions = ledger_additions(ledger, records, params.now, F.col("run_id"))
    paths["ledger"] = write_runs(additions, f"{out_root}/ledger")
    mark_whole(spark, paths["ledger"], [f"r{n}" for n in run_nos])
    return HarvestOutput(records, spark.read.parquet(paths["rejects"]), spark.read.parquet(paths["report"]), paths, ledger)
