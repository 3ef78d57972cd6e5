"""Whole runs on the smallest tables: reruns, caps, replays, round trips and plan shape."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from docharvest.jobs import default_params
from docharvest.operators.enrich import RECORD_COLUMNS
from docharvest.plans.harvest import Checked, Inputs, check_once, harvest, materialize_run, plan_run, published, write_outputs
from docharvest.plans.series import harvest_series
from docharvest.sources.ledger import load_ledger_json


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return Inputs.from_folder(spark, data_dir)


def fresh_dir():
    return tempfile.mkdtemp(prefix="docharvest-test-")


def keys(df):
    return sorted(r[0] for r in df.select("url_key").collect())


def test_rerun_with_updated_ledger_publishes_nothing(inputs):
    out = fresh_dir()
    first = harvest(inputs, default_params(run_id="r1"), out)
    assert first.records.count() > 0
    second = harvest(inputs, default_params(run_id="r2"), out)
    assert second.records.count() == 0
    manifest = published(inputs.spark, out)
    assert manifest.count() == manifest.select("file_url").distinct().count() == first.records.count()


def test_capped_runs_add_up_to_one_uncapped_run(inputs):
    whole = keys(harvest(inputs, default_params(), fresh_dir()).records)
    out = fresh_dir()
    got, sizes = [], []
    for i in range(1, 50):
        run = harvest(inputs, default_params(run_id=f"r{i}", limit=15), out)
        n = run.records.count()
        sizes.append(n)
        got += keys(run.records)
        if n == 0:
            break
    assert sorted(got) == whole
    assert all(s == 15 for s in sizes[:-2]) and sizes[-1] == 0


def test_a_series_takes_as_many_jobs_for_many_runs_as_for_few(spark, inputs):
    checked, counts = check_once(inputs, default_params()), []
    for limit in (100, 5):
        spark.sparkContext.setJobGroup(f"limit {limit}", "a series of runs")
        harvest_series(inputs, default_params(limit=limit), fresh_dir(), checked)
        counts.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"limit {limit}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < counts[1] <= counts[0] + 10


def test_a_series_without_new_records_is_one_empty_run(inputs):
    checked = check_once(inputs, default_params())
    nothing = Checked(checked.accepted.limit(0), checked.rejects.limit(0))
    result = harvest_series(inputs, default_params(limit=5), fresh_dir(), nothing)
    assert result.records.isEmpty() and result.rejects.isEmpty()
    assert [(r.run_id, r.n_new) for r in result.report.collect()] == [("r1", 0)]


def test_dry_run_writes_no_ledger_or_manifest(inputs):
    out = fresh_dir()
    run = harvest(inputs, default_params(dry_run=True), out)
    assert run.report.first()["subject"].startswith("[dry run] ")
    assert not os.path.exists(os.path.join(out, "ledger"))
    assert not os.path.exists(os.path.join(out, "manifest"))
    first = keys(run.records)
    again = harvest(inputs, default_params(dry_run=True), out)
    assert keys(again.records) == first


def test_replay_after_stop_replaces_its_manifest(inputs):
    out = fresh_dir()
    params = default_params()
    write_outputs(materialize_run(inputs, params, out), params, out)
    assert not os.path.exists(os.path.join(out, "ledger"))
    run = harvest(inputs, params, out)
    manifest = published(inputs.spark, out)
    assert manifest.count() == run.records.count() == manifest.select("file_url").distinct().count()


def test_invalid_parameters_fail_before_reading(inputs):
    with pytest.raises(ValueError):
        plan_run(inputs, default_params(from_year=2026, to_year=2025))
    with pytest.raises(ValueError):
        plan_run(inputs, default_params(limit=-1))
    with pytest.raises(ValueError):
        plan_run(inputs, default_params(access="everyone"))


def test_result_does_not_depend_on_partitioning(spark, inputs):
    base = keys(plan_run(inputs, default_params()).records)
    spread = inputs.with_(probes=inputs.probes.repartition(7), captures=inputs.captures.repartition(3))
    assert keys(plan_run(spread, default_params()).records) == base


def test_no_python_after_parse_and_windows_are_partitioned(inputs):
    plan = plan_run(inputs, default_params())
    pages = plan.discovery.pages.versions
    assert "html" not in pages.columns
    text = plan.records._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    for line in text.splitlines():
        if "Window [" in line or line.strip().startswith("Window "):
            assert "[" in line.split("Window", 1)[1]


def test_listing_inventory_adds_up(spark, data_dir):
    from docharvest.jobs.discovery import listing_inventory
    from docharvest.functions.urls import url_key
    from docharvest.plans.candidates import discover
    from docharvest.sources.captures import PageStore
    from docharvest.tables import Tables

    inv = listing_inventory(spark, data_dir).collect()
    t = Tables(spark, data_dir)
    d = discover(PageStore.read(t.page_captures), t.site_seeds, [str(y) for y in range(2000, 2100)])
    rows = d.filtered.withColumn("k", url_key(F.col("source_file_url"))).collect()
    assert sum(r["n_links"] for r in inv) == len(rows)
    by_group = {}
    for r in rows:
        by_group.setdefault((r["site_id"], r["category_local"], r["year"]), set()).add(r["k"])
    assert {(r["site_id"], r["category_local"], r["year"]): r["n_files"] for r in inv} == {
        g: len(v) for g, v in by_group.items()
    }


def test_each_new_candidate_is_published_deferred_or_rejected(inputs):
    plan = plan_run(inputs, default_params(limit=10))
    new = set(keys(plan.new))
    published = set(keys(plan.records))
    accepted = set(keys(plan.accepted))
    rejected = set(keys(plan.rejects.where(F.col("url_key").isNotNull() & ~F.col("reject_reason").isin("no_year", "no_paragraph"))))
    deferred = accepted - published
    assert len(published) == min(10, len(accepted))
    assert published <= accepted and not (accepted & rejected)
    assert new == published | deferred | rejected


def test_reports_on_candidates_do_not_read_probes(spark, inputs):
    unread = inputs.with_(probes=spark.createDataFrame([], "nothing string"))
    plan = plan_run(unread, default_params())
    assert plan.new.count() > 0


def test_page_bodies_go_through_no_exchange(inputs):
    from docharvest.sources.captures import read_pages

    plan = read_pages(inputs.captures)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan
