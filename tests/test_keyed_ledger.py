import os
import re

from docharvest.session import cut_lineage, temporary_copies
from docharvest.sources.keyed_ledger import KeyedLedger
from docharvest.sources.ledger import read_ledger_folders
from tests.made_up_site import day

LEDGER = "source_file_url string, url_key string, last_modified timestamp, last_seen timestamp, target_year string"


def ledger_of(spark, rows):
    return spark.createDataFrame([(url, key, None, seen, "2025") for url, key, seen in rows], LEDGER)


def held(ledger):
    return {(r.url_key, r.source_file_url) for r in ledger.rows().collect()}


def test_the_earliest_row_of_a_key_stays(spark, tmp_path):
    ledger = KeyedLedger(spark, f"{tmp_path}/it's a ledger", buckets=4)
    assert held(ledger) == set()
    first = ledger_of(spark, [("a#2", "a", day(2)), ("a#1", "a", day(1)), ("b", "b", None), ("b#x", "b", day(9)), ("n", None, day(1))])
    ledger.add(first)
    ledger.add(first)
    ledger.add(ledger_of(spark, [("a#0", "a", day(0)), ("c", "c", day(5))]))
    assert sorted(held(ledger)) == [("a", "a#1"), ("b", "b#x"), ("c", "c")]
    assert ledger.rows().count() == 3


def test_a_ledger_opened_again_keeps_its_buckets(spark, tmp_path):
    keys = [(f"u{i}", f"u{i}", day(i)) for i in range(40)]
    KeyedLedger(spark, str(tmp_path), buckets=4).add(ledger_of(spark, keys))
    again = KeyedLedger(spark.newSession(), str(tmp_path), buckets=16)
    assert again.buckets == 4
    candidates = again.spark.createDataFrame([(f"u{i}", i) for i in range(30, 50)] + [(None, 99)], "url_key string, n int")
    assert {r.n for r in again.unseen(candidates).collect()} == {*range(40, 50), 99}
    merged = KeyedLedger(spark, f"{tmp_path}/merged", buckets=2)
    merged.add(KeyedLedger(spark, str(tmp_path)).rows())
    assert held(merged) == {(k, u) for u, k, _ in keys}


def test_only_candidates_are_shuffled(spark, tmp_path):
    for buckets in (3, 8, 32):
        ledger = KeyedLedger(spark, f"{tmp_path}/{buckets}", buckets)
        ledger.add(ledger_of(spark, [("u1", "u1", day(1))]))
        unseen = ledger.unseen(spark.range(9).selectExpr("concat('u', id) as url_key"))
        # The candidates always need one exchange; a second one would move the ledger.
        plan = unseen._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"\bExchange\b", plan)) == 1 and f"SelectedBucketsCount: {buckets} out of {buckets}" in plan
        assert unseen.count() == 8


def test_rows_without_a_run_stay_when_a_run_is_repeated(spark, tmp_path):
    rows = ledger_of(spark, [("a", "a", day(1)), ("b", "b", day(1)), ("c", "c", day(1))])
    for run, url in (("r1", "a"), ("r2", "b"), ("__HIVE_DEFAULT_PARTITION__", "c")):
        rows.where(f"url_key = '{url}'").write.parquet(f"{tmp_path}/run_id={run}")
    assert {r.url_key for r in read_ledger_folders(spark, str(tmp_path), exclude_run="r2").collect()} == {"a", "c"}


def test_temporary_copies_are_deleted_and_others_stay(spark):
    outside = cut_lineage(spark.range(3))
    with temporary_copies(spark):
        inside = cut_lineage(spark.range(4))
        folder = inside.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
        assert inside.count() == 4 and os.path.isdir(folder)
    assert not os.path.exists(folder) and outside.count() == 3
